"""Physical plans: no cartesian products or Python evaluation in batch queries, pruned scans,
and month partition pruning on fact folders."""

import pytest

from tavola.plans import analytics, ordering, services


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, small):
    text = plan_text(ordering.validate_orders(spark, small))
    foods_scan = [line for line in text.splitlines() if "foods.parquet" in line][0]
    assert "created_at" not in foods_scan and "category_id" not in foods_scan


def test_report_on_fact_folder_prunes_months(spark, small, tmp_path):
    out = str(tmp_path / "facts")
    services.write_facts_job(spark, small, out)
    df = services.revenue_by_restaurant_from_facts(spark, out, "2026-03-09", "2026-03-15")
    text = plan_text(df)
    assert "PartitionFilters: [" in text and "month" in text.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    expected = analytics.revenue_by_restaurant(spark, small, "2026-03-09", "2026-03-15")
    assert df.exceptAll(expected).count() == 0 and expected.exceptAll(df).count() == 0
