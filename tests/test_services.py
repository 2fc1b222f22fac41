"""Service jobs write their outputs once: rerunning on the same input adds nothing."""

from threading import Barrier

import pytest
from pyspark.sql import functions as F

from tavola.plans import services
from tavola.plans.analytics import BusFacts
from tavola.sources.ndjson import export_ndjson, load_ndjson
from tavola.sources.schemas import ORDER_FACTS
from tavola.sources.store import read_folder


def _count(spark, path):
    return read_folder(spark, path).count()


def test_order_placement_rerun_adds_nothing(spark, small, tmp_path):
    out = str(tmp_path / "placement")
    first = services.order_placement_job(spark, small, out)
    n_orders = _count(spark, f"{out}/orders")
    n_events = _count(spark, f"{out}/order_placed_events")
    second = services.order_placement_job(spark, small, out)
    assert _count(spark, f"{out}/orders") == n_orders == n_events
    assert first.count() == second.count() == first.select("order_id").distinct().count()
    lines = read_folder(spark, f"{out}/orders").select(F.sum("line_count").alias("n"), F.sum(F.size("lines")).alias("m")).first()
    assert lines["n"] == lines["m"]


def test_consumers_never_bill_or_ticket_twice(spark, small, tmp_path):
    out = str(tmp_path / "consumers")
    bills = services.billing_consumer_job(spark, small, f"{out}/billing").count()
    tickets = services.kitchen_consumer_job(spark, small, f"{out}/kitchen").count()
    assert services.billing_consumer_job(spark, small, f"{out}/billing").count() == bills
    assert services.kitchen_consumer_job(spark, small, f"{out}/kitchen").count() == tickets
    assert _count(spark, f"{out}/billing/bill_events") == bills


def test_fact_batches_are_idempotent(spark, small, tmp_path):
    out = str(tmp_path / "facts")
    first = {(r["fact_table"], r["month"]): r["row_count"] for r in services.write_facts_job(spark, small, out).collect()}
    again = {(r["fact_table"], r["month"]): r["row_count"] for r in services.write_facts_job(spark, small, out).collect()}
    assert first == again
    bus = BusFacts.of(spark, small)
    assert sum(v for (t, _), v in first.items() if t == "order_versions") == bus.order_versions.count()
    assert sum(v for (t, _), v in first.items() if t == "order_item_facts") == bus.lines.count()
    written = read_folder(spark, f"{out}/order_versions").drop("batch_id", "run", "partition")
    assert written.exceptAll(bus.order_versions.drop("partition").select(*written.columns)).count() == 0


def test_ndjson_round_trip_and_rejects(spark, small, tmp_path):
    versions = BusFacts.of(spark, small).order_versions.drop("partition")
    lines = str(tmp_path / "lines")
    export_ndjson(versions, lines)
    table = str(tmp_path / "table")
    required = ["event_id", "id", "status", "created_at", "seq", "month"]
    loaded, rejected = load_ndjson(spark, lines, table, ORDER_FACTS, required)
    assert rejected == 0
    assert loaded.exceptAll(versions.select(*loaded.columns)).count() == 0
    assert versions.exceptAll(loaded).count() == 0
    # Lines made up for the test: one truncated, one without its id, one with money that is not a number.
    bad = tmp_path / "bad"
    bad.mkdir()
    (bad / "part.json").write_text(
        '{"event_id": "e1", "id": "o1", "status": "PENDING", "total_amount": "1.00", "created_at": "2026-03-02T12:00:00.000000Z"\n'
        '{"event_id": "e2", "id": null, "status": "PENDING", "created_at": "2026-03-02T12:00:00.000000Z", "seq": -1, "month": 202603}\n'
        '{"event_id": "e3", "id": "o3", "status": "PENDING", "total_amount": "ten", "created_at": "2026-03-02T12:00:00.000000Z", "seq": -1, "month": 202603}\n'
    )
    before = loaded.count()
    after, rejected = load_ndjson(spark, str(bad), table, ORDER_FACTS, required)
    assert rejected == 3 and after.count() == before
    empty = tmp_path / "empty"
    empty.mkdir()
    (empty / "part.json").write_text("")
    after, rejected = load_ndjson(spark, str(empty), table, ORDER_FACTS, required)
    assert rejected == 0 and after.count() == before


def test_report_export_round_trip(spark, small):
    from tavola.operators import reports as rp

    expected = rp.restaurant_top_foods(BusFacts.of(spark, small).lines)
    got = services.export_restaurant_top_foods(spark, small)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_full_refresh_resumes(spark, small, tmp_path):
    out = str(tmp_path / "refresh")
    first = {r["output_name"]: r["row_count"] for r in
             services.full_refresh_job(spark, small, out, "2026-03-09", "2026-03-15").collect()}
    again = {r["output_name"]: r["row_count"] for r in
             services.full_refresh_job(spark, small, out, "2026-03-09", "2026-03-15").collect()}
    assert first == again and len(first) == 14
    assert first["revenue_summary"] == 1


def test_refresh_stages_run_side_by_side(spark):
    together, done = Barrier(2), []

    def step(item):
        together.wait(timeout=30)  # Breaks unless two steps run at a time.
        done.append(spark.range(item).count())

    services._side_by_side(spark, step, [3, 5])
    assert sorted(done) == [3, 5]
    with pytest.raises(ZeroDivisionError):
        services._side_by_side(spark, lambda item: done.append(1 / item), [0, 1])
    assert done[-1] == 1
