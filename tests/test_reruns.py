"""Jobs that run again on more input, and the reports on paid money and waiting times."""

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from tavola.functions.checks import is_email, is_uuid, rfc3339_to_timestamp
from tavola.operators import events as ev
from tavola.operators import kitchen, reports
from tavola.plans import services
from tavola.plans.fact_store import FactStore
from tavola.sources.ndjson import export_ndjson
from tavola.sources.store import append_new, latest_snapshot, read_folder, write_snapshot
from tests.helpers import T0, bus_frame, bus_rows, placed, uid

STAMP = "2026-03-02T12:00:00Z"


def _folder_with(spark, small, path, table, rows):
    """A table folder whose ``table`` is ``rows``; the others are those of ``small``."""
    path.mkdir()
    for other in ("kitchen_tickets", "users", "ticket_commands", "bus_messages"):
        frame = rows if other == table else spark.read.parquet(f"{small}/{other}.parquet")
        frame.write.parquet(str(path / f"{other}.parquet"))
    return str(path)


def test_grown_bus_leaves_the_facts_of_a_fresh_run(spark, small, tmp_path):
    bus = spark.read.parquet(f"{small}/bus_messages.parquet")
    part = bus.filter("offset % 3 < 2")
    part = part.union(part.filter("offset % 50 = 0"))  # rows read twice
    first = _folder_with(spark, small, tmp_path / "part", "bus_messages", part)
    services.analytics_ingest_job(spark, first, str(tmp_path / "out"))
    grown = {tuple(r) for r in services.analytics_ingest_job(spark, small, str(tmp_path / "out")).collect()}
    assert grown == {tuple(r) for r in services.analytics_ingest_job(spark, small, str(tmp_path / "fresh")).collect()}
    latest = FactStore(spark, str(tmp_path / "out")).read("latest_orders")
    assert latest.count() == latest.select("id").distinct().count() > 0


def test_requests_keep_their_outcome_when_the_catalog_changes(spark, small, tmp_path):
    folder = tmp_path / "changed"
    folder.mkdir()
    spark.read.parquet(f"{small}/order_requests.parquet").write.parquet(str(folder / "order_requests.parquet"))
    foods = spark.read.parquet(f"{small}/foods.parquet")
    foods.withColumn("is_available", ~F.col("is_available")).write.parquet(str(folder / "foods.parquet"))
    first = sorted(map(repr, services.order_placement_job(spark, small, str(tmp_path / "out")).collect()))
    again = services.order_placement_job(spark, str(folder), str(tmp_path / "out"))
    assert sorted(map(repr, again.collect())) == first
    assert again.count() == again.select("order_id").distinct().count() > 0


def test_more_commands_leave_the_tickets_of_a_fresh_run(spark, small, tmp_path):
    commands = spark.read.parquet(f"{small}/ticket_commands.parquet")
    fewer = _folder_with(spark, small, tmp_path / "part", "ticket_commands", commands.orderBy("ts", "seq").limit(20))
    for folder, out in ((fewer, "out"), (small, "out"), (small, "fresh")):
        services.kitchen_status_job(spark, folder, str(tmp_path / out))
    for table in ("kitchen_tickets", "status_events", "ready_notifications"):
        again, fresh = (latest_snapshot(spark, str(tmp_path / out / table)) for out in ("out", "fresh"))
        assert again.count() == fresh.count() and again.exceptAll(fresh).count() == 0


def test_bills_stored_without_events_are_published_later(spark, small, tmp_path):
    services.billing_consumer_job(spark, small, str(tmp_path / "a"))
    bills = read_folder(spark, str(tmp_path / "a" / "bills"))
    bills.write.parquet(str(tmp_path / "b" / "bills"))  # as if the job had stopped here
    services.billing_consumer_job(spark, small, str(tmp_path / "b"))
    assert read_folder(spark, str(tmp_path / "b" / "bill_events")).count() == bills.count() > 0


def test_append_counts_rows_of_a_write_without_marker(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.range(5).write.parquet(path)
    (tmp_path / "t" / "_SUCCESS").unlink()
    append_new(spark.range(8), path, ["id"])
    assert read_folder(spark, path).count() == 8


def test_unfinished_snapshots_are_passed_over(spark, tmp_path):
    path = str(tmp_path / "t")
    write_snapshot(spark.range(3), path)
    write_snapshot(spark.range(4), path)
    (tmp_path / "t" / "snapshot=1" / "_SUCCESS").unlink()
    assert latest_snapshot(spark, path).count() == 3


def test_only_whole_json_values_count(spark):
    import json

    good = placed(1, 1, 1, [(1, "Soup", 1, "2.50")], STAMP)
    text = json.dumps(good)
    # Payloads made up for the test: what may and may not follow or surround the values.
    lower = json.dumps(good | {"timestamp": STAMP.lower()})
    broken = [text + " garbage", text + "{}", text + ",1", text.replace(uid(1), uid(1) + "\\n", 1), text.replace('"2.50"', '" 2.50"', 1)]
    rows = bus_frame(spark, bus_rows([x.encode() for x in [text, text + " \n", lower, *broken]]))
    found = [r.decode_status for r in ev.classify_messages(rows).orderBy("offset").collect()]
    assert found == ["valid"] * 3 + ["dead"] * len(broken)


def test_checks_end_with_the_text(spark):
    cases = spark.createDataFrame([("a@b.example", True), ("a@b.example\n", False), ("a\u00a0b@c.example", False)], "x string, ok boolean")
    assert all(r.found == r.ok for r in cases.select("ok", is_email(F.col("x")).alias("found")).collect())
    row = spark.range(1).select(is_uuid(F.lit(uid(1) + "\n")).alias("u"), rfc3339_to_timestamp(F.lit("2026-03-02t12:00:00z")).alias("t")).first()
    assert not row.u and row.t is not None


def test_large_revenue_is_exported(spark, tmp_path):
    spark.sql("select cast('123456789.10' as decimal(20,2)) as total").coalesce(1).write.parquet(str(tmp_path / "t"))
    export_ndjson(spark.read.parquet(str(tmp_path / "t")), str(tmp_path / "lines"))
    assert spark.read.text(str(tmp_path / "lines")).first().value == '{"total":"123456789.10"}'


def test_even_sales_still_have_top_foods(spark):
    foods = 9000
    lines = spark.range(3 * foods).select(
        F.concat(F.lit("f"), (F.col("id") % foods)).alias("food_id"), F.lit("x").alias("food_name"),
        F.when(F.col("id") % foods < 3, 40).otherwise(1).alias("quantity"),
    )
    top = reports.approx_top_foods(lines).collect()
    assert len(top) == 10
    bound = 0.001 * (3 * foods + 9 * 39)
    assert {r.food_id for r in top[:3]} == {"f0", "f1", "f2"} and all(120 - bound <= r.total_quantity <= 120 for r in top[:3])


def test_status_durations(spark):
    at = lambda minutes: T0 + timedelta(minutes=minutes)
    rows = [
        ("o1", "PENDING", "r", at(0), 0, -1), ("o1", "COOKING", "r", at(-5), 0, 7), ("o1", "PENDING", "r", at(10), 0, 8),
        ("o1", "DONE", "r", at(11), 0, 9), ("o2", "PENDING", "r", at(0), 0, -1),
    ]
    versions = spark.createDataFrame(rows, "id string, status string, restaurant_id string, event_timestamp timestamp, partition int, seq long")
    found = {(r.id, r.status): (r.seconds, r.is_current) for r in reports.status_durations(versions).collect()}
    assert found == {
        ("o1", "PENDING"): (Decimal(60), False), ("o1", "COOKING"): (Decimal(600), False), ("o1", "DONE"): (Decimal(0), True),
        ("o2", "PENDING"): (Decimal(0), True),
    }


def test_paid_bills_count_once(spark):
    facts = spark.createDataFrame(
        [("b1", "r", 202603, Decimal("10.00"), Decimal("11.00")), ("b2", "r", 202603, Decimal("5.00"), Decimal("5.50"))],
        "id string, restaurant_id string, month int, subtotal decimal(10,2), total_amount decimal(10,2)",
    )
    payments = spark.createDataFrame([("b1",), ("b1",), ("unknown",)], "bill_id string")
    assert [tuple(r) for r in reports.paid_by_month(facts, payments).collect()] == [("r", 202603, 1, Decimal("10.00"), Decimal("11.00"))]


def test_stale_tickets(spark):
    old, new = T0 - timedelta(hours=3), T0 - timedelta(hours=1)
    tickets = spark.createDataFrame(
        [("t1", "o1", "r", "NEW", new), ("t2", "o9", "r", "ACCEPTED", old), ("t3", "o1", "r", "READY", old), ("t4", "o9", None, "NEW", new)],
        "id string, order_id string, restaurant_id string, status string, created_at timestamp",
    )
    orders = spark.createDataFrame([("o1", old)], "id string, created_at timestamp")
    found = kitchen.stale_tickets(tickets, orders, T0.isoformat()).collect()
    assert sorted((r.id, r.restaurant_stale_tickets) for r in found) == [("t1", 2), ("t2", 2)]


def test_deactivation_rewrites_the_user_table(spark, small, tmp_path):
    as_of = "2026-03-30T00:00:00Z"
    users = spark.read.parquet(f"{small}/users.parquet")
    gone = {r.user_id for r in services.deactivation_job(spark, small, str(tmp_path), as_of).collect()}
    table = latest_snapshot(spark, str(tmp_path / "users"))
    assert gone and table.count() == users.count()
    marked = table.filter(F.col("updated_at") == F.lit(as_of).cast("timestamp"))
    assert {r.id for r in marked.collect()} == gone and marked.filter("is_active").count() == 0
    rest = F.col("id").isin(*gone)
    assert table.filter(~rest).exceptAll(users.filter(~rest).select(*table.columns)).count() == 0
    assert latest_snapshot(spark, str(tmp_path / "deactivation_events")).count() == len(gone)


def test_each_event_type_gets_its_table(spark, small, tmp_path):
    services.route_events_job(spark, small, str(tmp_path))
    events = ev.decode_events(spark.read.parquet(f"{small}/bus_messages.parquet"))
    counts = {r.event_type: r["count"] for r in events.groupBy("event_type").count().collect()}
    tables = {kind: latest_snapshot(spark, str(tmp_path / kind)) for kind in ev.KNOWN_TYPES}
    assert {kind: table.count() for kind, table in tables.items()} == counts
    assert {"items", "delivery_address", "placed_at"} <= set(tables[ev.ORDER_PLACED].columns)
    assert {"payment_method", "paid_at"} <= set(tables[ev.BILL_PAID].columns)
