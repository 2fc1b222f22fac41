"""Wide report tables, pairs of foods and order states from the bus."""

from collections import Counter
from decimal import Decimal
from itertools import combinations

from pyspark.sql import functions as F

from tavola.operators import facts as fx
from tavola.operators import reports
from tavola.operators.lifecycle import ORDER_LIFECYCLE, fold_reference
from tavola.plans.analytics import BusFacts
from tavola.plans.fact_store import ORDER_TABLES, FactStore
from tavola.plans.services import orders_analytics_job
from tests.helpers import bus_frame, bus_rows, envelope, placed, status, uid

SOUP = [(30, "Soup", 2, "1.10"), (31, "Rice", 1, "3.00")]


def at(minute: int, day: int = 2) -> str:
    return f"2026-03-{day:02}T12:{minute:02}:00Z"


def bill(event_id: int, number: int, order: int, ts: str, kind: str = "bill.generated", **data) -> dict:
    amounts = {"subtotal": "5.20", "tax_amount": "0.52", "discount_amount": "0"} if kind == "bill.generated" else {}
    return envelope(event_id, kind, ts, {
        "bill_id": uid(number), "order_id": uid(order), "restaurant_id": uid(1), "user_id": uid(900), "total_amount": "5.72", **amounts, **data})


def test_wide_order_rows(spark, tmp_path):
    store = FactStore(spark, str(tmp_path))
    first = [
        placed(1, 1, 1, SOUP, at(0)), placed(2, 2, 1, SOUP, at(5)), placed(3, 3, 1, [], at(6)),
        status(4, 1, 1, "READY", "COMPLETED", at(30)), status(5, 1, 1, "READY", "COMPLETED", at(40)),
        bill(6, 52, 1, at(3)), bill(7, 51, 1, at(2)), bill(8, 53, 2, at(8)),
    ]
    store.ingest(bus_frame(spark, bus_rows(first)))
    rows = {r.order_id: r for r in store.refresh_orders_report().collect()}
    one, two, three = (rows[uid(n)] for n in (1, 2, 3))
    assert (one.status, one.completed_at.minute, one.payment_status, one.payment_method) == ("COMPLETED", 30, "PENDING", None)
    assert (two.status, two.completed_at, two.payment_status, two.total_price) == ("PENDING", None, "PENDING", Decimal("5.20"))
    assert (three.payment_status, three.total_price) == ("", Decimal("0.00"))
    # The bill created first is paid later; the other bill of the order doesn't matter.
    paid = [bill(9, 51, 1, at(50), "bill.paid", payment_method="upi", paid_at=at(50)), status(10, 1, 1, "COMPLETED", "READY", at(55))]
    store.ingest(bus_frame(spark, bus_rows(paid, start=20)))
    one = next(r for r in store.refresh_orders_report().collect() if r.order_id == uid(1))
    assert (one.status, one.completed_at.minute, one.payment_status, one.payment_method) == ("READY", 30, "PAID", "upi")


def test_report_tables_of_a_growing_bus(spark, small, tmp_path):
    bus = spark.read.parquet(f"{small}/bus_messages.parquet")
    store = FactStore(spark, str(tmp_path / "grown"))
    store.ingest(bus.filter("offset < 60"))
    store.refresh_orders_report()
    grown = orders_analytics_job(spark, small, str(tmp_path / "grown"))
    facts = BusFacts.of(spark, small)
    fresh = fx.order_report_rows(facts.order_versions, facts.bill_versions).drop("month")
    assert sorted(map(repr, grown.collect())) == sorted(map(repr, fresh.collect()))
    totals = reports.revenue_summary(facts.order_facts).first()
    assert grown.agg(F.sum("total_price"), F.count("order_id")).first()[:] == (totals.total_revenue, totals.total_orders)
    tables = [spark.read.parquet(f"{small}/{name}.parquet") for name in ("foods", "food_categories")]
    lines = store.refresh_lines_report(*tables)
    assert lines.count() == facts.lines.count() and lines.filter("category_name != ''").count() > 0
    renamed = tables[1].withColumn("name", F.concat("name", F.lit("!")))
    lines = store.refresh_lines_report(tables[0], renamed)
    assert lines.count() == facts.lines.count() and lines.filter("category_name != '' and category_name not like '%!'").count() == 0


def test_lines_of_unknown_foods_stay(spark):
    lines = BusFacts.from_events(BusFacts(bus_frame(spark, bus_rows([placed(1, 1, 1, SOUP, at(0))]))).events).lines
    foods = spark.createDataFrame([(uid(30), "c"), (uid(31), "gone")], "id string, category_id string")
    found = fx.line_report_rows(lines, foods, spark.createDataFrame([("c", " Hot ")], "id string, name string")).collect()
    assert {(r.food_name, r.category_name) for r in found} == {("Soup", " Hot "), ("Rice", "")}


def test_status_updates_follow_the_lifecycle(spark, tmp_path):
    steps = ["ACCEPTED", "READY", "IN_PROGRESS", "DELIVERED_TO_SERVICE", "READY", "ready", "COMPLETED", "CANCELLED"]
    updates = [status(10 + i, 1, 1, "whatever", step, at(i)) for i, step in enumerate(steps)]
    messages = [*updates[:3], status(30, 9, 1, "PLACED", "ACCEPTED", at(1)), placed(1, 1, 1, SOUP, at(0)), placed(2, 2, 1, SOUP, at(0)), *updates[2:]]
    once, grown = (FactStore(spark, str(tmp_path / name), ORDER_TABLES) for name in ("once", "grown"))
    rows = bus_rows(messages)
    once.ingest(bus_frame(spark, rows))
    for part in (rows[:4], rows[3:8], rows):
        grown.ingest(bus_frame(spark, part))
    for table in ORDER_TABLES:
        assert sorted(map(repr, grown.read(table).collect())) == sorted(map(repr, once.read(table).collect()))
    found = {r.event_id: (r.old_state, r.outcome, r.new_state) for r in once.read("update_outcomes").collect()}
    state = "PLACED"
    for i, (before, accepted, after) in enumerate(fold_reference(state, steps, ORDER_LIFECYCLE)):
        assert found.pop(uid(10 + i)) == (before, "accepted" if accepted else "invalid_transition", after)
        state = after
    assert found == {uid(30): (None, "not_found", None)}
    assert {r.order_id: r.status for r in once.read("orders").collect()} == {uid(1): state, uid(2): "PLACED"}


def test_statuses_without_versions_agree_with_the_latest(spark, small):
    facts = BusFacts.of(spark, small)
    assert sorted(fx.current_statuses(facts.events).collect()) == sorted(facts.latest_orders().select("id", "status").collect())


def test_pairs_of_foods(spark, small):
    orders = BusFacts.of(spark, small).placed.select("items")
    foods = [sorted({item.food_id for item in row["items"]}) for row in orders.collect() if row["items"]]
    single, both = Counter(f for order in foods for f in order), Counter(p for order in foods for p in combinations(order, 2))
    expected = {(a, b, n, single[a], single[b], n * len(foods) / (single[a] * single[b])) for (a, b), n in both.items()}
    assert {tuple(r) for r in reports.foods_bought_together(orders).collect()} == expected and expected
