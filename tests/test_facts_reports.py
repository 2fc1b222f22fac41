"""Fact versions and reports under redelivery, reordering and ties."""

from decimal import Decimal

from pyspark.sql import functions as F

from tavola.operators import reports as rp
from tavola.plans.analytics import BusFacts
from tests.helpers import bus_frame, bus_rows, envelope, placed, status, uid


def _bus(spark, values_by_partition):
    rows = []
    for p, values in values_by_partition.items():
        rows += bus_rows(values, partition=p)
    return BusFacts(bus_frame(spark, rows))


def test_versions_and_latest(spark):
    p1 = placed(1, 10, 20, [(30, "Dosa", 2, "10.05")], "2026-03-02T12:00:00Z")
    early = status(2, 11, 21, "PLACED", "ACCEPTED", "2026-03-02T12:01:00Z")  # before its placement
    p2 = placed(3, 11, 21, [(31, "Chai", 4, "2.50")], "2026-03-02T12:05:00Z")
    tie_a = status(4, 10, 20, "PLACED", "ACCEPTED", "2026-03-02T12:10:00Z")
    tie_b = status(5, 10, 20, "ACCEPTED", "CANCELLED", "2026-03-02T12:10:00Z")
    unknown = status(6, 99, 20, "PLACED", "READY", "2026-03-02T12:11:00Z")
    republished = placed(7, 10, 20, [(30, "Dosa", 2, "10.05")], "2026-03-02T12:20:00Z")
    bus = _bus(spark, {0: [p1, early, p2, tie_a, p1], 1: [tie_b, unknown, republished]})
    assert bus.order_facts.count() == 2
    versions = bus.order_versions
    assert versions.count() == 2 + 3
    latest = {r["id"]: r["status"] for r in bus.latest_orders().collect()}
    # Equal times break on partition: partition 1 sorts after partition 0.
    assert latest == {uid(10): "CANCELLED", uid(11): "ACCEPTED"}
    lines = bus.lines.collect()
    assert sorted((r["order_id"], r["quantity"]) for r in lines) == [(uid(10), 2), (uid(11), 4)]
    summary = rp.revenue_summary(bus.latest_orders()).first()
    assert summary["total_revenue"] == Decimal("30.10") and summary["total_orders"] == 2
    assert summary["average_order_value"] == Decimal("15.050000")


def test_empty_summary_is_one_row_of_zeros(spark):
    bus = _bus(spark, {0: [b""]})
    row = rp.revenue_summary(bus.latest_orders()).collect()
    assert len(row) == 1 and row[0]["total_orders"] == 0 and row[0]["total_revenue"] == 0


def test_bill_paid_before_generated(spark):
    gen = envelope(1, "bill.generated", "2026-03-02T12:00:00Z", {
        "bill_id": uid(40), "order_id": uid(10), "restaurant_id": uid(20), "user_id": uid(900),
        "subtotal": "10.05", "tax_amount": "1.01", "discount_amount": "0.00", "total_amount": "11.06"})
    paid = envelope(2, "bill.paid", "2026-03-02T12:30:00Z", {
        "bill_id": uid(40), "order_id": uid(10), "restaurant_id": uid(20), "user_id": uid(900),
        "total_amount": "99.99", "payment_method": "upi", "paid_at": "2026-03-02T12:30:00.1234567Z"})
    bus = _bus(spark, {0: [paid, gen]})
    latest = bus.latest_bills().first()
    assert latest["status"] == "PAID" and latest["total_amount"] == Decimal("11.06")
    assert latest["paid_at"].microsecond == 123456


def test_top_foods_ties_and_renames(spark):
    a = placed(1, 10, 20, [(30, "Dosa", 3, "1.00"), (31, "Chai", 3, "1.00")], "2026-03-02T12:00:00Z")
    b = placed(2, 11, 20, [(30, "Masala Dosa", 1, "1.00")], "2026-03-02T12:00:00Z")
    bus = _bus(spark, {0: [a, b]})
    top = [(r["rank"], r["food_id"], r["food_name"], r["total_quantity"]) for r in rp.top_foods(bus.lines).collect()]
    assert top == [(1, uid(30), "Dosa", 3), (2, uid(31), "Chai", 3), (3, uid(30), "Masala Dosa", 1)]
    per = rp.restaurant_top_foods(bus.lines).filter(F.col("rank") == 1).collect()
    assert [(r["restaurant_id"], r["food_id"]) for r in per] == [(uid(20), uid(30))]


def test_approx_top_foods_within_bound(spark, small):
    bus = BusFacts.of(spark, small)
    exact = {(r["food_id"], r["food_name"]): r["total_quantity"] for r in
             bus.lines.groupBy("food_id", "food_name").agg(F.sum("quantity").alias("total_quantity")).collect()}
    q = sum(exact.values())
    approx = rp.approx_top_foods(bus.lines.repartition(7)).collect()
    e = 0.001 * q
    for r in approx:
        assert abs(exact[(r["food_id"], r["food_name"])] - r["total_quantity"]) <= e
    tenth = sorted(exact.values(), reverse=True)[9]
    must = {k for k, v in exact.items() if v > tenth + 2 * e}
    assert must <= {(r["food_id"], r["food_name"]) for r in approx}
