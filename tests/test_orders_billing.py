"""Order validation, pricing, placement and billing on a small worked example."""

from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from tavola.operators import billing as bl
from tavola.operators import orders as od
from tavola.sources.schemas import BILL_REQUESTS, FOODS, ORDER_COMMANDS, ORDER_REQUESTS

T0 = datetime(2026, 3, 2, 12, 0)


def _foods(spark):
    rows = [
        ("f1", "r1", "c1", "Dosa", None, Decimal("10.05"), True, T0, T0),
        ("f2", "r1", "c2", "Chai", "Milk tea", Decimal("2.50"), True, T0, T0),
        ("f3", "r1", "c2", "Lassi", None, Decimal("4.00"), False, T0, T0),
        ("f4", "r2", "c5", "Ramen", None, Decimal("12.00"), True, T0, T0),
        ("f5", "r2", "c5", "Caviar", None, Decimal("1200000.00"), True, T0, T0),
    ]
    return spark.createDataFrame(rows, FOODS)


def _requests(spark):
    def req(o, r, items, seq, user="u1"):
        return (o, user, r, [{"food_id": f, "quantity": q} for f, q in items] if items is not None else None,
                " 1 Main St ", None, T0 + timedelta(minutes=seq), seq)

    rows = [
        req("o1", "r1", [("f1", 1)], 1),
        req("o2", "r1", [("f1", 2), ("f2", 4)], 2),
        req("o3", "r2", [("f4", 3)], 3, user="u2"),
        req("o4", "r2", [("f2", 1)], 4),  # another restaurant's food is allowed
        req("o4", "r2", [("f2", 1)], 4),  # a replayed row
        req("x1", "r1", [], 5),
        req("x2", "r1", None, 6),
        req("x3", "r1", [("f9", 1), ("f1", 1)], 7),
        req("x4", "r1", [("f1", 1), ("f1", 2)], 8),
        req("x5", "r1", [("f3", 1)], 9),
        req("x6", "r1", [("f1", 0)], 10),
        req("x7", "r1", [("f1", 101)], 11),
        req("x8", "r1", [("f1", None)], 12),
        req("x9", "r2", [("f5", 90)], 13),
        req("x10", "r1", [(None, 1)], 14),
    ]
    return spark.createDataFrame(rows, ORDER_REQUESTS)


def test_validation_reasons(spark):
    ev = od.evaluate_requests(_requests(spark), _foods(spark))
    got = {r["order_id"]: (r["reject_reason"], r["offending_foods"]) for r in od.validate_orders(ev).collect()}
    assert got == {
        "o1": (None, []), "o2": (None, []), "o3": (None, []), "o4": (None, []),
        "x1": ("empty_order", []), "x2": ("empty_order", []),
        "x3": ("food_not_found", ["f9"]), "x4": ("duplicate_food", ["f1"]),
        "x5": ("food_unavailable", ["f3"]), "x6": ("invalid_quantity", ["f1"]),
        "x7": ("invalid_quantity", ["f1"]), "x8": ("invalid_quantity", ["f1"]),
        "x9": ("amount_overflow", []), "x10": ("food_not_found", []),
    }


def test_pricing_and_headers(spark):
    orders = od.placed_orders(od.evaluate_requests(_requests(spark), _foods(spark)))
    heads = {r["order_id"]: (r["total_amount"], r["line_count"], r["delivery_address"]) for r in orders.collect()}
    assert heads["o2"] == (Decimal("30.10"), 2, " 1 Main St ")
    assert heads["o4"][0] == Decimal("2.50")
    lines = od.order_lines(orders).filter(F.col("order_id") == "o2").orderBy("line_no").collect()
    assert [(r["food_id"], r["subtotal"], r["food_description"]) for r in lines] == [
        ("f1", Decimal("20.10"), None), ("f2", Decimal("10.00"), "Milk tea")]
    counts = {r["outcome"]: (r["requests"], r["amount"]) for r in od.request_outcome_counts(
        od.evaluate_requests(_requests(spark), _foods(spark))).collect()}
    assert counts["accepted"] == (4, Decimal("78.65"))
    assert sum(v[0] for v in counts.values()) == 14


def test_tax_rounds_half_up(spark):
    orders = spark.createDataFrame([("o1", Decimal("10.05")), ("o2", Decimal("99999999.99"))],
                                   "id string, total_amount decimal(10,2)")
    got = {r["order_id"]: r for r in bl.compute_bills(orders).collect()}
    assert (got["o1"]["tax_amount"], got["o1"]["total_amount"]) == (Decimal("1.01"), Decimal("11.06"))
    assert got["o2"]["overflow"] and got["o2"]["total_amount"] is None


def _bill_requests(spark, items):
    rows = [(f"q{i}", o, a, m, T0 + timedelta(minutes=i), i) for i, (o, a, m) in enumerate(items)]
    return spark.createDataFrame(rows, BILL_REQUESTS)


def _brute_force(bills, requests):
    state = {b: ("PENDING", None, None, None) for b in bills}
    for o, a, m, ts in requests:
        if o not in state:
            continue
        s, meth, paid, canc = state[o]
        if a == "cancel":
            state[o] = ("CANCELLED", meth, paid, ts)
        elif a == "pay" and m in ("cash", "card", "upi") and s != "PAID":
            state[o] = ("PAID", m, ts, canc)
    return state


def test_payments_and_cancellations_interleaved(spark):
    items = [("b1", "pay", "card"), ("b1", "pay", "cash"), ("b2", "cancel", None), ("b2", "pay", "upi"),
             ("b3", "pay", "Card"), ("b3", "pay", "cash"), ("b3", "cancel", None), ("b3", "pay", "upi"),
             ("b3", "pay", "cash"), ("zz", "pay", "cash"), ("b4", "pay", None)]
    reqs = _bill_requests(spark, items)
    bills = spark.createDataFrame([("b1",), ("b2",), ("b3",), ("b4",)], "order_id string")
    outcomes = {r["request_id"]: r["outcome"] for r in bl.finalize_bills(bills, reqs).collect()}
    assert [outcomes[f"q{i}"] for i in (0, 1, 4, 5, 7, 8, 9, 10)] == [
        "accepted", "already_paid", "invalid_method", "accepted", "already_paid", "already_paid", "not_found",
        "invalid_method"]
    final = {r["order_id"]: (r["status"], r["payment_method"], r["paid_at"], r["cancelled_at"])
             for r in bl.cancel_bills(bills, reqs).collect()}
    expected = _brute_force(["b1", "b2", "b3", "b4"], [(o, a, m, T0 + timedelta(minutes=i)) for i, (o, a, m) in enumerate(items)])
    assert final == expected


def test_order_commands(spark):
    orders = od.placed_orders(od.evaluate_requests(_requests(spark), _foods(spark)))
    cmds = [("o1", "READY"), ("o1", "ACCEPTED"), ("o1", "IN_PROGRESS"), ("o1", "READY"), ("o1", "COMPLETED"),
            ("o2", "CANCELLED"), ("o2", "ACCEPTED"), ("x1", "ACCEPTED"), ("o3", "accepted")]
    rows = [(f"k{i}", o, s, T0 + timedelta(hours=1, minutes=i), i) for i, (o, s) in enumerate(cmds)]
    rows.append(rows[1])  # a replayed command
    t = od.apply_order_transitions(orders, spark.createDataFrame(rows, ORDER_COMMANDS))
    got = {r["command_id"]: r["outcome"] for r in t.collect()}
    assert got == {"k0": "invalid_transition", "k1": "accepted", "k2": "accepted", "k3": "accepted",
                   "k4": "accepted", "k5": "accepted", "k6": "invalid_transition", "k7": "not_found",
                   "k8": "invalid_transition"}
    state = {r["order_id"]: (r["status"], r["accepted_commands"], r["rejected_commands"])
             for r in od.order_state(orders, t).collect()}
    assert state["o1"] == ("COMPLETED", 4, 1) and state["o2"] == ("CANCELLED", 1, 1) and state["o4"] == ("PLACED", 0, 0)
