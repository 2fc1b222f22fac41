"""Bills: amounts, creation, payment and cancellation.

A bill's subtotal is the order total, tax is 10% of it rounded half up to
cents, there is no discount, and the total is their sum.  Payments and
cancellations are folded per order in request order without collecting an
order's requests: a cancel splits the requests into segments, and within a
segment only the first valid payment is accepted (the bill is PAID after it).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tavola.functions.checks import MAX_MONEY, is_true
from tavola.functions.encode import money_text, rfc3339_text
from tavola.functions.ids import stable_id
from tavola.functions.ordering import first_per_key
from tavola.operators.events import BILL_GENERATED, BILL_PAID, BILL_TOPIC, PAYMENT_METHODS, envelope
from tavola.sources.schemas import MONEY

TAX_RATE = Decimal("0.10")
PENDING, PAID, CANCELLED = "PENDING", "PAID", "CANCELLED"
PAY, CANCEL = "pay", "cancel"
ACCEPTED, INVALID_METHOD, NOT_FOUND, ALREADY_PAID = "accepted", "invalid_method", "not_found", "already_paid"
INVALID_ACTION = "invalid_action"
DEFAULT_METHOD = "cash"


def tax_of(subtotal: Column, rate: Decimal = TAX_RATE) -> Column:
    """``subtotal * rate`` rounded half up to cents (10.05 gives 1.01), exact decimal arithmetic."""
    return F.round(subtotal * F.lit(rate), 2)


def compute_bills(orders: DataFrame, rate: Decimal = TAX_RATE) -> DataFrame:
    """Amounts per order of ``orders`` (order facts: ``id``, ``total_amount``).  ``overflow`` is
    true when the bill total would not fit in money; its amounts are then null."""
    subtotal = F.col("total_amount").cast("decimal(20,2)")
    tax = tax_of(subtotal, rate)
    total = subtotal + tax
    overflow = is_true(total > F.lit(Decimal(MAX_MONEY)))

    def kept(c: Column) -> Column:
        return F.when(~overflow, c).cast(MONEY)

    return orders.select(
        F.col("id").alias("order_id"),
        kept(subtotal).alias("subtotal"),
        kept(tax).alias("tax_amount"),
        kept(F.lit(Decimal("0.00"))).alias("discount_amount"),
        kept(total).alias("total_amount"),
        overflow.alias("overflow"),
    )


def bill_rows(orders: DataFrame, rate: Decimal = TAX_RATE) -> DataFrame:
    """One billable row per order (no overflow): ids, amounts and the placement time."""
    amounts = compute_bills(orders, rate).filter(~F.col("overflow")).drop("overflow")
    heads = orders.select(
        F.col("id").alias("order_id"), "user_id", "restaurant_id",
        F.col("event_timestamp").alias("generated_at"),
    )
    return heads.join(amounts, "order_id", "inner")


def create_bills(orders: DataFrame, billed_orders: DataFrame, rate: Decimal = TAX_RATE) -> DataFrame:
    """One PENDING bill per order that has none yet; an existing bill always wins."""
    new = bill_rows(orders, rate).join(billed_orders.select("order_id"), "order_id", "left_anti")
    return new.select(
        "order_id", "user_id", "restaurant_id", "subtotal", "tax_amount", "discount_amount", "total_amount",
        F.lit(PENDING).alias("status"),
        F.lit(None).cast("string").alias("payment_method"),
        F.lit(None).cast("timestamp").alias("paid_at"),
        "generated_at",
    )


def new_bill_id(order_id: str | Column = "order_id") -> Column:
    return stable_id("bill", order_id)


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request id (replayed rows are copies)."""
    return first_per_key(requests, ["request_id"], [F.col("ts"), F.col("seq")])


def _request_order() -> list:
    return [F.col("ts").asc_nulls_last(), F.col("seq").asc_nulls_last(), F.col("request_id").asc()]


def _valid_method() -> Column:
    return is_true(F.col("payment_method").isin(*PAYMENT_METHODS))


def finalize_bills(bills: DataFrame, requests: DataFrame) -> DataFrame:
    """Outcome of every pay request, cancellations aside: the first valid payment of an
    order's bill is accepted and sets PAID, later ones find it already paid."""
    pays = distinct_requests(requests).filter(F.col("action") == PAY)
    known = bills.select("order_id").withColumn("_has_bill", F.lit(True))
    joined = pays.join(known, "order_id", "left")
    eligible = _valid_method() & is_true(F.col("_has_bill"))
    w = Window.partitionBy("order_id").orderBy((~eligible).asc(), *_request_order())
    ranked = joined.withColumn("_rank", F.when(eligible, F.row_number().over(w)))
    outcome = (
        F.when(~_valid_method(), F.lit(INVALID_METHOD))
        .when(~is_true(F.col("_has_bill")), F.lit(NOT_FOUND))
        .when(F.col("_rank") > 1, F.lit(ALREADY_PAID))
        .otherwise(F.lit(ACCEPTED))
    )
    return ranked.select(
        "request_id", "order_id", "payment_method", outcome.alias("outcome"),
        F.when(outcome == ACCEPTED, F.col("ts")).alias("paid_at"),
    )


def resolve_bill_requests(bills: DataFrame, requests: DataFrame) -> DataFrame:
    """Every pay and cancel request of a billed order with ``accepted`` under the interleaved
    rules: cancel always applies; pay applies unless the bill is PAID at that moment."""
    reqs = distinct_requests(requests).join(bills.select("order_id"), "order_id", "left_semi")
    is_cancel = (F.col("action") == CANCEL).cast("int")
    running = Window.partitionBy("order_id").orderBy(*_request_order()).rowsBetween(Window.unboundedPreceding, 0)
    seg = reqs.withColumn("_segment", F.sum(is_cancel).over(running) - is_cancel)
    valid_pay = (F.col("action") == PAY) & _valid_method()
    w = Window.partitionBy("order_id", "_segment").orderBy((~valid_pay).asc(), *_request_order())
    first_pay = seg.withColumn("_first", F.when(valid_pay, F.row_number().over(w) == 1).otherwise(F.lit(False)))
    accepted = (F.col("action") == CANCEL) | F.col("_first")
    return first_pay.withColumn("accepted", accepted).drop("_segment", "_first")


def cancel_bills(bills: DataFrame, requests: DataFrame) -> DataFrame:
    """Final state of every bill after payments and cancellations interleaved in time."""
    resolved = resolve_bill_requests(bills, requests).filter(F.col("accepted"))
    key = F.struct(F.col("ts"), F.col("seq"), F.col("request_id"))
    pay_key = F.when(F.col("action") == PAY, key)
    cancel_key = F.when(F.col("action") == CANCEL, key)
    last = resolved.groupBy("order_id").agg(
        F.max(pay_key).alias("_last_pay"),
        F.max(cancel_key).alias("_last_cancel"),
        F.max_by(F.col("payment_method"), pay_key).alias("payment_method"),
    )
    status = (
        F.when(F.col("_last_cancel").isNotNull() & (F.col("_last_pay").isNull() | (F.col("_last_cancel") > F.col("_last_pay"))), F.lit(CANCELLED))
        .when(F.col("_last_pay").isNotNull(), F.lit(PAID))
        .otherwise(F.lit(PENDING))
    )
    return bills.select("order_id").join(last, "order_id", "left").select(
        "order_id",
        status.alias("status"),
        "payment_method",
        F.col("_last_pay.ts").alias("paid_at"),
        F.col("_last_cancel.ts").alias("cancelled_at"),
    )


def bill_request_outcomes(bills: DataFrame, requests: DataFrame) -> DataFrame:
    """One row per distinct request: pay outcomes as in ``finalize_bills``; a cancel is
    accepted when the order has a bill, else not_found."""
    all_reqs = distinct_requests(requests)
    pays = finalize_bills(bills, requests).select("request_id", F.col("outcome").alias("_pay_outcome"))
    known = bills.select("order_id").withColumn("_has_bill", F.lit(True))
    joined = all_reqs.join(known, "order_id", "left").join(pays, "request_id", "left")
    outcome = (
        F.when(F.col("action") == PAY, F.col("_pay_outcome"))
        .when(F.col("action") == CANCEL, F.when(is_true(F.col("_has_bill")), F.lit(ACCEPTED)).otherwise(F.lit(NOT_FOUND)))
        .otherwise(F.lit(INVALID_ACTION))
    )
    return joined.select("request_id", "order_id", "action", outcome.alias("outcome"))


def generated_rows(new_bills: DataFrame) -> DataFrame:
    """bill.generated rows of new bills (``bill_id`` and amounts set)."""
    return new_bills.select(
        F.lit(BILL_GENERATED).alias("event_type"), "order_id", "bill_id", "restaurant_id", "user_id",
        "subtotal", "tax_amount", "discount_amount", "total_amount",
        F.lit(None).cast("string").alias("payment_method"), F.lit(None).cast("timestamp").alias("paid_at"),
        F.col("generated_at").alias("_at"),
    )


def paid_rows(accepted_payments: DataFrame) -> DataFrame:
    """bill.paid rows of accepted payments; a missing method becomes cash."""
    none_money = F.lit(None).cast(MONEY)
    return accepted_payments.select(
        F.lit(BILL_PAID).alias("event_type"), "order_id", "bill_id", "restaurant_id", "user_id",
        none_money.alias("subtotal"), none_money.alias("tax_amount"), none_money.alias("discount_amount"),
        "total_amount",
        F.coalesce("payment_method", F.lit(DEFAULT_METHOD)).alias("payment_method"), "paid_at",
        F.col("paid_at").alias("_at"),
    )


def encode_bill_events(rows: DataFrame) -> DataFrame:
    """Wire form of bill.generated and bill.paid rows: topic, key (order id) and JSON envelope."""
    ids = F.struct(F.col("bill_id"), F.col("order_id"), F.col("restaurant_id"), F.col("user_id"))
    gen_data = F.struct(
        *[ids[c].alias(c) for c in ("bill_id", "order_id", "restaurant_id", "user_id")],
        money_text("subtotal").alias("subtotal"), money_text("tax_amount").alias("tax_amount"),
        money_text("discount_amount").alias("discount_amount"), money_text("total_amount").alias("total_amount"),
    )
    paid_data = F.struct(
        *[ids[c].alias(c) for c in ("bill_id", "order_id", "restaurant_id", "user_id")],
        money_text("total_amount").alias("total_amount"), F.col("payment_method"),
        rfc3339_text("paid_at").alias("paid_at"),
    )
    event_id = stable_id("bill_event", "event_type", "bill_id", "paid_at")
    value = F.when(
        F.col("event_type") == BILL_GENERATED, envelope(event_id, BILL_GENERATED, F.col("_at"), gen_data)
    ).otherwise(envelope(event_id, BILL_PAID, F.col("_at"), paid_data))
    return rows.select(F.lit(BILL_TOPIC).alias("topic"), F.col("order_id").alias("key"), value.alias("value"))
