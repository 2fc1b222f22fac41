"""Billing service queries over the bus (placements, existing bills) and ``bill_requests``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.functions.ordering import number_rows
from tavola.operators import billing as bl
from tavola.operators import events as ev
from tavola.operators import facts as fx
from tavola.plans.analytics import BusFacts
from tavola.sources.tables import Tables


class Ledger:
    """Bills of one input folder: every placed order without overflow, plus the requests.

    ``events`` are the folder's bus events where they are decoded already.
    """

    def __init__(self, spark: SparkSession, folder: str, events: DataFrame | None = None):
        self.bus = BusFacts.of(spark, folder) if events is None else BusFacts.from_events(events)
        self.requests = Tables(spark, folder).bill_requests
        self.bills = bl.bill_rows(self.bus.order_facts)

    def billed_orders(self) -> DataFrame:
        return ev.of_type(self.bus.events, ev.BILL_GENERATED).select("order_id").distinct()

    def new_bills(self) -> DataFrame:
        return bl.create_bills(self.bus.order_facts, self.billed_orders())

    def bus_bill_ids(self) -> DataFrame:
        return fx.first_generation_per_order(self.bus.events).select("order_id", F.col("bill_id").alias("_bus_bill_id"))

    def final_state(self) -> DataFrame:
        return bl.cancel_bills(self.bills, self.requests)


def compute_bills(spark: SparkSession, folder: str) -> DataFrame:
    return bl.compute_bills(BusFacts.of(spark, folder, materialize=False).order_facts)


def cancel_bills(spark: SparkSession, folder: str) -> DataFrame:
    return Ledger(spark, folder).final_state()


def _history(led: Ledger, group: str) -> DataFrame:
    rows = led.final_state().select("order_id", "status").join(
        led.bills.select("order_id", "user_id", "restaurant_id", "total_amount", "generated_at"), "order_id", "inner"
    )
    return number_rows(rows, [group], "generated_at", ["order_id"]).select(
        group, "position", "order_id", "status", "total_amount", "generated_at"
    )


def user_bills(spark: SparkSession, folder: str) -> DataFrame:
    return _history(Ledger(spark, folder), "user_id")


def restaurant_bills(spark: SparkSession, folder: str) -> DataFrame:
    return _history(Ledger(spark, folder), "restaurant_id")


def bill_by_order(spark: SparkSession, folder: str) -> DataFrame:
    """The bill of each order named in payment requests, flagging orders without one."""
    led = Ledger(spark, folder)
    keys = led.requests.select("order_id").distinct()
    bills = led.final_state().join(led.bills.select("order_id", "total_amount"), "order_id", "inner").withColumn(
        "found", F.lit(True)
    )
    return keys.join(bills, "order_id", "left").select(
        "order_id", F.coalesce("found", F.lit(False)).alias("found"), "status", "payment_method", "total_amount",
        "paid_at",
    )


def paid_events(led: Ledger, outcomes: DataFrame) -> DataFrame:
    """bill.paid rows for the accepted payments among ``outcomes``; a bill known to the bus keeps its id."""
    accepted = outcomes.filter(F.col("outcome") == bl.ACCEPTED)
    return bl.paid_rows(
        accepted.select("order_id", "payment_method", "paid_at")
        .join(led.bills.select("order_id", "restaurant_id", "user_id", "total_amount"), "order_id", "inner")
        .join(led.bus_bill_ids(), "order_id", "left")
        .withColumn("bill_id", F.coalesce(F.col("_bus_bill_id"), bl.new_bill_id()))
        .drop("_bus_bill_id")
    )


def _events(led: Ledger) -> DataFrame:
    new = led.new_bills().withColumn("bill_id", bl.new_bill_id())
    return bl.generated_rows(new).unionByName(paid_events(led, bl.finalize_bills(led.bills, led.requests)))


def bill_events(spark: SparkSession, folder: str) -> DataFrame:
    return _events(Ledger(spark, folder)).drop("_at")
