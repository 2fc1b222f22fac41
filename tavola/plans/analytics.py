"""Analytics queries over the order and bill topics of the bus.

Each function reads ``bus_messages`` of ``folder`` and returns one result.
"""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.functions.ordering import spread
from tavola.sources.store import materialized
from tavola.operators import events as ev
from tavola.operators import facts as fx
from tavola.operators import orders as od
from tavola.operators import reports as rp
from tavola.sources.bus import read_events
from tavola.sources.tables import table_path

ORDER_FACT_COLUMNS = [
    "event_id", "id", "user_id", "restaurant_id", "status", "total_amount", "delivery_address",
    "special_instructions", "created_at", "updated_at", "event_timestamp", "seq", "month",
]
ITEM_FACT_COLUMNS = [
    "id", "order_id", "line_no", "food_id", "food_name", "food_description", "quantity", "unit_price",
    "subtotal", "created_at", "event_timestamp", "month",
]
BILL_FACT_COLUMNS = [
    "id", "order_id", "user_id", "restaurant_id", "subtotal", "tax_amount", "discount_amount",
    "total_amount", "status", "payment_method", "paid_at", "created_at", "event_timestamp", "event_id",
    "seq", "month",
]


class BusFacts:
    """Decoded events and the fact tables derived from one bus capture, built lazily.

    Decoding is the expensive step (JSON parsing and type checks on every
    message) and most queries read several event types.  When the session names
    a shared checkpoint folder, the valid events are therefore written once per
    run as compact typed Parquet and every branch reads that: the bus is decoded
    once, and the lineage of later stages stops there.  Copies of a message need
    no separate pass: placements keep the first per order and other events the
    first copy per event id.
    """

    def __init__(self, raw: DataFrame | None, events: DataFrame | None = None, *, materialize: bool = True):
        self.raw = raw
        if events is None:
            consumed = spread(raw.filter(F.col("topic").isin(*ev.CONSUMED_TOPICS)), ["topic", "partition", "offset"])
            self.classified = ev.classify_messages(consumed)
            events = ev.valid_events(self.classified)
            if materialize:
                events = materialized(events, "decoded_events")
        self.events = events
        self.placed = fx.placements(self.events)
        self.order_facts = fx.order_facts(self.placed)
        self.lines = fx.placement_lines(self.placed)
        self.updates = fx.status_updates(self.events)
        self.order_versions = fx.order_versions(self.order_facts, self.updates)
        self.generated = fx.generations(self.events)
        self.bill_facts = fx.bill_facts(self.generated)
        self.payments = fx.payments(self.events)
        self.bill_versions = fx.bill_versions(self.bill_facts, self.payments)

    @cached_property
    def update_outcomes(self) -> DataFrame:
        """What each status update does to its order under the order lifecycle."""
        return od.apply_status_updates(self.order_facts.select(F.col("id").alias("order_id")), self.updates)

    @classmethod
    def from_events(cls, events: DataFrame) -> "BusFacts":
        """Facts over already decoded events (for example those a stream has captured)."""
        return cls(None, events)

    @classmethod
    def of(cls, spark: SparkSession, folder: str, *, materialize: bool = True) -> "BusFacts":
        """Facts of the bus capture in ``folder``.  Queries that read one event type only
        pass ``materialize=False``: a single branch gains nothing from writing the events."""
        return cls(bus_capture(spark, folder), materialize=materialize)

    def latest_orders(self) -> DataFrame:
        return fx.latest_versions(self.order_versions)

    def latest_bills(self) -> DataFrame:
        return fx.latest_versions(self.bill_versions)


def bus_capture(spark: SparkSession, folder: str) -> DataFrame:
    """The order and bill topics as captured; a message may be there twice."""
    return read_events(spark, table_path(folder, "bus_messages"), ev.CONSUMED_TOPICS, distinct=False)


def read_bus(spark: SparkSession, folder: str) -> DataFrame:
    """The order and bill topics as captured, one row per message."""
    return read_events(spark, table_path(folder, "bus_messages"), ev.CONSUMED_TOPICS)


def decode_events(spark: SparkSession, folder: str) -> DataFrame:
    return ev.decode_events(read_bus(spark, folder)).select(
        "topic", "partition", "offset", "event_id", "event_type", "event_ts", "order_id"
    )


def dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    return ev.dead_letters(ev.classify_messages(read_bus(spark, folder)))


def dedupe_events(spark: SparkSession, folder: str) -> DataFrame:
    return ev.dedupe_events(ev.decode_events(read_bus(spark, folder)))


def order_facts(spark: SparkSession, folder: str) -> DataFrame:
    return BusFacts.of(spark, folder, materialize=False).order_facts.select(
        "id", "user_id", "restaurant_id", "status", "total_amount", "delivery_address",
        "special_instructions", "created_at", "updated_at", "event_timestamp", "event_id", "seq", "month",
    )


def order_item_facts(spark: SparkSession, folder: str) -> DataFrame:
    return BusFacts.of(spark, folder, materialize=False).lines.select(*ITEM_FACT_COLUMNS)


def order_versions(spark: SparkSession, folder: str) -> DataFrame:
    return BusFacts.of(spark, folder).order_versions.select(*ORDER_FACT_COLUMNS)


def latest_order_versions(spark: SparkSession, folder: str) -> DataFrame:
    return BusFacts.of(spark, folder).latest_orders().select(
        "id", "event_id", "user_id", "restaurant_id", "status", "total_amount", "created_at", "updated_at",
        "event_timestamp", "seq", "month",
    )


def bill_facts(spark: SparkSession, folder: str) -> DataFrame:
    return BusFacts.of(spark, folder, materialize=False).bill_facts.select(*BILL_FACT_COLUMNS)


def bill_versions(spark: SparkSession, folder: str) -> DataFrame:
    return BusFacts.of(spark, folder).bill_versions.select(
        "event_id", "id", "order_id", "total_amount", "status", "payment_method", "paid_at", "created_at",
        "event_timestamp", "seq", "month",
    )


def latest_bill_versions(spark: SparkSession, folder: str) -> DataFrame:
    return BusFacts.of(spark, folder).latest_bills().select(
        "id", "event_id", "order_id", "total_amount", "status", "payment_method", "paid_at",
        "event_timestamp", "seq", "month",
    )


def top_foods(spark: SparkSession, folder: str) -> DataFrame:
    return rp.top_foods(BusFacts.of(spark, folder, materialize=False).lines)


def approx_top_foods(spark: SparkSession, folder: str) -> DataFrame:
    return rp.approx_top_foods(BusFacts.of(spark, folder, materialize=False).lines)


def revenue_summary(spark: SparkSession, folder: str) -> DataFrame:
    return rp.revenue_summary(BusFacts.of(spark, folder, materialize=False).order_facts)


def orders_by_status(spark: SparkSession, folder: str) -> DataFrame:
    return rp.orders_by_status(fx.current_statuses(BusFacts.of(spark, folder, materialize=False).events))


def restaurant_top_foods(spark: SparkSession, folder: str) -> DataFrame:
    return rp.restaurant_top_foods(BusFacts.of(spark, folder, materialize=False).lines)


def top_foods_of_busiest_restaurant(spark: SparkSession, folder: str) -> DataFrame:
    """The restaurant report route for the restaurant with the most orders."""
    bus = BusFacts.of(spark, folder)
    chosen = rp.busiest_restaurants(bus.order_facts)
    return rp.top_foods_for_restaurants(bus.lines, chosen).drop("restaurant_id")


def foods_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of foods that customers order together."""
    placed = BusFacts.of(spark, folder, materialize=False).placed
    return rp.foods_bought_together(materialized(placed.select("items"), "ordered_items"))


def revenue_by_restaurant(spark: SparkSession, folder: str, start: date | str, end: date | str) -> DataFrame:
    # Amount, restaurant and creation time are the same in all versions of an order.
    facts = BusFacts.of(spark, folder, materialize=False).order_facts
    return rp.revenue_by_restaurant(rp.orders_created_between(facts, start, end))


def bill_versions_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Money actually paid per restaurant and month."""
    bus = BusFacts.of(spark, folder)
    return rp.paid_by_month(bus.bill_facts, bus.payments)


def status_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Time each order spent in each status."""
    return rp.status_durations(BusFacts.of(spark, folder).order_versions)


def unbilled_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Placed orders with no bill.generated anywhere on the bus, flagged when a payment names them."""
    bus = BusFacts.of(spark, folder)
    billed = ev.of_type(bus.events, ev.BILL_GENERATED).select("order_id")
    paid = ev.of_type(bus.events, ev.BILL_PAID).select("order_id").distinct().withColumn("has_payment", F.lit(True))
    orders = bus.order_facts.select(
        F.col("id").alias("order_id"), "restaurant_id", "total_amount", F.col("created_at").alias("placed_at")
    )
    return (
        orders.join(billed, "order_id", "left_anti")
        .join(paid, "order_id", "left")
        .select("order_id", "restaurant_id", "total_amount", "placed_at",
                F.coalesce("has_payment", F.lit(False)).alias("has_payment"))
    )


def placement_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Per placed order: totals against lines, lines against price times quantity, bill against the tax rule."""
    from tavola.operators.billing import TAX_RATE, tax_of

    bus = BusFacts.of(spark, folder)
    line_stats = bus.lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("subtotal").alias("lines_total"),
        F.min((F.col("subtotal") == F.col("unit_price") * F.col("quantity")).cast("int")).alias("_lines_ok"),
    )
    bill = fx.first_generation_per_order(bus.events).select(
        "order_id", F.col("subtotal").alias("_b_sub"), F.col("tax_amount").alias("_b_tax"),
        F.col("discount_amount").alias("_b_disc"), F.col("total_amount").alias("_b_total"),
        F.lit(True).alias("_has_bill"),
    )
    orders = bus.order_facts.select(F.col("id").alias("order_id"), "total_amount")
    joined = orders.join(line_stats, "order_id", "left").join(bill, "order_id", "left")
    lines_total = F.coalesce("lines_total", F.lit(0)).cast("decimal(20,2)")
    bill_ok = (
        (F.col("_b_sub") == F.col("total_amount"))
        & (F.col("_b_tax") == tax_of(F.col("_b_sub"), TAX_RATE))
        & (F.col("_b_disc") == 0)
        & (F.col("_b_total") == F.col("_b_sub") + F.col("_b_tax") - F.col("_b_disc"))
    )
    return joined.select(
        "order_id",
        F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"),
        lines_total.alias("lines_total"),
        (F.col("total_amount") == lines_total).alias("total_matches"),
        F.coalesce(F.col("_lines_ok") == 1, F.lit(True)).alias("lines_match"),
        F.when(F.col("_has_bill"), F.coalesce(bill_ok, F.lit(False)))
        .alias("bill_matches"),
    )
