"""Versioned fact tables from decoded bus events.

A change never rewrites a fact row: it appends a full new version, and
readers keep the newest per id.  The first version of an order or bill gets
``seq = -1`` and always sorts oldest; later versions sort by event time,
then the partition and offset of their message, so equal times are broken
by stream position and replays give the same answer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tavola.functions.encode import month_of
from tavola.functions.ids import stable_id
from tavola.functions.ordering import first_per_key
from tavola.operators.events import BILL_GENERATED, BILL_PAID, ORDER_PLACED, STATUS_UPDATED, first_copies, of_type

PENDING = "PENDING"
COMPLETED = "COMPLETED"
PAID = "PAID"
FIRST_SEQ = -1


def _stream_order() -> list:
    return [F.col("event_ts"), F.col("partition"), F.col("offset"), F.col("topic")]


def placements(events: DataFrame) -> DataFrame:
    """The first valid order.placed per order, so redeliveries and republished placements add nothing."""
    return first_per_key(of_type(events, ORDER_PLACED), ["order_id"], _stream_order())


def generations(events: DataFrame) -> DataFrame:
    """The first valid bill.generated per bill."""
    return first_per_key(of_type(events, BILL_GENERATED), ["bill_id"], _stream_order())


def first_generation_per_order(events: DataFrame) -> DataFrame:
    """The first valid bill.generated naming each order."""
    return first_per_key(of_type(events, BILL_GENERATED), ["order_id"], _stream_order())


def order_facts(placed: DataFrame) -> DataFrame:
    """First order version: status PENDING, missing text as '' and both times from placed_at."""
    return placed.select(
        F.col("event_id"),
        F.col("order_id").alias("id"),
        "user_id",
        "restaurant_id",
        F.lit(PENDING).alias("status"),
        "total_amount",
        F.coalesce("delivery_address", F.lit("")).alias("delivery_address"),
        F.coalesce("special_instructions", F.lit("")).alias("special_instructions"),
        F.col("placed_at").alias("created_at"),
        F.col("placed_at").alias("updated_at"),
        F.col("event_ts").alias("event_timestamp"),
        F.lit(FIRST_SEQ).cast("bigint").alias("seq"),
        "partition",
        month_of("placed_at").alias("month"),
    )


def placement_lines(placed: DataFrame) -> DataFrame:
    """One row per line of each placement, with the ordering restaurant kept for reports."""
    return placed.select(
        "order_id", "restaurant_id", "placed_at", "event_ts", F.posexplode("items").alias("_pos", "_item")
    ).select(
        stable_id("order_item", "order_id", "_pos").alias("id"),
        "order_id",
        "restaurant_id",
        (F.col("_pos") + 1).cast("int").alias("line_no"),
        F.col("_item.food_id").alias("food_id"),
        F.col("_item.food_name").alias("food_name"),
        F.coalesce("_item.food_description", F.lit("")).alias("food_description"),
        F.col("_item.quantity").alias("quantity"),
        F.col("_item.unit_price").alias("unit_price"),
        F.col("_item.subtotal").alias("subtotal"),
        F.col("placed_at").alias("created_at"),
        F.col("event_ts").alias("event_timestamp"),
        month_of("placed_at").alias("month"),
    )


def order_item_facts(placed: DataFrame) -> DataFrame:
    return placement_lines(placed).drop("restaurant_id")


def status_updates(events: DataFrame) -> DataFrame:
    """Valid order.status_updated events, one per event id."""
    return first_copies(of_type(events, STATUS_UPDATED))


def order_versions(facts: DataFrame, updates: DataFrame) -> DataFrame:
    """First versions plus one copy per status update of a placed order, wherever the update
    sits in the stream.  The copied columns never change, so the as-of lookup of the
    order's newest row is an equi-join to its first version."""
    u = updates.select(
        F.col("order_id").alias("_oid"), F.col("new_status").alias("_status"),
        F.col("updated_at").alias("_updated_at"), F.col("event_ts").alias("_ts"),
        F.col("event_id").alias("_eid"), F.col("offset").alias("_seq"), F.col("partition").alias("_part"),
    )
    copied = facts.join(u, facts["id"] == u["_oid"], "inner").select(
        F.col("_eid").alias("event_id"), "id", "user_id", "restaurant_id", F.col("_status").alias("status"),
        "total_amount", "delivery_address", "special_instructions", "created_at",
        F.col("_updated_at").alias("updated_at"), F.col("_ts").alias("event_timestamp"),
        F.col("_seq").alias("seq"), F.col("_part").alias("partition"), "month",
    )
    return facts.unionByName(copied)


def current_statuses(events: DataFrame) -> DataFrame:
    """``id`` and ``status`` of every placed order, as in its latest version, without building the versions.

    Copies of an event count where the first one stands, so they are merged before the newest is taken.
    """
    updated = F.col("event_type") == STATUS_UPDATED
    once = events.filter(updated | (F.col("event_type") == ORDER_PLACED)).groupBy("order_id", "event_type", "event_id").agg(
        F.min(F.struct("topic", "partition", "offset", "event_ts", "new_status")).alias("e"))
    per_order = once.groupBy("order_id").agg(
        F.bool_or(~updated).alias("placed"),
        F.max_by("e.new_status", F.when(updated, F.struct("e.event_ts", "e.partition", "e.offset", "e.topic"))).alias("status"),
    )
    return per_order.filter("placed").select(F.col("order_id").alias("id"), F.coalesce("status", F.lit(PENDING)).alias("status"))


def latest_versions(versions: DataFrame, key: str = "id") -> DataFrame:
    """Newest version per id: the first version is oldest, then (event time, partition, seq)."""
    return first_per_key(
        versions,
        [key],
        [
            (F.col("seq") == FIRST_SEQ).asc(),
            F.col("event_timestamp").desc(),
            F.col("partition").desc(),
            F.col("seq").desc(),
        ],
    )


def _version_order() -> Column:
    """Grows from an order's or bill's first version to its newest."""
    return F.struct(F.col("seq") != FIRST_SEQ, "event_timestamp", "partition", "seq")


def order_report_rows(versions: DataFrame, bills: DataFrame) -> DataFrame:
    """One wide row per order: placement, current status, first completion and payment.

    ``versions`` and ``bills`` hold all versions.  Of several bills the one created first counts.
    """
    order = _version_order()
    orders = versions.groupBy("id").agg(
        *[F.any_value(c).alias(c) for c in ("user_id", "restaurant_id", "total_amount", "created_at", "month")],
        F.max_by("status", order).alias("status"),
        F.min_by("updated_at", F.when(F.col("status") == COMPLETED, order)).alias("completed_at"),
    )
    newest = bills.groupBy("order_id", "id").agg(
        F.any_value("created_at").alias("created_at"), F.max_by(F.struct("status", "payment_method"), order).alias("bill"))
    paid = newest.groupBy("order_id").agg(F.min_by("bill", F.struct("created_at", "id")).alias("bill"))
    return orders.withColumnRenamed("id", "order_id").join(paid, "order_id", "left").select(
        F.to_date("created_at").alias("event_date"), "order_id", "user_id", "restaurant_id", "status",
        F.col("total_amount").alias("total_price"), F.col("created_at").alias("placed_at"), "completed_at",
        F.coalesce("bill.status", F.lit("")).alias("payment_status"),
        F.when(F.col("bill.status") == PAID, F.col("bill.payment_method")).alias("payment_method"), "month",
    )


def line_report_rows(lines: DataFrame, foods: DataFrame, categories: DataFrame) -> DataFrame:
    """One wide row per order line with the menu category of its food; '' when the food or category is unknown."""
    named = foods.select(F.col("id").alias("food_id"), "category_id").join(
        categories.select(F.col("id").alias("category_id"), F.col("name").alias("category_name")), "category_id"
    ).drop("category_id")
    return lines.join(named, "food_id", "left").select(
        F.to_date("created_at").alias("event_date"), "order_id", "line_no", "restaurant_id", "food_id", "food_name",
        F.coalesce("category_name", F.lit("")).alias("category_name"), "quantity", "unit_price",
        F.col("subtotal").alias("line_total"), F.col("created_at").alias("placed_at"), "month",
    )


def bill_facts(generated: DataFrame) -> DataFrame:
    """First bill version: PENDING, empty payment method, no paid time."""
    return generated.select(
        "event_id",
        F.col("bill_id").alias("id"),
        "order_id", "user_id", "restaurant_id", "subtotal", "tax_amount", "discount_amount", "total_amount",
        F.lit(PENDING).alias("status"),
        F.lit("").alias("payment_method"),
        F.lit(None).cast("timestamp").alias("paid_at"),
        F.col("event_ts").alias("created_at"),
        F.col("event_ts").alias("event_timestamp"),
        F.lit(FIRST_SEQ).cast("bigint").alias("seq"),
        "partition",
        month_of("event_ts").alias("month"),
    )


def payments(events: DataFrame) -> DataFrame:
    """Valid bill.paid events, one per event id."""
    return first_copies(of_type(events, BILL_PAID))


def bill_versions(facts: DataFrame, paid: DataFrame) -> DataFrame:
    """First versions plus a PAID copy per payment of a known bill; amounts stay those stored."""
    p = paid.select(
        F.col("bill_id").alias("_bid"), F.col("payment_method").alias("_method"),
        F.col("paid_at").alias("_paid_at"), F.col("event_ts").alias("_ts"), F.col("event_id").alias("_eid"),
        F.col("offset").alias("_seq"), F.col("partition").alias("_part"),
    )
    copied = facts.join(p, facts["id"] == p["_bid"], "inner").select(
        F.col("_eid").alias("event_id"), "id", "order_id", "user_id", "restaurant_id", "subtotal",
        "tax_amount", "discount_amount", "total_amount", F.lit(PAID).alias("status"),
        F.col("_method").alias("payment_method"), F.col("_paid_at").alias("paid_at"), "created_at",
        F.col("_ts").alias("event_timestamp"), F.col("_seq").alias("seq"), F.col("_part").alias("partition"),
        "month",
    )
    return facts.unionByName(copied)
