"""What each batch of bus events changes about orders.

Spark's state store keeps for each order the events that matter: its placements, status updates and the
bills generated for it, each with the batch that brought it.  A batch visits only the orders that its
events name, and emits for each the row as it was without this batch (``sign`` -1) and as it is now
(``sign`` 1).  Whatever is counted or listed over orders then follows by adding these changes up, in any
number of batches, and no batch reads what earlier ones wrote.  An update read before its placement, an
earlier placement that arrives late and messages read twice all lead to the state of reading everything
in order.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tavola.operators import events as ev
from tavola.operators.facts import PENDING
from tavola.sources.bus import MESSAGE_COLUMNS


def order_changes(messages: DataFrame, *kinds: str) -> DataFrame:
    """A stream of the changes to placed orders: ``sign``, the order as placed, its current status and times
    as in the latest order versions, and ``billed``.

    ``kinds`` are the event types that matter beside placements.  Without status updates an order stays as
    placed, and without generated bills it stays unbilled.
    """
    events = ev.valid_events(ev.classify_messages(messages)).filter(F.col("event_type").isin(ev.ORDER_PLACED, *kinds))
    # One value for all rows of a batch, and another for each batch.
    events = events.withColumn("batch", F.current_timestamp())
    placed = F.struct(
        F.col("event_ts").alias("ts"), "partition", "offset", "topic", "user_id", "restaurant_id", "total_amount",
        F.col("placed_at").alias("at"), "batch")
    updated = F.struct(
        F.col("event_ts").alias("ts"), "event_id", "topic", "partition", "offset", F.col("updated_at").alias("at"),
        F.col("new_status").alias("status"), "batch")

    def of(kind: str, value: Column) -> Column:
        return F.when(F.col("event_type") == kind, value)

    known = events.groupBy("order_id").agg(
        F.collect_list(of(ev.ORDER_PLACED, placed)).alias("placed"),
        F.sort_array(F.collect_list(of(ev.STATUS_UPDATED, updated))).alias("updates"),
        F.collect_set(of(ev.BILL_GENERATED, F.col("batch"))).alias("bills"),
    ).withColumn("now", F.current_timestamp())

    def state(sign: int, counts) -> Column:
        """The order by those of its events whose batch ``counts``."""
        return F.struct(
            F.lit(sign).alias("sign"), F.array_min(F.filter("placed", lambda x: counts(x["batch"]))).alias("placed"),
            F.filter("updates", lambda x: counts(x["batch"])).alias("updates"), F.exists("bills", counts).alias("billed"))

    states = known.select("order_id", F.explode(F.array(
        state(-1, lambda batch: batch != F.col("now")), state(1, lambda batch: batch.isNotNull()))).alias("state"))
    # Of equal event times the last message counts, but copies of a message count where the first one stands.
    # Updates are sorted by time, event and place, so copies follow the first.
    orders = states.select("order_id", "state.*").filter("placed is not null").withColumn(
        "newest", F.filter("updates", lambda x: x["ts"] == F.get("updates", F.size("updates") - 1)["ts"]))
    firsts = F.filter("newest", lambda x, i: (i == 0) | (x["event_id"] != F.get("newest", i - 1)["event_id"]))
    last = F.array_max(F.transform(firsts, lambda x: F.struct(*[x[name].alias(name) for name in ("partition", "offset", "topic", "ts", "at", "status")])))
    orders = orders.withColumn("updated", last)

    def newest(updated: str, otherwise: Column) -> Column:
        return F.when(F.col("updated").isNotNull(), F.col(f"updated.{updated}")).otherwise(otherwise)

    return orders.select(
        F.col("order_id").alias("id"), "sign", "placed.user_id", "placed.restaurant_id", "placed.total_amount",
        F.col("placed.at").alias("created_at"), F.col("placed.ts").alias("placement_ts"),
        newest("status", F.lit(PENDING)).alias("status"), newest("at", F.col("placed.at")).alias("updated_at"),
        newest("ts", F.col("placed.ts")).alias("event_timestamp"), "billed",
    )


def _unless_seen(key: tuple[str], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """All rows of a key in the first batch that holds it, none later."""
    if not state.exists:
        state.update((True,))
        yield from (rows.drop(columns="order_id") for rows in batches)


def first_placements(messages: DataFrame) -> DataFrame:
    """A stream of the placement messages of orders that no earlier batch placed.

    Copies within the first batch all pass, so the reader still chooses the first of them.  The state
    store keeps one flag for each order.
    """
    placed = ev.classify_messages(messages).filter((F.col("decode_status") == ev.VALID) & (F.col("event_type") == ev.ORDER_PLACED))
    rows = placed.select("order_id", "topic", "partition", "offset", "value", F.unix_micros("event_ts").alias("at"))
    fresh = rows.groupBy("order_id").applyInPandasWithState(
        _unless_seen, "topic string, partition int, offset long, value binary, at long", "seen boolean", "append", GroupStateTimeout.NoTimeout)
    # Order events carry all they say in their value.
    return fresh.withColumns({"key": F.lit(None).cast("binary"), "timestamp": F.timestamp_micros("at")}).select(*MESSAGE_COLUMNS)
