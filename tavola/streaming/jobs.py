"""Streaming jobs that reuse the batch operators.

Two patterns:

* Stateful streaming operators where Spark's state store keeps what the job
  needs: deduplication (with or without a watermark), dead letters, and the
  changes of orders, from which status counts, hourly sales and bills add up.
* ``foreachBatch`` when state must be read back as a table: every batch owns
  the ``batch_id`` partition of its outputs, so a batch retried after a failure
  rewrites its own rows and never doubles them, and each batch reads only
  the partitions of earlier batches.

Every job runs from a checkpoint folder and can be stopped and restarted;
``trigger`` defaults to ``availableNow`` (process what has arrived, then stop).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.functions.ordering import first_per_key
from tavola.operators import billing as bl
from tavola.operators import events as ev
from tavola.operators import kitchen as kt
from tavola.operators import orders as od
from tavola.plans.analytics import BusFacts
from tavola.plans.fact_store import FactStore
from tavola.sources.bus import write_events
from tavola.sources.schemas import MONEY
from tavola.sources.store import path_exists, read_folder, write_batch
from tavola.streaming.changes import first_placements, order_changes

AVAILABLE_NOW = {"availableNow": True}


def _run(writer, checkpoint: str, trigger: dict | None) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW)).start()
    query.awaitTermination()


def _earlier(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """Rows written by batches before ``batch_id`` (none when the table is still empty)."""
    if not path_exists(spark, path):
        return None
    df = read_folder(spark, path)
    return df.filter(F.col("batch_id").cast("long") < batch_id)


# ------------------------------------------------------------------ stateful streaming

def stream_dead_letters(messages: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None) -> None:
    """Append every undecodable order or bill message once to the dead letter table."""
    # Only bad messages are remembered, not the whole bus.
    dead = ev.dead_letters(ev.classify_messages(messages)).dropDuplicates(["topic", "partition", "offset"])
    _run(dead.writeStream.format("parquet").outputMode("append").option("path", sink), checkpoint, trigger)


def stream_dedupe_events(messages: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None) -> None:
    """Keep the first delivered copy of every event id; the state never expires."""
    valid = ev.valid_events(ev.classify_messages(messages))
    first = valid.dropDuplicates(["event_id"]).select(
        "event_id", "event_type", "event_ts", "order_id", "topic", "partition", "offset"
    )
    _run(first.writeStream.format("parquet").outputMode("append").option("path", sink), checkpoint, trigger)


def stream_dedupe_within_horizon(messages: DataFrame, sink: str, checkpoint: str, horizon: str = "1 hour",
                                 trigger: dict | None = None) -> None:
    """Drop copies of an event id only within ``horizon`` of event time, bounding state.

    A copy arriving after the watermark has passed its first copy's time may be
    dropped as late or passed on as new: the price of bounded state.
    """
    valid = ev.valid_events(ev.classify_messages(messages))
    first = valid.withWatermark("event_ts", horizon).dropDuplicatesWithinWatermark(["event_id"]).select(
        "event_id", "event_type", "event_ts", "order_id", "topic", "partition", "offset"
    )
    _run(first.writeStream.format("parquet").outputMode("append").option("path", sink), checkpoint, trigger)


# ------------------------------------------------------------------ changes of orders

def _log_changes(changes: DataFrame, checkpoint: str, trigger: dict | None,
                 logs: dict[str, Callable[[DataFrame], DataFrame]]) -> None:
    """Write what each batch of ``changes`` comes to into the batch's own partition of each table of ``logs``."""

    def log(batch: DataFrame, batch_id: int) -> None:
        if len(logs) > 1:
            batch.persist()
        for table, summary in logs.items():
            write_batch(summary(batch), table, batch_id)
        batch.unpersist()

    _run(changes.writeStream.outputMode("update").foreachBatch(log), checkpoint, trigger)


def _added_up(changes: DataFrame, *keys: str) -> DataFrame:
    """The rows of ``changes`` that don't cancel out within the batch, and how often each came or went."""
    return changes.groupBy(*keys).agg(F.sum("sign").alias("change")).filter("change != 0")


def stream_order_state(messages: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> None:
    """Keep every order's current status live, and the count of orders per status.

    Each batch appends the orders it changed, and by how much it changed each status count.
    """
    _log_changes(order_changes(messages, ev.STATUS_UPDATED), checkpoint, trigger, {
        f"{out}/changes": lambda batch: batch.filter("sign = 1").select("id", "status", "updated_at", "event_timestamp"),
        f"{out}/status_changes": lambda batch: _added_up(batch, "status"),
    })


def current_order_state(spark: SparkSession, out: str) -> DataFrame:
    """Orders' current status from the change log: the newest batch's row per order."""
    changes = read_folder(spark, f"{out}/changes", "id string, status string, updated_at timestamp, event_timestamp timestamp, batch_id long")
    return first_per_key(changes, ["id"], [F.col("batch_id").desc()]).drop("batch_id")


def current_status_counts(spark: SparkSession, out: str) -> DataFrame:
    """The number of orders in each status, from a few rows for each batch."""
    changes = read_folder(spark, f"{out}/status_changes", "status string, change long")
    return changes.groupBy("status").agg(F.sum("change").alias("count")).filter("count > 0")


def stream_hourly_sales(messages: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> None:
    """Keep orders and revenue per restaurant and hour of placement live.

    A placement counts in its own hour however late it is read; one that shows an order was placed
    earlier than known takes the order out of its former hour.
    """
    def hours(batch: DataFrame) -> DataFrame:
        return batch.groupBy("restaurant_id", F.date_trunc("hour", "created_at").alias("hour")).agg(
            F.sum("sign").alias("orders"), F.sum(F.col("sign") * F.col("total_amount")).cast("decimal(20,2)").alias("revenue"),
        ).filter("orders != 0 or revenue != 0")

    _log_changes(order_changes(messages), checkpoint, trigger, {table: hours})


def hourly_sales(spark: SparkSession, table: str) -> DataFrame:
    """Orders and revenue per restaurant and hour so far."""
    changes = read_folder(spark, table, "restaurant_id string, hour timestamp, orders long, revenue decimal(20,2)")
    return changes.groupBy("restaurant_id", "hour").agg(
        F.sum("orders").alias("orders"), F.sum("revenue").cast("decimal(20,2)").alias("revenue")).filter("orders > 0")


def stream_bills(messages: DataFrame, store: str, checkpoint: str, trigger: dict | None = None) -> None:
    """Bill each placed order once as placements arrive.

    A bill.generated that is read after the placement shows that the order was billed elsewhere: the
    batch takes the bill back.
    """
    def bills(batch: DataFrame) -> DataFrame:
        return _added_up(batch.filter("not billed"), "id", "user_id", "restaurant_id", "total_amount", "placement_ts")

    _log_changes(order_changes(messages, ev.BILL_GENERATED), checkpoint, trigger, {f"{store}/bill_changes": bills})


def current_bills(spark: SparkSession, store: str) -> DataFrame:
    """The bills that stand after all batches."""
    changes = read_folder(spark, f"{store}/bill_changes", f"id string, user_id string, restaurant_id string, total_amount {MONEY.simpleString()}, placement_ts timestamp, change long")
    orders = changes.groupBy("id", "user_id", "restaurant_id", "total_amount", F.col("placement_ts").alias("event_timestamp")).agg(
        F.sum("change").alias("change")).filter("change > 0")
    return bl.create_bills(orders, spark.createDataFrame([], "order_id string")).withColumn("bill_id", bl.new_bill_id())


def publish_bills(spark: SparkSession, store: str, sink: str) -> None:
    """Publish one bill.generated for each bill that stands."""
    write_events(bl.encode_bill_events(bl.generated_rows(current_bills(spark, store))), sink)


# ------------------------------------------------------------------ batch-owned outputs

def stream_facts(messages: DataFrame, store: str, checkpoint: str, trigger: dict | None = None) -> None:
    """Add each batch to the fact store in ``store``.  The store knows the messages it holds, so a batch
    retried after a failure adds nothing twice."""

    def ingest(batch: DataFrame, batch_id: int) -> None:
        FactStore(batch.sparkSession, store).ingest(batch)

    _run(messages.writeStream.foreachBatch(ingest), checkpoint, trigger)


def stream_tickets(messages: DataFrame, existing: DataFrame, table: str, checkpoint: str,
                   trigger: dict | None = None) -> None:
    """Open one ticket per placed order as placements arrive; never a second one for an
    order that has a ticket in ``existing`` or from an earlier batch.

    The state store knows the orders of earlier batches, so no batch reads the tickets they wrote.
    """

    def open_tickets(batch: DataFrame, batch_id: int) -> None:
        placed = BusFacts(batch, materialize=False).placed
        write_batch(kt.stored_tickets(kt.create_tickets(placed, existing)), table, batch_id)

    placements = first_placements(messages.filter(F.col("topic") == ev.ORDER_TOPIC))
    _run(placements.writeStream.foreachBatch(open_tickets), checkpoint, trigger)


def stream_ready_notifications(commands: DataFrame, tickets: DataFrame, users: DataFrame, out: str,
                               checkpoint: str, trigger: dict | None = None) -> None:
    """Apply ticket commands batch by batch, carrying ticket state across batches, and
    append a notification for each accepted change to READY."""

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        current = tickets
        earlier = _earlier(spark, f"{out}/ticket_state", batch_id)
        if earlier is not None:
            last = first_per_key(earlier, ["ticket_id"], [F.col("batch_id").cast("long").desc()]).select(
                "ticket_id", F.col("status").alias("_carried")
            )
            current = tickets.join(last, tickets["id"] == last["ticket_id"], "left").select(
                *[F.coalesce("_carried", "status").alias("status") if c == "status" else F.col(c) for c in tickets.columns]
            )
        transitions = kt.apply_ticket_transitions(current, batch).persist()
        write_batch(kt.ready_notifications(transitions, users), f"{out}/outbox", batch_id)
        key = F.struct(F.col("ts"), F.col("seq"), F.col("command_id"))
        moved = transitions.filter(F.col("outcome") == "accepted").groupBy("ticket_id").agg(
            F.max_by("new_state", key).alias("status")
        )
        write_batch(moved, f"{out}/ticket_state", batch_id)
        transitions.unpersist()

    _run(commands.writeStream.foreachBatch(step), checkpoint, trigger)


def stream_order_placement(requests: DataFrame, foods: DataFrame, out: str, checkpoint: str,
                           trigger: dict | None = None) -> None:
    """Validate, price and place requests batch by batch; a request already handled in an
    earlier batch is not placed again.  Headers with lines, placement events and
    rejects are written per batch."""

    def place(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = batch
        for name in ("orders", "rejected_requests"):
            earlier = _earlier(spark, f"{out}/{name}", batch_id)
            if earlier is not None:
                fresh = fresh.join(earlier.select("order_id"), "order_id", "left_anti")
        evaluated = od.evaluate_requests(fresh, foods).persist()
        orders = od.placed_orders(evaluated)
        write_batch(orders, f"{out}/orders", batch_id)
        write_batch(ev.order_placed_events(orders), f"{out}/order_placed_events", batch_id)
        write_batch(evaluated.filter(~F.col("accepted")).select("order_id", "reject_reason", "offending_foods"),
                    f"{out}/rejected_requests", batch_id)
        evaluated.unpersist()

    _run(requests.writeStream.foreachBatch(place), checkpoint, trigger)


def placement_results(spark: SparkSession, out: str) -> DataFrame:
    placed = read_folder(spark, f"{out}/orders").select(
        "order_id", F.lit(True).alias("accepted"), F.lit(None).cast("string").alias("reject_reason"), "total_amount"
    )
    rejected = read_folder(spark, f"{out}/rejected_requests").select(
        "order_id", F.lit(False).alias("accepted"), "reject_reason", F.lit(None).cast("decimal(10,2)").alias("total_amount")
    )
    return placed.unionByName(rejected)

