"""Kitchen tickets: opening, status commands, the queue and ready notifications."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.functions.encode import rfc3339_text, to_json_text
from tavola.functions.ids import stable_id
from tavola.functions.ordering import first_per_key, number_rows
from tavola.operators.events import ORDER_TOPIC, STATUS_UPDATED, envelope
from tavola.operators.lifecycle import TICKET_LIFECYCLE, apply_commands
from tavola.operators.orders import distinct_commands
from tavola.sources.schemas import TICKET_ITEMS

NEW = "NEW"
READY = "READY"
# The notification names this fixed text instead of the restaurant.
NOTIFICATION_RESTAURANT_NAME = "Restaurant"


def create_tickets(placed: DataFrame, existing: DataFrame) -> DataFrame:
    """One NEW ticket per placement whose order has no ticket; ``placed`` holds one placement per order."""
    fresh = placed.join(existing.select("order_id"), "order_id", "left_anti")
    items = F.transform(
        "items",
        lambda x: F.struct(x["food_id"].alias("food_id"), x["food_name"].alias("food_name"),
                           x["quantity"].alias("quantity")),
    )
    return fresh.select(
        stable_id("ticket", "order_id").alias("id"), "order_id", "restaurant_id", "user_id",
        F.lit(NEW).alias("status"), items.alias("items"), "special_instructions",
        F.col("event_ts").alias("created_at"), F.col("event_ts").alias("updated_at"),
    )


def stored_tickets(tickets: DataFrame) -> DataFrame:
    """Tickets in their table form, items as JSON text."""
    return tickets.withColumn("items", to_json_text(F.col("items")))


def parse_ticket_items(tickets: DataFrame) -> DataFrame:
    return tickets.withColumn("items", F.from_json(F.col("items"), TICKET_ITEMS))


def apply_ticket_transitions(tickets: DataFrame, commands: DataFrame) -> DataFrame:
    """Outcome of every ticket command under the ticket lifecycle.

    Reasons in order: invalid_status (not exactly one of the five statuses),
    not_found, invalid_transition; else accepted.
    """
    cmds = distinct_commands(commands)
    t = first_per_key(tickets, ["id"], [F.col("created_at"), F.col("updated_at")]).select(
        F.col("id").alias("ticket_id"), F.col("order_id").alias("_order_id"),
        F.col("restaurant_id").alias("_restaurant_id"), F.col("user_id").alias("_user_id"),
        F.col("status").alias("initial_state"),
    )
    joined = cmds.join(t, "ticket_id", "left")
    resolved = apply_commands(joined.filter(F.col("initial_state").isNotNull()), TICKET_LIFECYCLE, key="ticket_id")
    missing = joined.filter(F.col("initial_state").isNull()).select(
        "*", F.lit(None).cast("string").alias("old_status"), F.lit(False).alias("accepted"),
        F.lit(None).cast("string").alias("new_state"),
    )
    all_rows = resolved.unionByName(missing)
    outcome = (
        F.when(~F.coalesce(F.col("status").isin(*TICKET_LIFECYCLE.states), F.lit(False)), F.lit("invalid_status"))
        .when(F.col("initial_state").isNull(), F.lit("not_found"))
        .when(~F.col("accepted"), F.lit("invalid_transition"))
        .otherwise(F.lit("accepted"))
    )
    return all_rows.select(
        "command_id", "ticket_id", F.col("_order_id").alias("order_id"),
        F.col("status").alias("requested_status"), "old_status", outcome.alias("outcome"), "new_state", "ts",
        "seq", F.col("_restaurant_id").alias("restaurant_id"), F.col("_user_id").alias("user_id"),
    )


def ticket_state(tickets: DataFrame, transitions: DataFrame) -> DataFrame:
    """The ticket table after the commands: status of the last accepted command, else unchanged."""
    acc = transitions.filter(F.col("outcome") == "accepted")
    key = F.struct(F.col("ts"), F.col("seq"), F.col("command_id"))
    last = acc.groupBy("ticket_id").agg(F.max_by(F.col("new_state"), key).alias("_s"), F.max(key).alias("_k"))
    return tickets.join(last, tickets["id"] == last["ticket_id"], "left").select(
        *[F.coalesce("_s", "status").alias("status") if c == "status"
          else F.coalesce(F.col("_k.ts"), F.col("updated_at")).alias("updated_at") if c == "updated_at"
          else F.col(c) for c in tickets.columns]
    )


def ticket_queue(tickets: DataFrame, status: str | None = None) -> DataFrame:
    """All tickets (or those with exactly ``status``) newest first, items parsed."""
    t = tickets if status is None else tickets.filter(F.col("status") == status)
    t = parse_ticket_items(t)
    return number_rows(t, [], "created_at", ["id"]).select(
        "position", "id", "order_id", "restaurant_id", "status", "items", "created_at"
    )


def ready_notifications(transitions: DataFrame, users: DataFrame) -> DataFrame:
    """One outbox row per accepted ticket change to READY whose user exists (active or not)."""
    ready = transitions.filter((F.col("outcome") == "accepted") & (F.col("new_state") == READY))
    u = users.select(F.col("id").alias("user_id"), F.col("email").alias("recipient"))
    u = first_per_key(u, ["user_id"], [F.col("recipient")])
    return ready.join(u, "user_id", "inner").select(
        "command_id", "recipient", "order_id", F.lit(NOTIFICATION_RESTAURANT_NAME).alias("restaurant_name"),
        F.col("ts").alias("ready_at"),
    )


def order_status_rows(order_transitions: DataFrame, orders: DataFrame) -> DataFrame:
    """order.status_updated rows for accepted order commands."""
    return order_transitions.filter(F.col("outcome") == "accepted").join(
        orders.select("order_id", "restaurant_id"), "order_id", "left"
    ).select(
        "command_id", F.lit("order").alias("source"), "order_id", "restaurant_id", "old_status",
        F.col("new_state").alias("new_status"), F.col("ts").alias("updated_at"),
    )


def ticket_status_rows(ticket_transitions: DataFrame) -> DataFrame:
    """order.status_updated rows for accepted ticket commands, on the ticket's order."""
    return ticket_transitions.filter(F.col("outcome") == "accepted").select(
        "command_id", F.lit("kitchen").alias("source"), "order_id", "restaurant_id", "old_status",
        F.col("new_state").alias("new_status"), F.col("ts").alias("updated_at"),
    )


def status_events(order_transitions: DataFrame, orders: DataFrame, ticket_transitions: DataFrame) -> DataFrame:
    """order.status_updated rows for accepted order and ticket commands, on one topic."""
    return order_status_rows(order_transitions, orders).unionByName(ticket_status_rows(ticket_transitions))


def encode_status_events(rows: DataFrame) -> DataFrame:
    """Wire form on the order topic, keyed by order id."""
    data = F.struct(
        F.col("order_id"), F.col("restaurant_id"), F.col("old_status"), F.col("new_status"),
        rfc3339_text("updated_at").alias("updated_at"),
    )
    event_id = stable_id(STATUS_UPDATED, "source", "command_id")
    return rows.select(
        F.lit(ORDER_TOPIC).alias("topic"), F.col("order_id").alias("key"),
        envelope(event_id, STATUS_UPDATED, F.col("updated_at"), data).alias("value"),
    )


def stale_tickets(tickets: DataFrame, order_facts: DataFrame, as_of: str, hours: int = 2) -> DataFrame:
    """Tickets still NEW or ACCEPTED more than ``hours`` after their order was placed.

    A ticket whose order is unknown counts from its own creation.  Each row carries the number of
    such tickets of its restaurant.
    """
    placed = order_facts.select(F.col("id").alias("order_id"), F.col("created_at").alias("_placed"))
    limit = F.lit(as_of).cast("timestamp") - F.make_interval(hours=F.lit(hours))
    stale = (
        tickets.filter(F.col("status").isin("NEW", "ACCEPTED")).join(placed, "order_id", "left")
        .select("id", "order_id", "restaurant_id", "status", F.coalesce("_placed", "created_at").alias("placed_at"))
        .filter(F.col("placed_at") < limit)
    )
    counts = stale.groupBy(F.col("restaurant_id").alias("_of")).agg(F.count(F.lit(1)).alias("restaurant_stale_tickets"))
    return stale.join(counts, F.col("restaurant_id").eqNullSafe(F.col("_of"))).drop("_of")
