"""Kitchen service queries over ``kitchen_tickets``, ``ticket_commands``, ``users`` and the bus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.functions.ordering import first_per_key
from tavola.operators import kitchen as kt
from tavola.plans.analytics import BusFacts
from tavola.sources.tables import Tables


def _transitions(tables: Tables) -> DataFrame:
    return kt.apply_ticket_transitions(tables.kitchen_tickets, tables.ticket_commands)


def create_tickets(spark: SparkSession, folder: str) -> DataFrame:
    bus = BusFacts.of(spark, folder)
    return kt.create_tickets(bus.placed, Tables(spark, folder).kitchen_tickets).select(
        "order_id", "restaurant_id", "user_id", "status", "items", "special_instructions", "created_at"
    )


def apply_ticket_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return _transitions(Tables(spark, folder)).select(
        "command_id", "ticket_id", "order_id", "requested_status", "old_status", "outcome", "new_state", "ts"
    )


def ticket_queue(spark: SparkSession, folder: str) -> DataFrame:
    return kt.ticket_queue(Tables(spark, folder).kitchen_tickets)


def ready_notifications(spark: SparkSession, folder: str) -> DataFrame:
    tables = Tables(spark, folder)
    return kt.ready_notifications(_transitions(tables), tables.users)


def ticket_by_order(spark: SparkSession, folder: str) -> DataFrame:
    """Kitchen ticket of every placed order: how many, and the earliest one."""
    bus = BusFacts.of(spark, folder)
    tickets = Tables(spark, folder).kitchen_tickets
    key = F.struct(F.col("created_at"), F.col("id"))
    per_order = tickets.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("tickets"), F.min_by(F.struct("id", "status"), key).alias("_first")
    )
    orders = bus.order_facts.select(F.col("id").alias("order_id"))
    return orders.join(per_order, "order_id", "left").select(
        "order_id",
        (F.coalesce("tickets", F.lit(0)) > 0).alias("found"),
        F.coalesce("tickets", F.lit(0)).cast("bigint").alias("tickets"),
        F.col("_first.id").alias("ticket_id"),
        F.col("_first.status").alias("status"),
    )


def user_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """The account of every user id named on a kitchen ticket, soft-deleted accounts included."""
    from tavola.operators.quality import lookup

    tables = Tables(spark, folder)
    users = first_per_key(tables.users, ["id"], [F.col("created_at")]).select(
        F.col("id").alias("user_id"), "email", "role", "is_active"
    )
    return lookup(users, tables.kitchen_tickets, ["user_id"]).select("user_id", "found", "email", "role", "is_active")


def stale_tickets(spark: SparkSession, folder: str, as_of: str = "2026-03-26T00:00:00Z", hours: int = 2) -> DataFrame:
    """Tickets that a kitchen has left waiting."""
    facts = BusFacts.of(spark, folder, materialize=False).order_facts
    return kt.stale_tickets(Tables(spark, folder).kitchen_tickets, facts, as_of, hours)
