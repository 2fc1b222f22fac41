"""Streaming queries over the tables of one folder: each reads its input as a
stream from the start, runs until everything available is processed, and
returns the resulting table.  Run folders live under the checkpoint root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tavola.operators import events as ev
from tavola.operators import kitchen as kt
from tavola.plans.fact_store import FactStore
from tavola.session import ensure_utc, new_work_folder
from tavola.sources.bus import read_events
from tavola.sources.schemas import ORDER_REQUESTS, TICKET_COMMANDS
from tavola.sources.store import read_folder, stream_parquet
from tavola.sources.tables import Tables, table_path
from tavola.streaming import jobs


def bus_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return read_events(spark, table_path(folder, "bus_messages"), ev.CONSUMED_TOPICS, streaming=True,
                       max_files_per_trigger=max_files_per_trigger, distinct=False)


def _work(spark: SparkSession, name: str) -> str:
    return new_work_folder(spark, name)


def stream_facts(spark: SparkSession, folder: str) -> DataFrame:
    work = _work(spark, "stream_facts")
    jobs.stream_facts(bus_stream(spark, folder), f"{work}/store", f"{work}/checkpoint")
    return FactStore(spark, f"{work}/store").read("order_versions").select(
        "event_id", "id", "status", "total_amount", "created_at", "updated_at", "event_timestamp", "seq", "month"
    )


def stream_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    work = _work(spark, "stream_dead_letters")
    jobs.stream_dead_letters(bus_stream(spark, folder), f"{work}/dead_letters", f"{work}/checkpoint")
    return read_folder(spark, f"{work}/dead_letters").select("topic", "partition", "offset", "reason")


def stream_dedupe_events(spark: SparkSession, folder: str) -> DataFrame:
    work = _work(spark, "stream_dedupe_events")
    jobs.stream_dedupe_events(bus_stream(spark, folder), f"{work}/events", f"{work}/checkpoint")
    return read_folder(spark, f"{work}/events").select("event_id", "event_type", "event_ts", "order_id")


def stream_dedupe_within_horizon(spark: SparkSession, folder: str) -> DataFrame:
    work = _work(spark, "stream_dedupe_within_horizon")
    jobs.stream_dedupe_within_horizon(bus_stream(spark, folder), f"{work}/events", f"{work}/checkpoint")
    return read_folder(spark, f"{work}/events").select("event_id", "event_type", "event_ts", "order_id")


def stream_order_state(spark: SparkSession, folder: str) -> DataFrame:
    work = _work(spark, "stream_order_state")
    jobs.stream_order_state(bus_stream(spark, folder), f"{work}/out", f"{work}/checkpoint")
    return jobs.current_order_state(spark, f"{work}/out")


def stream_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    work = _work(spark, "stream_status_counts")
    jobs.stream_order_state(bus_stream(spark, folder), f"{work}/out", f"{work}/checkpoint")
    return jobs.current_status_counts(spark, f"{work}/out")


def stream_hourly_sales(spark: SparkSession, folder: str) -> DataFrame:
    work = _work(spark, "stream_hourly_sales")
    jobs.stream_hourly_sales(bus_stream(spark, folder), f"{work}/sales", f"{work}/checkpoint")
    return jobs.hourly_sales(spark, f"{work}/sales")


def stream_tickets(spark: SparkSession, folder: str) -> DataFrame:
    work = _work(spark, "stream_tickets")
    existing = Tables(spark, folder).kitchen_tickets
    jobs.stream_tickets(bus_stream(spark, folder), existing, f"{work}/tickets", f"{work}/checkpoint")
    return kt.parse_ticket_items(read_folder(spark, f"{work}/tickets")).select(
        "order_id", "restaurant_id", "user_id", "status", "items", "created_at"
    )


def stream_bills(spark: SparkSession, folder: str) -> DataFrame:
    work = _work(spark, "stream_bills")
    jobs.stream_bills(bus_stream(spark, folder), f"{work}/store", f"{work}/checkpoint")
    jobs.publish_bills(spark, f"{work}/store", f"{work}/bill_events")
    return jobs.current_bills(spark, f"{work}/store").select(
        "order_id", "user_id", "restaurant_id", "subtotal", "tax_amount", "total_amount", "status", "generated_at"
    )


def stream_ready_notifications(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    work = _work(spark, "stream_ready_notifications")
    t = Tables(spark, folder)
    commands = stream_parquet(spark, table_path(folder, "ticket_commands"), TICKET_COMMANDS)
    jobs.stream_ready_notifications(commands, t.kitchen_tickets, t.users, f"{work}/out", f"{work}/checkpoint")
    return read_folder(spark, f"{work}/out/outbox").drop("batch_id")


def stream_order_placement(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    work = _work(spark, "stream_order_placement")
    requests = stream_parquet(spark, table_path(folder, "order_requests"), ORDER_REQUESTS)
    jobs.stream_order_placement(requests, Tables(spark, folder).foods, f"{work}/out", f"{work}/checkpoint")
    return jobs.placement_results(spark, f"{work}/out")


