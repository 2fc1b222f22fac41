"""The services' batch jobs: each reads the input tables, writes its outputs under an
output folder idempotently, and returns the rows that describe what it did.

Every job can be rerun on the same input and output folder without adding
rows, and on more input it leaves what a fresh run would: keyed outputs append
only new keys, rewritten tables are new snapshots, and fact tables replace their
partitions.  Jobs that read the bus take its decoded ``events`` from a caller that has them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.operators import billing as bl
from tavola.operators import catalog as ct
from tavola.operators import events as ev
from tavola.operators import kitchen as kt
from tavola.operators import orders as od
from tavola.operators import reports as rp
from tavola.operators import users as us
from tavola.functions.ids import stable_id
from tavola.plans.access import AccessRun
from tavola.plans.analytics import BusFacts, bus_capture, read_bus
from tavola.plans.billing import Ledger, paid_events
from tavola.plans.catalog import CatalogRun
from tavola.plans.fact_store import DEAD_LETTERS, ORDER_TABLES, FactStore
from tavola.plans.ordering import OrderBook
from tavola.session import new_work_folder
from tavola.sources.bus import write_events
from tavola.sources.store import (
    append_new,
    has_data,
    is_finished,
    latest_snapshot,
    materialized,
    read_folder,
    write_once,
    write_snapshot,
)
from tavola.sources.tables import Tables

def _sub(out: str, name: str) -> str:
    return f"{out.rstrip('/')}/{name}"


# ------------------------------------------------------------------ orders

def order_placement_job(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Validate and price requests, store accepted orders with their lines as one nested row,
    publish order.placed for them, and quarantine rejected requests with their reason.

    A request that an earlier run has judged keeps its outcome, whatever the catalog says now.
    """
    tables, requests = Tables(spark, folder), Tables(spark, folder).order_requests
    for name in ("orders", "rejected_requests"):
        if has_data(spark, _sub(out, name)):
            requests = requests.join(read_folder(spark, _sub(out, name)).select("order_id"), "order_id", "left_anti")
    evaluated = materialized(od.evaluate_requests(requests, tables.foods), "evaluated_requests")
    append_new(od.placed_orders(evaluated), _sub(out, "orders"), ["order_id"])
    orders = read_folder(spark, _sub(out, "orders"))
    # From the stored orders, so that those of a run that stopped here are published too.
    append_new(ev.order_placed_events(orders), _sub(out, "order_placed_events"), ["order_id"])
    rejected = evaluated.filter(~F.col("accepted")).select(
        "order_id", "user_id", "restaurant_id", "reject_reason", "offending_foods", "ts"
    )
    append_new(rejected, _sub(out, "rejected_requests"), ["order_id"])
    stored = orders.select(
        "order_id", F.lit(True).alias("accepted"), F.lit(None).cast("string").alias("reject_reason"),
        F.array().cast("array<string>").alias("offending_foods"), "total_amount", "line_count",
    )
    quarantined = read_folder(spark, _sub(out, "rejected_requests")).select(
        "order_id", F.lit(False).alias("accepted"), "reject_reason", "offending_foods",
        F.lit(None).cast("decimal(10,2)").alias("total_amount"), F.lit(None).cast("int").alias("line_count"),
    )
    return stored.unionByName(quarantined)


def order_status_consumer_job(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Apply the status updates of the bus to the placed orders: keep the order table and the outcome
    of every update current, working only on orders that have new events."""
    store = FactStore(spark, out, ORDER_TABLES)
    store.ingest(bus_capture(spark, folder).filter(F.col("topic") == ev.ORDER_TOPIC))
    return store.read("update_outcomes").select("event_id", "order_id", "requested_status", "old_state", "outcome", "new_state")


def order_status_job(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Apply order commands: rewrite the order table with the new state, publish accepted
    changes, keep rejected commands with their outcome."""
    book = OrderBook(spark, folder)
    transitions = materialized(book.transitions(), "order_transitions")
    state = od.order_state(book.orders, transitions)
    table = od.order_headers(book.orders).drop("status", "updated_at").join(state.drop("accepted_commands", "rejected_commands"), "order_id")
    write_snapshot(table, _sub(out, "orders"))
    write_snapshot(kt.encode_status_events(kt.order_status_rows(transitions, book.orders)), _sub(out, "status_events"))
    write_snapshot(transitions.filter(F.col("outcome") != "accepted"), _sub(out, "rejected_commands"))
    return transitions.select("command_id", "order_id", "requested_status", "old_status", "outcome", "new_state")


# ------------------------------------------------------------------ kitchen

def kitchen_consumer_job(spark: SparkSession, folder: str, out: str, events: DataFrame | None = None) -> DataFrame:
    """Open one ticket per placed order that has none, in the table or from an earlier run."""
    on_topic = F.col("topic") == ev.ORDER_TOPIC
    bus = BusFacts(Tables(spark, folder).bus_messages.filter(on_topic)) if events is None else BusFacts.from_events(events.filter(on_topic))
    existing = Tables(spark, folder).kitchen_tickets.select("order_id")
    opened = kt.create_tickets(bus.placed, existing)
    appended = append_new(kt.stored_tickets(opened), _sub(out, "kitchen_tickets"), ["order_id"])
    del appended
    return kt.parse_ticket_items(read_folder(spark, _sub(out, "kitchen_tickets"))).select(
        "order_id", "restaurant_id", "user_id", "status", "items", "created_at"
    )


def status_events_job(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Publish order.status_updated for every accepted order and ticket command; returns what was published."""
    book, t = OrderBook(spark, folder), Tables(spark, folder)
    tickets = kt.apply_ticket_transitions(t.kitchen_tickets, t.ticket_commands)
    rows = materialized(kt.status_events(book.transitions(), book.orders, tickets), "status_events")
    write_events(kt.encode_status_events(rows), _sub(out, "bus"))
    return rows


def kitchen_status_job(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Apply ticket commands: rewrite tickets, publish changes, queue ready notifications."""
    t = Tables(spark, folder)
    transitions = materialized(kt.apply_ticket_transitions(t.kitchen_tickets, t.ticket_commands), "ticket_transitions")
    write_snapshot(kt.ticket_state(t.kitchen_tickets, transitions), _sub(out, "kitchen_tickets"))
    write_snapshot(kt.encode_status_events(kt.ticket_status_rows(transitions)), _sub(out, "status_events"))
    write_snapshot(kt.ready_notifications(transitions, t.users), _sub(out, "ready_notifications"))
    return transitions.select("command_id", "ticket_id", "order_id", "requested_status", "old_status", "outcome", "new_state")


# ------------------------------------------------------------------ billing

def billing_consumer_job(spark: SparkSession, folder: str, out: str, events: DataFrame | None = None) -> DataFrame:
    """Bill each placed order once and publish bill.generated once for each stored bill, also for
    bills that an earlier run stored without publishing."""
    led = Ledger(spark, folder, events)
    new = led.new_bills().withColumn("bill_id", bl.new_bill_id())
    append_new(new, _sub(out, "bills"), ["order_id"])
    stored = read_folder(spark, _sub(out, "bills"))
    append_new(bl.encode_bill_events(bl.generated_rows(stored)), _sub(out, "bill_events"), ["value"])
    return stored.select(
        "order_id", "user_id", "restaurant_id", "subtotal", "tax_amount", "discount_amount", "total_amount",
        "status", "generated_at",
    )


def new_bills_job(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Write a bill for every order that has none on the bus, and publish bill.generated for each."""
    led = Ledger(spark, folder)
    write_snapshot(led.new_bills().withColumn("bill_id", bl.new_bill_id()), _sub(out, "bills"))
    bills = latest_snapshot(spark, _sub(out, "bills"))
    write_events(bl.encode_bill_events(bl.generated_rows(bills)), _sub(out, "bus"))
    return bills.drop("bill_id")


def finalize_bills_job(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Judge payment requests, write the bill table with what they paid, and publish bill.paid for each."""
    led = Ledger(spark, folder)
    outcomes = materialized(bl.finalize_bills(led.bills, led.requests), "payment_outcomes")
    paid = outcomes.filter(F.col("outcome") == bl.ACCEPTED).select("order_id", "payment_method", "paid_at")
    status = F.when(F.col("paid_at").isNotNull(), bl.PAID).otherwise(bl.PENDING)
    write_snapshot(led.bills.join(paid, "order_id", "left").withColumn("status", status), _sub(out, "bills"))
    write_events(bl.encode_bill_events(paid_events(led, outcomes)), _sub(out, "bus"))
    return outcomes


def payment_job(spark: SparkSession, folder: str, out: str, events: DataFrame | None = None) -> DataFrame:
    """Apply pay and cancel requests: rewrite the bill table, publish bill.paid for accepted payments."""
    led = Ledger(spark, folder, events)
    outcomes = materialized(bl.bill_request_outcomes(led.bills, led.requests), "bill_request_outcomes")
    table = led.bills.join(led.final_state(), "order_id", "inner")
    write_snapshot(table, _sub(out, "bills"))
    paid = paid_events(led, bl.finalize_bills(led.bills, led.requests))
    write_snapshot(bl.encode_bill_events(paid), _sub(out, "bill_events"))
    return outcomes


# ------------------------------------------------------------------ catalog and auth

def catalog_job(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Judge and apply catalog changes: new snapshots, catalog events, refreshed menus."""
    run = CatalogRun(spark, folder)
    run.judged = materialized(run.judged, "judged_changes")
    run.accepted = run.judged.filter(F.col("outcome") == ct.ACCEPTED)
    write_snapshot(run.next_restaurants(), _sub(out, "restaurants"))
    write_snapshot(run.next_categories(), _sub(out, "food_categories"))
    write_snapshot(run.next_foods(), _sub(out, "foods"))
    write_snapshot(ct.encode_catalog_events(ct.catalog_events(run.accepted)), _sub(out, "catalog_events"))
    write_snapshot(run.refreshed_menus(), _sub(out, "menus"))
    return run.judged.select("change_id", "entity", "op", "outcome")


def menu_job(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Write the menu table as it is after the accepted catalog changes."""
    write_snapshot(CatalogRun(spark, folder).refreshed_menus(), _sub(out, "menus"))
    return latest_snapshot(spark, _sub(out, "menus"))


def users_job(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Write the user table as it is after the successful logins."""
    write_snapshot(AccessRun(spark, folder).accounts, _sub(out, "users"))
    return latest_snapshot(spark, _sub(out, "users"))


def login_job(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Judge code attempts, write the upserted user table, emit login events."""
    run = AccessRun(spark, folder)
    write_snapshot(run.accounts, _sub(out, "users"))
    events = us.login_events(run.judged)
    value = ev.envelope(stable_id("user.login_success", "seq"), "user.login_success", F.col("ts"),
                        F.struct("user_id", "email", "role"))
    write_snapshot(events.select(F.lit(ev.USER_TOPIC).alias("topic"), F.col("email").alias("key"), value.alias("value")),
               _sub(out, "login_events"))
    return run.judged.select("seq", "email", "outcome", "user_id")


def deactivation_job(spark: SparkSession, folder: str, out: str, as_of: datetime | str,
                     hours: int = us.INACTIVE_HOURS) -> DataFrame:
    """Deactivate the users not verified for ``hours``: rewrite the user table, publish user.deactivated."""
    users = Tables(spark, folder).users
    payloads, table = us.deactivate_users(users, us.inactive_users(users, as_of, hours), as_of)
    write_snapshot(table, _sub(out, "users"))
    value = ev.envelope(stable_id("user.deactivated", "user_id", "deactivated_at"), "user.deactivated", F.col("deactivated_at"),
                        F.struct("user_id", "email"))
    write_snapshot(payloads.select(F.lit(ev.USER_TOPIC).alias("topic"), F.col("email").alias("key"), value.alias("value")),
                   _sub(out, "deactivation_events"))
    return payloads


# ------------------------------------------------------------------ analytics

def route_events_job(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Write one typed table for each known event type, decoding the bus once; returns the status updates."""
    events = materialized(ev.decode_events(read_bus(spark, folder)), "decoded_events")
    for event_type, table in ev.route_events(events).items():
        write_snapshot(table, _sub(out, event_type))
    return latest_snapshot(spark, _sub(out, ev.STATUS_UPDATED))


FACTS = ["order_versions", "order_item_facts", "bill_versions"]


def write_facts_job(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Add the bus capture in ``folder`` to the fact store in ``out`` and count its rows per table and month."""
    store = FactStore(spark, out)
    store.ingest(bus_capture(spark, folder))
    return store.count_rows(FACTS)


def analytics_ingest_job(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Add the bus capture in ``folder`` to the fact store in ``out``: versioned facts by month, the
    current state of orders and bills, and bad messages."""
    store = FactStore(spark, out)
    store.ingest(bus_capture(spark, folder))
    counts = store.count_rows([*FACTS, DEAD_LETTERS]).groupBy(F.col("fact_table").alias("output_table")).agg(F.sum("row_count").alias("row_count"))
    # A table without rows has a count too.
    tables = spark.createDataFrame([(name,) for name in [*FACTS, DEAD_LETTERS]], "output_table string")
    return tables.join(counts, "output_table", "left").select("output_table", F.coalesce("row_count", F.lit(0)).alias("row_count"))


def orders_analytics_job(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Add the bus capture in ``folder`` to the fact store in ``out`` and refresh its wide order table."""
    store = FactStore(spark, out)
    store.ingest(bus_capture(spark, folder))
    return store.refresh_orders_report().drop("month")


def order_items_analytics_job(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Add the bus capture in ``folder`` to the fact store in ``out`` and refresh its wide table of order lines."""
    store, tables = FactStore(spark, out), Tables(spark, folder)
    store.ingest(bus_capture(spark, folder))
    return store.refresh_lines_report(tables.foods, tables.food_categories).drop("month")


def revenue_by_restaurant_from_facts(spark: SparkSession, facts: str, start: date | str, end: date | str) -> DataFrame:
    """Revenue per restaurant over a fact store.  The date range becomes a
    filter on the ``month`` partition column, so only the months in range are read."""
    return rp.revenue_by_restaurant(rp.orders_created_between(FactStore(spark, facts).read("latest_orders"), start, end))


# ------------------------------------------------------------------ everything

def _side_by_side(spark: SparkSession, step: Callable, items: Iterable, at_once: int = 4) -> None:
    """Run ``step`` for each of ``items``, a few at a time; an error is raised once all have ended."""
    with ThreadPoolExecutor(at_once) as pool:
        runs = [pool.submit(inheritable_thread_target(spark)(step), item) for item in items]
    for run in runs:
        run.result()


def full_refresh_job(spark: SparkSession, folder: str, out: str, report_start: date | str,
                     report_end: date | str) -> DataFrame:
    """Run every batch job in dependency order over ``folder`` and write each output once.

    Each stage writes its result under ``out/<stage>`` (plus the stage's own
    tables under ``out/<stage>_tables``).  A stage whose result is already
    committed is skipped, so a run restarted after a stop finishes only what
    is missing.  The first stage decodes the bus into the fact store; the others
    and the reports read what it holds.  None of these needs another, so a few run at a
    time: one's short steps and last tasks leave most cores idle.
    """

    store = _sub(out, "analytics_ingest_tables")

    def on_events(job):
        return lambda *places: job(*places, events=FactStore(spark, store).events())

    stages = [
        ("analytics_ingest", analytics_ingest_job),
        ("catalog_service", catalog_job),
        ("order_placement", order_placement_job),
        ("order_status_service", order_status_job),
        ("kitchen_consumer", on_events(kitchen_consumer_job)),
        ("kitchen_status_service", kitchen_status_job),
        ("billing_consumer", on_events(billing_consumer_job)),
        ("payment_service", on_events(payment_job)),
        ("login_service", login_job),
    ]

    def finish(stage) -> None:
        name, job = stage
        result_path = _sub(out, name)
        if not is_finished(spark, result_path):
            write_once(job(spark, folder, _sub(out, f"{name}_tables")), result_path)

    finish(stages[0])
    _side_by_side(spark, finish, stages[1:])
    facts = FactStore(spark, store)
    lines, latest = facts.read("order_item_facts"), facts.read("latest_orders")
    reports = {
        "top_foods": rp.top_foods(lines),
        "revenue_summary": rp.revenue_summary(latest),
        "orders_by_status": rp.orders_by_status(latest),
        "restaurant_top_foods": rp.restaurant_top_foods(lines),
        "revenue_by_restaurant": revenue_by_restaurant_from_facts(spark, store, report_start, report_end),
    }
    _side_by_side(spark, lambda report: write_once(report[1], _sub(out, report[0])), reports.items())
    counts = None
    for name in [s for s, _ in stages] + list(reports):
        c = read_folder(spark, _sub(out, name)).agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("output_name"), "row_count"
        )
        counts = c if counts is None else counts.unionByName(c)
    return counts


# ------------------------------------------------------------------ (spark, folder) entry points

def _fresh(spark: SparkSession, name: str) -> str:
    return new_work_folder(spark, name)


def order_placement(spark: SparkSession, folder: str) -> DataFrame:
    return order_placement_job(spark, folder, _fresh(spark, "order_placement"))


def order_status_service(spark: SparkSession, folder: str) -> DataFrame:
    return order_status_job(spark, folder, _fresh(spark, "order_status_service"))


def kitchen_consumer(spark: SparkSession, folder: str) -> DataFrame:
    return kitchen_consumer_job(spark, folder, _fresh(spark, "kitchen_consumer"))


def kitchen_status_service(spark: SparkSession, folder: str) -> DataFrame:
    return kitchen_status_job(spark, folder, _fresh(spark, "kitchen_status_service"))


def billing_consumer(spark: SparkSession, folder: str) -> DataFrame:
    return billing_consumer_job(spark, folder, _fresh(spark, "billing_consumer"))


def payment_service(spark: SparkSession, folder: str) -> DataFrame:
    return payment_job(spark, folder, _fresh(spark, "payment_service"))


def create_bills(spark: SparkSession, folder: str) -> DataFrame:
    return new_bills_job(spark, folder, _fresh(spark, "create_bills"))


def finalize_bills(spark: SparkSession, folder: str) -> DataFrame:
    return finalize_bills_job(spark, folder, _fresh(spark, "finalize_bills"))


def refresh_menus(spark: SparkSession, folder: str) -> DataFrame:
    return menu_job(spark, folder, _fresh(spark, "refresh_menus"))


def upsert_users(spark: SparkSession, folder: str) -> DataFrame:
    return users_job(spark, folder, _fresh(spark, "upsert_users"))


def status_events(spark: SparkSession, folder: str) -> DataFrame:
    return status_events_job(spark, folder, _fresh(spark, "status_events"))


def catalog_service(spark: SparkSession, folder: str) -> DataFrame:
    return catalog_job(spark, folder, _fresh(spark, "catalog_service"))


def login_service(spark: SparkSession, folder: str) -> DataFrame:
    return login_job(spark, folder, _fresh(spark, "login_service"))


def deactivate_users(spark: SparkSession, folder: str, as_of: datetime | str) -> DataFrame:
    return deactivation_job(spark, folder, _fresh(spark, "deactivate_users"), as_of)


def route_events(spark: SparkSession, folder: str) -> DataFrame:
    return route_events_job(spark, folder, _fresh(spark, "route_events"))


def write_facts(spark: SparkSession, folder: str) -> DataFrame:
    return write_facts_job(spark, folder, _fresh(spark, "write_facts"))


def analytics_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return analytics_ingest_job(spark, folder, _fresh(spark, "analytics_ingest"))


def order_status_consumer(spark: SparkSession, folder: str) -> DataFrame:
    return order_status_consumer_job(spark, folder, _fresh(spark, "order_status_consumer"))


def orders_analytics(spark: SparkSession, folder: str) -> DataFrame:
    return orders_analytics_job(spark, folder, _fresh(spark, "orders_analytics"))


def order_items_analytics(spark: SparkSession, folder: str) -> DataFrame:
    return order_items_analytics_job(spark, folder, _fresh(spark, "order_items_analytics"))


def export_restaurant_top_foods(spark: SparkSession, folder: str) -> DataFrame:
    """Export the per-restaurant top foods as JSON lines and return the lines parsed back."""
    from tavola.sources.ndjson import export_ndjson, read_ndjson
    from tavola.sources.schemas import WIDE_MONEY
    from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

    path = _fresh(spark, "export_ndjson")
    export_ndjson(rp.restaurant_top_foods(BusFacts.of(spark, folder).lines), path)
    schema = StructType([
        StructField("restaurant_id", StringType()), StructField("rank", IntegerType()),
        StructField("food_id", StringType()), StructField("food_name", StringType()),
        StructField("total_quantity", LongType()), StructField("total_revenue", WIDE_MONEY),
    ])
    rows, _ = read_ndjson(spark, path, schema, required=["restaurant_id", "rank"])
    return rows
