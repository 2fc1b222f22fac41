"""Order requests: validation, pricing and placement.

A request is exploded into lines, each line looks up its food (an equi-join
that adaptive execution turns into a broadcast when the catalog is small and
a sort-merge join when it is not), and the lines are regrouped per order.
Validation, priced lines and the header all come out of that one grouping,
so a header and its lines are kept or dropped together and are written as
one nested row.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tavola.functions.checks import MAX_MONEY, is_true
from tavola.functions.ordering import first_per_key
from tavola.sources.schemas import MONEY

PLACED = "PLACED"
MAX_QUANTITY = 100

EMPTY_ORDER = "empty_order"
FOOD_NOT_FOUND = "food_not_found"
DUPLICATE_FOOD = "duplicate_food"
FOOD_UNAVAILABLE = "food_unavailable"
INVALID_QUANTITY = "invalid_quantity"
AMOUNT_OVERFLOW = "amount_overflow"
ACCEPTED = "accepted"
REJECT_REASONS = (EMPTY_ORDER, FOOD_NOT_FOUND, DUPLICATE_FOOD, FOOD_UNAVAILABLE, INVALID_QUANTITY, AMOUNT_OVERFLOW)


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One request per order id, the first by (ts, seq); replays count once."""
    return first_per_key(requests, ["order_id"], [F.col("ts").asc_nulls_last(), F.col("seq").asc_nulls_last()])


def _repeated_ids(ids: Column) -> Column:
    """Ids occurring more than once in an array, found by comparing neighbours after a sort."""
    s = F.array_sort(F.filter(ids, lambda x: x.isNotNull()))
    pairs = F.transform(
        F.sequence(F.lit(2), F.greatest(F.size(s), F.lit(2))),
        lambda i: F.when(F.try_element_at(s, i) == F.try_element_at(s, i - 1), F.try_element_at(s, i)),
    )
    return F.array_distinct(F.filter(pairs, lambda x: x.isNotNull()))


def evaluate_requests(requests: DataFrame, foods: DataFrame, max_quantity: int | None = MAX_QUANTITY) -> DataFrame:
    """Validate and price every request.

    One row per distinct order id with ``accepted``, ``reject_reason`` (first failed
    rule), ``offending_foods``, and for accepted requests ``total_amount``,
    ``line_count`` and the priced ``lines`` in request order.  Foods match by id from
    any restaurant; only availability is checked.
    """
    reqs = distinct_requests(requests).withColumn(
        "_repeated", _repeated_ids(F.transform(F.coalesce("items", F.array()), lambda x: x["food_id"]))
    )
    lines = reqs.select(
        "order_id", F.posexplode_outer("items").alias("_pos", "_item")
    ).select(
        "order_id",
        "_pos",
        F.col("_item.food_id").alias("food_id"),
        F.col("_item.quantity").alias("quantity"),
    )
    catalog = foods.select(
        F.col("id").alias("food_id"), F.col("name").alias("_name"), F.col("description").alias("_desc"),
        F.col("price").alias("_price"), F.col("is_available").alias("_available"), F.lit(True).alias("_found"),
    )
    priced = lines.join(catalog, "food_id", "left")
    present = F.col("_pos").isNotNull()
    found = is_true(F.col("_found"))
    unknown = present & (F.col("food_id").isNull() | ~found)
    unavailable = present & found & ~is_true(F.col("_available"))
    qty = F.col("quantity")
    bad_qty = qty.isNull() | (qty < 1)
    if max_quantity is not None:
        bad_qty = bad_qty | (qty > max_quantity)
    bad_qty = present & bad_qty
    line = F.struct(
        (F.col("_pos") + 1).cast("int").alias("line_no"),
        F.col("food_id"), F.col("_name").alias("food_name"), F.col("_desc").alias("food_description"),
        F.col("quantity"), F.col("_price").alias("unit_price"),
    )
    per_order = priced.groupBy("order_id").agg(
        F.count("_pos").alias("_n"),
        F.max(unknown.cast("int")).alias("_any_unknown"),
        F.collect_set(F.when(unknown, F.col("food_id"))).alias("_unknown_ids"),
        F.max(unavailable.cast("int")).alias("_any_unavailable"),
        F.collect_set(F.when(unavailable, F.col("food_id"))).alias("_unavailable_ids"),
        F.max(bad_qty.cast("int")).alias("_any_bad_qty"),
        F.collect_set(F.when(bad_qty, F.col("food_id"))).alias("_bad_qty_ids"),
        F.sum(F.col("_price") * F.col("quantity")).alias("_amount"),
        F.collect_list(F.when(present, line)).alias("_lines"),
    )
    joined = reqs.join(per_order, "order_id", "inner")
    reason = (
        F.when(F.coalesce(F.size("items"), F.lit(0)) <= 0, F.lit(EMPTY_ORDER))
        .when(F.col("_any_unknown") == 1, F.lit(FOOD_NOT_FOUND))
        .when(F.size("_repeated") > 0, F.lit(DUPLICATE_FOOD))
        .when(F.col("_any_unavailable") == 1, F.lit(FOOD_UNAVAILABLE))
        .when(F.col("_any_bad_qty") == 1, F.lit(INVALID_QUANTITY))
        .when(is_true(F.col("_amount") > F.lit(Decimal(MAX_MONEY))), F.lit(AMOUNT_OVERFLOW))
    )
    offending = (
        F.when(reason == FOOD_NOT_FOUND, F.col("_unknown_ids"))
        .when(reason == DUPLICATE_FOOD, F.col("_repeated"))
        .when(reason == FOOD_UNAVAILABLE, F.col("_unavailable_ids"))
        .when(reason == INVALID_QUANTITY, F.col("_bad_qty_ids"))
        .otherwise(F.array().cast("array<string>"))
    )
    accepted = reason.isNull()

    def priced_line(x: Column) -> Column:
        return F.struct(
            x["line_no"].alias("line_no"), x["food_id"].alias("food_id"), x["food_name"].alias("food_name"),
            x["food_description"].alias("food_description"), x["quantity"].alias("quantity"),
            x["unit_price"].alias("unit_price"), (x["unit_price"] * x["quantity"]).cast(MONEY).alias("subtotal"),
        )

    return joined.select(
        "order_id", "user_id", "restaurant_id", "delivery_address", "special_instructions", "ts",
        accepted.alias("accepted"),
        reason.alias("reject_reason"),
        F.array_sort(F.filter(offending, lambda x: x.isNotNull())).alias("offending_foods"),
        F.when(accepted, F.col("_amount").cast(MONEY)).alias("total_amount"),
        F.when(accepted, F.col("_n").cast("int")).alias("line_count"),
        F.when(accepted, F.transform(F.array_sort(F.col("_lines")), priced_line)).alias("lines"),
    )


def validate_orders(evaluated: DataFrame) -> DataFrame:
    return evaluated.select("order_id", "accepted", "reject_reason", "offending_foods")


def placed_orders(evaluated: DataFrame) -> DataFrame:
    """Accepted requests as nested order rows: header columns plus ``lines``."""
    return evaluated.filter(F.col("accepted")).select(
        "order_id", "user_id", "restaurant_id", F.lit(PLACED).alias("status"), "total_amount", "line_count",
        "delivery_address", "special_instructions", F.col("ts").alias("created_at"),
        F.col("ts").alias("updated_at"), "lines",
    )


def order_headers(orders: DataFrame) -> DataFrame:
    return orders.drop("lines")


def order_lines(orders: DataFrame) -> DataFrame:
    """One row per priced line of each placed order."""
    return orders.select("order_id", "created_at", F.inline("lines")).select(
        "order_id", "line_no", "food_id", "food_name", "food_description", "quantity", "unit_price",
        "subtotal", "created_at",
    )


def request_outcome_counts(evaluated: DataFrame) -> DataFrame:
    """Requests per outcome (a reject reason, or accepted) with accepted revenue."""
    outcome = F.coalesce(F.col("reject_reason"), F.lit(ACCEPTED))
    return evaluated.groupBy(outcome.alias("outcome")).agg(
        F.count(F.lit(1)).cast("bigint").alias("requests"),
        F.sum(F.when(F.col("accepted"), F.col("total_amount"))).cast("decimal(20,2)").alias("amount"),
    )


def order_details(lookups: DataFrame, orders: DataFrame) -> DataFrame:
    """Answer ``(order_id, requester)`` look-ups: found with nested lines, forbidden for
    another user's order, or not_found."""
    o = orders.select(
        "order_id", F.col("user_id").alias("_owner"), "status", "total_amount", "created_at",
        F.transform("lines", lambda x: F.struct(
            x["line_no"].alias("line_no"), x["food_id"].alias("food_id"), x["food_name"].alias("food_name"),
            x["quantity"].alias("quantity"), x["unit_price"].alias("unit_price"), x["subtotal"].alias("subtotal"),
        )).alias("items"),
    )
    j = lookups.select("order_id", "requester").distinct().join(o, "order_id", "left")
    outcome = (
        F.when(F.col("_owner").isNull(), F.lit("not_found"))
        .when(~F.col("requester").eqNullSafe(F.col("_owner")), F.lit("forbidden"))
        .otherwise(F.lit("found"))
    )
    found = outcome == "found"
    return j.select(
        "order_id", "requester", outcome.alias("outcome"),
        F.when(found, F.col("status")).alias("status"),
        F.when(found, F.col("total_amount")).alias("total_amount"),
        F.when(found, F.col("created_at")).alias("created_at"),
        F.when(found, F.col("items")).alias("items"),
    )


def foods_by_ids(id_lists: DataFrame, foods: DataFrame) -> DataFrame:
    """Resolve comma-separated ``food_ids`` text per ``order_id``: each listed food once,
    available or not; unknown ids are skipped."""
    ids = id_lists.select(
        "order_id", F.explode(F.split(F.col("food_ids"), ",")).alias("_raw")
    ).select("order_id", F.trim(F.col("_raw")).alias("food_id")).filter(F.col("food_id") != "").distinct()
    catalog = foods.select(F.col("id").alias("food_id"), "name", "price", "is_available", "restaurant_id")
    return ids.join(catalog, "food_id", "inner").select(
        "order_id", "food_id", "name", "price", "is_available", "restaurant_id"
    )


# ------------------------------------------------------------------ order status

def distinct_commands(commands: DataFrame) -> DataFrame:
    """One row per command id (replayed rows are copies)."""
    return first_per_key(commands, ["command_id"], [F.col("ts").asc_nulls_last(), F.col("seq").asc_nulls_last()])


def _judged(orders: DataFrame, commands: DataFrame, order: Sequence[str]) -> DataFrame:
    """``commands`` with ``old_status``, ``new_state`` and ``outcome``; orders start PLACED.

    A command for an order never placed is ``not_found``; otherwise ``accepted`` for a listed move,
    else ``invalid_transition``.
    """
    from tavola.operators.lifecycle import ORDER_LIFECYCLE, apply_commands

    known = orders.select("order_id").withColumn("initial_state", F.lit(PLACED))
    joined = commands.join(known, "order_id", "left")
    resolved = apply_commands(joined.filter(F.col("initial_state").isNotNull()), ORDER_LIFECYCLE, key="order_id", order=order)
    resolved = resolved.withColumn(
        "outcome", F.when(F.col("accepted"), F.lit("accepted")).otherwise(F.lit("invalid_transition"))
    )
    missing = joined.filter(F.col("initial_state").isNull()).select(
        "*", F.lit(None).cast("string").alias("old_status"), F.lit(False).alias("accepted"),
        F.lit(None).cast("string").alias("new_state"), F.lit("not_found").alias("outcome"),
    )
    return resolved.unionByName(missing)


def apply_order_transitions(orders: DataFrame, commands: DataFrame) -> DataFrame:
    """Outcome of every order command under the order lifecycle, in (ts, seq) order per order."""
    return _judged(orders, distinct_commands(commands), ("ts", "seq", "command_id")).select(
        "command_id", "order_id", F.col("status").alias("requested_status"), "old_status", "outcome",
        "new_state", "ts", "seq",
    )


def apply_status_updates(placed: DataFrame, updates: DataFrame) -> DataFrame:
    """Outcome of every order.status_updated under the order lifecycle, in event order per order, also
    of those read before the placement.  What an update says about the former status is ignored."""
    commands = updates.select(
        "event_id", "order_id", F.col("new_status").alias("status"), "event_ts", "partition", "offset", "topic")
    return _judged(placed, commands, ("event_ts", "partition", "offset", "topic")).select(
        "event_id", "order_id", F.col("status").alias("requested_status"), F.col("old_status").alias("old_state"), "outcome",
        "new_state", "event_ts", "partition", "offset",
    )


def orders_after_updates(facts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Every order of ``facts`` with the state that its accepted updates leave it in."""
    accepted = outcomes.filter("outcome = 'accepted'").groupBy("order_id").agg(
        F.max_by(F.struct("new_state", "event_ts"), F.struct("event_ts", "partition", "offset")).alias("last"))
    return facts.withColumnRenamed("id", "order_id").join(accepted, "order_id", "left").select(
        "order_id", "user_id", "restaurant_id", "total_amount", F.coalesce("last.new_state", F.lit(PLACED)).alias("status"),
        "created_at", F.coalesce("last.event_ts", "created_at").alias("updated_at"), "month",
    )


def order_state(orders: DataFrame, transitions: DataFrame) -> DataFrame:
    """Current status of every placed order after its commands, with command counts."""
    t = transitions.filter(F.col("outcome") != "not_found")
    key = F.struct(F.col("ts"), F.col("seq"), F.col("command_id"))
    acc = F.col("outcome") == "accepted"
    per_order = t.groupBy("order_id").agg(
        F.max_by(F.col("new_state"), F.when(acc, key)).alias("_last_state"),
        F.max(F.when(acc, key)).alias("_last"),
        F.count(F.when(acc, F.lit(1))).alias("accepted_commands"),
        F.count(F.when(~acc, F.lit(1))).alias("rejected_commands"),
    )
    return orders.select("order_id", "created_at").join(per_order, "order_id", "left").select(
        "order_id",
        F.coalesce("_last_state", F.lit(PLACED)).alias("status"),
        F.coalesce(F.col("_last.ts"), F.col("created_at")).alias("updated_at"),
        F.coalesce("accepted_commands", F.lit(0)).cast("bigint").alias("accepted_commands"),
        F.coalesce("rejected_commands", F.lit(0)).cast("bigint").alias("rejected_commands"),
    )


def user_orders(orders: DataFrame, state: DataFrame) -> DataFrame:
    """Every user's orders newest first, with current status."""
    from tavola.functions.ordering import number_rows

    rows = orders.select("user_id", "order_id", "total_amount", "created_at").join(
        state.select("order_id", "status"), "order_id", "left"
    )
    return number_rows(rows, ["user_id"], "created_at", ["order_id"]).select(
        "user_id", "position", "order_id", "status", "total_amount", "created_at"
    )
