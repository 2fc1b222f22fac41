"""Sales reports over the fact tables.

Revenue is before tax, counts every status (cancelled included) and ignores
bills.  Every ordering has key tie-breakers so results never depend on
scheduling; strings compare by bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tavola.operators.facts import FIRST_SEQ
from tavola.sources.schemas import WIDE_MONEY

TOP_K = 10


def _food_totals(lines: DataFrame, *keys: str) -> DataFrame:
    return lines.groupBy(*keys, "food_id", "food_name").agg(
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.sum("subtotal").cast(WIDE_MONEY).alias("total_revenue"),
    )


def _food_order() -> list:
    return [F.col("total_quantity").desc(), F.col("food_id").asc(), F.col("food_name").asc()]


def top_foods(lines: DataFrame, limit: int = TOP_K) -> DataFrame:
    """The foods sold in the largest quantity.  The sort-with-limit runs as a per-task
    top-k merged on one task, so only ``limit`` rows per task move."""
    top = _food_totals(lines).orderBy(*_food_order()).limit(limit)
    ranked = top.withColumn("rank", F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*_food_order())))
    return ranked.select(F.col("rank").cast("int"), "food_id", "food_name", "total_quantity", "total_revenue")


def restaurant_top_foods(lines: DataFrame, limit: int = TOP_K) -> DataFrame:
    """Each restaurant's best sellers over the lines of its orders (``lines`` carries the
    ordering restaurant).  Totals are aggregated first, so a busy restaurant ranks at
    most one row per distinct food, and the rank filter becomes a group limit."""
    totals = _food_totals(lines, "restaurant_id")
    w = Window.partitionBy("restaurant_id").orderBy(*_food_order())
    return (
        totals.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= limit)
        .select("restaurant_id", F.col("rank").cast("int"), "food_id", "food_name", "total_quantity", "total_revenue")
    )


def lines_with_restaurant(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Attach the ordering restaurant to item facts that lack it."""
    o = orders.select(F.col("id").alias("order_id"), "restaurant_id")
    return items.join(o, "order_id", "inner")


def busiest_restaurants(orders: DataFrame) -> DataFrame:
    """The restaurant with the most orders (ties: smallest id), as a one-row frame."""
    return (
        orders.groupBy("restaurant_id").agg(F.count(F.lit(1)).alias("_orders"))
        .orderBy(F.col("_orders").desc(), F.col("restaurant_id").asc())
        .limit(1)
        .select("restaurant_id")
    )


def top_foods_for_restaurants(lines: DataFrame, restaurants: DataFrame, limit: int = TOP_K) -> DataFrame:
    """The restaurant report route for the restaurants listed in ``restaurants``.
    The semi join filters lines before aggregating."""
    chosen = lines.join(restaurants.select("restaurant_id"), "restaurant_id", "left_semi")
    return restaurant_top_foods(chosen, limit)


def _summary(df: DataFrame) -> list:
    total = F.coalesce(F.sum("total_amount"), F.lit(0)).cast(WIDE_MONEY)
    count = F.count(F.lit(1))
    average = F.when(count > 0, F.round(F.sum("total_amount") / count, 6)).otherwise(F.lit(0))
    return [
        total.alias("total_revenue"),
        count.cast("bigint").alias("total_orders"),
        average.cast("decimal(14,6)").alias("average_order_value"),
    ]


def revenue_summary(latest: DataFrame) -> DataFrame:
    """Exactly one row; zeros when there are no orders."""
    return latest.agg(*_summary(latest))


def orders_by_status(latest: DataFrame) -> DataFrame:
    return latest.groupBy("status").agg(F.count(F.lit(1)).cast("bigint").alias("count"))


def orders_created_between(versions: DataFrame, start: date | str, end: date | str) -> DataFrame:
    """Versions of orders created on UTC dates ``start`` to ``end`` inclusive.  ``month`` and
    ``created_at`` never change between versions, so the filter is safe before picking the
    newest version and prunes month partitions of a written fact folder."""
    s, e = F.to_date(F.lit(str(start))), F.to_date(F.lit(str(end)))
    month_lo = F.year(s) * 100 + F.month(s)
    month_hi = F.year(e) * 100 + F.month(e)
    day = F.to_date(F.col("created_at"))
    return versions.filter(
        (F.col("month") >= month_lo) & (F.col("month") <= month_hi) & (day >= s) & (day <= e)
    )


def revenue_by_restaurant(latest: DataFrame) -> DataFrame:
    return latest.groupBy("restaurant_id").agg(*_summary(latest))


# ----------------------------------------------------------- bounded-error top foods

_PARTIAL = StructType([
    StructField("food_id", StringType()),
    StructField("food_name", StringType()),
    StructField("quantity", LongType()),
])


def _largest_partials(counters: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = pd.Series(dtype="int64")
        for batch in batches:
            found = batch.groupby(["food_id", "food_name"], dropna=False, sort=False)["quantity"].sum()
            totals = found if totals.empty else totals.add(found, fill_value=0).astype("int64")
            if len(totals) > 2 * counters:
                # What all counters can give up together is at most 1 / counters of the quantity.
                largest = totals.nlargest(counters + 1)
                totals = largest.iloc[:-1] - largest.iloc[-1]
        if not totals.empty:
            yield totals.nlargest(counters).rename_axis(["food_id", "food_name"]).reset_index(name="quantity")

    return summarize


def approx_top_foods(lines: DataFrame, limit: int = TOP_K, error_share: float = 0.001) -> DataFrame:
    """Top foods by quantity with a deterministic error bound, for very large line tables.

    Each task sums its own lines in a bounded number of counters and passes on the largest,
    ``2 / error_share`` of them, so memory and shuffle don't grow with the catalog and there
    are results however evenly the foods sell.  A food loses at most ``error_share`` of every
    task's quantity, so each estimate is within ``error_share * Q`` below the exact total
    (Q = all quantity), and every food beating the exact k-th total by more than twice that
    bound is returned.  Quantities are taken as non-negative.
    """
    partials = lines.select("food_id", "food_name", F.col("quantity").cast("bigint").alias("quantity")).mapInPandas(
        _largest_partials(round(2 / error_share)), _PARTIAL
    )
    estimates = partials.groupBy("food_id", "food_name").agg(F.sum("quantity").cast("bigint").alias("total_quantity"))
    top = estimates.orderBy(*_food_order()).limit(limit)
    ranked = top.withColumn("rank", F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*_food_order())))
    return ranked.select(F.col("rank").cast("int"), "food_id", "food_name", "total_quantity")


# ----------------------------------------------------------- paid money, waiting times

def paid_by_month(bill_facts: DataFrame, payments: DataFrame) -> DataFrame:
    """Money paid per restaurant and month of the bill.  A bill counts once, however often it was paid."""
    paid = bill_facts.join(payments.select(F.col("bill_id").alias("id")), "id", "left_semi")
    return paid.groupBy("restaurant_id", "month").agg(
        F.count(F.lit(1)).alias("paid_bills"), F.sum("subtotal").cast(WIDE_MONEY).alias("paid_subtotal"),
        F.sum("total_amount").cast(WIDE_MONEY).alias("paid_total"),
    )


def status_durations(versions: DataFrame) -> DataFrame:
    """Seconds that each order spent in each status; the last version is still open and adds none."""
    order = Window.partitionBy("id").orderBy(
        (F.col("seq") != FIRST_SEQ).asc(), F.col("event_timestamp"), F.col("partition"), F.col("seq")
    )
    # An update that claims to be older than its order begins with the order.
    began = F.greatest(F.unix_micros("event_timestamp"), F.unix_micros(F.first("event_timestamp").over(order)))
    timed = versions.select("id", "status", "restaurant_id", began.alias("began"), "seq", "event_timestamp", "partition")
    until = F.lead("began").over(order)
    spent = timed.select("id", "status", "restaurant_id", (until - F.col("began")).alias("micros"), until.isNull().alias("open"))
    seconds = F.coalesce(F.sum("micros"), F.lit(0)).cast("decimal(20,0)") / F.lit(1_000_000).cast("decimal(7,0)")
    return spent.groupBy("id", "status").agg(
        F.first("restaurant_id").alias("restaurant_id"), seconds.cast("decimal(20,6)").alias("seconds"), F.max("open").alias("is_current")
    )


def foods_bought_together(orders: DataFrame) -> DataFrame:
    """Pairs of foods in the same order, with how much more often than by chance they meet (``lift``).

    ``orders`` has one row per order with its lines as ``items``.  Pairs come out of each order's own
    list and are counted before they are sent anywhere, so a food that everybody orders is as cheap
    as any other.
    """
    foods = orders.filter(F.size("items") > 0).select(F.array_sort(F.array_distinct("items.food_id")).alias("foods"))
    total = foods.agg(F.count(F.lit(1)).alias("all_orders"))
    counts = foods.select(F.explode("foods").alias("food")).groupBy("food").agg(F.count(F.lit(1)).alias("orders"))
    pairs = foods.select("foods", F.posexplode("foods").alias("at", "food_a")).select(
        "food_a", F.explode(F.slice("foods", F.col("at") + 2, F.size("foods"))).alias("food_b")
    ).groupBy("food_a", "food_b").agg(F.count(F.lit(1)).alias("orders_together"))
    for side in ("a", "b"):
        pairs = pairs.join(counts.select(F.col("food").alias(f"food_{side}"), F.col("orders").alias(f"orders_{side}")), f"food_{side}")
    lift = F.col("orders_together").cast("double") * F.col("all_orders") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.join(F.broadcast(total)).select("food_a", "food_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))
