"""Ordering helpers that stay distributed.

``first_per_key`` keeps one row per key with a partial top-1 before the
shuffle (Spark plans ``row_number() <= 1`` as a WindowGroupLimit on both
sides of the exchange), so a hot key sends one row per map task.

``number_rows`` gives 1-based positions inside a group ordered by a
timestamp.  A plain ``row_number`` over the group puts the whole group in
one task; instead rows are ranked inside (group, time bucket) and each
bucket adds the row count of the buckets before it.  Buckets are small,
so a hot group (a busy restaurant, or the whole table for a global queue)
is spread across many tasks, and only the tiny per-bucket count table is
ordered as a whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first by ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def number_rows(
    df: DataFrame,
    groups: Sequence[str],
    ts: str,
    ties: Sequence[str],
    *,
    newest_first: bool = True,
    bucket_seconds: int = 3600,
    bucket_width: int | None = None,
    out: str = "position",
) -> DataFrame:
    """Add ``out`` = position within ``groups`` by ``ts`` (newest first by default), then ``ties`` ascending.

    ``ts`` is a timestamp bucketed by ``bucket_seconds``, or, with ``bucket_width``,
    a numeric column bucketed by that width.
    """
    if bucket_width is not None:
        bucket = F.floor(F.col(ts) / F.lit(bucket_width))
    else:
        bucket = F.floor(F.unix_micros(F.col(ts)) / F.lit(bucket_seconds * 1_000_000))
    # A null time sorts last either way; give it its own bucket past every real one.
    edge = F.lit(-(2**62)) if newest_first else F.lit(2**62)
    keyed = df.withColumn("_bucket", F.coalesce(bucket, edge))
    bucket_order = F.col("_bucket").desc() if newest_first else F.col("_bucket").asc()
    ts_order = F.col(ts).desc_nulls_last() if newest_first else F.col(ts).asc_nulls_last()
    group_cols = list(groups)

    counts = keyed.groupBy(*group_cols, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy(bucket_order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")

    inner = Window.partitionBy(*group_cols, "_bucket").orderBy(ts_order, *[F.col(t).asc() for t in ties])
    ranked = keyed.withColumn("_rank", F.row_number().over(inner))
    keys = [*group_cols, "_bucket"]
    offsets = offsets.select(*[F.col(k).alias(f"_o_{k}") for k in keys], "_offset")
    matched = ranked.join(offsets, on=[ranked[k].eqNullSafe(offsets[f"_o_{k}"]) for k in keys], how="inner")
    return (
        matched.withColumn(out, (F.col("_offset") + F.col("_rank")).cast("int"))
        .drop("_bucket", "_rank", "_offset", *[f"_o_{k}" for k in keys])
    )


def spread(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-spread ``df`` over the cluster when its input splits are fewer than the
    default parallelism (one large file, say), so a CPU-heavy step that follows runs
    on every core.  Inputs already split finely are left as they are."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism, *keys)


def previous_in_group(
    df: DataFrame,
    groups: Sequence[str],
    ts: str,
    order: Sequence[str],
    value: Column,
    *,
    bucket_seconds: int = 3600,
    out: str = "_previous",
) -> DataFrame:
    """Add ``out`` = ``value`` of the row just before each row within ``groups``, rows
    ordered by ``order`` (whose first column is the timestamp ``ts``).

    The same answer as ``lag(value)`` over the whole group, without putting a hot
    group in one task: ``lag`` runs inside (group, time bucket), and the first row of
    a bucket takes the last row of the group's previous non-empty bucket, found on
    the small per-bucket table and joined back on (group, bucket).
    """
    group_cols = list(groups)
    bucket = F.floor(F.unix_micros(F.col(ts)) / F.lit(bucket_seconds * 1_000_000))
    # Nulls sort last: a null time gets a bucket after every real one.
    keyed = df.withColumn("_pb", F.coalesce(bucket, F.lit(2**62))).withColumn("_pv", value)
    order_cols = [F.col(c).asc_nulls_last() for c in order]
    inner = Window.partitionBy(*group_cols, "_pb").orderBy(*order_cols)
    lagged = keyed.withColumn(out, F.lag("_pv").over(inner)).withColumn(
        "_first_in_bucket", F.row_number().over(inner) == 1
    )
    order_key = F.struct(*[x for c in order for x in (F.col(c).isNull(), F.col(c))])
    lasts = keyed.groupBy(*group_cols, "_pb").agg(F.max_by("_pv", order_key).alias("_last"))
    carry = lasts.withColumn(
        "_carry", F.lag("_last").over(Window.partitionBy(*group_cols).orderBy("_pb"))
    ).select(*[F.col(g).alias(f"_c_{g}") for g in group_cols], F.col("_pb").alias("_c_pb"), "_carry")
    cond = [lagged[g].eqNullSafe(carry[f"_c_{g}"]) for g in group_cols] + [lagged["_pb"] == carry["_c_pb"]]
    joined = lagged.join(carry, cond, "left")
    return joined.withColumn(out, F.when(F.col("_first_in_bucket"), F.col("_carry")).otherwise(F.col(out))).drop(
        "_pb", "_pv", "_first_in_bucket", "_carry", "_c_pb", *[f"_c_{g}" for g in group_cols]
    )


def latest_in_group(
    df: DataFrame,
    groups: Sequence[str],
    position: str,
    ties: Sequence[str],
    value: Column,
    *,
    bucket_width: int,
    out: str,
) -> DataFrame:
    """Add ``out`` = the newest non-null ``value`` up to and including each row within ``groups``.

    Rows are ordered by ``position``, a long, then by ``ties``; neither it nor ``groups`` may be null.
    Like ``last(value)`` over the whole group, but a hot group is scanned in many tasks, one for each
    ``bucket_width`` positions, and takes what earlier buckets ended with from the small per-bucket table.
    """
    keys = [*groups, "_lb"]
    keyed = df.withColumns({"_lb": F.floor(F.col(position) / F.lit(bucket_width)), "_lv": value})
    inside = Window.partitionBy(*keys).orderBy(position, *ties).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*groups).orderBy("_lb").rowsBetween(Window.unboundedPreceding, -1)
    newest = F.max_by("_lv", F.when(F.col("_lv").isNotNull(), F.struct(position, *ties)))
    carried = keyed.groupBy(*keys).agg(newest.alias("_newest")).select(
        *keys, F.last("_newest", ignorenulls=True).over(before).alias("_carried")
    )
    scanned = keyed.withColumn(out, F.last("_lv", ignorenulls=True).over(inside)).join(carried, keys)
    return scanned.withColumn(out, F.coalesce(out, "_carried")).drop("_lb", "_lv", "_carried")
