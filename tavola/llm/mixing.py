"""Mixing sources to target weights.

Each source has a budget of words.  Documents fall into hash buckets; words are summed by source and
bucket, and running sums show in which bucket a source's budget ends.  Only that bucket is divided
further, by the next digits of the hash, until it can't be; then every document is taken or left by
comparing its hash with its source's threshold.  Nothing is sorted, and a larger budget always takes
a superset of what a smaller one takes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tavola.llm.work import written

#: Hash digits: 4 levels of 4,096 buckets.
LEVELS, DIGIT_BITS = 4, 12
WORD_GAPS = r"[\x20\x09-\x0D]+"


def word_count(text: str) -> Column:
    """Words between ASCII white space; 0 for null."""
    trimmed = F.btrim(F.col(text), F.lit(" \t\n\x0b\x0c\r"))
    return F.when(trimmed == "", 0).otherwise(F.coalesce(F.size(F.split(trimmed, WORD_GAPS)), F.lit(0))).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has one row per source: ``source`` and ``source_size``.  Sources in code-point order
    (null last) take ``weights`` in turn.  ``share`` times all words is dealt by weight, but no source
    gets more than ``most`` times its size; what it can't take is dealt again among the others.

    The water level is found in closed form: with sources in order of the level at which they fill
    up, the first k are full and the rest share what is left by weight.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1).cast("int"))
    weighed = sizes.withColumn("weight", weight).withColumn("cap", most * F.col("source_size"))
    every = Window.partitionBy(F.lit(0))
    filling = every.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    levels = weighed.select(
        "*",
        F.greatest(
            F.lit(0.0),
            (share * F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
            / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))),
        ).alias("level"),
    )
    # The level holds from the first source that it doesn't fill; with all full there is none.
    water = F.min(F.when(F.col("level") * F.col("weight") < F.col("cap"), F.struct(F.col("cap") / F.col("weight"), "level"))).over(every)
    return levels.select(
        "source", "source_size",
        F.least(F.col("cap"), F.coalesce(water["level"] * F.col("weight"), F.col("cap"))).alias("target"),
    )


def _digit(level: int) -> Column:
    return F.shiftrightunsigned("hash", 64 - DIGIT_BITS * (level + 1)).bitwiseAND(F.lit((1 << DIGIT_BITS) - 1))


def source_limits(docs: DataFrame, weights: Sequence[float], share: float, most: int) -> DataFrame:
    """How far into its documents, ordered by hash, each source's budget reaches.

    One row per source: ``source_size``, ``target``, the number of ``whole`` copies of every document,
    and the hash digits (``path``) up to which documents are taken once more, ``with_end`` or without.
    """
    sized = written(
        docs.select("source", word_count("text").alias("size"), F.xxhash64(F.col("doc_id").cast("long"), "text").alias("hash")), "sizes"
    )
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    whole = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    targets = written(
        source_targets(totals, weights, share, most).withColumn("whole", whole)
        .withColumn("left", F.col("target") - F.col("source_size") * F.col("whole")),
        "targets",
    )
    ends = targets.select(F.col("source").alias("of"), "left", F.array().cast("array<long>").alias("path"))
    for level in range(LEVELS):
        inside = [F.col("path")[i] == _digit(i) for i in range(level)]
        rows = sized.join(ends, [F.col("source").eqNullSafe(F.col("of")), *inside])
        counts = rows.groupBy("source", "left", "path", _digit(level).alias("digit")).agg(F.sum("size").alias("words"))
        up_to = Window.partitionBy("source").orderBy("digit")
        sums = counts.withColumn("below", F.sum("words").over(up_to) - F.col("words"))
        # The last bucket that begins within the budget holds its end.
        end = F.struct((F.col("left") - F.col("below")).alias("left"), F.concat("path", F.array("digit")).alias("path"), "words")
        found = sums.filter(F.col("below") <= F.col("left")).groupBy("source").agg(F.max_by(end, "digit").alias("end"))
        ends = written(found.select(F.col("source").alias("of"), "end.*"), f"ends-{level}")
    # The document at the end itself is taken if that brings the source closer to its target.
    with_end = (2 * F.col("left") >= F.col("words")).alias("with_end")
    limits = targets.drop("left").join(ends, F.col("source").eqNullSafe(F.col("of")), "left")
    return written(limits.select("source", "source_size", "target", "whole", "path", with_end), "limits")


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: int = 2) -> DataFrame:
    """``docs`` with how often each document goes into the mix.

    ``docs`` needs ``doc_id``, ``text`` and ``source``.  A target of 1.3 times a source's size takes
    all its documents once and a hash-chosen 0.3 of its words a second time.  The choice depends on
    the documents alone, so reruns agree.  Rows equal in id and text share a hash and are taken or
    left together.  Null texts count no words; an empty table gives an empty mix.

    Adds (or replaces) ``size``, ``source_size``, ``target`` and ``copies``.
    """
    limits = source_limits(docs, weights, share, most).select(F.struct("*").alias("_limit"))
    digits = F.array(*[_digit(i) for i in range(LEVELS)])
    path = F.col("_limit.path")
    more = (digits < path) | ((digits == path) & F.col("_limit.with_end"))
    copies = F.least(F.lit(most), F.col("_limit.whole") + F.coalesce(more.cast("int"), F.lit(0)))
    rows = docs.select(F.struct("*").alias("_row"), F.xxhash64(F.col("doc_id").cast("long"), "text").alias("hash"))
    added = {
        "size": word_count("_row.text"), "source_size": F.col("_limit.source_size"), "target": F.col("_limit.target"),
        "copies": copies.cast("int"),
    }
    kept = [F.col("_row")[c].alias(c) for c in docs.columns if c not in added]
    return rows.join(limits, F.col("_row.source").eqNullSafe(F.col("_limit.source"))).select(
        *kept, *[column.alias(name) for name, column in added.items()]
    )


def taken_words(docs: DataFrame) -> DataFrame:
    """Words that the mix takes from each document."""
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: each document as often as it is taken."""
    mix = mix_sources(docs.select(F.struct("*").alias("_doc"), "doc_id", "text", "source"))
    return mix.select("_doc", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select("_doc.*")
