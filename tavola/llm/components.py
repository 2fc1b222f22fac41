"""Connected components of a link table, however large or skewed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.llm.work import written


def _nearest(links: DataFrame) -> DataFrame:
    """For each node the smallest of itself and its neighbours."""
    return links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))


def _both_ways(links: DataFrame) -> DataFrame:
    return links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches.

    ``links`` has long columns ``a`` and ``b``; order, repeats and self-links don't matter, and links
    with a null end are ignored.  Returns ``node`` and ``root``; nodes without links are not listed.

    Two steps alternate until nothing changes: each node's larger neighbours are linked to its
    smallest one, then the node itself and its smaller neighbours are.  Every step keeps components
    whole and at most as many links, and long chains fold up in a logarithmic number of rounds.
    """
    links = written(links.select("a", "b").filter("a != b").distinct(), "links")
    before = None
    while True:
        both = _both_ways(links)
        upward = both.join(_nearest(both), "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        upward = written(upward.distinct(), "links")
        downward = upward.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b")
        least = _nearest(downward)
        links = written(
            downward.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(least.select("a", F.col("least").alias("b"))).filter("a != b").distinct(),
            "links",
        )
        now = links.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        before = now
