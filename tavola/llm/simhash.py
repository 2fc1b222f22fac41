"""Near-duplicates by SimHash fingerprints.

A text's fingerprint is the bitwise majority of its word shingles' hashes; texts with few differing
words differ in few bits.  To find fingerprints within a few bits of each other without comparing
all, each is cut into short segments and mapped to the numbers of bits set in them.  One differing
bit changes one count by one, so the Manhattan distance of two count vectors never exceeds the
number of differing bits.  Dealing the counts into more groups than bits may differ leaves some
groups equal in any close pair; those equal groups are the grid cells in which pairs meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tavola.llm.components import components
from tavola.llm.work import text_batches, written

HASH_SEED = 42
SEGMENT_BITS = 2
COMPARED_AT_ONCE = 4_000_000
#: Larger grid cells are cut into blocks of about so many fingerprints.
BLOCK_ROWS = 20_000


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 for a text without words.

    Words stand between ASCII white space, with A-Z in lower case.  A shorter text is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) > shingle_words else [words]
    hashes = np.array([xxh64_intdigest(b" ".join(s), HASH_SEED) for s in shingles], "<u8")
    counts = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        octets = hashes[part : part + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``fingerprint`` (both signed longs) of every row of ``docs``."""
    text_batches(docs.sparkSession)

    def batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            values = [fingerprint(text.as_py(), shingle_words) for text in rows.column(2)]
            yield pa.record_batch(
                [rows.column(0), rows.column(1), pa.array(values, pa.int64())], names=["doc_id", "text_hash", "fingerprint"]
            )

    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        batch, "doc_id long, text_hash long, fingerprint long"
    )


def _segment_counts(value: Column) -> Column:
    """The numbers of bits set in each segment of two bits, side by side in the segments' places."""
    low = F.lit(0x5555555555555555)
    first, second = value.bitwiseAND(low), F.shiftrightunsigned(value, 1).bitwiseAND(low)
    # A sum without carries between segments, and so without overflow.
    return first.bitwiseXOR(second).bitwiseOR(F.shiftleft(first.bitwiseAND(second), 1))


def grid_cells(prints: DataFrame, max_bits: int, spare_groups: int = 3) -> DataFrame:
    """Each fingerprint in the grid cells where it meets every other within ``max_bits``.

    The count vector is dealt into ``max_bits + spare_groups`` groups of neighbouring segments.  At
    most ``max_bits`` groups differ between close fingerprints, so there is a choice of
    ``spare_groups`` groups in which they agree: one cell for each choice.
    """
    groups, segments = max_bits + spare_groups, 64 // SEGMENT_BITS
    edges = [round(i * segments / groups) * SEGMENT_BITS for i in range(groups + 1)]
    masks = [((1 << edges[i + 1]) - (1 << edges[i])) for i in range(groups)]
    signed = [sum(chosen) - ((sum(chosen) >> 63) << 64) for chosen in combinations(masks, spare_groups)]
    cells = F.explode(F.array(*[
        F.struct(F.lit(i).alias("choice"), F.col("counts").bitwiseAND(F.lit(mask)).alias("cell")) for i, mask in enumerate(signed)
    ]))
    return prints.withColumn("counts", _segment_counts(F.col("fingerprint"))).select("fingerprint", cells.alias("at")).select("at.*", "fingerprint")


def block_pairs(cells: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``cells`` with a ``pair`` number: the fingerprints that one task compares share cell and pair.

    Cells of up to ``block_rows`` have one pair.  Larger ones are dealt into blocks by hash, and each
    two blocks are a pair, so every two fingerprints of a cell meet and no task takes a whole large cell.
    """
    large = cells.groupBy("choice", "cell").count().filter(F.col("count") > block_rows).select(
        "choice", "cell", F.ceil(F.col("count") / block_rows).alias("blocks")
    )
    block = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda other: other != F.col("block"))
    pairs = F.transform(others, lambda other: F.least(other, "block") * F.col("blocks") + F.greatest(other, "block"))
    # Written first, so that the join is planned by the number of large cells.
    return cells.join(written(large, "large-cells"), ["choice", "cell"], "left").withColumn("block", block).select(
        "choice", "cell", F.explode(F.coalesce(pairs, F.array(F.lit(0).cast("long")))).alias("pair"), "fingerprint"
    )


def link_cell(values: np.ndarray, max_bits: int) -> np.ndarray:
    """Links that join all fingerprints of one cell that chains of close pairs connect.

    Compares in blocks and returns one link for each fingerprint at most, so neither memory nor
    output grows with the number of close pairs.
    """
    values = np.sort(values)
    counts = (values & 0x5555555555555555) + (values >> np.uint64(1) & 0x5555555555555555)
    root = np.arange(len(values))
    step = max(1, COMPARED_AT_ONCE // len(values))
    for at in range(0, len(values), step):
        apart = counts[at : at + step, None] ^ counts[None, at:]
        # Counts are 0, 1 or 2: they differ by two only where the upper bit differs and the lower doesn't.
        two = apart >> np.uint64(1) & ~apart & 0x5555555555555555
        left, right = np.nonzero(np.bitwise_count(apart & 0x5555555555555555) + 2 * np.bitwise_count(two) <= max_bits)
        left, right = left + at, right + at
        close = (left < right) & (np.bitwise_count(values[left] ^ values[right]) <= max_bits)
        left, right = left[close], right[close]
        while len(left):
            a, b = root[left], root[right]
            open_ = a != b
            left, right, a, b = left[open_], right[open_], a[open_], b[open_]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root[root] != root).any():
                root = root[root]
    linked = np.nonzero(root != np.arange(len(values)))[0]
    return np.stack([values[linked], values[root[linked]]])


def close_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints that connect all pairs within ``max_bits``."""
    cells = block_pairs(grid_cells(prints, max_bits))

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows come sorted by cell and pair; a pair may span batches."""
        kept = None
        for rows in batches:
            rows = rows if kept is None else pd.concat([kept, rows], ignore_index=True)
            keys = [rows[name].to_numpy() for name in ("choice", "cell", "pair")]
            edges = np.flatnonzero(np.r_[True, np.logical_or.reduce([key[1:] != key[:-1] for key in keys]), True])
            kept = rows.iloc[edges[-2] :]
            yield from linked(rows["fingerprint"].to_numpy(), edges[:-1])
        if kept is not None:
            yield from linked(kept["fingerprint"].to_numpy(), np.array([0, len(kept)]))

    def linked(values: np.ndarray, edges: np.ndarray) -> Iterator[pd.DataFrame]:
        found = [
            link_cell(values[edges[i] : edges[i + 1]].view(np.uint64), max_bits) for i in np.flatnonzero(np.diff(edges) > 1)
        ]
        if found:
            a, b = np.concatenate(found, axis=1).view(np.int64)
            yield pd.DataFrame({"a": a, "b": b})

    return (
        cells.repartition("choice", "cell", "pair").sortWithinPartitions("choice", "cell", "pair")
        .mapInPandas(links, "a long, b long").distinct()
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """The near-duplicate group of every document.

    ``docs`` needs ``doc_id`` and ``text``.  Documents link when their fingerprints differ in at most
    ``max_bits`` bits, and groups are what chains of links reach.  Texts without words (null, empty)
    have fingerprint 0 and link like any other.  Equal fingerprints are merged first, so a large
    group of copies costs no more than one document.

    Returns ``doc_id``, ``fingerprint`` (signed long), ``component_id``, the group's smallest
    ``doc_id`` (null ids are ignored unless there is no other), and ``text_hash``, one row for each
    row of ``docs``.
    """
    marked = written(fingerprints(docs, shingle_words), "fingerprints")
    distinct = written(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = components(close_links(distinct.select("fingerprint"), max_bits))
    rooted = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    firsts = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = written(rooted.join(firsts, "root").select(F.col("fingerprint").alias("of"), "component_id", "root"), "groups")
    return marked.join(groups, F.col("fingerprint") == F.col("of")).select(
        "doc_id", "fingerprint", "component_id", "text_hash", "root"
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest ``doc_id``, null last.

    Where that id is repeated within its group, the row with the smallest text hash stays.  An empty table
    stays empty.
    """
    row = F.struct(F.col("doc_id").isNull().alias("without_id"), "doc_id", "text_hash")
    kept = near_duplicates(docs, shingle_words, max_bits).groupBy("root").agg(F.min(row).alias("kept")).select(
        F.xxhash64("kept.doc_id").alias("_id_hash"), F.col("kept.text_hash").alias("_text_hash")
    )
    keys = ["_id_hash", "_text_hash"]
    hashed = docs.select(
        F.struct("*").alias("_row"), F.xxhash64(F.col("doc_id").cast("long")).alias("_id_hash"), F.xxhash64("text").alias("_text_hash")
    )
    unique = hashed.join(written(kept, "kept-rows"), keys, "left_semi").dropDuplicates(keys)
    return unique.select(*[F.col("_row")[name].alias(name) for name in docs.columns])


def hex_groups(groups: DataFrame) -> DataFrame:
    """Near-duplicate groups with fingerprints as 16 lower-case hexadecimal digits."""
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
