"""Exact top-k search by inner product, a block of documents at a time.

Documents are stored in ranges of ids; each range is a few blocks, and each block knows the largest
and smallest value of every term.  Their sum, weighted by a query, bounds the score of all documents
of the block.  Blocks with the largest bounds come first, and a query skips those whose bound is
below its k-th score so far: they can't enter the result.  A task passes each query's k-th
score on from range to range, so a whole range may be skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tavola.llm.work import BATCH_ROWS, setting, written

BLOCK_ROWS, BLOCKS_IN_RANGE, QUERIES_AT_ONCE = 512, 8, 4096
INDEX = "width int, size int, ids binary, terms binary"
NOTHING = np.iinfo(np.int64).min
NONE = tuple(np.empty(0, np.int64) for _ in range(3))


def whole_terms(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of each component, or null if the vector or a component is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.when(F.coalesce(finite, F.lit(False)), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _gather(rows: DataFrame, most: int, name: str) -> DataFrame:
    """Write up to ``most`` rows of ``id`` and ``terms`` as one row with a matrix; shorter vectors end in zeros.

    Numbers take as few bytes (``size``) as the largest of the matrix needs, since matrices travel often.
    """

    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, vectors = batch.columns
            lengths = np.diff(vectors.offsets.to_numpy())
            terms = np.zeros((len(ids), lengths.max(initial=0)), np.int64)
            terms[np.arange(terms.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
            kind = np.result_type(*map(np.min_scalar_type, (-1, terms.min(initial=-1), -1 - terms.max(initial=0))))
            yield pa.record_batch([
                pa.array([terms.shape[1]], pa.int32()), pa.array([kind.itemsize], pa.int32()),
                pa.array([ids.to_numpy().astype("<i8").tobytes()]), pa.array([terms.astype(kind.newbyteorder("<")).tobytes()]),
            ], names=["width", "size", "ids", "terms"])

    with setting(rows.sparkSession, BATCH_ROWS, str(most)):
        return written(rows.select("id", "terms").mapInArrow(gathered, INDEX), name)


def _matrix(width: int, size: int, ids: bytes, terms: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Ids and terms of a gathered row."""
    numbers = np.frombuffer(ids, "<i8")
    return numbers, np.frombuffer(terms, f"<i{size}").reshape(len(numbers), width)


def _multiply(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products: in floating point where its 24 or 53 bits suffice, else in integers."""
    largest = [max(int(x.max(initial=0)), -int(x.min(initial=0))) for x in (left, right)]
    bound = largest[0] * largest[1] * left.shape[1]
    kind = np.float32 if bound < 2**24 else np.float64 if bound < 2**53 else np.int64
    return left.astype(kind) @ right.astype(kind).T


def _best(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of each query's k best entries: highest score first, then smallest id."""
    order = np.lexsort((ids, -scores, query))
    starts = np.flatnonzero(np.r_[True, np.diff(query[order]) != 0])
    place = np.arange(len(order)) - np.repeat(starts, np.diff(np.r_[starts, len(order)]))
    return order[place < k]


def _merge(found: tuple, new: tuple, lowest_kept: np.ndarray, k: int) -> tuple:
    """The k best of both for each query; raises ``lowest_kept`` to the k-th score of queries with new entries."""
    changed = np.zeros(len(lowest_kept), bool)
    changed[new[0]] = True
    again = changed[found[0]]
    both = tuple(np.concatenate([x[again], y]) for x, y in zip(found, new))
    best = _best(*both, k)
    both = tuple(x[best] for x in both)
    query, counts = np.unique(both[0], return_counts=True)
    full, last = counts == k, np.cumsum(counts) - 1
    lowest_kept[query[full]] = np.maximum(lowest_kept[query[full]], both[2][last[full]])
    return tuple(np.concatenate([x[~again], y]) for x, y in zip(found, both))


def search_range(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, terms: np.ndarray, k: int, least_score: np.ndarray | None = None
) -> tuple[tuple, np.ndarray]:
    """The k best documents of one range for each query (row of the query, document id, score), and the
    score that documents of other ranges must reach.

    ``least_score`` is what earlier ranges returned as that: lower scores are left out.
    """
    width = max(queries.shape[1], terms.shape[1])
    queries, terms = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (queries, terms))
    blocks = [slice(at, at + BLOCK_ROWS) for at in range(0, len(ids), BLOCK_ROWS)]
    highest, lowest = (np.stack([f(terms[block], axis=0) for block in blocks]) for f in (np.max, np.min))
    bounds = _multiply(np.maximum(queries, 0), highest).astype(np.int64) + _multiply(np.minimum(queries, 0), lowest).astype(np.int64)
    lowest_kept = np.full(len(queries), NOTHING) if least_score is None else least_score.copy()
    parts = [NONE]
    for number in np.argsort(-bounds.mean(axis=0), kind="stable"):
        # Ties with the k-th score still count, for their ids may be smaller.
        rows, block = np.flatnonzero(bounds[:, number] >= lowest_kept), blocks[number]
        if not len(rows):
            continue
        scores = _multiply(queries[rows], terms[block])
        new = np.flatnonzero(lowest_kept[rows] == NOTHING)
        if len(new) and scores.shape[1] > k:
            others = np.where(ids[block] != query_ids[rows[new], None], scores[new], scores.dtype.type(NOTHING))
            if scores.shape[1] >= 16 * k:
                # The k-th of the best of every eight is no higher than the k-th of all, and faster to find.
                others = others[:, : scores.shape[1] // 8 * 8].reshape(len(new), 8, -1).max(axis=1)
            lowest_kept[rows[new]] = np.partition(others, -k, axis=1)[:, -k]
        row, column = np.divmod(np.flatnonzero(scores >= lowest_kept[rows, None].astype(scores.dtype)), scores.shape[1])
        part = rows[row], ids[block][column], scores[row, column].astype(np.int64)
        other = part[1] != query_ids[part[0]]
        part = tuple(x[other] for x in part)
        if len(part[0]) > 4 * k * len(rows):
            # Many copies of one vector: their scores are all alike.
            best = _best(*part, k)
            part = tuple(x[best] for x in part)
        parts.append(part)
    found = _merge(NONE, tuple(map(np.concatenate, zip(*parts))), lowest_kept, k)
    return found, lowest_kept


def top_k(documents: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents with the largest inner product for each query.

    Both tables have a long ``id`` and integer ``terms`` (an array; a shorter one ends in zeros).  Rows
    with a null in either take no part.  A query's own id is no candidate.  Ties go to smaller ids.
    Rows repeated whole count once; an id repeated with other terms is a document, or a query, of its own.

    Returns ``query_id``, ``rank`` from 1, ``id`` and ``score``; fewer than ``k`` rows where there are fewer,
    and none for an empty table.
    """
    spark = documents.sparkSession
    valid = [table.select("id", "terms").dropna().distinct() for table in (documents, queries)]
    ranges = _gather(valid[0].repartitionByRange("id").sortWithinPartitions("id"), BLOCK_ROWS * BLOCKS_IN_RANGE, "ranges")
    asked = _gather(valid[1], QUERIES_AT_ONCE, "queries")
    # Every range meets every batch of queries: ranges are dealt into lanes, and batches go to all lanes.  Each lane
    # also has k results for each query, so there are only as many as keep all cores busy.
    lanes = 2 * spark.sparkContext.defaultParallelism
    dealt = ranges.withColumn("lane", ((F.monotonically_increasing_id() + 5 * F.spark_partition_id()) % lanes).cast("int"))
    sent = asked.select(*[F.col(c).alias(f"q_{c}") for c in asked.columns], F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))).alias("lane"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at_hand = least = query_ids = queries = None
        found = NONE

        def results() -> pa.RecordBatch:
            at, document, score = found
            key = np.array([xxh64_intdigest(query.tobytes()) >> 1 for query in queries], np.int64)
            return pa.record_batch(
                [pa.array(x) for x in (query_ids[at], key[at], document, score)], names=["query_id", "query", "id", "score"]
            )

        for batch in batches:
            for row in range(batch.num_rows):
                values = [column[row].as_py() for column in batch.columns]
                if values[:4] != at_hand:
                    # The ranges of a batch of queries come one after the other.
                    if at_hand:
                        yield results()
                    at_hand, least, found = values[:4], None, NONE
                    query_ids, queries = _matrix(*at_hand)
                new, least = search_range(query_ids, queries, *_matrix(*values[4:]), k, least)
                found = _merge(found, new, least, k)
        if at_hand:
            yield results()

    # Merged, not broadcast, which would leave the ranges in the few tasks that read them.  With many more
    # partitions than lanes, few lanes share one.
    sent, dealt = (table.repartition(16 * lanes, "lane") for table in (sent, dealt))
    pairs = sent.hint("merge").join(dealt, "lane").select(*[f"q_{c}" for c in asked.columns], *asked.columns)
    found = pairs.mapInArrow(search, "query_id long, query long, id long, score long")
    order = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def similar_vectors(embeddings: DataFrame, every: int = 20, k: int = 20, scale: int = 64) -> DataFrame:
    """For each vector whose id is divisible by ``every``, the ``k`` others with the largest inner product."""
    vectors = embeddings.select(F.col("vec_id").cast("long").alias("id"), whole_terms(F.col("embedding"), scale).alias("terms"))
    found = top_k(vectors, vectors.filter(F.col("id") % every == 0), k)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
