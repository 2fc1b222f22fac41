"""Ranked lexical search for many queries at once.

Queries share words, and often whole sets of them.  A document's score is a sum over a query's terms, so
a set that several queries hold is added up once for each document and reused.  Sharing makes a graph:
terms at the bottom, partial sums above them, one node for each query on top.  Documents go through it
in blocks, a level of the graph at a time.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from math import floor, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tavola.llm.work import text_batches, written

#: Terms of all queries searched in one pass over the documents, and so the size of the graph.
TERMS_AT_ONCE = 50_000
#: Sums held at a time: nodes of the graph times documents of a block.
CELLS = 4_000_000
#: Pairs of nodes are counted up to so many places apart, the commonest nodes first.
REACH = 12
#: Letters, digits and all bytes of other scripts make terms; A-Z become small.
_TERM_BYTES = bytes(
    c + 32 if 0x41 <= c <= 0x5A else c if c >= 0x80 or 0x30 <= c <= 0x39 or 0x61 <= c <= 0x7A else 0x20 for c in range(256)
)


def terms_of(text: bytes | None) -> list[bytes]:
    """All terms of a UTF-8 text in order."""
    return text.translate(_TERM_BYTES).split() if text else []


class Sums(NamedTuple):
    """A graph of sums.  Nodes below ``leaves`` are terms; ``levels`` holds for each level its nodes and
    the two nodes that each adds up; ``tops`` is the node of each query."""

    leaves: int
    nodes: int
    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    tops: np.ndarray


def share_sums(queries: Sequence[set[int]], leaves: int) -> Sums:
    """Plan the sums of all ``queries``, which are sets of terms below ``leaves`` and not empty.

    Round by round, the two nodes that most queries hold together become one, each node once a round,
    until no two queries share a pair.  What is left of each query is then added up in pairs.
    """
    held = [set(query) for query in queries]
    made: list[tuple[int, int]] = []
    while True:
        common = Counter(node for query in held for node in query)
        pairs: Counter = Counter()
        for query in held:
            nodes = sorted((node for node in query if common[node] > 1), key=lambda node: (-common[node], node))
            for gap in range(1, REACH):
                pairs.update(zip(nodes, nodes[gap:]))
        merged: dict[int, tuple[int, int]] = {}
        for (a, b), times in sorted(pairs.items(), key=lambda pair: (-pair[1], pair[0])):
            if times > 1 and a not in merged and b not in merged:
                merged[a] = merged[b] = (b, leaves + len(made))
                made.append((a, b))
        if not merged:
            break
        for query in held:
            for a in [node for node in query if node in merged]:
                b, whole = merged[a]
                if a != b and a in query and b in query:
                    query -= {a, b}
                    query.add(whole)
    tops = []
    for query in held:
        rest = sorted(query)
        while len(rest) > 1:
            joined = list(zip(rest[::2], rest[1::2]))
            rest = rest[len(joined) * 2 :] + list(range(leaves + len(made), leaves + len(made) + len(joined)))
            made += joined
        tops.append(rest[0])
    height = [0] * (leaves + len(made))
    levels = defaultdict(list)
    for node, (a, b) in enumerate(made, leaves):
        height[node] = max(height[a], height[b]) + 1
        levels[height[node]].append((node, a, b))
    return Sums(leaves, len(height), [tuple(np.array(levels[i]).T) for i in sorted(levels)], np.array(tops, np.int64))


def _count_terms(documents: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``n`` (all terms) and, for the terms in ``numbers``, their number and occurrences."""
    text_batches(documents.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, times = [], [], []
            for text in batch.column(1).cast(pa.binary()).to_pylist():
                words = terms_of(text)
                counts = Counter(words)
                found = [(numbers[word], counts[word]) for word in numbers.keys() & counts.keys()]
                sizes.append(len(words))
                terms.append([term for term, _ in found])
                times.append([often for _, often in found])
            yield pa.record_batch([
                batch.column(0), pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int32()))
            ], names=["doc_id", "n", "terms", "times"])

    return documents.select(F.col("doc_id").cast("long"), "text").filter("doc_id is not null").mapInArrow(
        count, "doc_id long, n long, terms array<int>, times array<int>")


def _keep_best(found: np.ndarray, k: int) -> np.ndarray:
    """The k best columns (query, score, document) of each query: highest score, then smallest id."""
    found = found[:, np.lexsort((found[2], -found[1], found[0]))]
    starts = np.searchsorted(found[0], found[0], side="left")
    return found[:, np.arange(found.shape[1]) - starts < k]


def _search(counted: DataFrame, sums: Sums, weights: np.ndarray, documents: int, length: int, items: np.ndarray, k: int) -> DataFrame:
    """The k best documents of every input partition for each query."""
    rows_at_once = max(1, CELLS // sums.nodes)

    def scores(sizes: np.ndarray, terms: pa.Array, times: pa.Array) -> np.ndarray:
        """Scores of a block of documents: a row for each query."""
        table = np.zeros((sums.nodes, len(sizes)), np.int64)
        document = np.repeat(np.arange(len(sizes)), terms.value_lengths().to_numpy(zero_copy_only=False))
        term, often = terms.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
        norm = 10 + 90 * sizes * documents // length
        table[term, document] = weights[term] * (10**9 * often // (1000 * often + 8 * norm[document]))
        for nodes, left, right in sums.levels:
            table[nodes] = table[left] + table[right]
        return table[sums.tops]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, least = np.empty((3, 0), np.int64), np.ones(len(items), np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, rows_at_once):
                ids, sizes, terms, times = batch.slice(at, rows_at_once).columns
                table, ids = scores(sizes.to_numpy(), terms, times), ids.to_numpy()
                enough = least
                if len(ids) > k:
                    enough = np.maximum(least, np.partition(table, -k, axis=1)[:, -k])
                query, column = np.nonzero(table >= enough[:, None])
                best = _keep_best(np.concatenate([best, [query, table[query, column], ids[column]]], axis=1), k)
                full = np.flatnonzero(np.bincount(best[0], minlength=len(items)) == k)
                least[full] = best[1][np.searchsorted(best[0], full, side="right") - 1]
        yield pa.record_batch([pa.array(x) for x in (items[best[0]], *best)], names=["item_id", "query", "score", "doc_id"])

    return counted.mapInArrow(search, "item_id long, query long, score long, doc_id long")


def rank_documents(documents: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents with the highest score above 0 for each item.

    ``documents`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; further columns are
    ignored.  Terms are runs of letters and digits, and of any characters beyond ASCII; only A-Z match
    their small forms.  A term counts more the fewer documents hold it and the more often it occurs,
    less so in documents longer than others.

    Rows without an id take no part.  An item whose text is null or has no term of any document gets no
    rows; documents without terms don't count.  Equal scores go by ascending ``doc_id``.  Items repeated
    whole count once; an item id repeated with another text is ranked by itself, and each row of
    ``documents`` is a document.  Empty tables give no rows.

    Items are searched in batches of about ``TERMS_AT_ONCE`` terms, each with one pass over the documents.
    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.
    """
    spark = documents.sparkSession

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = [sorted(set(terms_of(text))) for text in batch.column(1).cast(pa.binary()).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(terms, pa.list_(pa.binary()))], names=["item_id", "terms"])

    asked = items.select(F.col("item_id").cast("long"), "text").dropna().distinct()
    asked = written(asked.mapInArrow(split, "item_id long, terms array<binary>").filter("size(terms) > 0"), "queries")
    batches = -(-(asked.agg(F.sum(F.size("terms"))).first()[0] or 0) // TERMS_AT_ONCE)
    batch_of = F.pmod(F.xxhash64("item_id", "terms"), F.lit(max(batches, 1)))
    ranked = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for number in range(batches):
        queries = asked.filter(batch_of == number).collect()
        if not queries:
            continue
        numbers = {word: i for i, word in enumerate(sorted({bytes(word) for query in queries for word in query.terms}))}
        counted = written(_count_terms(documents, numbers), "term-counts")
        total, length = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
        if not total:
            break
        weights = np.zeros(len(numbers), np.int64)
        for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            weights[row.term] = floor(1000 * log((2 * total + 2) / (2 * row["count"] + 1)))
        sums = share_sums([{numbers[bytes(word)] for word in query.terms} for query in queries], len(numbers))
        found = _search(counted, sums, weights, total, length, np.array([query.item_id for query in queries]), k)
        best = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        placed = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
        ranked = ranked.union(placed.select("item_id", "rank", "doc_id", "score"))
    return ranked
