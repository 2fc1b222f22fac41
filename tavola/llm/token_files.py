"""Token ids in compact binary files.

Ids are replaced by their rank among all documents' ids, most frequent first, so most fit one byte.
A rank takes one to four bytes; how many stands apart, in control bytes of four two-bit codes.  That
lets numpy decode a whole block at once: a table gives the lengths behind each control byte, their
running sum the place of each rank, and another table the id.

A token folder holds ``ranks`` (one row for each id in use) and ``blocks``: folders ``shard=N`` in
ascending order of ``doc_id``, whose rows are numbered blocks of documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext

from tavola.llm.tokens import text_encoder
from tavola.llm.work import SHUFFLE_CLEANUP, setting, text_batches, written

TOKENS_IN_BLOCK = 250_000
#: The four lengths (1 to 4 bytes) behind each control byte, and the bits that a rank of each length uses.
LENGTHS = np.array([[(c >> 2 * i & 3) + 1 for i in range(4)] for c in range(256)], np.uint8)
USED_BITS = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], np.uint32)


def encode_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit ranks."""
    ranks = ranks.astype("<u4")
    lengths = 1 + (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    codes = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    codes[: len(ranks)] = lengths - 1
    codes = codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)
    used = np.arange(4, dtype=np.uint8) < lengths[:, None]
    return np.bitwise_or.reduce(codes, axis=1).astype(np.uint8).tobytes(), ranks.view(np.uint8).reshape(-1, 4)[used].tobytes()


def decode_ranks(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` ranks behind control and data bytes."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:count]
    ends = np.cumsum(lengths, dtype=np.int64)
    # Four bytes from every place on, overlapping; what belongs to later ranks is masked out.
    padded = data + bytes(4)
    windows = np.ndarray(len(data) + 1, "<u4", padded, strides=(1,))
    return windows[ends - lengths] & USED_BITS[lengths]


def _token_blocks(docs: DataFrame, tokenizer: str, end_id: int, control_strings: bool) -> DataFrame:
    """Documents in order of ``doc_id``, encoded and gathered into blocks numbered within each shard."""
    text_batches(docs.sparkSession)
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer)
    kind = pa.schema([
        ("shard", pa.int32()), ("block", pa.int32()), ("start", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
        ("n_tokens", pa.list_(pa.int64())), ("ids", pa.binary()),
    ])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = text_encoder(spec.value, control_strings), TaskContext.get().partitionId()
        docs_held: list[int] = []
        ids_held: list[np.ndarray] = []
        number = start = held = 0

        def block() -> pa.RecordBatch:
            row = [shard, number, start, docs_held, [len(x) for x in ids_held], np.concatenate(ids_held).tobytes()]
            return pa.record_batch([pa.array([x], field.type) for x, field in zip(row, kind)], schema=kind)

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                docs_held.append(doc)
                ids_held.append(np.append(encoder.encode(text.as_py()), encoder.dtype.type(end_id)))
                held += len(ids_held[-1])
                if held >= TOKENS_IN_BLOCK:
                    yield block()
                    number, start, held, docs_held, ids_held = number + 1, start + held, 0, [], []
        if docs_held:
            yield block()

    rows = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("tie"))
    ordered = rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "text")
    return ordered.mapInArrow(
        encode, "shard int, block int, start long, doc_ids array<long>, n_tokens array<long>, ids binary"
    )


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2, control_strings: bool = False) -> None:
    """Write the token ids of all documents to a token folder at ``path``.

    ``docs`` needs ``doc_id`` and ``text``; ``tokenizer`` is the text of a tokenizer file.  ``end_id``
    follows each document, so a null or empty text gives one id.  Rows repeating a ``doc_id`` stand
    next to each other, null ids first.  An empty table gives an empty folder of the same format.
    A control string that a text spells is ordinary text, unless ``control_strings`` turns it into its id.
    """
    spark = docs.sparkSession
    blocks = written(_token_blocks(docs, tokenizer, end_id, control_strings), "token-blocks", compression="zstd")
    width = "<u2" if text_encoder(tokenizer).dtype.itemsize == 2 else "<u4"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch.column(0):
                found = np.bincount(np.frombuffer(ids.as_py(), width))
                totals = np.pad(totals, (0, max(0, len(found) - len(totals))))
                totals[: len(found)] += found
        used = np.flatnonzero(totals)
        yield pa.record_batch([pa.array(used), pa.array(totals[used])], names=["id", "n"])

    # As many rows as the vocabulary has ids in use.
    counts = blocks.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = counts.sort_values(["n", "id"], ascending=[False, True], ignore_index=True)
    ranks = spark.createDataFrame(
        [(i, int(x), int(n)) for i, (x, n) in enumerate(zip(counts["id"], counts["n"]))], "rank long, id long, n long"
    )
    ranks.coalesce(1).write.parquet(f"{path}/ranks")
    rank_of = np.zeros(int(counts["id"].max()) + 1 if len(counts) else 1, np.uint32)
    rank_of[counts["id"].to_numpy(int)] = np.arange(len(counts))
    shared = spark.sparkContext.broadcast(rank_of)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coded = [encode_ranks(shared.value[np.frombuffer(ids.as_py(), width)]) for ids in batch.column("ids")]
            control, data = (pa.array([x[i] for x in coded], pa.binary()) for i in (0, 1))
            yield pa.record_batch([*batch.columns[:-1], control, data], names=[*batch.schema.names[:-1], "control", "data"])

    # A shard begins after all tokens of those before it: one sum for each shard.
    sizes = blocks.groupBy("shard").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b)).alias("size"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("shard_start"))
    placed = blocks.join(F.broadcast(starts), "shard").select(
        "shard", "block", (F.col("start") + F.col("shard_start")).alias("start"), "doc_ids", "n_tokens", "ids"
    )
    packed = placed.mapInArrow(
        pack, "shard int, block int, start long, doc_ids array<long>, n_tokens array<long>, control binary, data binary"
    )
    with setting(spark, SHUFFLE_CLEANUP, "true"):
        packed.write.partitionBy("shard").parquet(f"{path}/blocks")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """All documents of a token folder: ``doc_id``, ``start`` (ids before it), ``n_tokens`` and ``ids``
    (little-endian unsigned 32-bit)."""
    ranks = spark.read.parquet(f"{path}/ranks").toPandas().sort_values("rank")
    shared = spark.sparkContext.broadcast(ranks["id"].to_numpy(np.uint32))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                start, docs, sizes, control, data = (column[row].as_py() for column in batch.columns)
                ends = np.cumsum(sizes)
                ids = shared.value[decode_ranks(control, data, int(ends[-1]))].astype("<u4").tobytes()
                begins = ends - sizes
                yield pa.record_batch([
                    pa.array(docs, pa.int64()), pa.array(start + begins), pa.array(sizes, pa.int64()),
                    pa.array([ids[4 * a : 4 * b] for a, b in zip(begins, ends)], pa.binary()),
                ], names=["doc_id", "start", "n_tokens", "ids"])

    schema = "block int, start long, doc_ids array<long>, n_tokens array<long>, control binary, data binary, shard int"
    blocks = spark.read.schema(schema).parquet(f"{path}/blocks").select("start", "doc_ids", "n_tokens", "control", "data")
    return blocks.mapInArrow(unpack, "doc_id long, start long, n_tokens long, ids binary")
