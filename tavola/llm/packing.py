"""Packing documents into training sequences of power-of-two length.

Each document's tokens are cut into full pieces of the longest length and, for the rest, one piece
for each binary digit of what remains.  Every piece is a sequence of its own: no sequence holds two
documents, none needs padding, and sequences of equal length form the buckets a trainer draws
batches from.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.llm.tokens import text_encoder
from tavola.llm.work import text_batches

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long"
#: A sequence's id holds its length's exponent, then the task that cut it, then its number there.
LENGTH_SHIFT, TASK_SHIFT = 57, 33


def piece_lengths(tokens: int, longest: int) -> list[int]:
    """Lengths of a document's pieces, longest first: all powers of two, adding up to ``tokens``."""
    full, rest = divmod(tokens, longest)
    return [longest] * full + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def pack_by_length(
    docs: DataFrame, tokenizer: str, end_id: int = 1, longest: int = 2048, control_strings: bool = False
) -> DataFrame:
    """Sequences of the documents' tokens, each of a power-of-two length up to ``longest``.

    ``docs`` needs ``doc_id`` and ``text``; ``tokenizer`` is the text of a tokenizer file.  Each
    document ends with ``end_id``, so a null or empty text gives one sequence of one token.  Repeated
    rows are packed as often as they come; an empty table gives no sequences.  A control string that a
    text spells is ordinary text, unless ``control_strings`` turns it into its id.

    Returns one row per piece: ``doc_id``, ``start`` (the document's tokens before it), ``length``,
    ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` (always 0,
    as a piece fills its sequence).  The ids are numbers within buckets of equal length: ordered by id,
    all sequences of one length stand together, and each task numbers its own of that length without gaps.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")
    spark = docs.sparkSession
    text_batches(spark)
    spec = spark.sparkContext.broadcast(tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, kind = text_encoder(spec.value, control_strings), pa.schema(
            [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64())]
        )
        task, numbers = TaskContext.get().partitionId() << TASK_SHIFT, Counter()
        for batch in batches:
            rows: list[tuple] = []
            held = 0
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encoder.encode(text.as_py()), encoder.dtype.type(end_id)).astype("<u4").tobytes()
                tokens, start = len(ids) // 4, 0
                for length in piece_lengths(tokens, longest):
                    rows.append((doc, start, length, ids[4 * start : 4 * (start + length)], tokens, (length.bit_length() - 1 << LENGTH_SHIFT) + task + numbers[length]))
                    numbers[length] += 1
                    start += length
                held += len(ids)
                if held > 8_000_000:
                    yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), kind)], schema=kind)
                    rows, held = [], 0
            if rows:
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), kind)], schema=kind)

    pieces = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)
    return pieces.withColumn("offset", F.lit(0).cast("long"))


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write sequences with one folder per length, from which a trainer draws equal-length batches."""
    sequences.write.partitionBy("length").parquet(path)


def read_buckets(spark: SparkSession, path: str) -> DataFrame:
    """The sequences that ``write_buckets`` wrote; a filter on ``length`` reads that length's folder alone."""
    schema = f"{PIECES}, offset long"
    return spark.read.schema(schema).parquet(path).select(*[field.split()[0] for field in schema.split(", ")])


def piece_digests(sequences: DataFrame) -> DataFrame:
    """Packed pieces with a checksum in place of their ids."""
    return sequences.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
