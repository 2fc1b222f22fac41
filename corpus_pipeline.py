"""From raw documents to training sequences.

Documents pass five stages: texts in no language go, texts of poor quality go, one document of each
near-duplicate group stays, the sources are mixed to their target weights, and the result is packed
into sequences.  Each stage is written to shared storage before the next one reads it, so a lost
executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tavola.llm import language, mixing, packing, quality, simhash
from tavola.llm.queries import BYTE_BPE
from tavola.llm.tokens import tokenizer_file
from tavola.llm.work import written
from tavola.session import new_work_folder


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return language.keep_known_languages(docs)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return quality.keep_good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return packing.pack_by_length(docs, tokenizer_file(BYTE_BPE))


STAGES = [
    ("language identification", identify_language),
    ("quality rules", apply_quality_rules),
    ("near-duplicates", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``; the sequences are written by length."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    path = new_work_folder(spark, "corpus/sequences")
    packing.write_buckets(STAGES[-1][1](spark, docs, folder), path)
    return packing.read_buckets(spark, path)
