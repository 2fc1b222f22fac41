"""The corpus operators over the tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.llm import byte_pairs, language, lexical, licenses, mixing, packing, quality, simhash, token_files, topk, web_text, whitening
from tavola.llm.tokens import tokenizer_file
from tavola.session import new_work_folder

BYTE_BPE = "byte_bpe_50k.json"
MANY_LANGUAGES = "byte_bpe_multi_50k.tiktoken"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors most similar to every twentieth one."""
    return topk.similar_vectors(_table(spark, folder, "embeddings"))


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to a token folder and list what it then holds."""
    path = new_work_folder(spark, "corpus/tokens")
    token_files.write_tokens(_table(spark, folder, "documents"), path, tokenizer_file(BYTE_BPE), control_strings=True)
    return token_files.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return licenses.scan_licences(_table(spark, folder, "documents")).drop("places")


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return web_text.extract_articles(_table(spark, folder, "pages"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, and whether training left it out."""
    return language.identify_with_own_labels(_table(spark, folder, "documents"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences."""
    packed = packing.pack_by_length(_table(spark, folder, "documents"), tokenizer_file(BYTE_BPE), control_strings=True)
    return packing.piece_digests(packed)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return quality.quality_report(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The words that the mix takes from every document."""
    return mixing.taken_words(_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return simhash.hex_groups(simhash.near_duplicates(_table(spark, folder, "documents")))


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that best match the words of every benchmark item."""
    return lexical.rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector on the eight strongest components, scaled to variance one."""
    return whitening.whitened_embeddings(_table(spark, folder, "embeddings"))


def token_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token ids and what they decode to, as digests."""
    return byte_pairs.round_trip_digests(_table(spark, folder, "documents"), tokenizer_file(MANY_LANGUAGES))
