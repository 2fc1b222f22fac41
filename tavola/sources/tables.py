"""Typed scans of the operational tables, logs and the bus snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tavola.session import ensure_utc
from tavola.sources.schemas import TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of ``folder`` with its fixed schema (nothing inferred).

    Column pruning and filter pushdown still reach the Parquet scan: the schema
    only fixes names and types, and Catalyst reads just the columns a plan uses.
    """
    ensure_utc(spark)
    return spark.read.schema(TABLES[name]).parquet(table_path(folder, name))


class Tables:
    """Lazy accessors for the tables of one input folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)
