"""Work tables and batch sizes shared by the corpus operators."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tavola.session import new_work_folder

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


@contextmanager
def setting(spark: SparkSession, key: str, value: str):
    """Hold one session setting for the duration of a block."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def written(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared work folder and read it back.

    This cuts the lineage: later steps restart from files every executor can read, whichever
    executors are lost.  The shuffle files of the write are dropped as soon as it has ended.
    """
    path = new_work_folder(df.sparkSession, f"corpus/{name}")
    with setting(df.sparkSession, SHUFFLE_CLEANUP, "true"):
        df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_batches(spark: SparkSession) -> None:
    """Keep the batches handed to Python small when texts are long: at most 16 MB or 2,000 rows."""
    if int(spark.conf.get(BATCH_ROWS)) > 2000:
        spark.conf.set(BATCH_ROWS, "2000")
    spark.conf.set(BATCH_BYTES, "16m")
