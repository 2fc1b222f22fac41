"""Newline-delimited JSON in and out, with fixed schemas and exact money."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructField, StructType

from tavola.session import ensure_utc

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
CORRUPT = "_corrupt_record"


def _as_text_schema(schema: StructType) -> StructType:
    """Money read as text first, so a number or a string both parse exactly."""
    return StructType([
        StructField(f.name, StringType() if isinstance(f.dataType, DecimalType) else f.dataType, True) for f in schema
    ])


def export_ndjson(df: DataFrame, path: str) -> None:
    """One JSON object per row: every column present, nulls as ``null``, money as text
    with all its decimals, times as RFC 3339 UTC with microseconds."""
    ensure_utc(df.sparkSession)
    cols = [F.col(f.name).cast("string").alias(f.name) if isinstance(f.dataType, DecimalType) else F.col(f.name)
            for f in df.schema]
    (df.select(*cols).write.mode("overwrite").option("ignoreNullFields", "false")
     .option("timestampFormat", TIMESTAMP_FORMAT).json(path))


def read_ndjson(spark: SparkSession, path: str, schema: StructType, required: list[str]) -> tuple[DataFrame, DataFrame]:
    """Parse lines with a fixed schema (nothing inferred).

    Returns (rows, rejected): a line is rejected when it does not parse, when a
    value does not fit its type, or when a ``required`` field is null.
    """
    ensure_utc(spark)
    text_schema = _as_text_schema(schema).add(StructField(CORRUPT, StringType(), True))
    raw = (spark.read.schema(text_schema).option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT)
           .option("timestampFormat", TIMESTAMP_FORMAT).json(path))
    typed = raw.select(
        *[F.col(f.name).try_cast(f.dataType).alias(f.name) if isinstance(f.dataType, DecimalType)
          else F.col(f.name) for f in schema],
        F.col(CORRUPT),
        *[F.col(f.name).isNotNull().alias(f"_given_{f.name}") for f in schema if isinstance(f.dataType, DecimalType)],
    )
    bad = F.col(CORRUPT).isNotNull()
    for f in schema:
        if f.name in required:
            bad = bad | F.col(f.name).isNull()
        if isinstance(f.dataType, DecimalType):
            bad = bad | (F.col(f"_given_{f.name}") & F.col(f.name).isNull())
    marked = typed.withColumn("_bad", bad)
    rows = marked.filter(~F.col("_bad")).select(*[f.name for f in schema])
    rejected = marked.filter(F.col("_bad")).select(F.col(CORRUPT).alias("line"))
    return rows, rejected


def load_ndjson(spark: SparkSession, path: str, table_path: str, schema: StructType, required: list[str],
                partition_by: tuple[str, ...] = ()) -> tuple[DataFrame, int]:
    """Append the valid lines of ``path`` to the Parquet table at ``table_path``.

    Empty input appends nothing.  Returns (the table read back, rejected line count).
    """
    from tavola.sources.store import is_finished

    rows, rejected = read_ndjson(spark, path, schema, required)
    rejected_count = rejected.count()
    writer = rows.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if rows.limit(1).count() > 0 or not is_finished(spark, table_path):
        writer.parquet(table_path)
    return spark.read.schema(schema).parquet(table_path), rejected_count

