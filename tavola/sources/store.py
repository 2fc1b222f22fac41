"""Idempotent table writes on shared storage.

Four ways to make a rerun harmless:

* ``write_once``: a folder whose commit marker exists is finished and skipped,
  so a restarted job only produces the outputs it had not committed.
* ``append_new``: only keys absent from the folder are appended, so running a
  job twice on the same input adds nothing.
* ``write_snapshot``: a rewritten table is a new, complete snapshot; readers of
  ``latest_snapshot`` switch to it once it is committed.
* ``write_batch``: a batch owns one ``batch_id`` partition and rewriting it
  replaces exactly that partition, so a retried batch never doubles rows.

A write that is stopped while it commits may leave some of its files behind.
``append_new`` counts their rows as written and adds the missing ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SUCCESS_MARKER = "_SUCCESS"
#: Ids in hexadecimal make up much of most tables; unlike Snappy, this halves them.
COMPRESSION = "zstd"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def stream_parquet(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files at ``path``: a folder, or one file (read as its folder
    filtered to that file name, since a file stream source watches a folder)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    parent, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(parent or ".")


def is_finished(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path.rstrip('/')}/{SUCCESS_MARKER}")


def has_data(spark: SparkSession, path: str) -> bool:
    """Whether any Parquet file lies under ``path``, with or without a commit marker."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return False
    files = fs.listFiles(p, True)
    while files.hasNext():
        file = files.next().getPath().toString()
        if file.endswith(".parquet") and "/_temporary/" not in file:
            return True
    return False


def _numbers(spark: SparkSession, path: str, name: str) -> list[int]:
    """Numbers of the folders ``name=<number>`` under ``path``, smallest first, finished or not."""
    fs, p = _fs_path(spark, path)
    folders = [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []
    return sorted(int(f.removeprefix(f"{name}=")) for f in folders if f.startswith(f"{name}="))


def committed_numbers(spark: SparkSession, path: str, name: str) -> list[int]:
    """Numbers of the finished folders ``name=<number>`` under ``path``, smallest first."""
    return [n for n in _numbers(spark, path, name) if is_finished(spark, f"{path.rstrip('/')}/{name}={n}")]


def next_number(spark: SparkSession, path: str, name: str) -> int:
    """A number beyond those of all folders ``name=<number>`` under ``path``."""
    return max(_numbers(spark, path, name), default=-1) + 1


def data_files(spark: SparkSession, path: str, name: str) -> dict[int, list[int]]:
    """The bytes of the Parquet files in each folder ``name=<number>`` under ``path``."""
    fs, _ = _fs_path(spark, path)
    found = {}
    for number in _numbers(spark, path, name):
        files = fs.listStatus(_fs_path(spark, f"{path.rstrip('/')}/{name}={number}")[1])
        sizes = [f.getLen() for f in files if f.getPath().getName().endswith(".parquet")]
        if sizes:
            found[number] = sizes
    return found


def write_snapshot(df: DataFrame, path: str) -> None:
    """Write ``df`` as the table's next snapshot; earlier ones stay until someone removes them."""
    number = max(committed_numbers(df.sparkSession, path, "snapshot"), default=-1) + 1
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/snapshot={number}")


def latest_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The newest committed snapshot of the table at ``path``."""
    numbers = committed_numbers(spark, path, "snapshot")
    if not numbers:
        raise FileNotFoundError(f"no committed snapshot under {path}")
    return spark.read.parquet(f"{path.rstrip('/')}/snapshot={numbers[-1]}")


def read_folder(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def write_once(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> bool:
    """Write ``df`` unless ``path`` already holds a committed result; True when written."""
    spark = df.sparkSession
    if is_finished(spark, path):
        return False
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return True


def append_new(df: DataFrame, path: str, keys: Sequence[str], partition_by: Sequence[str] = ()) -> DataFrame:
    """Append the rows whose ``keys`` are not yet in ``path``; returns the appended rows' plan."""
    spark = df.sparkSession
    fresh = df
    if has_data(spark, path):
        existing = read_folder(spark, path).select(*keys).distinct()
        fresh = df.join(existing, list(keys), "left_anti")
    writer = fresh.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return fresh


def write_batch(df: DataFrame, path: str, batch_id: str | int, partition_by: Sequence[str] = ()) -> None:
    """Replace the ``batch_id`` partition of ``path`` with ``df`` (dynamic partition overwrite)."""
    out = df.withColumn("batch_id", F.lit(str(batch_id)))
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, "batch_id")
        .parquet(path)
    )


def materialized(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the session's checkpoint folder and read it back.

    Used where one costly intermediate feeds several branches of a plan.
    """
    from tavola.session import new_work_folder

    spark = df.sparkSession
    path = new_work_folder(spark, name)
    df.write.parquet(path, compression=COMPRESSION)
    return spark.read.schema(df.schema).parquet(path)
