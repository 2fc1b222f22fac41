"""The message bus as a DataFrame: read from the earliest offset, publish keyed JSON.

Two transports share one fixed message schema (key, value, topic, partition,
offset, timestamp): a Kafka cluster, or Parquet files holding captured
messages.  Read as a batch the files give a replay; read as a stream they
give the same rows in micro-batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.session import ensure_utc
from tavola.sources.schemas import BUS_MESSAGES

MESSAGE_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp"]


def read_events(
    spark: SparkSession,
    source: str,
    topics: Sequence[str],
    *,
    streaming: bool = False,
    kafka_servers: str | None = None,
    max_files_per_trigger: int | None = None,
    distinct: bool = True,
) -> DataFrame:
    """Messages of ``topics`` from the earliest offset.

    ``source`` is a folder or file of captured messages; with ``kafka_servers``
    it is ignored and the topics are read from Kafka instead.  One row is kept
    per (topic, partition, offset), since a capture can hold a message twice; a
    stream remembers the keys it has seen for that.  ``distinct=False`` skips it
    for consumers that deduplicate themselves.  Nothing is decoded or dropped here.
    """
    ensure_utc(spark)
    if kafka_servers:
        reader = spark.readStream if streaming else spark.read
        df = (
            reader.format("kafka")
            .option("kafka.bootstrap.servers", kafka_servers)
            .option("subscribe", ",".join(topics))
            .option("startingOffsets", "earliest")
            .load()
            .select(*MESSAGE_COLUMNS)
        )
    elif streaming:
        from tavola.sources.store import stream_parquet

        df = stream_parquet(spark, source, BUS_MESSAGES, max_files_per_trigger)
    else:
        df = spark.read.schema(BUS_MESSAGES).parquet(source)
    df = df.filter(F.col("topic").isin(*topics))
    if distinct:
        df = df.dropDuplicates(["topic", "partition", "offset"])
    return df


def write_events(events: DataFrame, sink: str, *, kafka_servers: str | None = None) -> None:
    """Publish ``topic``, ``key`` and ``value`` rows.

    To Kafka the key and value go as UTF-8 bytes with Snappy compression;
    otherwise they are appended as Parquet message files under ``sink``.
    """
    out = events.select(
        "topic",
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
    )
    if kafka_servers:
        (out.write.format("kafka").option("kafka.bootstrap.servers", kafka_servers)
         .option("kafka.compression.type", "snappy").save())
    else:
        out.write.mode("append").parquet(sink)
