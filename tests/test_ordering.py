"""Skew-safe ordering helpers give the same answers as plain whole-group windows."""

import random
from datetime import datetime, timedelta

from pyspark.sql import Window
from pyspark.sql import functions as F

from tavola.functions.ordering import latest_in_group, number_rows, previous_in_group

T0 = datetime(2026, 3, 2, 0, 0)


def _rows(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(400):
        group = "hot" if i % 3 else rnd.choice(["a", "b", None])
        ts = None if i % 97 == 0 else T0 + timedelta(minutes=rnd.randint(0, 60 * 30))
        rows.append((group, ts, i, f"v{i}"))
    return spark.createDataFrame(rows, "g string, ts timestamp, seq bigint, v string")


def test_previous_in_group_equals_lag(spark):
    df = _rows(spark)
    w = Window.partitionBy("g").orderBy(F.col("ts").asc_nulls_last(), F.col("seq").asc_nulls_last())
    expected = {r["seq"]: r["p"] for r in df.withColumn("p", F.lag("v").over(w)).collect()}
    got = {r["seq"]: r["p"] for r in previous_in_group(df, ["g"], "ts", ["ts", "seq"], F.col("v"), out="p").collect()}
    assert got == expected


def test_number_rows_equals_row_number(spark):
    df = _rows(spark)
    w = Window.partitionBy("g").orderBy(F.col("ts").desc_nulls_last(), F.col("seq").asc())
    expected = {r["seq"]: r["position"] for r in df.withColumn("position", F.row_number().over(w)).collect()}
    got = {r["seq"]: r["position"] for r in number_rows(df, ["g"], "ts", ["seq"]).collect()}
    assert got == expected
    oldest_first = Window.partitionBy("g").orderBy(F.col("ts").asc_nulls_last(), F.col("seq").asc())
    expected = {r["seq"]: r["position"] for r in df.withColumn("position", F.row_number().over(oldest_first)).collect()}
    got = {r["seq"]: r["position"] for r in number_rows(df, ["g"], "ts", ["seq"], newest_first=False).collect()}
    assert got == expected


def test_latest_in_group_agrees_with_one_scan(spark):
    pick = random.Random(11)
    rows = [(i, pick.choice("ab"), pick.randint(-50, 50), pick.choice([None, i])) for i in range(400)]
    df = spark.createDataFrame(rows, "seq int, g string, at long, v int")
    got = {r.seq: r.newest for r in latest_in_group(df, ["g"], "at", ["seq"], F.col("v"), bucket_width=7, out="newest").collect()}
    for group in "ab":
        newest = None
        for seq, _, _, value in sorted((r for r in rows if r[1] == group), key=lambda r: (r[2], r[0])):
            newest = newest if value is None else value
            assert got[seq] == newest
