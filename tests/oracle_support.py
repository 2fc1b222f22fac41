"""Run reference SQL in DuckDB over a table folder and compare rows with a Spark result."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timezone
from decimal import Decimal
from pathlib import Path

import duckdb

from tavola.sources.schemas import TABLES


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def normalize(value):
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, Decimal):
        return value.normalize() if value == value else value
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(normalize(v) for v in value)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def diff(spark_df, sql: str, folder: str, limit: int = 5) -> list[str]:
    cols, expected = duckdb_rows(sql, folder)
    missing = [c for c in cols if c not in spark_df.columns]
    if missing or len(cols) != len(spark_df.columns):
        return [f"columns differ: sql {cols} vs spark {spark_df.columns}"]
    got = Counter(tuple(normalize(v) for v in r) for r in spark_df.select(*cols).collect())
    want = Counter(tuple(normalize(v) for v in r) for r in expected)
    problems = []
    for row in list((got - want).elements())[:limit]:
        problems.append(f"only in spark: {row}")
    for row in list((want - got).elements())[:limit]:
        problems.append(f"only in sql:   {row}")
    return problems
