"""Wire formats: money as text with two decimals, times as RFC 3339 UTC, JSON with nulls kept."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

JSON_OPTIONS = {"ignoreNullFields": "false"}


def money_text(col: Column | str) -> Column:
    """Exact decimal text such as ``12.50`` (null stays null)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("decimal(10,2)").cast("string")


def rfc3339_text(col: Column | str) -> Column:
    """``2026-03-02T07:00:50.404763Z`` in UTC, microseconds kept (session must be UTC)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")


def to_json_text(struct: Column) -> Column:
    """JSON text of a struct with null fields written as ``null``."""
    return F.to_json(struct, JSON_OPTIONS)


def month_of(col: Column | str) -> Column:
    """``yyyyMM`` of a timestamp as an integer (UTC session)."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.year(c) * 100 + F.month(c)).cast("int")
