"""Deterministic ids: the same natural key always yields the same UUID-shaped id,
so replays and reruns agree and no job depends on a random generator."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def stable_id(namespace: str, *parts: Column | str) -> Column:
    """UUID-shaped text from the MD5 of a namespace and the key columns."""
    cols = [F.lit(namespace)] + [
        F.coalesce((F.col(p) if isinstance(p, str) else p).cast("string"), F.lit("\u0000")) for p in parts
    ]
    digest = F.md5(F.concat_ws("\u0001", *cols))
    return F.concat_ws(
        "-",
        F.substring(digest, 1, 8),
        F.substring(digest, 9, 4),
        F.substring(digest, 13, 4),
        F.substring(digest, 17, 4),
        F.substring(digest, 21, 12),
    )
