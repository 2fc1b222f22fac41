"""Value checks used by event decoding, validation and audits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hyphenated UUID text, either case.
UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"
# RFC 3339 date-time: date, 'T', time with optional fraction, then 'Z' or a numeric offset.
RFC3339_PATTERN = r"^\d{4}-\d{2}-\d{2}[Tt]\d{2}:\d{2}:\d{2}(\.\d+)?([Zz]|[+-]\d{2}:\d{2})\z"
# An address: no blanks, one '@', a non-empty local part, then dot-separated labels
# of letters, digits and hyphens.
EMAIL_PATTERN = r"^[^@\s\p{Z}\x85]+@[\p{L}\p{Nd}-]+(\.[\p{L}\p{Nd}-]+)*\z"
# Money as text: a plain number, without blanks around it.
MONEY_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"

# Largest amount a decimal(10,2) money column holds.
MAX_MONEY = "99999999.99"


def is_true(condition: Column) -> Column:
    """Null-safe truth: a null condition counts as false."""
    return F.coalesce(condition, F.lit(False))


def is_uuid(col: Column) -> Column:
    return is_true(col.rlike(UUID_PATTERN))


def is_email(col: Column) -> Column:
    return is_true(col.rlike(EMAIL_PATTERN))


def rfc3339_to_timestamp(text: Column) -> Column:
    """Parse RFC 3339 text to a UTC timestamp truncated to microseconds; null if malformed."""
    return F.when(is_true(text.rlike(RFC3339_PATTERN)), F.upper(text).try_cast("timestamp"))
