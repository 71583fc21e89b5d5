"""Small column helpers: white-space trimming, UTC days, timestamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() treats as white space; field tokens are
# trimmed of exactly these, at both ends.
WHITESPACE_CLASS = (
    "[\\s\\x1c-\\x1f\\u0085\\u00a0\\u1680\\u2000-\\u200a"
    "\\u2028\\u2029\\u202f\\u205f\\u3000]"
)
_TRIM_PATTERN = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"

MICROS_PER_DAY = 86_400_000_000


def strip_ws(col: Column) -> Column:
    """Remove white space (spaces, tabs, newlines, Unicode spaces) at both ends."""
    return F.regexp_replace(col, _TRIM_PATTERN, "")


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def to_utc_micros(value: str | dt.datetime | dt.date) -> int:
    """Epoch microseconds of an instant given as text or datetime (naive = UTC)."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    elif isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    delta = value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def utc_timestamp(value: str | dt.datetime | dt.date) -> Column:
    """A timestamp literal for an instant, independent of the session time zone."""
    return F.timestamp_micros(F.lit(to_utc_micros(value)))
