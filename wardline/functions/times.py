"""Arithmetic on timezone-naive timestamps. A day is always 24 hours, regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

# The range of real calendar years covered by the records, inclusive.
FIRST_YEAR, LAST_YEAR = 2008, 2019


def _floored_seconds_sql(start: str, end: str) -> str:
    # The cast truncates toward zero, so subtract one second for negative intervals with a fractional part.
    elapsed = f"({end} - {start})"
    truncated = f"CAST({elapsed} AS bigint)"
    return f"({truncated} - CAST(CAST({truncated} AS INTERVAL SECOND) > {elapsed} AS bigint))"


def seconds_between(start: str, end: str) -> Column:
    """Return the seconds from ``start`` to ``end``, rounded down."""
    return expr(_floored_seconds_sql(start, end))


def hours_between(start: str, end: str) -> Column:
    """Return the hours from ``start`` to ``end``, rounded down: minus 30 minutes yields -1, not 0."""
    return expr(f"floor({_floored_seconds_sql(start, end)} / 3600)")


def days_between(start: str, end: str) -> Column:
    """Return the number of 24-hour periods from ``start`` to ``end``, rounded down."""
    return expr(f"floor({_floored_seconds_sql(start, end)} / 86400)")


def is_within_interval(timestamp: str, start: str, end: str) -> Column:
    """Check whether a timestamp (or a date, at midnight) is in the closed interval. False if any input is null."""
    return expr(
        f"coalesce(CAST({timestamp} AS timestamp_ntz) BETWEEN {start} AND {end}, false)"
    )
