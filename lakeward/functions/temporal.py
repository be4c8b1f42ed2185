"""Time arithmetic that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since the epoch, the fraction truncated (floored) first."""
    return F.unix_seconds(ts)


def minutes_between(start: Column, end: Column) -> Column:
    """Difference of whole epoch seconds divided by 60.0 (each end truncated to the second)."""
    return (epoch_seconds(end) - epoch_seconds(start)) / F.lit(60.0)


def seconds_between(start: Column, end: Column) -> Column:
    """Exact difference in seconds, microseconds kept, as a double."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(float(MICROS_PER_SECOND))


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    days = F.floor(F.unix_seconds(ts) / F.lit(86_400)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour(ts: Column) -> Column:
    """The timestamp truncated to its UTC hour."""
    hours = F.floor(F.unix_seconds(ts) / F.lit(3_600))
    return F.timestamp_seconds(hours * F.lit(3_600))
