"""Time arithmetic in UTC microseconds, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

US_PER_SECOND = 1_000_000
US_PER_MINUTE = 60 * US_PER_SECOND
US_PER_HOUR = 60 * US_PER_MINUTE
US_PER_DAY = 24 * US_PER_HOUR


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def micros(col: Column | str) -> Column:
    """Microseconds since 1970-01-01 UTC of a timestamp (with or without zone)."""
    c = _c(col)
    return F.unix_micros(c.cast("timestamp"))


def floor_micros(us: Column, width_us: int) -> Column:
    """Start (in micros) of the aligned interval of ``width_us`` holding ``us``."""
    return F.floor(us / F.lit(width_us)).cast("bigint") * F.lit(width_us)


def utc_floor(col: Column | str, width_us: int) -> Column:
    """Timestamp of the start of the UTC-aligned interval of ``width_us``."""
    return F.timestamp_micros(floor_micros(micros(col), width_us))


def utc_day(col: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(micros(col) / F.lit(US_PER_DAY)).cast("int"))


def utc_micros_of(text: str) -> int:
    """Microseconds since the epoch of an ISO date-time read as UTC."""
    from datetime import datetime, timezone

    dt = datetime.fromisoformat(text)
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=timezone.utc)
    delta = dt - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def utc_timestamp(text: str) -> Column:
    """Timestamp literal of an ISO date-time read as UTC, whatever the session zone."""
    return F.timestamp_micros(F.lit(utc_micros_of(text)))
