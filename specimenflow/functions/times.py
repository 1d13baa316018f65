"""Column expressions for local timestamps, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import datediff, expr, floor, to_date


def iso_date(timestamp: Column | str) -> Column:
    """Format a timestamp as a yyyy-MM-dd date string."""
    return to_date(timestamp).cast("string")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed number of calendar days from ``start`` to ``end``, ignoring time of day."""
    return datediff(to_date(end), to_date(start))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact wall-clock seconds from ``start`` to ``end`` as a decimal."""
    return (end - start).cast("decimal(20,6)")


def hours_between(start: Column, end: Column) -> Column:
    """Return the fractional wall-clock hours from ``start`` to ``end``."""
    return seconds_between(start, end).cast("double") / 3600


def time_bucket(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket that contains the timestamp."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return floor(seconds_between(epoch, timestamp) / bucket_seconds).cast("bigint")
