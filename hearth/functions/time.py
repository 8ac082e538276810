"""Event-time parsing, rendering and bucketing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 instant as producers write it: date, 'T', time with an optional
# fraction of up to six digits, then 'Z' or a +HH:MM / -HH:MM offset.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})$"


def parse_event_time(text: Column) -> Column:
    """ISO-8601 text with an offset to a UTC instant truncated to milliseconds.

    Text without an offset, impossible dates, epoch numbers and other junk
    give null rather than an error.
    """
    parsed = text.try_cast("timestamp")
    return F.when(text.rlike(ISO_INSTANT_PATTERN), F.date_trunc("millisecond", parsed))


def format_time(ts: Column) -> Column:
    """Second-precision text ``yyyy-MM-dd HH:mm:ss`` (fraction dropped, not rounded)."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")


def age_seconds(ts: Column, as_of: Column) -> Column:
    """Seconds from ``ts`` to ``as_of`` with millisecond precision."""
    return (F.unix_millis(as_of) - F.unix_millis(ts)) / F.lit(1000.0)


def instant(value) -> Column:
    """A timestamp literal from ISO text, a datetime or a Column."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        return F.lit(value).cast("timestamp")
    return F.lit(value)


def minus_interval(ts: Column, period: str) -> Column:
    """``ts - INTERVAL period`` for a period such as ``'1 minute'`` or ``'1 day'``."""
    return ts - F.expr(f"INTERVAL {period}")


def plus_interval(ts: Column, period: str) -> Column:
    return ts + F.expr(f"INTERVAL {period}")


def time_bucket_columns(ts: Column) -> dict[str, Column]:
    """Minute, hour and date buckets materialised at ingest."""
    return {
        "ts_minute": F.date_trunc("minute", ts),
        "ts_hour": F.date_trunc("hour", ts),
        "ts_date": F.to_date(ts),
    }
