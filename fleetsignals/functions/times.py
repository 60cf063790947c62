"""Timestamp arithmetic on epoch microseconds, so that day and hour boundaries are always UTC."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetsignals.functions.evaluation import bind

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Valid range in epoch milliseconds, from the start of year 1 to the end of year 9999.
_CALENDAR_MILLIS = (-62_135_596_800_000, 253_402_300_799_999)
# ISO-8601 with seconds, an optional fraction and an explicit time zone.
_ISO_INSTANT = r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})\z"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // MICROSECOND


def format_duration(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark's window and watermark functions."""
    return f"{to_micros(duration)} microseconds"


def shift_time(timestamp: Column | str, offset: timedelta) -> Column:
    """Add ``offset`` to ``timestamp``."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(offset))


def floor_time(timestamp: Column | str, interval: timedelta) -> Column:
    """Round ``timestamp`` down to an epoch-aligned multiple of ``interval``."""
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(interval)))
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(
        (F.unix_micros(floor_time(timestamp, DAY)) / to_micros(DAY)).cast("int")
    )


def on_utc_day(time_col: str, day: date, lead_in: timedelta = timedelta(0)) -> Column:
    """Return whether ``time_col`` falls on ``day`` or at most ``lead_in`` before it. Supports predicate pushdown."""
    day_start = to_micros(day - date(1970, 1, 1))
    lower_bound = day_start - to_micros(lead_in)
    upper_bound = day_start + to_micros(DAY)
    column = F.col(time_col)
    return (column >= F.timestamp_micros(F.lit(lower_bound))) & (
        column < F.timestamp_micros(F.lit(upper_bound))
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of seconds from ``start`` to ``end``, including the fractional part."""
    return micros_between(start, end) / to_micros(SECOND)


def is_within_span(start: Column | str, end: Column | str, span: timedelta) -> Column:
    """Return whether ``end`` is at most ``span`` after ``start``."""
    return micros_between(start, end) <= to_micros(span)


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, returning null outside the years 1 to 9999."""
    return F.when(millis.between(*_CALENDAR_MILLIS), F.timestamp_millis(millis))


def parse_instant(text: Column) -> Column:
    """Parse a full ISO-8601 timestamp, truncated to milliseconds. Return null for any other text."""
    timestamp = F.when(text.rlike(_ISO_INSTANT), text.try_cast("timestamp"))
    return bind(F.unix_millis(timestamp), from_epoch_millis)
