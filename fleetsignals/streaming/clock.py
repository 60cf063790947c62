"""Time semantics for streams: the timestamp column and the allowed lateness."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Allowed lateness for out-of-order readings.
LATENESS = timedelta(seconds=2)


@dataclass(frozen=True)
class Clock:
    """A timestamp column and the tiebreaker columns for rows with equal timestamps.

    ``delay`` is the watermark delay for out-of-order records. If ``is_live`` is set, time also advances while the
    stream is idle; in a replay it does not.
    """

    column: str = "ingest_time"
    tiebreak: tuple[str, ...] = ("record_id",)
    delay: timedelta = LATENESS
    is_live: bool = True

    def timed(self, df: DataFrame) -> DataFrame:
        """Filter a batch DataFrame to rows where this clock's timestamp column is not null."""
        if df.isStreaming:
            raise ValueError(
                "this works on tables; a streaming.settling.Settling stage applies it to a stream"
            )
        return df.filter(F.isnotnull(self.column))


RECORD_CLOCK = Clock()
DEVICE_CLOCK = Clock("event_time")


def clock_named(column: str) -> Clock:
    """Look up the record clock or the device clock by its timestamp column name."""
    clocks = {clock.column: clock for clock in (RECORD_CLOCK, DEVICE_CLOCK)}
    if column not in clocks:
        raise ValueError(f"the clock must be one of {list(clocks)}, not {column!r}")
    return clocks[column]
