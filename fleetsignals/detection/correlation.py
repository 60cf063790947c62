"""Correlate live crash signals with preceding engine faults and subsequent loss of telemetry."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetsignals.detection.crash import CrashRule, detect_crashes
from fleetsignals.detection.signals import CRASH, ENGINE
from fleetsignals.functions.times import floor_time, seconds_between, shift_time
from fleetsignals.operators.measures import max_measure
from fleetsignals.operators.surroundings import aggregate_around
from fleetsignals.operators.timeline import Timeline
from fleetsignals.schemas import BIGINT, DOUBLE, STRING, TIMESTAMP, struct
from fleetsignals.sources.paths import SharedPath
from fleetsignals.sources.tables import AppendTable
from fleetsignals.streaming.settling import DetectionOutput

ENGINE_LOOKBACK = timedelta(minutes=5)
# Readings this soon after a crash may already have been in flight, so they do not show the vehicle is still active.
SETTLING_TIME = timedelta(seconds=5)
SILENCE_DEADLINE = timedelta(seconds=60)

_CRASH = struct(
    record_id=BIGINT, vehicle_id=STRING, signal_time=TIMESTAMP, reason=STRING
)
CORRELATIONS = struct(
    _CRASH, window_end=TIMESTAMP, stddev_load=DOUBLE, load_range=DOUBLE, lead_s=DOUBLE
)
ESCALATIONS = struct(_CRASH, last_heard=TIMESTAMP, escalated_at=TIMESTAMP)


def with_preceding_engine_signals(
    crashes: DataFrame, faults: DataFrame, lookback: timedelta = ENGINE_LOOKBACK
) -> DataFrame:
    """Left join each crash signal to its vehicle's engine signals that ended at most ``lookback`` earlier.

    An unmatched crash signal appears once, with nulls. The join key includes a time bucket, so each crash is compared
    with the windows of only two buckets, regardless of the vehicle's data volume.
    """
    crashes = crashes.select(*_CRASH.names).dropna(subset="vehicle_id")
    faults = faults.select(
        F.col("vehicle_id").alias("faulty_id"),
        "window_end",
        "stddev_load",
        "load_range",
    )
    time_bucket = floor_time("window_end", lookback)
    faults = faults.withColumn(
        "period", F.explode(F.array(time_bucket, shift_time(time_bucket, lookback)))
    )

    window_end = F.col("window_end")
    join_condition = (
        (F.col("vehicle_id") == F.col("faulty_id"))
        & (floor_time("signal_time", lookback) == F.col("period"))
        & F.col("signal_time").between(window_end, window_end + F.lit(lookback))
    )
    lead_s = seconds_between("window_end", "signal_time")
    return (
        crashes.join(faults, join_condition, "left")
        .withColumn("lead_s", lead_s)
        .select(*CORRELATIONS.names)
    )


def find_silent_after_crash(
    telemetry: DataFrame,
    rule: CrashRule = CrashRule(),
    deadline: timedelta = SILENCE_DEADLINE,
) -> DataFrame:
    """Return crash signals after which the vehicle sends no readings between ``SETTLING_TIME`` and ``deadline``."""
    readings = telemetry.dropna(subset="vehicle_id")
    signals = detect_crashes(readings, rule).select(
        *_CRASH.names, F.col("signal_time").alias("ingest_time")
    )
    activity = aggregate_around(
        signals,
        readings,
        Timeline(),
        deadline,
        {},
        {"last_heard": max_measure(F.col("ingest_time"))},
    )
    times = {
        "last_heard": F.coalesce("last_heard", "signal_time"),
        "escalated_at": shift_time("signal_time", deadline),
    }
    is_silent = F.col("last_heard") <= shift_time("signal_time", SETTLING_TIME)
    return activity.withColumns(times).filter(is_silent).select(*ESCALATIONS.names)


def live_correlations(
    path: SharedPath, lookback: timedelta = ENGINE_LOOKBACK
) -> DetectionOutput:
    """Build the streaming output for ``with_preceding_engine_signals``.

    The input stream contains both signal kinds, with the signal time in ``ingest_time``.
    """

    def correlate(signals: DataFrame) -> DataFrame:
        crashes, faults = (
            signals.filter(F.col("kind") == kind.name) for kind in (CRASH, ENGINE)
        )
        return with_preceding_engine_signals(crashes, faults, lookback)

    return DetectionOutput(
        AppendTable(path, CORRELATIONS),
        correlate,
        F.col("signal_time"),
        lookback,
        ("record_id", "window_end"),
    )


def live_escalations(
    path: SharedPath,
    rule: CrashRule = CrashRule(),
    deadline: timedelta = SILENCE_DEADLINE,
) -> DetectionOutput:
    """Build the streaming output for ``find_silent_after_crash``.

    An escalation is emitted once its deadline passes, without requiring another reading from the silent vehicle.
    """
    return DetectionOutput(
        AppendTable(path, ESCALATIONS),
        lambda readings: find_silent_after_crash(readings, rule, deadline),
        final_at=F.col("escalated_at"),
        reach=rule.max_gap + deadline,
        key=("record_id",),
    )
