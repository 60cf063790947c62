"""Event-time detection using device timestamps.

With a watermark based on the maximum event time, one fast device clock would make every other vehicle's data late.
Each reading is therefore checked against its own ``ingest_time``, so exclusions are independent of other vehicles
and of batch boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetsignals.detection.crash import CrashRule, detect_crashes
from fleetsignals.detection.engine import WINDOW
from fleetsignals.detection.signals import CRASH, ENGINE
from fleetsignals.functions.times import (
    SECOND,
    is_within_span,
    floor_time,
    shift_time,
    utc_date,
)
from fleetsignals.operators.measures import max_measure
from fleetsignals.operators.running import with_running
from fleetsignals.operators.timeline import Timeline
from fleetsignals.schemas import BIGINT, STRING, struct
from fleetsignals.sources.tables import AppendTable
from fleetsignals.streaming.clock import DEVICE_CLOCK, LATENESS, RECORD_CLOCK
from fleetsignals.streaming.history import BatchHistory
from fleetsignals.streaming.settling import WatermarkStep

UNTIMED = "untimed"
AHEAD = "ahead"
LATE = "late"
EXCLUSION_COUNTS = struct(cause=STRING, readings=BIGINT)
AUDITED_DELAYS_S = (2, 10, 60, 600)

_FLEET_TIMELINE = Timeline(keys=(), slice=timedelta(seconds=10))


def crash_exclusion_cause() -> Column:
    """Return the reason a reading is excluded from event-time crash detection, or null if it is eligible."""
    return _clock_fault().when(
        F.col("event_time") <= shift_time("ingest_time", -LATENESS), LATE
    )


def engine_exclusion_cause(window: timedelta = WINDOW) -> Column:
    """Return the engine exclusion reason, or null. A delayed reading is eligible while its tumbling window is open."""
    return _clock_fault().when(
        _window_end(window) <= shift_time("ingest_time", -LATENESS), LATE
    )


def filter_eligible_readings(
    telemetry: DataFrame, exclusion_cause: Column
) -> DataFrame:
    """Return the readings that have no exclusion cause."""
    return telemetry.filter(exclusion_cause.isNull())


@dataclass(frozen=True)
class ExclusionCounts:
    """A ``WatermarkStage`` output that counts each micro-batch's excluded readings by ``cause``."""

    table: AppendTable
    cause: Column
    reach: timedelta = timedelta(0)

    def emit(self, history: BatchHistory, step: WatermarkStep) -> None:
        if step.takes_batch:
            causes_df = (
                history.table.read(step.batch_id)
                .select(self.cause.alias("cause"))
                .dropna()
            )
            self.table.append(
                causes_df.groupBy("cause").agg(F.count("*").alias("readings")),
                step.batch_id,
            )


def count_exclusions_by_day(
    telemetry: DataFrame, window: timedelta = WINDOW
) -> DataFrame:
    """Count excluded readings by ingest date, detector ``kind`` and ``cause``."""
    cause_by_kind = F.create_map(
        F.lit(CRASH.name),
        crash_exclusion_cause(),
        F.lit(ENGINE.name),
        engine_exclusion_cause(window),
    )
    causes_df = telemetry.select(
        utc_date("ingest_time").alias("ingest_date"),
        F.explode(cause_by_kind).alias("kind", "cause"),
    )
    return (
        causes_df.dropna(subset="cause")
        .groupBy(*causes_df.columns)
        .agg(F.count("*").alias("readings"))
    )


def audit_lateness(
    telemetry: DataFrame,
    delays_s: Sequence[int] = AUDITED_DELAYS_S,
    window: timedelta = WINDOW,
) -> DataFrame:
    """Count the readings each detector would drop under a fleet-wide watermark, per day and watermark delay.

    A reading's watermark is the maximum valid ``event_time`` of all earlier arrivals, minus the delay.
    """
    arrivals_df = telemetry.select(
        *_FLEET_TIMELINE.order,
        F.isnull("event_time").alias("is_untimed"),
        F.when(_clock_fault().isNull(), F.col("event_time")).alias("event_time"),
    )
    arrivals_df = with_running(
        arrivals_df, _FLEET_TIMELINE, {"newest": max_measure(F.col("event_time"))}
    )

    def count_late_readings(delay_s: int) -> Column:
        watermark = shift_time("newest", -delay_s * SECOND)
        return F.struct(
            F.lit(delay_s).alias("delay_s"),
            F.count_if(F.col("event_time") <= watermark).alias("late_for_crash"),
            F.count_if(_window_end(window) <= watermark).alias("late_for_engine"),
        )

    daily_counts_df = arrivals_df.groupBy(
        utc_date("ingest_time").alias("ingest_date")
    ).agg(
        F.count("*").alias("readings"),
        F.count_if("is_untimed").alias(UNTIMED),
        F.count_if(~F.col("is_untimed") & F.isnull("event_time")).alias(AHEAD),
        F.array(*map(count_late_readings, delays_s)).alias("losses"),
    )
    return daily_counts_df.select("*", F.inline("losses")).select(
        "ingest_date",
        "delay_s",
        "readings",
        UNTIMED,
        AHEAD,
        "late_for_crash",
        "late_for_engine",
    )


def compare_clocks(telemetry: DataFrame, rule: CrashRule = CrashRule()) -> DataFrame:
    """Return readings that raise a crash signal in ingest time or event time, and whether the two results agree."""
    key_cols = ("record_id", "vehicle_id", "ingest_time", "event_time")
    ingest_signals_df, event_signals_df = (
        detect_crashes(telemetry, rule, clock, key_cols[2:]).select(
            *key_cols, F.col("reason").alias(name)
        )
        for clock, name in (
            (RECORD_CLOCK, "ingest_reason"),
            (DEVICE_CLOCK, "event_reason"),
        )
    )
    agreement = (
        F.when(F.isnull("event_reason"), "ingest_only")
        .when(F.isnull("ingest_reason"), "event_only")
        .when(F.col("ingest_reason") == F.col("event_reason"), "same")
        .otherwise("other_reason")
    )
    return (
        ingest_signals_df.unionByName(event_signals_df, allowMissingColumns=True)
        .groupBy(*key_cols)
        .agg(
            F.max("ingest_reason").alias("ingest_reason"),
            F.max("event_reason").alias("event_reason"),
        )
        .withColumn("agreement", agreement)
    )


def _clock_fault() -> Column:
    is_clock_ahead = ~is_within_span("ingest_time", "event_time", LATENESS)
    return F.when(F.isnull("event_time"), UNTIMED).when(is_clock_ahead, AHEAD)


def _window_end(window: timedelta) -> Column:
    return shift_time(floor_time("event_time", window), window)
