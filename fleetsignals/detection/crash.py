"""Crash detection: hard deceleration or an impact between two consecutive readings."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetsignals.functions.numbers import finite_or_null, magnitude
from fleetsignals.functions.times import is_within_span
from fleetsignals.operators.previous import PREV_TIME, with_previous
from fleetsignals.operators.timeline import Timeline
from fleetsignals.schemas import CRASH_SIGNALS
from fleetsignals.streaming.clock import RECORD_CLOCK, Clock

HARD_DECEL = "HARD_DECEL"
IMPACT_SPIKE = "IMPACT_SPIKE"
CRASH_INPUTS = ("vehicle_id", "speed_kmph", "accel")
PREVIOUS_SPEED = {"prev_speed": "speed_kmph"}


@dataclass(frozen=True)
class CrashRule:
    """Crash detection thresholds. All are inclusive, and ``None`` disables a check.

    The speed drop is not normalized by elapsed time, and acceleration includes gravity.
    """

    min_drop_kmph: float | None = 40.0
    min_accel: float | None = 25.0
    max_gap: timedelta = timedelta(seconds=2)

    def __post_init__(self) -> None:
        if self.max_gap < timedelta(0):
            raise ValueError("max_gap must not be negative")

    def is_hard_decel(self, speed_delta: Column) -> Column:
        """Return whether speed dropped by at least ``min_drop_kmph``."""
        return (
            F.lit(False)
            if self.min_drop_kmph is None
            else speed_delta <= -self.min_drop_kmph
        )

    def is_impact(self, accel_mag: Column) -> Column:
        """Return whether the acceleration magnitude is at least ``min_accel``."""
        return F.lit(False) if self.min_accel is None else accel_mag >= self.min_accel

    def reason(self, time_col: str = RECORD_CLOCK.column) -> Column:
        """Return the signal reason for a ``pair_readings`` row, or null if it raises no signal."""
        speed_delta = F.col("speed_kmph") - F.col("prev_speed")
        return self.reason_for(
            F.col(PREV_TIME), F.col(time_col), speed_delta, F.col("accel_mag")
        )

    def reason_for(
        self, prev_time: Column, time: Column, speed_delta: Column, accel_mag: Column
    ) -> Column:
        """Return the signal reason for a pair of readings, or null if none. Hard deceleration takes precedence."""
        reason = F.when(self.is_hard_decel(speed_delta), HARD_DECEL).when(
            self.is_impact(accel_mag), IMPACT_SPIKE
        )
        return F.when(is_within_span(prev_time, time, self.max_gap), reason)


def extract_motion(
    telemetry: DataFrame, clock: Clock = RECORD_CLOCK, carry: Sequence[str] = ()
) -> DataFrame:
    """Project timestamped readings to their ordering keys, finite ``speed_kmph`` and ``accel_mag``, and ``carry``."""
    projected = telemetry.select(
        *dict.fromkeys(("vehicle_id", clock.column, *clock.tiebreak, *carry)),
        finite_or_null("speed_kmph").alias("speed_kmph"),
        magnitude(F.col("accel")).alias("accel_mag"),
    )
    return clock.timed(projected)


def pair_readings(
    telemetry: DataFrame,
    clock: Clock = RECORD_CLOCK,
    within: timedelta | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return the ``extract_motion`` rows with ``prev_time``, ``prev_speed`` and ``speed_delta`` added.

    If ``within`` is set, a previous reading outside that lookback is treated as missing.
    """
    readings = extract_motion(telemetry, clock, carry)
    paired = with_previous(
        readings,
        Timeline(time=clock.column, tiebreak=clock.tiebreak),
        PREVIOUS_SPEED,
        within,
    )
    return paired.withColumn("speed_delta", F.col("speed_kmph") - F.col("prev_speed"))


def detect_crashes(
    telemetry: DataFrame,
    rule: CrashRule = CrashRule(),
    clock: Clock = RECORD_CLOCK,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return crash signals, with the clock's tie-break columns first and the ``carry`` columns last.

    A vehicle's first reading never raises a signal, and there is no cooldown.
    """
    return (
        pair_readings(telemetry, clock, rule.max_gap, carry)
        .withColumns(
            {"signal_time": F.col(clock.column), "reason": rule.reason(clock.column)}
        )
        .filter(F.isnotnull("reason"))
        .select(*clock.tiebreak, *CRASH_SIGNALS.names, *carry)
    )
