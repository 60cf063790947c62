"""Engine fault detection: flag windows in which a vehicle's engine load is unstable."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetsignals.functions.numbers import finite_or_null, stable_mean, stable_stddev
from fleetsignals.functions.times import format_duration
from fleetsignals.schemas import ENGINE_SIGNALS
from fleetsignals.streaming.clock import RECORD_CLOCK, Clock

ENGINE_LOAD_INSTABILITY = "ENGINE_LOAD_INSTABILITY"
ENGINE_INPUTS = ("vehicle_id", "engine_load_pct")
WINDOW = timedelta(seconds=10)


@dataclass(frozen=True)
class EngineRule:
    """Window settings and thresholds for engine detection. Thresholds are exclusive, and ``None`` disables a check.

    Windows are epoch-aligned and end-exclusive. They are tumbling by default; set ``slide`` for sliding windows.
    """

    window: timedelta = WINDOW
    max_stddev: float | None = 15.0
    max_range: float | None = 40.0
    slide: timedelta | None = None

    def __post_init__(self) -> None:
        if not timedelta(0) < self.step <= self.window:
            raise ValueError(
                "window and slide must be positive, and slide no longer than window"
            )

    @property
    def step(self) -> timedelta:
        """The interval between consecutive window starts."""
        return self.window if self.slide is None else self.slide

    def require_fixed_windows(self) -> None:
        """Raise if windows overlap. Use this when each reading must belong to exactly one window."""
        if self.step != self.window:
            raise ValueError("this needs windows that do not overlap; leave out slide")

    def exceeds_stddev(self) -> Column:
        """Return whether a window's ``stddev_load`` exceeds ``max_stddev``."""
        return (
            F.lit(False)
            if self.max_stddev is None
            else F.col("stddev_load") > self.max_stddev
        )

    def exceeds_range(self) -> Column:
        """Return whether a window's ``load_range`` exceeds ``max_range``."""
        return (
            F.lit(False)
            if self.max_range is None
            else F.col("load_range") > self.max_range
        )

    def is_unstable(self) -> Column:
        """Return whether a window exceeds either threshold. The result is never null."""
        return F.coalesce(self.exceeds_stddev() | self.exceeds_range(), F.lit(False))


def load_aggregates() -> list[Column]:
    """Return aggregate expressions for the reading count and summary statistics of finite engine loads."""
    load = finite_or_null("engine_load_pct")
    return [
        F.count("*").alias("readings"),
        F.count(load).alias("loads"),
        stable_mean(load).alias("avg_load"),
        F.min(load).alias("min_load"),
        F.max(load).alias("max_load"),
        (F.max(load) - F.min(load)).alias("load_range"),
        stable_stddev(load).alias("stddev_load"),
    ]


def window_statistics(
    telemetry: DataFrame,
    rule: EngineRule = EngineRule(),
    clock: Clock = RECORD_CLOCK,
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Compute engine load statistics and any additional ``aggregates`` per vehicle and window."""
    window = F.window(
        clock.column, format_duration(rule.window), format_duration(rule.step)
    )
    stats_df = (
        clock.timed(telemetry)
        .groupBy("vehicle_id", window)
        .agg(*load_aggregates(), *aggregates)
    )
    return stats_df.select(
        "vehicle_id",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *stats_df.drop("vehicle_id", "window").columns,
    )


def detect_engine_faults(
    telemetry: DataFrame,
    rule: EngineRule = EngineRule(),
    clock: Clock = RECORD_CLOCK,
    **aggregates: Column,
) -> DataFrame:
    """Return one engine signal per unstable window, with the named ``aggregates`` appended as columns."""
    aliased_aggregates = [
        aggregate.alias(name) for name, aggregate in aggregates.items()
    ]
    return (
        window_statistics(telemetry, rule, clock, aliased_aggregates)
        .filter(rule.is_unstable())
        .withColumn("reason", F.lit(ENGINE_LOAD_INSTABILITY))
        .select(*ENGINE_SIGNALS.names, *aggregates)
    )
