"""Data quality checks for sensors and device clocks. Ingestion validates types but not values."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetsignals.functions.geo import distance_m, is_usable_fix
from fleetsignals.functions.numbers import finite_or_null, is_finite
from fleetsignals.functions.times import (
    MINUTE,
    SECOND,
    to_micros,
    micros_between,
    seconds_between,
    utc_date,
)
from fleetsignals.operators.measures import max_measure, min_measure
from fleetsignals.operators.previous import PREV_TIME, with_previous
from fleetsignals.operators.ranks import exact_percentiles
from fleetsignals.operators.runs import RunRule, find_runs
from fleetsignals.operators.timeline import Timeline
from fleetsignals.streaming.clock import LATENESS

_UNBOUNDED_RANGE = (-math.inf, math.inf)
_NON_NEGATIVE_RANGE = (0, math.inf)
_PERCENT_RANGE = (0, 100)
# Valid (min, max) range of each sensor, inclusive.
SENSOR_LIMITS = {
    "speed_kmph": _NON_NEGATIVE_RANGE,
    "engine_rpm": _NON_NEGATIVE_RANGE,
    "engine_load_pct": _PERCENT_RANGE,
    "throttle_pct": _PERCENT_RANGE,
    "coolant_temp_c": _UNBOUNDED_RANGE,
    "intake_air_temp_c": _UNBOUNDED_RANGE,
    "maf_gps": _NON_NEGATIVE_RANGE,
    "fuel_level_pct": _PERCENT_RANGE,
    "battery_voltage": _NON_NEGATIVE_RANGE,
    "odometer_km": _NON_NEGATIVE_RANGE,
    "accel.x": _UNBOUNDED_RANGE,
    "accel.y": _UNBOUNDED_RANGE,
    "accel.z": _UNBOUNDED_RANGE,
    "gps.lat": (-90, 90),
    "gps.lon": (-180, 180),
    "gps.heading": (0, 360),
    "gps.altitude_m": _UNBOUNDED_RANGE,
}
_KMPH_PER_METRE_PER_SECOND = 3.6


def profile_fields(telemetry: DataFrame) -> DataFrame:
    """Profile each sensor per day: null, non-finite and out-of-range counts, plus min, max and mean."""

    def build_profile(field: str) -> Column:
        value = F.col(field).cast("double")
        finite = finite_or_null(value)
        limits = SENSOR_LIMITS[field]
        out_of_range = (
            F.lit(0).cast("bigint")
            if limits == _UNBOUNDED_RANGE
            else F.count_if(~finite.between(*limits))
        )
        return F.struct(
            F.lit(field).alias("field"),
            F.count("*").alias("readings"),
            (F.count("*") - F.count(value)).alias("null_values"),
            (F.count(value) - F.count(finite)).alias("non_finite"),
            out_of_range.alias("out_of_range"),
            F.min(finite).alias("min_value"),
            F.max(finite).alias("max_value"),
            F.try_divide(F.sum(finite), F.count(finite)).alias("mean_value"),
        )

    by_day = telemetry.groupBy(utc_date("ingest_time").alias("ingest_date"))
    profiles = by_day.agg(F.array(*map(build_profile, SENSOR_LIMITS)).alias("profiles"))
    return profiles.select("ingest_date", F.inline("profiles"))


def find_stuck_load_runs(
    telemetry: DataFrame, min_readings: int = 10, max_gap: timedelta = MINUTE
) -> DataFrame:
    """Find runs of consecutive readings in which a vehicle's engine load is constant while its speed changes."""
    readings = telemetry.filter(
        F.isnotnull("vehicle_id") & is_finite("engine_load_pct")
    )
    rule = RunRule(max_gap, same=("engine_load_pct",), min_length=min_readings)
    speeds = {
        "slowest": min_measure(finite_or_null("speed_kmph")),
        "fastest": max_measure(finite_or_null("speed_kmph")),
    }
    runs = find_runs(
        readings, Timeline(), rule, speeds, {"first_record_id": "record_id"}
    )
    return runs.filter(F.col("fastest") > F.col("slowest")).select(
        "first_record_id",
        "vehicle_id",
        "started_at",
        "ended_at",
        F.col("length").alias("readings"),
        "engine_load_pct",
        (F.col("fastest") - F.col("slowest")).alias("speed_range"),
    )


def find_speed_mismatches(
    telemetry: DataFrame,
    crash_signals: DataFrame,
    min_difference_kmph: float = 40.0,
    max_gap: timedelta = timedelta(seconds=5),
) -> DataFrame:
    """Find readings whose speed deviates from the GPS-derived speed, flagging those that raised a crash signal."""
    is_valid = is_finite("speed_kmph") & is_usable_fix(F.col("gps"))
    first_record_columns = {
        "speed_kmph": "speed_kmph",
        "lat": "gps.lat",
        "lon": "gps.lon",
    }
    track = (
        telemetry.dropna(subset=["vehicle_id", "event_time"])
        .filter(is_valid)
        .groupBy("vehicle_id", "event_time")
        .agg(
            F.min("record_id").alias("record_id"),
            *[
                F.min_by(source, "record_id").alias(name)
                for name, source in first_record_columns.items()
            ],
        )
        .select(
            "record_id",
            "vehicle_id",
            "event_time",
            "speed_kmph",
            F.struct("lat", "lon").alias("fix"),
        )
    )
    gap_s = seconds_between(PREV_TIME, "event_time")
    gps_speed = (
        F.try_divide(distance_m(F.col("prev_fix"), F.col("fix")), gap_s)
        * _KMPH_PER_METRE_PER_SECOND
    )
    mismatches = (
        with_previous(
            track,
            Timeline(time="event_time", tiebreak=(), crowded=False),
            {"prev_fix": "fix"},
            max_gap,
        )
        .withColumns({"gap_s": gap_s, "gps_speed_kmph": gps_speed})
        .filter(
            F.abs(F.col("speed_kmph") - F.col("gps_speed_kmph")) >= min_difference_kmph
        )
        .select(
            "record_id",
            "vehicle_id",
            "event_time",
            "gap_s",
            "speed_kmph",
            "gps_speed_kmph",
        )
    )
    signal_flags = crash_signals.select("record_id", F.lit(True).alias("raised_signal"))
    return mismatches.join(signal_flags, "record_id", "left").fillna(
        {"raised_signal": False}
    )


def measure_clock_skew(
    telemetry: DataFrame, tolerance: timedelta = LATENESS
) -> DataFrame:
    """Return each vehicle's lag from event time to ingest time, backward clock step count and clock status."""
    readings = telemetry.dropna(subset="vehicle_id").select(
        "vehicle_id", "ingest_time", "record_id", "event_time"
    )
    timestamped = readings.dropna(subset="event_time")
    lag_s = seconds_between("event_time", "ingest_time")

    lag_stats = readings.groupBy("vehicle_id").agg(
        F.count("*").alias("readings"),
        F.count("event_time").alias("timed"),
        F.min(lag_s).alias("min_lag_s"),
        F.max(lag_s).alias("max_lag_s"),
    )
    lags = timestamped.select(
        "vehicle_id", micros_between("event_time", "ingest_time").alias("lag")
    )
    medians = exact_percentiles(lags, ["vehicle_id"], "lag", {"median": 50})
    backward_steps = (
        with_previous(timestamped, Timeline(), {"prev_event_time": "event_time"})
        .filter(F.col("event_time") < F.col("prev_event_time"))
        .groupBy("vehicle_id")
        .count()
    )
    clock_status = (
        F.when(F.col("timed") == 0, "none")
        .when(F.col("median") > to_micros(tolerance), "behind")
        .when(F.col("median") < -to_micros(tolerance), "ahead")
        .otherwise("good")
    )
    return (
        lag_stats.join(medians, "vehicle_id", "left")
        .join(backward_steps, "vehicle_id", "left")
        .select(
            "vehicle_id",
            "readings",
            "timed",
            "min_lag_s",
            (F.col("median") / to_micros(SECOND)).alias("median_lag_s"),
            "max_lag_s",
            F.coalesce("count", F.lit(0)).alias("backward_steps"),
            clock_status.alias("clock"),
        )
    )
