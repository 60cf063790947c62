"""Crash signal analysis: incident sessionization, telemetry context, nearby vehicles and missed detections."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetsignals.detection.crash import (
    HARD_DECEL,
    PREVIOUS_SPEED,
    CrashRule,
    detect_crashes,
    extract_motion,
)
from fleetsignals.functions.geo import is_usable_fix
from fleetsignals.functions.numbers import finite_or_null, is_finite
from fleetsignals.functions.times import is_within_span, seconds_between
from fleetsignals.operators.density import cluster_by_density
from fleetsignals.operators.measures import max_measure, min_measure, count_measure
from fleetsignals.operators.previous import (
    PREV_TIME,
    lagged,
    trailing_max,
    with_previous,
    with_lookback,
)
from fleetsignals.operators.proximity import join_nearby
from fleetsignals.operators.running import as_of
from fleetsignals.operators.runs import RunRule, find_runs
from fleetsignals.operators.surroundings import aggregate_around
from fleetsignals.operators.timeline import Timeline
from fleetsignals.sources.workspace import materialize


def sessionize_incidents(
    signals: DataFrame, max_gap: timedelta = timedelta(seconds=30)
) -> DataFrame:
    """Sessionize each vehicle's crash signals into incidents. A gap longer than ``max_gap`` starts a new incident."""
    measures = {
        "hard_decels": count_measure(F.col("reason") == HARD_DECEL),
        "worst_delta": min_measure(F.col("speed_delta")),
        "peak_accel": max_measure(F.col("accel_mag")),
    }
    first_row_cols = {"incident_id": "record_id", "entry_speed": "prev_speed"}
    valid_signals = materialize(signals.dropna(subset="vehicle_id"))
    return find_runs(
        valid_signals,
        Timeline(time="signal_time"),
        RunRule(max_gap),
        measures,
        first_row_cols,
    ).select(
        "incident_id",
        "vehicle_id",
        "started_at",
        "ended_at",
        F.col("length").alias("signals"),
        "hard_decels",
        "entry_speed",
        "worst_delta",
        "peak_accel",
    )


def find_missed_detections(
    telemetry: DataFrame,
    rule: CrashRule = CrashRule(),
    drop_span: timedelta = timedelta(seconds=3),
    max_drop_gap: timedelta = timedelta(seconds=10),
) -> DataFrame:
    """Find impact or hard-deceleration readings that did not trigger a crash signal, with the ``cause``.

    The cause is ``first_reading`` or ``after_gap`` if there is no recent previous reading, and ``split_drop`` if the
    speed fell over several readings within ``drop_span``. A speed drop across a gap longer than ``max_drop_gap`` is
    treated as normal braking.
    """
    readings = extract_motion(telemetry.dropna(subset="vehicle_id"))
    pairs = _find_candidate_pairs(
        readings, rule, drop_span, max(rule.max_gap, drop_span, max_drop_gap)
    )
    pairs = pairs.withColumns(
        {
            "speed_delta": F.col("speed_kmph") - F.col("prev_speed"),
            "recent_drop": F.col("recent_speed") - F.col("speed_kmph"),
        }
    )
    is_impact = rule.is_impact(F.col("accel_mag"))
    is_split_drop = rule.is_hard_decel(-F.col("recent_drop"))
    is_speed_drop = rule.is_hard_decel(F.col("speed_delta")) & is_within_span(
        PREV_TIME, "ingest_time", max_drop_gap
    )
    cause = (
        F.when(F.isnull(PREV_TIME) & is_impact, "first_reading")
        .when(
            ~is_within_span(PREV_TIME, "ingest_time", rule.max_gap)
            & (is_impact | is_speed_drop),
            "after_gap",
        )
        .when(is_split_drop, "split_drop")
    )
    return (
        pairs.withColumn("cause", cause)
        .filter(rule.reason().isNull() & F.isnotnull("cause"))
        .select(
            "record_id",
            "vehicle_id",
            "ingest_time",
            "cause",
            "speed_delta",
            "accel_mag",
            "recent_drop",
        )
    )


def with_telemetry_context(
    signals: DataFrame,
    telemetry: DataFrame,
    tolerance: timedelta = timedelta(seconds=30),
) -> DataFrame:
    """Return speed statistics within ``tolerance`` before and after each signal, and the last known GPS fix.

    Signals with a null ``vehicle_id`` are dropped.
    """
    timeline = Timeline().as_configured(telemetry)
    probes = signals.select(
        "record_id", "vehicle_id", F.col("signal_time").alias("ingest_time")
    )
    probes = materialize(probes.dropna(subset="vehicle_id"))

    timestamped_speed = F.when(
        is_finite("speed_kmph"), F.struct(*timeline.order, "speed_kmph")
    )
    before = {
        "readings_before": count_measure(),
        "max_speed_before": max_measure(finite_or_null("speed_kmph")),
    }
    after = {
        "readings_after": count_measure(),
        "last_after": max_measure(timestamped_speed),
    }
    speeds = aggregate_around(probes, telemetry, timeline, tolerance, before, after)

    timestamped_fix = F.when(
        is_usable_fix(F.col("gps")), F.struct(*timeline.order, "gps.lat", "gps.lon")
    )
    fixes = as_of(
        probes,
        telemetry,
        timeline,
        {"fix": max_measure(timestamped_fix)},
        inclusive=True,
    )
    return speeds.join(fixes.select("record_id", "fix"), "record_id").select(
        "record_id",
        "vehicle_id",
        F.col("ingest_time").alias("signal_time"),
        *[
            F.coalesce(name, F.lit(0)).alias(name)
            for name in ("readings_before", "readings_after")
        ],
        "max_speed_before",
        F.col("last_after.speed_kmph").alias("last_speed_after"),
        "fix.lat",
        "fix.lon",
        F.col("fix.ingest_time").alias("fix_time"),
    )


def geolocate_crashes(telemetry: DataFrame, rule: CrashRule = CrashRule()) -> DataFrame:
    """Return the record ID, vehicle ID, time and coordinates of crash signals whose reading has a valid GPS fix."""
    positions = telemetry.withColumns(
        {"lat": F.col("gps.lat"), "lon": F.col("gps.lon")}
    )
    signals = detect_crashes(positions, rule, carry=("lat", "lon")).filter(
        is_usable_fix(F.struct("lat", "lon"))
    )
    return materialize(
        signals.select(
            "record_id", "vehicle_id", F.col("signal_time").alias("time"), "lat", "lon"
        )
    )


def find_collisions(
    signals: DataFrame,
    radius_m: float = 50.0,
    tolerance: timedelta = timedelta(seconds=5),
) -> DataFrame:
    """Find unique pairs of geolocated signals from different vehicles within ``radius_m`` and ``tolerance``."""
    pairs = join_nearby(signals, signals, radius_m, tolerance)
    return pairs.filter(F.col("probe.record_id") < F.col("point.record_id")).select(
        F.col("probe.record_id").alias("record_id_a"),
        F.col("point.record_id").alias("record_id_b"),
        F.col("probe.vehicle_id").alias("vehicle_a"),
        F.col("point.vehicle_id").alias("vehicle_b"),
        F.abs(seconds_between("probe.time", "point.time")).alias("gap_s"),
        "distance_m",
    )


def find_nearby_vehicles(
    signals: DataFrame,
    telemetry: DataFrame,
    radius_m: float = 200.0,
    tolerance: timedelta = timedelta(seconds=30),
) -> DataFrame:
    """For each geolocated signal, find other vehicles that reported a nearby position and their minimum distance."""
    positions = telemetry.filter(
        F.isnotnull("vehicle_id") & is_usable_fix(F.col("gps"))
    ).select("vehicle_id", F.col("ingest_time").alias("time"), "gps.lat", "gps.lon")
    return (
        join_nearby(signals, positions, radius_m, tolerance)
        .groupBy(
            "probe.record_id",
            F.col("point.vehicle_id").alias("witness_id"),
            "probe.vehicle_id",
        )
        .agg(
            F.count("*").alias("readings"),
            F.min("distance_m").alias("nearest_m"),
            F.min("point.time").alias("first_seen"),
            F.max("point.time").alias("last_seen"),
        )
    )


def cluster_hotspots(
    signals: DataFrame, radius_m: float = 100.0, min_signals: int = 3
) -> DataFrame:
    """Group geolocated signals into hotspots using density-based clustering."""
    clustered = cluster_by_density(
        signals.select("record_id", "lat", "lon"), "record_id", radius_m, min_signals
    )
    return clustered.withColumnsRenamed(
        {"cluster_id": "hotspot_id", "cluster_size": "hotspot_size"}
    )


def _find_candidate_pairs(
    readings: DataFrame, rule: CrashRule, drop_span: timedelta, lookback: timedelta
) -> DataFrame:
    """Return a superset of the impact and hard-deceleration readings, each paired with its previous reading.

    ``recent_speed`` is the maximum speed over the trailing ``drop_span``.

    The first pass is bounded by ``lookback``. Only candidates and the last reading of each time slice go to the second
    pass, which finds the previous reading across longer gaps. Dense (``crowded``) timelines fall back to the
    general-purpose operators.
    """
    timeline = Timeline().as_configured(readings)
    speed = F.col("speed_kmph")
    if timeline.crowded:
        with_peaks = aggregate_around(
            readings,
            readings,
            timeline,
            drop_span,
            {"recent_speed": max_measure(speed)},
            {},
        )
        return with_previous(materialize(with_peaks), timeline, PREVIOUS_SPEED)
    window_cols = {
        **lagged(timeline, {"near_time": "ingest_time", "near_speed": "speed_kmph"}),
        "recent_speed": trailing_max(timeline, speed, drop_span),
        "ends_slice": timeline.is_last_in_slice(),
    }
    min_speed_delta = speed - F.greatest("near_speed", "recent_speed")
    is_candidate = rule.is_impact(F.col("accel_mag")) | rule.is_hard_decel(
        min_speed_delta
    )
    filtered = materialize(
        with_lookback(readings, timeline, lookback, window_cols).filter(
            is_candidate | F.col("ends_slice")
        )
    )
    prev_speed = F.when(F.isnull("near_time"), F.col("prev_speed")).otherwise(
        F.col("near_speed")
    )
    pairs = with_previous(filtered, timeline, PREVIOUS_SPEED)
    return pairs.withColumns(
        {PREV_TIME: F.coalesce("near_time", PREV_TIME), "prev_speed": prev_speed}
    )
