"""Fleet management reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetsignals.detection.crash import PREVIOUS_SPEED, CrashRule, extract_motion
from fleetsignals.detection.engine import EngineRule, window_statistics
from fleetsignals.detection.signals import CRASH, ENGINE
from fleetsignals.functions.numbers import finite_or_null
from fleetsignals.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    floor_time,
    to_micros,
    micros_between,
    on_utc_day,
    utc_date,
)
from fleetsignals.operators.components import with_component
from fleetsignals.operators.grouping import with_group_measures
from fleetsignals.operators.measures import min_measure, count_measure, total
from fleetsignals.operators.previous import PREV_TIME, with_previous
from fleetsignals.operators.timeline import Timeline
from fleetsignals.sources.workspace import materialize

# Maximum gap between readings over which speed is assumed to be constant.
MAX_DRIVING_GAP = MINUTE
# 2**13 hashes per sketch: exact up to 8,192 vehicles, then a standard error of 1.1% in 64 KiB.
SKETCH_SIZE_BITS = 13


def daily_summary(
    telemetry: DataFrame,
    day: date | None = None,
    crash_rule: CrashRule = CrashRule(),
    engine_rule: EngineRule = EngineRule(),
) -> DataFrame:
    """Aggregate distance, engine and battery metrics and signal counts per vehicle, for each day or only ``day``.

    The distance calculation and both detectors share a single shuffle of the readings: consecutive reading pairs are
    aggregated into engine windows, which are then rolled up by day.
    """
    engine_rule.require_fixed_windows()
    if DAY % engine_rule.window:
        raise ValueError("a daily summary needs windows that tile a day")
    lookback = max(MAX_DRIVING_GAP, crash_rule.max_gap)
    if day is not None:
        telemetry = telemetry.filter(on_utc_day("ingest_time", day, lead_in=lookback))
    sensor_cols = ("engine_load_pct", "coolant_temp_c", "battery_voltage")
    readings = extract_motion(telemetry.dropna(subset="vehicle_id"), carry=sensor_cols)
    pairs = with_previous(
        readings, Timeline(slice=10 * MINUTE), PREVIOUS_SPEED, lookback
    )
    if day is not None:
        pairs = pairs.filter(on_utc_day("ingest_time", day))

    speed = F.col("speed_kmph")
    gap = micros_between(PREV_TIME, "ingest_time")
    is_driving = (speed > 0) & (gap <= to_micros(MAX_DRIVING_GAP))
    window_aggs = [
        F.sum(F.when(is_driving, speed * gap / to_micros(HOUR)).otherwise(0.0)).alias(
            "distance"
        ),
        F.max(speed).alias("speed"),
        F.max(finite_or_null("coolant_temp_c")).alias("coolant"),
        F.min(finite_or_null("battery_voltage")).alias("voltage"),
        F.count(crash_rule.reason()).alias("crashes"),
    ]
    return (
        window_statistics(pairs, engine_rule, aggregates=window_aggs)
        .groupBy("vehicle_id", utc_date("window_start").alias("ingest_date"))
        .agg(
            F.sum("readings").alias("readings"),
            F.sum("distance").alias("distance_km"),
            F.max("speed").alias("max_speed_kmph"),
            F.try_divide(
                F.sum(F.col("avg_load") * F.col("loads")), F.sum("loads")
            ).alias("avg_load"),
            F.max("coolant").alias("max_coolant_c"),
            F.min("voltage").alias("min_battery_voltage"),
            F.sum("crashes").alias("crash_signals"),
            F.count_if(engine_rule.is_unstable()).alias("engine_signals"),
        )
    )


def risk_ranking(
    signals: DataFrame, telemetry: DataFrame, days: int = 7, top_n: int = 10
) -> DataFrame:
    """For each day with telemetry, rank the ``top_n`` vehicles by signal count over the ``days`` ending on that day."""
    kind = F.col("kind")
    daily_counts = (
        signals.dropna(subset="vehicle_id")
        .groupBy(
            "vehicle_id",
            utc_date(F.coalesce("window_start", "signal_time")).alias("day"),
        )
        .agg(
            F.count_if(kind == CRASH.name).alias("crashes"),
            F.count_if(kind == ENGINE.name).alias("faults"),
        )
    )
    report_dates = telemetry.select(
        utc_date("ingest_time").alias("report_date")
    ).distinct()
    totals = (
        daily_counts.withColumn(
            "report_date",
            F.explode(F.array(*[F.date_add("day", n) for n in range(days)])),
        )
        .groupBy("report_date", "vehicle_id")
        .agg(
            F.sum("crashes").alias("crash_signals"),
            F.sum("faults").alias("engine_signals"),
            F.count("*").cast("int").alias("signal_days"),
        )
    )
    # Filtering on row_number lets Spark keep only each task's top N rows per date before the shuffle.
    rank_window = Window.partitionBy("report_date").orderBy(
        (F.col("crash_signals") + F.col("engine_signals")).desc(),
        F.desc("crash_signals"),
        "vehicle_id",
    )
    top_vehicles = totals.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= top_n
    )
    return top_vehicles.join(report_dates, "report_date", "left_semi").select(
        "report_date",
        "place",
        "vehicle_id",
        "crash_signals",
        "engine_signals",
        "signal_days",
    )


def hourly_vehicle_sketches(telemetry: DataFrame) -> DataFrame:
    """Compute the reading count and a mergeable ``sketch`` of distinct vehicles for each hour.

    A theta sketch keeps the smallest ID hashes, so it is unaffected by input order or duplicates. IDs are hashed first
    because the sketch would otherwise ignore empty strings.
    """
    vehicle_hash = F.when(F.isnotnull("vehicle_id"), F.xxhash64("vehicle_id"))
    return telemetry.groupBy(floor_time("ingest_time", HOUR).alias("hour_start")).agg(
        F.count("*").alias("readings"),
        F.theta_sketch_agg(vehicle_hash, SKETCH_SIZE_BITS).alias("sketch"),
    )


def active_vehicles(sketches: DataFrame, hours: int = 24) -> DataFrame:
    """Estimate distinct vehicles per hour and over a trailing window of ``hours``, using only the hourly sketches."""
    offsets_micros = F.sequence(
        F.lit(0), F.lit((hours - 1) * to_micros(HOUR)), F.lit(to_micros(HOUR))
    )
    estimate = F.theta_sketch_estimate(F.theta_union_agg("sketch", SKETCH_SIZE_BITS))
    trailing_counts = (
        sketches.withColumn("offset", F.explode(offsets_micros))
        .groupBy(
            F.timestamp_micros(F.unix_micros("hour_start") + F.col("offset")).alias(
                "hour_start"
            )
        )
        .agg(estimate.alias(f"vehicles_{hours}h"))
    )
    hourly_counts = sketches.select(
        "hour_start", "readings", F.theta_sketch_estimate("sketch").alias("vehicles")
    )
    return hourly_counts.join(trailing_counts, "hour_start")


def group_by_shared_device(readings: DataFrame) -> DataFrame:
    """Group vehicles into connected components by shared ``device_id``. The group ID is the lowest vehicle ID."""
    device = F.when(F.col("device_id") != "", F.col("device_id")).alias("device_id")
    links = materialize(
        readings.filter(F.col("vehicle_id") != "")
        .select("vehicle_id", device)
        .distinct()
    )

    # Represent each device by its lowest vehicle ID, so a device shared by n vehicles adds n edges instead of n**2.
    edges = with_group_measures(
        links.dropna(),
        "device_id",
        {"host": min_measure(F.col("vehicle_id"))},
        "vehicle_id",
    )
    edges = materialize(edges.select("vehicle_id", "host"))
    vehicles = (
        edges.unionByName(links.select("vehicle_id"), allowMissingColumns=True)
        .groupBy("vehicle_id")
        .agg(
            F.count("host").alias("devices"),
            F.count_if(F.col("host") == F.col("vehicle_id")).alias("hosted"),
        )
    )
    components = with_component(vehicles, "vehicle_id", edges, "group_id")
    size_measures = {
        "group_vehicles": count_measure(),
        "group_devices": total(F.col("hosted")),
    }
    with_group_sizes = with_group_measures(
        components, "group_id", size_measures, "vehicle_id"
    )
    return with_group_sizes.select("vehicle_id", "group_id", "devices", *size_measures)
