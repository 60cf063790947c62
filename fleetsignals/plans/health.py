"""Jobs that analyze engine health, sensor data quality and device clock skew."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetsignals.analysis import codes, engines, quality
from fleetsignals.detection.crash import detect_crashes
from fleetsignals.sources.dataset import read_telemetry


def engine_fault_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge adjacent unstable windows into episodes, with peak coolant temperature and trouble codes for diagnosis.

    One row per episode. A stable or empty window ends the episode.
    """
    return engines.find_fault_episodes(read_telemetry(spark, data_dir))


def vehicle_load_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each vehicle's baseline engine load by sigma clipping, for use in per-vehicle thresholds.

    Loads more than three standard deviations from the mean are removed iteratively until convergence.
    """
    return engines.compute_load_baselines(read_telemetry(spark, data_dir))


def trouble_code_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a history of when each trouble code was set and cleared.

    One row per run of a vehicle's consecutive readings with a code. ``cleared_at`` is null while the code is active.
    """
    return codes.find_code_episodes(read_telemetry(spark, data_dir))


def trouble_code_signal_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the association between each trouble code and unstable engine load.

    One row per code. A ``lift`` of 2 means that windows with the code are unstable at twice the overall rate.
    """
    return codes.code_signal_lift(read_telemetry(spark, data_dir))


def trouble_code_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets of two or three trouble codes that co-occur on the same vehicle and day.

    An itemset must occur on at least two vehicle-days and have at least 2% support among those with any code.
    """
    return codes.find_frequent_code_sets(read_telemetry(spark, data_dir))


def telemetry_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each sensor by day: null, non-finite and out-of-range counts, plus summary statistics.

    One row per day and sensor. Ingestion does not validate ranges, so faulty sensors surface here.
    """
    return quality.profile_fields(read_telemetry(spark, data_dir))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when the load sensor is stuck, which prevents engine fault detection.

    One row per run of at least ten equal loads, each within a minute of the last, during which the speed changed.
    """
    return quality.find_stuck_load_runs(read_telemetry(spark, data_dir))


def speed_gps_cross_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare reported speed with GPS to find position jumps and sensor dropouts that cause false crash signals.

    One row per reading whose speed differs by at least 40 km/h from that derived from its GPS fix and the previous one.
    """
    telemetry = read_telemetry(spark, data_dir)
    return quality.find_speed_mismatches(telemetry, detect_crashes(telemetry))


def device_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each vehicle's clock skew and upload latency are low enough for event-time detection.

    A clock is ``good`` if the median lag from event time to ingest time is within two seconds in either direction.
    """
    return quality.measure_clock_skew(read_telemetry(spark, data_dir))
