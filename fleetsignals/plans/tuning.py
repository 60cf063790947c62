"""Jobs for tuning detector thresholds, the time column and the watermark delay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetsignals.analysis.crashes import find_missed_detections
from fleetsignals.detection import distribution, event_time, tuning
from fleetsignals.sources.dataset import read_input, read_telemetry


def crash_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the crash signals that each candidate setting would have raised over the full history.

    Returns one row per row of ``detector_settings``. All settings are evaluated in a single pass over the readings.
    """
    settings = read_input(spark, data_dir, "detector_settings")
    return tuning.sweep_crash_settings(read_telemetry(spark, data_dir), settings)


def engine_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the engine signals that each candidate window size and pair of thresholds would have raised.

    Returns one row per row of ``detector_settings``, including the number of windows that exceed each threshold.
    """
    settings = read_input(spark, data_dir, "detector_settings")
    return tuning.sweep_engine_settings(read_telemetry(spark, data_dir), settings)


def crash_detector_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a confusion matrix for each candidate crash setting, using operator reviews as ground truth.

    A reviewed case counts as flagged if its vehicle has a signal within five seconds of it.
    """
    settings, reviews = (
        read_input(spark, data_dir, name)
        for name in ("detector_settings", "crash_reviews")
    )
    return tuning.score_crash_settings(
        read_telemetry(spark, data_dir), settings, reviews
    )


def detector_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the four detector metrics, to pick thresholds for a target signal rate.

    Returns one row per metric and quantile: p50, p90, p99 and p99.9.
    """
    return distribution.measure_quantiles(read_telemetry(spark, data_dir))


def crash_blind_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the impact spikes and hard decelerations that the crash detector misses, with the cause.

    A missed reading is its vehicle's first, follows a gap, or ends a speed drop spread over several readings.
    """
    return find_missed_detections(read_telemetry(spark, data_dir))


def clock_choice_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the crash signals detected using ingest time with those detected using event time.

    Returns one row per reading that raises a signal in either mode, with its reason in each.
    """
    return event_time.compare_clocks(read_telemetry(spark, data_dir))


def late_readings_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings that a global watermark would drop, per day and candidate delay.

    Readings with a null or future event time are counted separately and do not advance the watermark.
    """
    return event_time.audit_lateness(read_telemetry(spark, data_dir))


def set_aside_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings that each detector excludes when running on event time, per day and cause.

    Causes are ``untimed`` (null event time), ``ahead`` (over two seconds past ingest time) and ``late`` (per detector).
    """
    return event_time.count_exclusions_by_day(read_telemetry(spark, data_dir))
