"""Jobs that train a model, save it under ``models`` in their working directory, and run inference with it."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from fleetsignals.alerts import audit
from fleetsignals.detection.crash import detect_crashes
from fleetsignals.detection.signals import detect_all
from fleetsignals.learning.anomalies import BaselineModel, sensor_windows
from fleetsignals.learning.crash_confirmation import score_crash_signals
from fleetsignals.learning.engine_faults import score_inspections
from fleetsignals.learning.expected_load import ExpectedLoadModel
from fleetsignals.learning.modes import OperatingModes, driving_windows
from fleetsignals.learning.severity import grade_signals
from fleetsignals.learning.store import ModelStore
from fleetsignals.sources.dataset import read_input, read_telemetry
from fleetsignals.sources.workspace import materialize, workspace


def crash_confirm_model(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Train a crash classifier on operator reviews and score every crash signal.

    Holds out 20% of the reviews. Features come from the signal and the speeds ten seconds before and after it.
    """
    model_store = ModelStore(
        workspace(spark, "crash_confirm_model", work_dir) / "models"
    )
    telemetry = read_telemetry(spark, data_dir)
    reviews = read_input(spark, data_dir, "crash_reviews")
    return score_crash_signals(
        detect_crashes(telemetry), telemetry, reviews, model_store
    )


def engine_fault_model(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Predict from a vehicle's prior telemetry whether an inspection will find an engine fault.

    Returns one row per inspection. Holds out 20% of the vehicles. Inspections without prior readings are not scored.
    """
    model_store = ModelStore(
        workspace(spark, "engine_fault_model", work_dir) / "models"
    )
    inspections = read_input(spark, data_dir, "engine_inspections")
    return score_inspections(inspections, read_telemetry(spark, data_dir), model_store)


def severity_model(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Train a severity classifier on past LLM labels, as a fallback when the LLM is unavailable or too costly.

    Returns one row per signal. Holds out 20% of the alerts.
    """
    telemetry = read_telemetry(spark, data_dir)
    signals = audit.prepare_signals_for_matching(
        detect_all(telemetry, time="alert_time")
    )
    alerts = audit.deduplicate_alerts(read_input(spark, data_dir, "alert_records"))
    job_dir = workspace(spark, "severity_model", work_dir)
    return grade_signals(
        signals,
        audit.prepare_alerts_for_matching(alerts, telemetry),
        job_dir / "models",
    )


def expected_load_model(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Regress engine load on speed and throttle to find engines with higher or more variable load than expected.

    Fits one linear model for the whole fleet. Returns one row per vehicle comparing actual and predicted load.
    """
    model_store = ModelStore(
        workspace(spark, "expected_load_model", work_dir) / "models"
    )
    telemetry = read_telemetry(spark, data_dir)
    model_store.describe(asdict(ExpectedLoadModel.fit(telemetry)))
    return ExpectedLoadModel(**model_store.latest_description()).compare_vehicles(
        telemetry
    )


def operating_modes(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Cluster windows into operating modes, so that load can be compared under similar driving conditions.

    Returns one row per vehicle and window. The six modes are numbered from slowest to fastest.
    """
    model_store = ModelStore(workspace(spark, "operating_modes", work_dir) / "models")
    windows = materialize(driving_windows(read_telemetry(spark, data_dir)))
    model_store.describe(asdict(OperatingModes.fit(windows)))
    return OperatingModes(**model_store.latest_description()).assign(windows)


def window_anomaly_scores(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Score each window against the sensor baseline, to find faults that the engine load rule misses.

    Returns one row per vehicle and window. ``score`` is a squared Mahalanobis distance, flagged ``unusual`` above 20.
    """
    model_store = ModelStore(
        workspace(spark, "window_anomaly_scores", work_dir) / "models"
    )
    windows = materialize(sensor_windows(read_telemetry(spark, data_dir)))
    model_store.describe(asdict(BaselineModel.fit(windows)))
    return BaselineModel(**model_store.latest_description()).score(windows)
