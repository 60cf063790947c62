"""Severity prediction from signal measurements alone, trained on severities previously assigned by the LLM."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetsignals.alerts.audit import MATCH_KEY
from fleetsignals.alerts.feed import SEVERITIES, verdict_columns
from fleetsignals.detection.crash import CrashRule
from fleetsignals.detection.engine import EngineRule
from fleetsignals.detection.signals import CRASH, ENGINE
from fleetsignals.learning.classifier import (
    Features,
    clip_feature,
    split_by_id,
    with_prediction,
)
from fleetsignals.learning.store import ModelStore
from fleetsignals.sources.paths import SharedPath
from fleetsignals.sources.workspace import materialize


def grade_signals(
    signals: DataFrame, alerts: DataFrame, folder: SharedPath
) -> DataFrame:
    """Return each matchable signal with its latest alert's severity as ``label`` and a ``predicted`` severity.

    A separate model is trained for each signal kind and stored under ``folder``.
    """
    latest_alerts = (
        alerts.withColumn("severity", verdict_columns()["severity"])
        .filter(F.col("severity").isin(*SEVERITIES))
        .groupBy(*MATCH_KEY)
        .agg(F.max(F.struct("ingest_time", "record_id", "severity")).alias("alert"))
    )
    label_columns = {
        "label": F.col("alert.severity"),
        "split": split_by_id(F.col("alert.record_id")),
    }
    dataset = materialize(
        signals.join(latest_alerts, list(MATCH_KEY), "left")
        .withColumns(label_columns)
        .drop("alert")
    )
    crash_predictions, engine_predictions = (
        with_prediction(
            dataset.filter(F.col("kind") == kind.name),
            features,
            ModelStore(folder / kind.name.lower()),
        )
        for kind, features in ((CRASH, _crash_features()), (ENGINE, _engine_features()))
    )
    predictions = crash_predictions.union(engine_predictions)
    return predictions.select(
        "kind", "vehicle_id", "alert_time", "record_id", "label", "split", "predicted"
    )


def _crash_features() -> Features:
    is_hard_decel = CrashRule().is_hard_decel(F.col("speed_delta")).eqNullSafe(True)
    is_impact = CrashRule().is_impact(F.col("accel_mag")).eqNullSafe(True)
    return {
        "speed_delta": clip_feature("speed_delta", -150, 0, 0),
        "accel_mag": clip_feature("accel_mag", 0, 100, 1),
        "is_hard_decel": is_hard_decel,
        "is_impact": is_impact,
    }


def _engine_features() -> Features:
    return {
        "avg_load": clip_feature("avg_load", 0, 100, 50),
        "stddev_load": clip_feature("stddev_load", 0, 70, 0),
        "load_range": clip_feature("load_range", 0, 130, 0),
        "exceeds_stddev": EngineRule().exceeds_stddev().eqNullSafe(True),
        "exceeds_range": EngineRule().exceeds_range().eqNullSafe(True),
    }
