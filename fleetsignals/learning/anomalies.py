"""Anomaly detection on windowed engine sensor readings using Mahalanobis distance."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetsignals.functions.numbers import stable_mean, stable_stddev
from fleetsignals.learning.moments import (
    COLLINEARITY_THRESHOLD,
    Moments,
    group_complete_readings,
    compute_moments,
)

SENSORS = ("speed_kmph", "engine_rpm", "engine_load_pct", "coolant_temp_c")
FEATURES = (*(f"avg_{sensor}" for sensor in SENSORS), "stddev_load")
ANOMALY_THRESHOLD = 20.0


def sensor_windows(telemetry: DataFrame) -> DataFrame:
    """Compute ``FEATURES`` per vehicle and window, keeping windows with at least two complete readings."""
    return (
        group_complete_readings(telemetry, SENSORS)
        .agg(
            F.count("*").alias("readings"),
            *[
                stable_mean(F.col(sensor).cast("double")).alias(f"avg_{sensor}")
                for sensor in SENSORS
            ],
            stable_stddev(F.col("engine_load_pct")).alias("stddev_load"),
        )
        .filter(F.col("readings") > 1)
    )


@dataclass(frozen=True)
class BaselineModel:
    """The number of training windows and the mean and sample covariance of their ``FEATURES``."""

    windows: int
    mean: list[float]
    covariance: list[list[float]]

    @classmethod
    def fit(cls, windows: DataFrame) -> BaselineModel:
        """Fit the baseline on the output of ``sensor_windows``, weighting all rows equally."""
        moments = compute_moments(windows, FEATURES)
        return cls(moments.count, moments.mean.tolist(), moments.covariance.tolist())

    def score(
        self, windows: DataFrame, threshold: float = ANOMALY_THRESHOLD
    ) -> DataFrame:
        """Score each window by its squared Mahalanobis distance from the mean; null if the covariance is singular."""
        scored = windows.select(
            "vehicle_id", "window_start", "readings", self._distance().alias("score")
        )
        return scored.withColumn(
            "unusual", (F.col("score") > threshold).eqNullSafe(True)
        )

    def _distance(self) -> Column:
        """Compute the squared distance from correlations, so scores and the singularity check are scale-invariant."""
        moments = Moments(self.windows, np.array(self.mean), np.array(self.covariance))
        if self.windows <= len(FEATURES) or not np.isfinite(moments.covariance).all():
            return F.lit(None).cast("double")
        eigenvalues, eigenvectors = np.linalg.eigh(moments.correlation())
        if eigenvalues.min() < COLLINEARITY_THRESHOLD:
            return F.lit(None).cast("double")
        whitening = (
            eigenvectors / np.sqrt(eigenvalues)
        ).T * moments.inverse_deviations()
        centered = [F.col(name) - mean for name, mean in zip(FEATURES, self.mean)]
        whitened = [
            sum(w * x for w, x in zip(weights, centered))
            for weights in whitening.tolist()
        ]
        return sum(F.pow(component, 2) for component in whitened)
