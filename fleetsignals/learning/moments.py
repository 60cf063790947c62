"""Input preparation and sufficient statistics shared by the unsupervised and linear models."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from fleetsignals.detection.engine import WINDOW
from fleetsignals.functions.numbers import is_finite
from fleetsignals.functions.times import floor_time

# Correlation matrix eigenvalues below this threshold are rounding error and are treated as zero.
COLLINEARITY_THRESHOLD = 1e-12


@dataclass(frozen=True)
class Moments:
    """Row count, column means and sample covariance matrix. Constant columns have covariances of exactly 0."""

    count: int
    mean: np.ndarray
    covariance: np.ndarray

    def inverse_deviations(self) -> np.ndarray:
        """Return the factors that scale each column to unit variance, or 0 for constant columns."""
        stddevs = np.sqrt(np.diag(self.covariance))
        return np.divide(1, stddevs, out=np.zeros_like(stddevs), where=stddevs > 0)

    def correlation(self) -> np.ndarray:
        """Return the correlation matrix."""
        return self.covariance * np.outer(
            self.inverse_deviations(), self.inverse_deviations()
        )


def compute_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute the moments of finite-valued ``columns`` in a single aggregation. All are zero if ``df`` is empty."""
    count, means, has_variance, upper_triangle = df.agg(
        F.count("*"),
        F.array(*map(F.avg, columns)),
        F.array(*[F.min(name) < F.max(name) for name in columns]),
        F.array(
            *[F.covar_samp(*pair) for pair in combinations_with_replacement(columns, 2)]
        ),
    ).first()
    cov = np.zeros((len(columns), len(columns)))
    cov[np.triu_indices(len(columns))] = [value or 0.0 for value in upper_triangle]
    cov += np.triu(cov, 1).T
    has_variance = np.array([bool(flag) for flag in has_variance])
    return Moments(
        count,
        np.array([mean or 0.0 for mean in means]),
        cov * np.outer(has_variance, has_variance),
    )


def filter_complete_readings(telemetry: DataFrame, sensors: Sequence[str]) -> DataFrame:
    """Return the readings with a non-null ``vehicle_id`` and finite values for all ``sensors``."""
    return telemetry.filter(
        reduce(operator.and_, map(is_finite, sensors), F.isnotnull("vehicle_id"))
    )


def group_complete_readings(
    telemetry: DataFrame, sensors: Sequence[str]
) -> GroupedData:
    """Group complete readings by ``vehicle_id`` and ``window_start``, using the engine detection window."""
    window_start = floor_time("ingest_time", WINDOW).alias("window_start")
    return filter_complete_readings(telemetry, sensors).groupBy(
        "vehicle_id", window_start
    )
