"""Fleet-wide linear regression of engine load on speed and throttle."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetsignals.learning.moments import (
    COLLINEARITY_THRESHOLD,
    filter_complete_readings,
    compute_moments,
)

PREDICTORS = ("speed_kmph", "throttle_pct")
_LOAD = "engine_load_pct"


@dataclass(frozen=True)
class ExpectedLoadModel:
    """A linear model of engine load, with an intercept and one slope per predictor."""

    intercept: float
    slopes: dict[str, float]

    @classmethod
    def fit(cls, telemetry: DataFrame) -> ExpectedLoadModel:
        """Fit by ordinary least squares in a single pass. Constant or collinear predictors are allowed."""
        moments = compute_moments(
            filter_complete_readings(telemetry, (*PREDICTORS, _LOAD)),
            (*PREDICTORS, _LOAD),
        )
        correlation = moments.correlation()
        std_slopes, *_ = np.linalg.lstsq(
            correlation[:-1, :-1], correlation[:-1, -1], rcond=COLLINEARITY_THRESHOLD
        )
        slopes = (
            std_slopes
            * moments.inverse_deviations()[:-1]
            * np.sqrt(moments.covariance[-1, -1])
        )
        return cls(
            float(moments.mean[-1] - slopes @ moments.mean[:-1]),
            dict(zip(PREDICTORS, slopes.tolist())),
        )

    def expected(self) -> Column:
        """Return the predicted load for a reading."""
        return sum(
            (slope * F.col(name) for name, slope in self.slopes.items()),
            F.lit(self.intercept),
        )

    def compare_vehicles(self, telemetry: DataFrame) -> DataFrame:
        """Return the mean actual load, mean expected load and RMSE for each vehicle."""
        return (
            filter_complete_readings(telemetry, (*PREDICTORS, _LOAD))
            .groupBy("vehicle_id")
            .agg(
                F.count("*").alias("readings"),
                F.avg(_LOAD).alias("avg_load"),
                F.avg(self.expected()).alias("avg_expected"),
                F.sqrt(F.avg(F.pow(F.col(_LOAD) - self.expected(), 2))).alias("rmse"),
            )
        )
