"""K-means clustering of telemetry windows into operating modes, such as standstill, urban and motorway driving."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from fleetsignals.functions.numbers import stable_mean
from fleetsignals.learning.moments import group_complete_readings, compute_moments

FEATURE_TO_SENSOR = {
    "avg_speed": "speed_kmph",
    "avg_load": "engine_load_pct",
    "avg_throttle": "throttle_pct",
}
FEATURES = tuple(FEATURE_TO_SENSOR)
NUM_MODES = 6


def driving_windows(telemetry: DataFrame) -> DataFrame:
    """Compute ``FEATURES`` per vehicle and window, for windows with at least one complete reading."""
    means = [
        stable_mean(F.col(sensor)).alias(name)
        for name, sensor in FEATURE_TO_SENSOR.items()
    ]
    return group_complete_readings(telemetry, tuple(FEATURE_TO_SENSOR.values())).agg(
        *means
    )


@dataclass(frozen=True)
class OperatingModes:
    """The factors that scale ``FEATURES`` to unit variance, and the scaled centroids in ascending order of speed."""

    scaling: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(
        cls, windows: DataFrame, k: int = NUM_MODES, seed: int = 1
    ) -> OperatingModes:
        """Fit ``k`` non-empty clusters, or one per distinct point if there are fewer than ``k``.

        ``windows`` is the output of ``driving_windows`` and is scanned multiple times.
        """
        moments = compute_moments(windows, FEATURES)
        model = cls(moments.inverse_deviations().tolist(), [])
        if moments.count == 0:
            return model
        points = windows.select(
            array_to_vector(F.array(*model._point())).alias("features")
        )
        kmeans_model = KMeans(k=k, seed=seed, maxIter=40, tol=0.01).fit(points)
        return replace(
            model, centres=[c.tolist() for c in kmeans_model.clusterCenters()]
        )._filled(windows, k)

    def assign(self, windows: DataFrame) -> DataFrame:
        """Add the ``mode_id`` of the nearest centroid to the output of ``driving_windows``."""
        nearest_mode_id = (
            self._nearest()["mode_id"] if self.centres else F.lit(None).cast("int")
        )
        return windows.withColumn("mode_id", nearest_mode_id)

    def _point(self) -> list[Column]:
        return [F.col(name) * factor for name, factor in zip(FEATURES, self.scaling)]

    def _nearest(self) -> Column:
        def build_candidate(mode_id: int, centroid: list[float]) -> Column:
            squared_distance = sum(
                F.pow(value - coord, 2) for value, coord in zip(self._point(), centroid)
            )
            return F.struct(
                squared_distance.alias("distance"), F.lit(mode_id).alias("mode_id")
            )

        return F.array_min(
            F.array(*[build_candidate(*entry) for entry in enumerate(self.centres)])
        )

    def _filled(self, windows: DataFrame, k: int) -> OperatingModes:
        """Sort the non-empty clusters by speed, splitting the widest until there are ``k`` or none can be split."""
        non_empty = self._modes_in_use(windows)
        splittable = [
            mode for mode in non_empty if mode.nearest.point != mode.farthest.point
        ]
        if len(non_empty) >= k or not splittable:
            return replace(
                self, centres=[self.centres[mode.mode_id] for mode in non_empty]
            )
        widest = max(splittable, key=lambda mode: mode.farthest.distance)
        other_centroids = [
            self.centres[mode.mode_id] for mode in non_empty if mode is not widest
        ]
        return replace(
            self,
            centres=[*other_centroids, widest.nearest.point, widest.farthest.point],
        )._filled(windows, k)

    def _modes_in_use(self, windows: DataFrame) -> list[Row]:
        """Return the non-empty clusters by ascending speed, with the nearest and farthest member of each."""
        member = F.struct("distance", F.array(*self._point()).alias("point"))
        return (
            windows.select(*FEATURES, F.inline(F.array(self._nearest())))
            .groupBy("mode_id")
            .agg(
                F.avg("avg_speed").alias("speed"),
                F.min(member).alias("nearest"),
                F.max(member).alias("farthest"),
            )
            .orderBy("speed", "mode_id")
            .take(len(self.centres))
        )
