"""Fleet-wide distributions of the measures used by the detectors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetsignals.detection.crash import CrashRule, pair_readings
from fleetsignals.detection.engine import window_statistics
from fleetsignals.operators.previous import PREV_TIME

PERMILLES = (500, 900, 990, 999)


def measure_quantiles(
    telemetry: DataFrame, permilles: Sequence[int] = PERMILLES, accuracy: int = 10_000
) -> DataFrame:
    """Compute approximate quantiles of the four detector measures.

    Each estimate is an observed value with a rank error of at most ``observations / accuracy``.
    """
    pairs = pair_readings(telemetry, within=CrashRule().max_gap).filter(
        F.isnotnull(PREV_TIME)
    )
    crash_measures = pairs.select(
        (F.col("prev_speed") - F.col("speed_kmph")).alias("speed_drop"), "accel_mag"
    )
    engine_measures = (
        window_statistics(telemetry)
        .filter(F.col("loads") > 1)
        .select("stddev_load", "load_range")
    )
    estimates = F.percentile_approx(
        "value", [permille / 1000 for permille in permilles], accuracy
    )
    return (
        _unpivot_measures(crash_measures)
        .union(_unpivot_measures(engine_measures))
        .groupBy("measure")
        .agg(
            F.count("*").alias("observations"),
            F.map_from_arrays(F.lit(list(permilles)), estimates).alias("levels"),
        )
        .select("*", F.explode("levels").alias("permille", "estimate"))
        .select("measure", "permille", "observations", "estimate")
    )


def _unpivot_measures(measures: DataFrame) -> DataFrame:
    return measures.unpivot([], measures.columns, "measure", "value").filter(
        F.isnotnull("value")
    )
