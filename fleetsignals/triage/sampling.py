"""Deterministic stratified sampling of signals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetsignals.functions.times import utc_date
from fleetsignals.sources.workspace import materialize

_STRATUM_COLUMNS = ["signal_date", "reason"]
_SIGNAL_KEY_COLUMNS = ("vehicle_id", "alert_time", "record_id")


def sample_for_review(
    signals: DataFrame, per_stratum: int = 10, seed: int = 0
) -> DataFrame:
    """Sample up to ``per_stratum`` signals for each date and reason, and add their sampling ``weight``.

    Selecting the smallest hashes gives a uniform sample that is independent of row order. Spark applies the limit in
    each task before the shuffle, so no single task has to process an entire stratum.
    """
    signals = materialize(
        signals.select(
            utc_date("alert_time").alias("signal_date"), "reason", *_SIGNAL_KEY_COLUMNS
        )
    )
    stratum_sizes = signals.groupBy(*_STRATUM_COLUMNS).agg(
        F.count("*").alias("stratum_size")
    )
    sample_window = Window.partitionBy(*_STRATUM_COLUMNS).orderBy(
        F.xxhash64(F.lit(seed), *_SIGNAL_KEY_COLUMNS), *_SIGNAL_KEY_COLUMNS
    )
    sampled = signals.withColumn("draw", F.row_number().over(sample_window)).filter(
        F.col("draw") <= per_stratum
    )
    weight = F.col("stratum_size") / F.least("stratum_size", F.lit(per_stratum))
    return (
        sampled.drop("draw")
        .join(stratum_sizes, _STRATUM_COLUMNS)
        .withColumn("weight", weight)
    )
