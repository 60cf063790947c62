"""Per-key mean and standard deviation after iterative outlier removal (sigma clipping)."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetsignals.sources.workspace import materialize


def clip_outliers(
    df: DataFrame, key: str, value_col: str, n_sigma: float = 3.0
) -> DataFrame:
    """Sigma-clip the values of each key and return their summary statistics.

    The output has ``total`` (input count), ``kept`` (retained count), ``passes`` (iterations that removed a value),
    ``mean`` and ``stddev``. Each iteration removes values more than ``n_sigma`` sample standard deviations from the
    mean, until none are removed. Keys must be non-null and values must be finite.

    Values are pre-aggregated into a histogram, which stays small because a sensor has few distinct values regardless
    of row count. The retained values always form an interval, so a key's state is its bounds and latest statistics.
    Each iteration is one aggregation over the unconverged keys and never needs all of a key's values in one task.
    """
    if n_sigma < 1:
        raise ValueError("clipping at less than one deviation could remove every value")
    histogram = materialize(
        df.groupBy(key, F.col(value_col).alias("value")).agg(
            F.count("*").alias("weight")
        )
    )

    # Centre the sums on the previous mean to avoid catastrophic cancellation.
    weight = F.col("weight")
    delta = F.col("value") - F.col("mean")
    is_in_bounds = F.col("value").between(F.col("low"), F.col("high"))
    is_inlier = is_in_bounds & (F.abs(delta) <= n_sigma * F.col("stddev"))
    count = F.sum(weight)
    mean = F.sum(weight * F.col("value")) / count
    delta_sum = F.sum(weight * delta)
    is_constant = F.min("value") == F.max("value")
    variance = F.try_divide(
        F.abs(F.sum(weight * delta * delta) - delta_sum * delta_sum / count), count - 1
    )
    statistics = {
        "total": F.max("total"),
        "kept": count,
        "passes": F.max("passes") + 1,
        "mean": F.when(is_constant, F.min("value")).otherwise(mean),
        "stddev": F.when(is_constant & (count > 1), 0.0).otherwise(F.sqrt(variance)),
        "low": F.min("value"),
        "high": F.max("value"),
    }
    max_deviation = F.greatest(
        F.col("high") - F.col("mean"), F.col("mean") - F.col("low")
    )
    has_outliers = F.coalesce(max_deviation > n_sigma * F.col("stddev"), F.lit(False))

    initial_state = {
        "passes": F.lit(-1),
        "low": F.lit(-math.inf),
        "high": F.lit(math.inf),
        "stddev": F.lit(math.inf),
    }
    unconverged = (
        histogram.groupBy(key)
        .agg(count.alias("total"), mean.alias("mean"))
        .withColumns(initial_state)
    )
    converged_dfs = []
    while not converged_dfs or not unconverged.isEmpty():
        inliers_by_key = histogram.join(unconverged, key).filter(is_inlier).groupBy(key)
        state = materialize(
            inliers_by_key.agg(
                *[column.alias(name) for name, column in statistics.items()]
            )
        )
        converged_dfs.append(state.filter(~has_outliers).drop("low", "high"))
        unconverged = state.filter(has_outliers)
    return reduce(DataFrame.union, converged_dfs)
