"""Exact percentiles of groups that are too large to sort in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetsignals.sources.workspace import materialize

# Radix selection: each pass buckets values by a longer bit prefix, ending with the full value. A pass examines at
# most 2**22 buckets per group, regardless of the distribution.
_DROPPED_BITS = (42, 21, 0)


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percents: Mapping[str, int]
) -> DataFrame:
    """Return each group's value at rank ``ceil(p * n / 100)`` for every ``name: p`` in ``percents``.

    ``value_col`` is a bigint column whose nulls are ignored. Keys must be non-null, and ranks are 1-based in ascending
    order. Uses radix selection over bucket counts, so no group is ever sorted or collected.
    """
    if not all(0 < percent <= 100 for percent in percents.values()):
        raise ValueError("percents must be above 0 and at most 100")
    counts = materialize(
        df.filter(F.isnotnull(value_col))
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("rows"))
    )

    def count_by_bucket(dropped_bits: int) -> DataFrame:
        bucketed = counts.select(
            *keys, F.shiftright(value_col, dropped_bits).alias("bucket"), "rows"
        )
        if dropped_bits == 0:
            return bucketed
        return bucketed.groupBy(*keys, "bucket").agg(F.sum("rows").alias("rows"))

    candidates = (
        count_by_bucket(_DROPPED_BITS[0])
        .withColumn("group_rows", F.sum("rows").over(Window.partitionBy(*keys)))
        .withColumn("percent", F.explode(F.lit(sorted(set(percents.values())))))
        .withColumn("rank", F.expr("(percent * group_rows + 99) div 100"))
    )
    rank_buckets = _find_rank_bucket(candidates, keys)
    for coarse_shift, fine_shift in pairwise(_DROPPED_BITS):
        children = count_by_bucket(fine_shift).withColumn(
            "parent", F.shiftright("bucket", coarse_shift - fine_shift)
        )
        candidates = children.join(
            rank_buckets.withColumnRenamed("bucket", "parent"), [*keys, "parent"]
        )
        rank_buckets = _find_rank_bucket(candidates, keys)
    return rank_buckets.groupBy(*keys).agg(
        *[
            F.max(F.when(F.col("percent") == p, F.col("bucket"))).alias(name)
            for name, p in percents.items()
        ]
    )


def _find_rank_bucket(candidates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the bucket containing ``rank``, and the rank within that bucket, for each group and percentile."""
    bucket_window = Window.partitionBy(*keys, "percent").orderBy("bucket")
    preceding_count = F.sum("rows").over(bucket_window) - F.col("rows")
    return (
        candidates.withColumn("rank", F.col("rank") - preceding_count)
        .filter(F.col("rank").between(1, F.col("rows")))
        .select(*keys, "percent", "bucket", "rank")
    )
