"""Aggregation helpers for cases where a plain ``groupBy`` is slow or a window would send a whole group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetsignals.operators.measures import Measures, merge_measures, measure_columns
from fleetsignals.session import task_slots


def aggregate_by_sorting(
    df: DataFrame, keys: Sequence[str], aggregates: Sequence[Column]
) -> DataFrame:
    """Run ``groupBy`` and ``agg`` for lists, sets and structs, where Spark uses sort-based aggregation.

    Spark's sort prefix comparison uses only the first eight bytes of the first key, which most vehicle ids share.
    Prepending a hash of the keys makes the aggregation about twice as fast.
    """
    return (
        df.groupBy(F.xxhash64(*keys).alias("_sort_prefix"), *keys)
        .agg(*aggregates)
        .drop("_sort_prefix")
    )


def with_group_measures(
    df: DataFrame, key: str, measures: Measures, salt_by: str
) -> DataFrame:
    """Add ``measures``, aggregated by ``key``, to each row. Rows with a null key get null measures.

    Groups are salted by the ``salt_by`` column, which should vary within a group. Only one partial aggregate per salt
    is shuffled to the final merge, and the results are joined back on key and salt.
    """
    salted = df.withColumn(
        "_salt", F.pmod(F.xxhash64(salt_by), task_slots(df.sparkSession))
    )
    partials = (
        salted.select(key, "_salt", *measure_columns(measures))
        .groupBy(key, "_salt")
        .agg(*merge_measures(measures))
    )
    window = Window.partitionBy(key)
    merged = partials.withColumns(
        {
            name: measure.merge(F.col(name)).over(window)
            for name, measure in measures.items()
        }
    )
    return salted.join(merged, [key, "_salt"], "left").select(*df.columns, *measures)
