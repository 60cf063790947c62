"""Running and as-of aggregates over unbounded history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetsignals.functions.times import DAY, floor_time
from fleetsignals.operators.measures import (
    Measures,
    merge_measures,
    merge_measures_over,
    measure_columns,
)
from fleetsignals.operators.timeline import SLICE, Timeline, with_range_partition
from fleetsignals.sources.workspace import materialize

_IS_PROBE = "_is_probe"
_DAY = "_day"
_PART = "_part"

Order = Sequence[Column | str]


def with_running(df: DataFrame, timeline: Timeline, measures: Measures) -> DataFrame:
    """Add each measure aggregated over the key's preceding rows; null for the key's first row.

    A timeline without keys gives a running aggregate over the whole table.
    """
    sliced = timeline.sliced(df.select("*", *measure_columns(measures)))
    prefixes = _compute_slice_prefixes(sliced, timeline, measures)
    return _accumulate_from_prefixes(
        prefixes, sliced, timeline.cell, timeline.order, measures
    ).drop(SLICE)


def as_of(
    probes: DataFrame,
    df: DataFrame,
    timeline: Timeline,
    measures: Measures,
    inclusive: bool = False,
) -> DataFrame:
    """Add to each probe the measures aggregated over its key's preceding rows in ``df``; null if there are none.

    Probes must have the timeline's columns. ``inclusive`` also includes rows at exactly the probe's position. Only rows
    in the same slice as a probe are sorted; the rest are pre-aggregated before the shuffle.
    """
    timeline = timeline.as_configured(df)
    slice_keys = timeline.cell
    slice_start = timeline.slice_start().alias(SLICE)
    values = df.select(
        *timeline.keys, *timeline.order, slice_start, *measure_columns(measures)
    )
    sliced_probes = probes.select("*", slice_start)

    prefixes = _compute_slice_prefixes(
        values.unionByName(sliced_probes.select(*slice_keys), allowMissingColumns=True),
        timeline,
        measures,
    )
    matched = timeline.sharing_a_slice(values, sliced_probes).withColumn(
        _IS_PROBE, F.lit(False)
    )
    combined = matched.unionByName(
        sliced_probes.withColumn(_IS_PROBE, F.lit(True)), allowMissingColumns=True
    )
    order = (*timeline.order, F.asc(_IS_PROBE) if inclusive else F.desc(_IS_PROBE))
    result = _accumulate_from_prefixes(
        prefixes, combined, slice_keys, order, measures, timeline.crowded
    ).filter(_IS_PROBE)
    return result.select(*probes.columns, *measures)


def accumulate(
    df: DataFrame, keys: Sequence[str], order: Order, measures: Measures, crowded: bool
) -> DataFrame:
    """Replace each measure column with its aggregate over the group's preceding rows.

    Set ``crowded`` to split skewed groups across range partitions.
    """
    if not crowded:
        return df.withColumns(
            merge_measures_over(measures, Window.partitionBy(*keys).orderBy(*order))
        )
    partitioned = with_range_partition(materialize(df), (*keys, *order), _PART)
    totals = partitioned.groupBy(_PART, *keys).agg(*merge_measures(measures))
    prefixes = accumulate(totals, keys, (_PART,), measures, crowded=False)
    return _accumulate_from_prefixes(
        prefixes, partitioned, (_PART, *keys), order, measures
    ).drop(_PART)


def _compute_slice_prefixes(
    sliced: DataFrame, timeline: Timeline, measures: Measures
) -> DataFrame:
    """For each slice, aggregate the measures over all preceding slices of the same key."""
    slice_totals = sliced.groupBy(*timeline.cell).agg(*merge_measures(measures))
    if timeline.keys:
        return slice_totals.withColumns(
            merge_measures_over(
                measures, Window.partitionBy(*timeline.keys).orderBy(SLICE)
            )
        )
    # With no partition keys, pre-aggregate so that the single-task window only processes one row per day.
    slice_totals = slice_totals.withColumn(_DAY, floor_time(SLICE, DAY))
    daily_totals = slice_totals.groupBy(_DAY).agg(*merge_measures(measures))
    daily_prefixes = daily_totals.withColumns(
        merge_measures_over(measures, Window.orderBy(_DAY))
    )
    return _accumulate_from_prefixes(
        daily_prefixes, slice_totals, (_DAY,), (SLICE,), measures
    ).drop(_DAY)


def _accumulate_from_prefixes(
    prefixes: DataFrame,
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    measures: Measures,
    crowded: bool = False,
) -> DataFrame:
    """Compute running measures within each group of ``df``, seeded with the group's row in ``prefixes``."""
    # Prefix aggregation can be nested, so each level needs its own marker column.
    marker_col = f"_leads{keys[0]}"
    seeded = df.unionByName(
        prefixes.withColumn(marker_col, F.lit(True)), allowMissingColumns=True
    )
    running = accumulate(
        seeded, keys, (F.desc_nulls_last(marker_col), *order), measures, crowded
    )
    return running.filter(F.isnull(marker_col)).drop(marker_col)
