"""Aggregates over time windows before and after given timestamps, without a range join."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetsignals.functions.times import to_micros
from fleetsignals.operators.measures import Measures, merge_measures, measure_columns
from fleetsignals.operators.running import accumulate
from fleetsignals.operators.timeline import SLICE, Timeline

_PROBE = "_probe"
_STEP = "_step"


def aggregate_around(
    probes: DataFrame,
    df: DataFrame,
    timeline: Timeline,
    max_gap: timedelta,
    before: Measures,
    after: Measures,
) -> DataFrame:
    """Add to each probe the measures over its key's rows in ``df`` within ``max_gap`` before and after it, inclusive.

    Probes must be distinct and have the timeline's columns. A row at exactly the probe's position is excluded from both
    sides. If the probe's tiebreaker is null, rows with the same timestamp are included in both.

    A range join would pair every probe with every row in range. Instead, time is bucketed into intervals of length
    ``max_gap``, so a probe's range covers a suffix of the previous bucket, its own bucket and a prefix of the next. The
    probe is replicated into all three and reads a running aggregate from each. Rows of ``df`` are never replicated.
    """
    buckets = replace(timeline, slice=max_gap).as_configured(df)
    measures = {**before, **after}
    prefix_measures = {f"{name}_up_to": measure for name, measure in measures.items()}
    suffix_measures = {f"{name}_from_on": measure for name, measure in measures.items()}
    expanded_probes = _expand_probes(probes, buckets)
    values = df.select(
        *buckets.keys,
        *buckets.order,
        buckets.slice_start().alias(SLICE),
        *measure_columns(measures),
    )
    combined = buckets.sharing_a_slice(values, expanded_probes).unionByName(
        expanded_probes, allowMissingColumns=True
    )

    step = F.col(_STEP)
    for running_measures, direction in (
        (prefix_measures, F.asc_nulls_last),
        (suffix_measures, F.desc_nulls_last),
    ):
        probe_first_order = (*map(direction, buckets.order), step.asc_nulls_last())
        running_input = combined.withColumns(
            dict(zip(running_measures, map(F.col, measures)))
        )
        combined = accumulate(
            running_input,
            buckets.cell,
            probe_first_order,
            running_measures,
            buckets.crowded,
        )

    def get_partial_aggregate(name: str, suffix_step: int) -> Column:
        """Select the suffix aggregate for the probe copy at ``suffix_step``, or the prefix aggregate for the next."""
        suffix = F.when(step == suffix_step, F.col(f"{name}_from_on"))
        return suffix.when(step == suffix_step + 1, F.col(f"{name}_up_to")).alias(name)

    partials = [get_partial_aggregate(name, -1) for name in before] + [
        get_partial_aggregate(name, 0) for name in after
    ]
    totals = (
        combined.filter(F.isnotnull(_PROBE))
        .select(_PROBE, *partials)
        .groupBy(_PROBE)
        .agg(*merge_measures(measures))
    )
    return totals.select(f"{_PROBE}.*", *measures)


def _expand_probes(probes: DataFrame, buckets: Timeline) -> DataFrame:
    """Replicate each probe at its own position and one bucket length earlier and later."""
    step = F.col(_STEP)
    expanded_probes = probes.withColumn(_STEP, F.explode(F.lit([-1, 0, 1]))).select(
        *buckets.keys,
        F.timestamp_micros(
            F.unix_micros(buckets.time) + step.cast("bigint") * to_micros(buckets.slice)
        ).alias(buckets.time),
        *[F.when(step == 0, F.col(name)).alias(name) for name in buckets.tiebreak],
        F.struct(*probes.columns).alias(_PROBE),
        _STEP,
    )
    return expanded_probes.withColumn(SLICE, buckets.slice_start())
