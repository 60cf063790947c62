"""Sessionization (gaps and islands): group consecutive rows into maximal runs of any length."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fleetsignals.functions.times import is_within_span
from fleetsignals.operators.measures import (
    Measures,
    max_measure,
    min_measure,
    merge_measures,
    count_measure,
    measure_columns,
)
from fleetsignals.operators.timeline import SLICE, Timeline

_AT_BOUNDARY = "_at_edge"
_IS_BREAK = "_breaks"
_IS_RUN_START = "_opens"
_RUN = "_run"
_FINALIZED_IN = "_settled_in"


@dataclass(frozen=True)
class RunRule:
    """Conditions for a row to continue the previous row's run.

    The row must follow within ``max_gap``, match on the ``same`` columns and not be flagged in the boolean column
    ``opens``. Runs with fewer than ``min_length`` rows are dropped.
    """

    max_gap: timedelta | None = None
    same: tuple[str, ...] = ()
    opens: str | None = None
    min_length: int = 1


def find_runs(
    df: DataFrame,
    timeline: Timeline,
    rule: RunRule,
    measures: Measures,
    first_row_cols: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return one row per run with its keys, ``rule.same``, ``started_at``, ``ended_at``, ``length`` and ``measures``.

    ``first_row_cols`` maps additional output names to columns of the run's first row. Runs are first found within each
    slice. Only a slice's first and last runs are then candidates for merging with those of the key's other slices.
    """
    time = F.col(timeline.time)
    output_measures = {
        "started_at": min_measure(time),
        "ended_at": max_measure(time),
        "length": count_measure(),
        **{
            name: max_measure(F.col(source))
            for name, source in (first_row_cols or {}).items()
        },
        **measures,
    }
    slice_window = timeline.within_slice()
    all_measures = {
        **output_measures,
        _IS_RUN_START: max_measure(F.col(rule.opens) if rule.opens else F.lit(False)),
        _AT_BOUNDARY: max_measure(
            F.lag(time).over(slice_window).isNull() | timeline.is_last_in_slice()
        ),
    }

    def merge_segments(
        segments: DataFrame, group_col: str, window: WindowSpec, is_break: Column
    ) -> DataFrame:
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return (
            segments.withColumn(_IS_BREAK, is_break)
            .withColumn(_RUN, F.count_if(_IS_BREAK).over(running_window))
            .withColumns(
                {
                    name: F.when(F.col(_IS_BREAK), F.col(name))
                    for name in first_row_cols or {}
                }
            )
            .groupBy(*timeline.keys, group_col, _RUN, *rule.same)
            .agg(*merge_measures(all_measures))
        )

    sliced = timeline.sliced(df).select(
        *timeline.cell, *timeline.order, *rule.same, *measure_columns(all_measures)
    )
    has_min_length = F.col("length") >= rule.min_length
    segments = merge_segments(
        sliced, SLICE, slice_window, _starts_new_run(rule, slice_window)
    ).filter(F.col(_AT_BOUNDARY) | has_min_length)

    # Interior runs stay in their own slice's group, and segments of the same slice are never merged again.
    segments = segments.withColumn(
        _FINALIZED_IN, F.when(~F.col(_AT_BOUNDARY), F.col(SLICE))
    )
    merge_window = Window.partitionBy(*timeline.keys, _FINALIZED_IN).orderBy(
        SLICE, _RUN
    )
    is_same_slice = F.lag(SLICE).over(merge_window) == F.col(SLICE)
    runs = merge_segments(
        segments,
        _FINALIZED_IN,
        merge_window,
        _starts_new_run(rule, merge_window) | is_same_slice,
    )
    return runs.filter(has_min_length).select(
        *timeline.keys, *rule.same, *output_measures
    )


def _starts_new_run(rule: RunRule, window: WindowSpec) -> Column:
    """Return whether a segment starts a new run instead of continuing the previous segment in ``window``."""
    previous_end = F.lag("ended_at").over(window)
    continues_run = previous_end.isNotNull() & ~F.col(_IS_RUN_START)
    if rule.max_gap is not None:
        continues_run &= is_within_span(previous_end, "started_at", rule.max_gap)
    for name in rule.same:
        continues_run &= F.lag(name).over(window).eqNullSafe(F.col(name))
    return ~continues_run
