"""Lag and lookback operators that add values from preceding rows."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetsignals.functions.times import (
    is_within_span,
    format_duration,
    floor_time,
    to_micros,
    shift_time,
)
from fleetsignals.operators.timeline import SLICE, Timeline

PREV_TIME = "prev_time"

# Above this fraction of a slice, replicating rows into the next slice costs more than a lag over the boundary rows.
_MAX_OVERLAP = 0.25


def with_previous(
    df: DataFrame,
    timeline: Timeline,
    columns: Mapping[str, str],
    lookback: timedelta | None = None,
) -> DataFrame:
    """Add ``prev_time`` and, for each ``new: source`` in ``columns``, the previous row's ``source`` as ``new``.

    If ``lookback`` is set, a previous row older than that is treated as missing, and a single shuffle can suffice.
    """
    columns = {PREV_TIME: timeline.time, **columns}
    lagged_df = _lag_within_lookback(df, timeline.as_configured(df), columns, lookback)
    if lookback is None:
        return lagged_df
    is_in_lookback = is_within_span(PREV_TIME, timeline.time, lookback)
    return lagged_df.withColumns(
        {name: F.when(is_in_lookback, F.col(name)) for name in columns}
    )


def with_lookback(
    df: DataFrame,
    timeline: Timeline,
    lookback: timedelta,
    columns: Mapping[str, Column],
) -> DataFrame:
    """Add ``columns``, which are per-slice window expressions that need at most ``lookback`` of history.

    Rows from the lookback period before each slice are replicated into it, so one shuffle is enough. Intended for
    timelines that are not marked ``crowded``.
    """
    windowed = df.withColumn(SLICE, _overlapping_slices(timeline, lookback))
    sliced = windowed.withColumn(SLICE, shift_time(F.col(SLICE)["start"], lookback))
    return (
        sliced.withColumns(dict(columns))
        .filter(F.col(timeline.time) >= F.col(SLICE))
        .drop(SLICE)
    )


def trailing_max(timeline: Timeline, value: Column, lookback: timedelta) -> Column:
    """Return the maximum ``value`` over preceding rows within ``lookback``, for use with ``with_lookback``.

    Spark rescans a sliding frame for every row, which is quadratic for a key with a high event rate. Instead, time is
    split into blocks of length ``lookback``. A row's range covers a prefix of its own block and a suffix of the
    previous one, and each part is computed with an expanding frame.
    """
    time_micros = F.unix_micros(timeline.time)
    block = F.unix_micros(floor_time(timeline.time, lookback))
    asc_window = timeline.within_slice().rowsBetween(Window.unboundedPreceding, -1)
    desc_window = Window.partitionBy(*timeline.cell).orderBy(time_micros.desc())
    desc_window = desc_window.rangeBetween(
        Window.unboundedPreceding, to_micros(lookback)
    )
    latest = F.max(F.struct(block.alias("block"), value.alias("peak"))).over(asc_window)
    earliest = F.max(
        F.struct((-block).alias("negated_block"), value.alias("peak"))
    ).over(desc_window)
    current_block_max = F.when(latest["block"] == block, latest["peak"])
    previous_block_max = F.when(-earliest["negated_block"] < block, earliest["peak"])
    return F.greatest(current_block_max, previous_block_max)


def lagged(timeline: Timeline, columns: Mapping[str, str]) -> dict[str, Column]:
    """Return a lag expression for each ``new: source`` in ``columns``, for use with ``with_lookback``."""
    return {
        name: F.lag(source).over(timeline.within_slice())
        for name, source in columns.items()
    }


def _overlapping_slices(timeline: Timeline, overlap: timedelta) -> Column:
    return F.window(
        timeline.time,
        format_duration(overlap + timeline.slice),
        format_duration(timeline.slice),
    )


def _lag_within_lookback(
    df: DataFrame,
    timeline: Timeline,
    columns: Mapping[str, str],
    lookback: timedelta | None,
) -> DataFrame:
    if timeline.crowded or lookback is None or lookback > _MAX_OVERLAP * timeline.slice:
        return _lag_across_slices(timeline.sliced(df), timeline, columns)
    return with_lookback(df, timeline, lookback, lagged(timeline, columns))


def _lag_across_slices(
    sliced: DataFrame, timeline: Timeline, columns: Mapping[str, str]
) -> DataFrame:
    """Compute lags within each slice, then fill each slice's first row from the last row of the previous slice."""
    slice_exprs = {**lagged(timeline, columns), "_is_last": timeline.is_last_in_slice()}
    lagged_df = sliced.withColumns(slice_exprs).drop(SLICE)
    is_first = F.col(PREV_TIME).isNull()
    key_window = Window.partitionBy(*timeline.keys).orderBy(*timeline.order)
    boundary_df = lagged_df.filter(is_first | F.col("_is_last")).select(
        *sliced.drop(SLICE).columns,
        *[
            F.lag(source).over(key_window).alias(name)
            for name, source in columns.items()
        ],
        is_first.alias("_is_first"),
    )
    return (
        lagged_df.filter(~is_first)
        .drop("_is_last")
        .unionByName(boundary_df.filter("_is_first").drop("_is_first"))
    )
