"""Per-key throttling: a row passes only if the last passed row's cooldown has elapsed or the row has a higher rank.

Each decision depends on the previous one, so it cannot be expressed as a window function. A window function can,
however, compute which row would pass next if a given row passed. The first row to pass in a slice depends on earlier
slices, but it is one of a few candidates at the start of the slice and determines all later decisions. This gives three
steps, all in the JVM:

1. in each slice, compute the last row that would pass for each candidate first row;
2. for each key, fold over the slices in order using only those candidates;
3. in each slice, follow the chain of passing rows from the resolved first row.
"""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetsignals.functions.evaluation import bind
from fleetsignals.functions.times import to_micros
from fleetsignals.operators.timeline import SLICE, Timeline
from fleetsignals.schemas import BIGINT, struct

LAST_PASSED = "last_passed"

# A row's time in epoch microseconds, its id and its rank. Markers sort in the same order as their rows.
_MARKER_SCHEMA = struct(time=BIGINT, id=BIGINT, rank=BIGINT)


def with_last_passed(
    df: DataFrame, timeline: Timeline, rank: Column, max_rank: int, cooldown: timedelta
) -> DataFrame:
    """Add the struct ``last_passed``: ``time``, ``id`` and ``rank`` of the key's latest preceding row that passed.

    Ranks range from 0 to ``max_rank``. The timeline must have a single integer tiebreaker, and its slices should be
    much longer than ``cooldown``.
    """
    (id_col,) = timeline.tiebreak
    marker = F.struct(F.unix_micros(timeline.time), id_col, rank).cast(_MARKER_SCHEMA)
    marked = df.withColumns(
        {
            "_key": F.struct(*timeline.keys),
            SLICE: timeline.slice_start(),
            "_mark": marker,
        }
    )
    cooldown_us = to_micros(cooldown)
    max_passes = math.ceil(timeline.slice / cooldown) * (max_rank + 1)

    slices = _link_slice_rows(marked, max_rank, cooldown_us)
    seeded_slices = slices.join(
        _last_passed_before_slices(slices, max_passes, cooldown_us), ["_key", SLICE]
    )
    first_passed = _first_to_pass(F.col("rows"), F.col("before"), cooldown_us)
    markers = F.array_prepend(
        _follow_pass_chain(first_passed, max_passes)["mark"], F.col("before")
    )
    passed = seeded_slices.select(
        "_key",
        SLICE,
        F.explode(F.array_compact(markers)).alias("_mark"),
        F.lit(True).alias("_passes"),
    )

    running_window = Window.partitionBy("_key", SLICE).orderBy(
        "_mark", F.asc_nulls_first("_passes")
    )
    last_passed = F.max(F.when(F.col("_passes"), F.col("_mark"))).over(running_window)
    combined = marked.unionByName(passed, allowMissingColumns=True).withColumn(
        LAST_PASSED, last_passed
    )
    return combined.filter(F.isnull("_passes")).select(*df.columns, LAST_PASSED)


def _link_slice_rows(marked: DataFrame, max_rank: int, cooldown_us: int) -> DataFrame:
    """Collect each slice's sorted ``rows``, each with its ``mark`` and the index of the ``next`` row to pass."""
    slice_window = Window.partitionBy("_key", SLICE)
    until_cooldown_end = slice_window.orderBy("_mark.time").rangeBetween(
        Window.unboundedPreceding, cooldown_us - 1
    )
    following_window = slice_window.orderBy(F.desc("_mark")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rank = F.col("_mark.rank")
    next_higher = F.array(
        *[
            F.min(F.when(rank > level, F.col("index"))).over(following_window)
            for level in range(max_rank + 1)
        ]
    )
    next_index = F.least(
        F.count("*").over(until_cooldown_end).cast("int"), next_higher[rank.cast("int")]
    )
    return (
        marked.select(
            "_key",
            SLICE,
            "_mark",
            (F.row_number().over(slice_window.orderBy("_mark")) - 1).alias("index"),
        )
        .withColumn(
            "row", F.struct(F.col("_mark").alias("mark"), next_index.alias("next"))
        )
        .groupBy("_key", SLICE)
        .agg(F.sort_array(F.collect_list("row")).alias("rows"))
    )


def _last_passed_before_slices(
    slices: DataFrame, max_passes: int, cooldown_us: int
) -> DataFrame:
    """Return the marker of the last row that passed before each slice, in the column ``before``."""

    def is_entry_candidate(row: Column, index: Column) -> Column:
        """Check whether a row can be the first to pass in its slice.

        Once a row occurs a full cooldown after the slice start, some row has passed, so no later row can be first.
        """
        return (index == 0) | (
            F.get("rows", index - 1)["mark"]["time"]
            < F.unix_micros(SLICE) + cooldown_us
        )

    def with_exit_marker(row: Column) -> Column:
        return row.withField(
            "exit", F.element_at(_follow_pass_chain(row, max_passes), -1)["mark"]
        )

    def append_exit_marker(acc: Column, entries: Column) -> Column:
        last_passed = F.element_at(acc, -1)
        return F.array_append(
            acc,
            F.coalesce(
                _first_to_pass(entries, last_passed, cooldown_us)["exit"], last_passed
            ),
        )

    summary = F.struct(
        SLICE,
        F.transform(F.filter("rows", is_entry_candidate), with_exit_marker).alias(
            "entries"
        ),
    )
    slices_by_key = slices.groupBy("_key").agg(
        F.sort_array(F.collect_list(summary)).alias("slices")
    )
    markers = F.aggregate(
        "slices.entries", F.array(F.lit(None).cast(_MARKER_SCHEMA)), append_exit_marker
    )
    chained = F.arrays_zip(
        F.col("slices")[SLICE].alias(SLICE),
        F.slice(markers, 1, F.size("slices")).alias("before"),
    )
    return slices_by_key.select("_key", F.inline(chained))


def _first_to_pass(rows: Column, last: Column, cooldown_us: int) -> Column:
    def passes_throttle(row: Column) -> Column:
        return (
            last.isNull()
            | (row["mark"]["time"] - last["time"] >= cooldown_us)
            | (row["mark"]["rank"] > last["rank"])
        )

    return F.get(F.filter(rows, passes_throttle), 0)


def _follow_pass_chain(first: Column, max_passes: int) -> Column:
    """Return ``first`` and the subsequent elements of ``rows`` that pass, assuming ``first`` passes."""

    def append_next(acc: Column, _: Column) -> Column:
        next_row = F.get("rows", F.element_at(acc, -1)["next"])
        return bind(
            next_row,
            lambda row: F.when(row.isNull(), acc).otherwise(F.array_append(acc, row)),
        )

    return F.aggregate(
        F.slice("rows", 2, max_passes),
        F.array(F.when(first.isNotNull(), first)),
        append_next,
    )
