"""Mergeable aggregates, which let operators split a large group and combine the partial results."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Measure:
    """A per-row expression and an aggregate function that can also merge its own partial results."""

    value: Column
    merge: Callable[[Column], Column]


Measures = Mapping[str, Measure]


def total(value: Column) -> Measure:
    """Return a measure that sums the values."""
    return Measure(value, F.sum)


def count_measure(condition: Column | None = None) -> Measure:
    """Return a measure that counts all rows, or those matching ``condition``. The count is null for empty input."""
    return total(
        (F.lit(1) if condition is None else F.when(condition, 1).otherwise(0)).cast(
            "bigint"
        )
    )


def min_measure(value: Column) -> Measure:
    """Return a measure for the minimum value."""
    return Measure(value, F.min)


def max_measure(value: Column) -> Measure:
    """Return a measure for the maximum value. For structs that start with the sort key, it selects the latest row."""
    return Measure(value, F.max)


def union_measure(values: Column) -> Measure:
    """Return a measure that merges arrays into one sorted array of distinct elements."""
    return Measure(
        values,
        lambda arrays: F.sort_array(F.array_distinct(F.flatten(F.collect_set(arrays)))),
    )


def measure_columns(measures: Measures) -> list[Column]:
    """Return each measure's per-row expression, aliased to the measure's name."""
    return [measure.value.alias(name) for name, measure in measures.items()]


def merge_measures(measures: Measures) -> list[Column]:
    """Return aggregate expressions that merge the columns named after the measures."""
    return [
        measure.merge(F.col(name)).alias(name) for name, measure in measures.items()
    ]


def merge_measures_over(measures: Measures, window: WindowSpec) -> dict[str, Column]:
    """Return ``withColumns`` expressions that merge each measure over all preceding rows of ``window``."""
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return {
        name: measure.merge(F.col(name)).over(preceding_window)
        for name, measure in measures.items()
    }
