"""Helpers that prevent Spark from re-evaluating an expensive expression each time it is referenced."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Spark does not reuse subexpressions across ``when`` branches."""
    return F.transform(F.array(value), func)[0]


def with_computed(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that downstream filters and projections reuse instead of recomputing.

    Predicate pushdown inlines a regular column's expression into each filter, which would parse a JSON document once
    per filter. Wrapping the column in a generator blocks that pushdown.
    """
    return rows.withColumn(name, value).withColumn(name, F.explode(F.array(name)))
