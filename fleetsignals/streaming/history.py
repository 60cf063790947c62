"""Time-range lookups over stored micro-batches, pruned so that scan cost does not grow with the stream's history."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetsignals.functions.times import HOUR, floor_time, to_micros
from fleetsignals.sources.tables import AppendTable

# An inclusive (start, end) time range in epoch microseconds.
Span = tuple[int, int]


class BatchHistory:
    """A table's batches, indexed by the time spans that each batch covers."""

    def __init__(self, table: AppendTable) -> None:
        self.table = table
        self._notes = table.path / "_spans"

    def add(self, df: DataFrame, batch_id: int, spans: Sequence[Span]) -> None:
        """Append ``df`` and record the ``spans`` that cover it, unless the batch is already stored."""
        if batch_id not in self._spans:
            self.table.append(df, batch_id)
            (self._notes / str(batch_id)).write_text(json.dumps(spans))
            self._spans[batch_id] = spans

    def touching(
        self, spans: Sequence[Span], other_than: int | None = None
    ) -> DataFrame:
        """Read all rows of the batches that overlap any of ``spans``, excluding batch ``other_than``."""

        def overlaps(bounds: Sequence[Span]) -> bool:
            return any(
                start <= upper and lower <= end
                for start, end in bounds
                for lower, upper in spans
            )

        batch_ids = (
            batch_id
            for batch_id, bounds in self._spans.items()
            if batch_id != other_than and overlaps(bounds)
        )
        return self.table.read_batches(batch_ids)

    @cached_property
    def _spans(self) -> dict[int, Sequence[Span]]:
        file_names = filter(str.isdigit, self._notes.names())
        return {
            int(name): json.loads((self._notes / name).read_text())
            for name in file_names
        }


def compute_time_spans(df: DataFrame) -> list[Span]:
    """Return spans covering every ``ingest_time``, split at gaps so that one late record does not widen the range."""
    ingest_micros = F.unix_micros("ingest_time")
    hourly_spans = (
        df.groupBy(floor_time("ingest_time", HOUR))
        .agg(F.min(ingest_micros), F.max(ingest_micros))
        .collect()
    )
    return merge_spans((start, end) for _, start, end in hourly_spans)


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Sort the spans and merge those less than an hour apart."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start - merged[-1][1] < to_micros(HOUR):
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def is_within(time_col: Column, spans: Sequence[Span]) -> Column:
    """Check whether ``time_col`` is in any of one or more ``spans``. The outer bounds allow predicate pushdown."""
    starts, ends = zip(*spans)
    in_bounds = time_col.between(
        F.timestamp_micros(F.lit(min(starts))), F.timestamp_micros(F.lit(max(ends)))
    )
    if len(spans) == 1:
        return in_bounds
    spans_array = F.lit(list(map(list, spans)))
    return in_bounds & F.exists(
        spans_array, lambda span: F.unix_micros(time_col).between(span[0], span[1])
    )
