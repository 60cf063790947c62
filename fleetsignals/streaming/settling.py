"""Time-ordered stream processing that does not drop late data.

Spark does not support ``lag`` on streams, keeps one watermark for all partitions, and drops rows behind it. None of
that is acceptable for crash detection. Instead, this stage persists each micro-batch of readings and tracks each
partition's progress in record time. The *watermark* is the slowest partition's time minus a delay. Regular batch
operators then run over the interval the watermark has just passed, and their results are final.

A row that arrives behind the watermark is *late*. It is counted, and the surrounding time range is reprocessed.
"""

from __future__ import annotations

import json
import logging
import threading
import time
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import timedelta
from functools import cached_property
from typing import Protocol

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetsignals.functions.times import HOUR, floor_time, to_micros
from fleetsignals.sources.paths import SharedPath
from fleetsignals.sources.tables import AppendTable
from fleetsignals.streaming.clock import Clock
from fleetsignals.streaming.history import BatchHistory, Span, is_within, merge_spans

logger = logging.getLogger(__name__)

PARTITION_COLUMN = "topic_partition"

# More than a thousand years before the epoch. Any earlier row is simply treated as late.
_MIN_WATERMARK = -(2**55)


@dataclass(frozen=True)
class WatermarkStep:
    """One watermark advance, from ``since`` (exclusive) to ``until`` (inclusive), in epoch microseconds.

    ``progress`` maps each partition to its latest record time and the wall-clock time it was last seen. ``late`` holds
    the time spans of late rows, if the step consumes micro-batch ``batch_id``. ``rows`` and ``late_rows`` are
    cumulative counts.
    """

    number: int = -1
    batch_id: int = -1
    takes_batch: bool = False
    since: int = _MIN_WATERMARK
    until: int = _MIN_WATERMARK
    progress: dict[str, tuple[int, int]] = field(default_factory=dict)
    late: Sequence[Span] = ()
    late_rows: int = 0
    rows: int = 0


class WatermarkOutput(Protocol):
    """An output maintained by a ``WatermarkStage``. All results that a reading affects are final ``reach`` after it."""

    reach: timedelta

    def emit(self, readings: BatchHistory, step: WatermarkStep) -> None:
        """Write the results finalized by ``step``. Must be idempotent, since a step may be replayed."""


@dataclass
class DetectionOutput:
    """An output that stores the rows ``find`` returns for a DataFrame of readings.

    Each row depends only on its vehicle's readings ingested in the ``reach`` up to its ``final_at``, and is identified
    by the ``key`` columns. Late readings add any previously missed rows; rows are never retracted.
    """

    table: AppendTable
    find: Callable[[DataFrame], DataFrame]
    final_at: Column
    reach: timedelta
    key: Sequence[str]

    def emit(self, readings: BatchHistory, step: WatermarkStep) -> None:
        finalized_spans = [(step.since + 1, step.until)]
        detections = self._final_within(finalized_spans, readings)
        reprocess_spans = [
            (start, min(end + to_micros(self.reach), step.since))
            for start, end in step.late
        ]
        if reprocess_spans:
            late_df = readings.table.read(step.batch_id).filter(
                is_within(F.col("ingest_time"), step.late)
            )
            detections = detections.union(
                self._not_stored(
                    self._final_within(reprocess_spans, readings, late_df),
                    reprocess_spans,
                )
            )
        self._stored.add(detections, step.number, finalized_spans + reprocess_spans)

    @cached_property
    def _stored(self) -> BatchHistory:
        return BatchHistory(self.table)

    def _final_within(
        self,
        spans: Sequence[Span],
        readings: BatchHistory,
        vehicles: DataFrame | None = None,
    ) -> DataFrame:
        input_spans = [(start - to_micros(self.reach), end) for start, end in spans]
        df = readings.touching(input_spans).filter(
            is_within(F.col("ingest_time"), input_spans)
        )
        if vehicles is not None:
            vehicle_ids = vehicles.select(
                F.col("vehicle_id").alias("wanted_id")
            ).distinct()
            df = df.join(
                vehicle_ids, F.equal_null("vehicle_id", "wanted_id"), "left_semi"
            )
        return (
            self.find(df)
            .select(*self.table.schema.names)
            .filter(is_within(self.final_at, spans))
        )

    def _not_stored(self, detections: DataFrame, spans: Sequence[Span]) -> DataFrame:
        """Exclude already stored rows. Rows sharing a key are numbered, so each stored row excludes only one."""
        dedup_key = F.struct(
            *self.key,
            F.row_number()
            .over(Window.partitionBy(*self.key).orderBy(*self.key))
            .alias("n"),
        )
        existing_keys = self._stored.touching(spans).select(dedup_key.alias("identity"))
        return (
            detections.withColumn("identity", dedup_key)
            .join(existing_keys, "identity", "left_anti")
            .drop("identity")
        )


@dataclass(frozen=True)
class InputAdapter:
    """Converts raw input to readings: ``store`` takes a micro-batch and its ID, and returns at least ``schema``.

    It may also write side outputs, but those writes must be idempotent in case a batch is replayed.
    """

    store: Callable[[DataFrame, int], DataFrame]
    schema: StructType


class WatermarkStage:
    """A pipeline stage that updates ``outputs`` from a stream of readings, or from raw input through an ``adapter``.

    Rows have an ``ingest_time`` and optionally a ``topic_partition``. In replay mode, the watermark does not advance
    until the given number of ``partitions`` has been seen, however far they lag. Each step is written to a write-ahead
    log in ``base_dir`` before it runs, so a restart repeats it exactly.
    """

    def __init__(
        self,
        base_dir: SharedPath,
        stream: DataFrame,
        outputs: Sequence[WatermarkOutput],
        clock: Clock,
        adapter: InputAdapter | None = None,
        partitions: int = 1,
    ) -> None:
        self.writer = stream.writeStream.foreachBatch(self._take)
        self._readings = BatchHistory(
            AppendTable(base_dir / "readings", (adapter or stream).schema)
        )
        self._notes = base_dir / "steps"
        self._outputs = outputs
        self._clock = clock
        self._intake = adapter
        self._partitions = 1 if clock.is_live else partitions
        self._margin = to_micros(clock.delay) + 1
        self._lock = threading.Lock()
        self._last: WatermarkStep | None = None
        self._expected_rows: int | None = None

    def expect(self, row_count: int) -> None:
        """Declare that the input ends after ``row_count`` rows, so its last micro-batch finalizes everything at once."""
        self._expected_rows = row_count

    def late_rows(self) -> int:
        """Return the number of late rows since the stage first ran."""
        return self._last_noted().late_rows

    def on_idle(self) -> None:
        """Assume the input has no backlog and, on a live clock, advance the watermark based on the idle time."""
        if self._clock.is_live:
            now = _wall_clock_micros()
            self._advance(
                lambda progress: min(
                    max_time + max(now - seen_at - self._margin, 0)
                    for max_time, seen_at in progress
                )
            )

    def on_end(self) -> None:
        """Handle the end of the input by finalizing all pending results."""
        self._advance(self._horizon)

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        with self._lock:
            last_step = self._resume()
            if batch_id <= last_step.batch_id or not (
                hourly_stats := _collect_hourly_partition_stats(
                    batch_df, last_step.until
                )
            ):
                return
            readings = (
                batch_df
                if self._intake is None
                else self._intake.store(batch_df, batch_id)
            )
            self._readings.add(
                readings,
                batch_id,
                merge_spans((stats.first, stats.last) for stats in hourly_stats),
            )
            self._carry_out(self._step_after(last_step, batch_id, hourly_stats))

    def _step_after(
        self, last_step: WatermarkStep, batch_id: int, hourly_stats: Sequence[Row]
    ) -> WatermarkStep:
        progress = dict(last_step.progress)
        now = _wall_clock_micros()
        for stats in hourly_stats:
            max_time, _ = progress.get(stats.partition, (stats.last, now))
            progress[stats.partition] = max(max_time, stats.last), now
        # On a live clock, an idle partition advances with wall-clock time so it cannot stall the watermark forever.
        min_progress = min(
            max_time + (now - seen_at if self._clock.is_live else 0)
            for max_time, seen_at in progress.values()
        )
        watermark = (
            min_progress - self._margin
            if len(progress) >= self._partitions
            else last_step.until
        )
        total_rows = last_step.rows + sum(stats.rows for stats in hourly_stats)
        if total_rows == self._expected_rows:
            watermark = self._horizon(list(progress.values()))
        if late_rows := sum(stats.late_rows for stats in hourly_stats):
            logger.warning(
                "%d rows came late, so the time around them is examined again",
                late_rows,
            )
        return WatermarkStep(
            number=last_step.number + 1,
            batch_id=batch_id,
            takes_batch=True,
            since=last_step.until,
            until=max(watermark, last_step.until),
            progress=progress,
            late=merge_spans(
                (stats.first, min(stats.last, last_step.until))
                for stats in hourly_stats
                if stats.late_rows
            ),
            late_rows=last_step.late_rows + late_rows,
            rows=total_rows,
        )

    def _advance(
        self, watermark_fn: Callable[[Sequence[tuple[int, int]]], int]
    ) -> None:
        with self._lock:
            last_step = self._resume()
            progress = list(last_step.progress.values())
            if (
                progress
                and (watermark := min(watermark_fn(progress), self._horizon(progress)))
                > last_step.until
            ):
                step = replace(
                    last_step,
                    number=last_step.number + 1,
                    takes_batch=False,
                    since=last_step.until,
                    until=watermark,
                    late=(),
                )
                self._carry_out(step)

    def _horizon(self, progress: Sequence[tuple[int, int]]) -> int:
        """Return the watermark at which all outputs are final."""
        return max(max_time for max_time, _ in progress) + max(
            to_micros(output.reach) for output in self._outputs
        )

    def _carry_out(self, step: WatermarkStep) -> None:
        self._last = None
        (self._notes / str(step.number)).write_text(json.dumps(asdict(step)))
        self._emit(step)

    def _resume(self) -> WatermarkStep:
        """Return the last step, replaying it first if it may have been interrupted."""
        if self._last is None:
            self._emit(self._last_noted())
        return self._last

    def _emit(self, step: WatermarkStep) -> None:
        if step.number >= 0:
            for output in self._outputs:
                output.emit(self._readings, step)
        self._last = step

    def _last_noted(self) -> WatermarkStep:
        step_numbers = [int(name) for name in self._notes.names() if name.isdigit()]
        return (
            WatermarkStep(
                **json.loads((self._notes / str(max(step_numbers))).read_text())
            )
            if step_numbers
            else WatermarkStep()
        )


def _collect_hourly_partition_stats(batch_df: DataFrame, watermark: int) -> list[Row]:
    """Collect a micro-batch's ``first`` and ``last`` ingest time, ``rows`` and ``late_rows`` per partition and hour."""
    ingest_micros = F.unix_micros("ingest_time")
    # Progress is serialized as JSON, where a null key would be read back as a different partition.
    raw_partition = (
        F.col(PARTITION_COLUMN).cast("string")
        if PARTITION_COLUMN in batch_df.columns
        else F.lit(None)
    )
    partition = F.coalesce(raw_partition, F.lit("")).alias("partition")
    grouped = batch_df.dropna(subset="ingest_time").groupBy(
        partition, floor_time("ingest_time", HOUR)
    )
    counts = F.count("*").alias("rows"), F.count_if(ingest_micros <= watermark).alias(
        "late_rows"
    )
    return grouped.agg(
        F.min(ingest_micros).alias("first"), F.max(ingest_micros).alias("last"), *counts
    ).collect()


def _wall_clock_micros() -> int:
    return time.time_ns() // 1000
