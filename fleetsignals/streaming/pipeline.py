"""Lifecycle management for streaming queries chained through intermediate tables."""

from __future__ import annotations

import threading
import time
from collections.abc import Callable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import timedelta
from typing import Any, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fleetsignals.functions.times import format_duration
from fleetsignals.session import session_settings, task_slots
from fleetsignals.sources.paths import SharedPath
from fleetsignals.sources.workspace import cached


class IdleAwareStage(Protocol):
    """A stage that emits results as time advances, and so must be notified when its input is idle or has ended."""

    writer: DataStreamWriter

    def expect(self, row_count: int) -> None:
        """Set the total number of input rows expected across all runs."""

    def on_idle(self) -> None:
        """Called when all available input has been processed."""

    def on_end(self) -> None:
        """Called when no more input will arrive."""

    def late_rows(self) -> int:
        """Return the number of late-arriving rows."""


Stages = Mapping[str, DataStreamWriter | IdleAwareStage]

STREAM_SETTINGS = {
    # An idle stage polls its source five times per second instead of a hundred.
    "spark.sql.streaming.pollingDelay": "200ms",
    # Keep state off-heap, and upload only the changelog for each micro-batch.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# On a mounted file system, the default checkpoint manager starts a shell process for every rename.
LOCAL_FILE_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

# A stage is considered idle after this long without new input. Its status is polled ten times per timeout period.
IDLE_TIMEOUT = timedelta(seconds=2)

_QUERY_START_LOCK = threading.Lock()


def for_each_batch(
    stream_df: DataFrame, handler: Callable[..., None], *aggregates: Column
) -> DataStreamWriter:
    """Return a ``foreachBatch`` writer that caches each micro-batch, so ``handler`` can reuse it without recomputation.

    ``handler`` receives the batch, its id and the values of ``aggregates``, which are computed while caching the batch.
    Spark retries a failed batch with the same id, and ``handler`` must tolerate that.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            # Stateful operators commit a micro-batch, even a retried one, only if it is fully evaluated.
            _, *agg_values = batch_df.agg(F.count("*"), *aggregates).first()
            handler(batch_df, batch_id, *agg_values)

    return stream_df.writeStream.foreachBatch(process_batch)


class Pipeline:
    """Named stages grouped into tiers, where each tier reads the output of upstream tiers.

    Every stage has its own checkpoint under ``folder``, from which a later run resumes.
    """

    def __init__(self, folder: SharedPath, *tiers: Stages) -> None:
        self.queries: dict[str, StreamingQuery] = {}
        self._folder = folder
        self._tiers = tiers
        self._waiting = {
            name: stage
            for tier in tiers
            for name, stage in tier.items()
            if not isinstance(stage, DataStreamWriter)
        }
        self._watchers: list[Future] = []

    def start(self, trigger_interval: timedelta = timedelta(0)) -> None:
        """Start all stages, each triggering a micro-batch at most once per ``trigger_interval``."""
        for tier in self._tiers:
            self._start(tier, {"processingTime": format_duration(trigger_interval)})
        pool = ThreadPoolExecutor(len(self.queries))
        self._watchers = [
            pool.submit(self._report_idleness, name, trigger_interval)
            for name in self._waiting
        ]
        pool.shutdown(wait=False)

    def expect(self, row_count: int) -> None:
        """Set the expected total input row count on the first tier's idle-aware stages."""
        for name in self._tiers[0].keys() & self._waiting.keys():
            self._waiting[name].expect(row_count)

    def drain(self, is_last: bool = False) -> None:
        """Process all available input, tier by tier, then stop.

        Results that further input could change are deferred to the next run unless ``is_last`` is set. A stage that
        receives no new input during a run is treated as idle.
        """
        try:
            for tier in self._tiers:
                self._start(tier, {"availableNow": True})
                for name in tier:
                    self.queries[name].awaitTermination()
                for name in tier.keys() & self._waiting.keys():
                    if is_last:
                        self._waiting[name].on_end()
                    elif not any(
                        progress.numInputRows
                        for progress in self.queries[name].recentProgress
                    ):
                        self._waiting[name].on_idle()
        finally:
            self.stop()

    def run(self, once: bool = False) -> None:
        """Run until a stage fails or is stopped, propagating any exception. With ``once``, only call ``drain``."""
        if once:
            self.drain()
            return
        try:
            self.start()
            while not any(query.awaitTermination(1) for query in self.queries.values()):
                pass
        finally:
            self.stop()

    def stop(self) -> None:
        """Stop all active queries and re-raise any exception from the idle monitor threads."""
        for query in self.queries.values():
            if query.isActive:
                query.stop()
        while self._watchers:
            self._watchers.pop().result()

    def late_rows(self) -> dict[str, int]:
        """Return the late row count for each idle-aware stage across all runs. Late rows are not dropped."""
        return {name: stage.late_rows() for name, stage in self._waiting.items()}

    def _report_idleness(self, name: str, trigger_interval: timedelta) -> None:
        query = self.queries[name]
        last_active = time.monotonic()
        try:
            while query.isActive:
                status = query.status
                if status["isDataAvailable"] or status["message"].startswith(
                    "Initializing"
                ):
                    last_active = time.monotonic()
                elif (
                    time.monotonic() - last_active
                    > (trigger_interval + IDLE_TIMEOUT).total_seconds()
                ):
                    self._waiting[name].on_idle()
                    last_active = time.monotonic()
                time.sleep(IDLE_TIMEOUT.total_seconds() / 10)
        finally:
            query.stop()

    def _start(self, tier: Stages, trigger: Mapping[str, Any]) -> None:
        try:
            # A query copies the session's settings when it starts.
            with _QUERY_START_LOCK, session_settings(
                self._folder.spark, self._settings()
            ):
                for name, stage in tier.items():
                    writer = stage.writer if name in self._waiting else stage
                    checkpoint_dir = self._folder / "checkpoints" / name
                    self.queries[name] = writer.trigger(**trigger).start(
                        checkpointLocation=checkpoint_dir.uri
                    )
        except Exception:
            self.stop()
            raise

    def _settings(self) -> dict[str, str]:
        """Return the default streaming settings that the user has not overridden."""
        spark = self._folder.spark
        defaults = {
            **STREAM_SETTINGS,
            **(LOCAL_FILE_SETTINGS if self._folder.is_local() else {}),
            # AQE does not coalesce partitions in stateful queries, and each one commits a state store in every batch.
            "spark.sql.shuffle.partitions": str(task_slots(spark)),
        }
        return {
            key: value
            for key, value in defaults.items()
            if spark.conf.get(key, None) is None
        }
