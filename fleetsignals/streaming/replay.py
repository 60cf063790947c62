"""Replay a stored table through a streaming job in its original arrival order."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetsignals.session import task_slots
from fleetsignals.sources.dataset import read_input_stream, id_column, read_input
from fleetsignals.sources.paths import SharedPath
from fleetsignals.sources.tables import AppendTable
from fleetsignals.streaming.clock import RECORD_CLOCK, Clock
from fleetsignals.streaming.modes import StreamRun
from fleetsignals.streaming.pipeline import Pipeline

# The size of a delivery (one batch of replayed input) scales with the cluster, not the table.
ROWS_PER_TASK = 2_000_000
DELIVERY_COLUMN = "delivery"

_MANIFEST_FILE = "_content.json"


class ReplaySource:
    """A streaming file source that is fed by moving staged rows into its directory, one delivery at a time.

    ``partitioner`` takes the row count and returns ``rows`` with a ``delivery`` column. Staging happens only once: a
    reopened source resumes with the pending deliveries, or raises ``ValueError`` if the row count or the checksum of
    ``key_cols`` has changed.
    """

    def __init__(
        self,
        folder: SharedPath,
        rows: DataFrame,
        key_cols: Sequence[str],
        partitioner: Callable[[int], DataFrame],
    ) -> None:
        self._pending = folder / "pending"
        self._arrived = AppendTable(folder / "arrived", rows.schema)
        self.row_count, digest = rows.agg(
            F.count("*"), F.bit_xor(F.xxhash64(*key_cols))
        ).first()
        manifest = json.dumps({"rows": self.row_count, "digest": digest})
        if not self._pending.exists():
            staging_dir = folder.draft()
            partitioner(self.row_count).write.partitionBy(DELIVERY_COLUMN).parquet(
                staging_dir.uri
            )
            (staging_dir / _MANIFEST_FILE).write_text(manifest)
            staging_dir.publish_as(self._pending)
        elif (self._pending / _MANIFEST_FILE).read_text() != manifest:
            raise ValueError(
                f"the input has changed since {folder.uri} was laid out; follow it, or use a new work folder"
            )

    def stream(self) -> DataFrame:
        """Stream the delivered rows. Deliveries are already bounded in size, so no rate limit is applied."""
        reader = self._arrived.path.spark.readStream.schema(self._arrived.schema)
        return reader.parquet(
            self._arrived.path.make_folder().uri, recursiveFileLookup=True
        )

    def pending(self) -> list[int]:
        """Return the ids of the pending deliveries in ascending order."""
        name_parts = (name.partition("=") for name in self._pending.names())
        return sorted(
            int(delivery_id)
            for column, _, delivery_id in name_parts
            if column == DELIVERY_COLUMN
        )

    def deliver(self, max_delivery_id: int) -> None:
        """Publish the pending deliveries up to and including ``max_delivery_id``."""
        for delivery_id in self.pending():
            if delivery_id <= max_delivery_id:
                (self._pending / f"{DELIVERY_COLUMN}={delivery_id}").publish_as(
                    self._arrived.batch_folder(delivery_id)
                )


@dataclass(frozen=True)
class Replay:
    """Feed stored tables to the job in consecutive batches (deliveries), then end the input and close all windows.

    The job stops after each delivery and resumes from its checkpoints, so an interrupted replay continues when it is
    rerun in the same directory. By default the number of deliveries scales with the size of the table.

    A table whose files were written in arrival order needs no staging. With ``in_place`` it is not copied, and a single
    run reads it in bounded micro-batches, oldest file first.
    """

    deliveries: int | None = None
    in_place: bool = False

    def __post_init__(self) -> None:
        if self.deliveries is not None and self.deliveries < 1:
            raise ValueError("a replay needs at least one delivery")

    def begin(self, folder: SharedPath) -> ReplayRun:
        """Create or resume a run in ``folder``."""
        return ReplayRun(folder, self)


class ReplayRun(StreamRun):
    """A run whose inputs are staged in ``ReplaySource`` directories."""

    def __init__(self, folder: SharedPath, replay: Replay) -> None:
        super().__init__(folder, "replay")
        self._replay = replay
        self._inboxes: list[ReplaySource] = []

    def read_input(
        self, data_dir: str, table: str, fields: Sequence[str] | None = None
    ) -> DataFrame:
        if self._replay.in_place:
            return read_input_stream(self.folder.spark, data_dir, table, fields)
        return self.stream(
            read_input(self.folder.spark, data_dir, table, fields),
            ("ingest_time", id_column(table)),
        )

    def read_in_any_order(
        self, data_dir: str, table: str, fields: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the table's files in place to avoid a copy, unless the number of deliveries is set explicitly."""
        if self._replay.deliveries is not None:
            return self.read_input(data_dir, table, fields)
        return read_input_stream(self.folder.spark, data_dir, table, fields)

    def clock(self, clock: Clock = RECORD_CLOCK) -> Clock:
        return replace(clock, is_live=False)

    def stream(self, rows: DataFrame, order: Sequence[str]) -> DataFrame:
        """Return a stream that replays ``rows`` in the given order."""
        num_slots = task_slots(rows.sparkSession)

        def split(row_count: int) -> DataFrame:
            num_deliveries = self._replay.deliveries or max(
                1, math.ceil(row_count / (num_slots * ROWS_PER_TASK))
            )
            # Use the input partition id as the last range key to avoid skew when many rows are identical.
            partitioned_df = rows.repartitionByRange(
                num_deliveries * num_slots, *order, F.spark_partition_id()
            )
            return partitioned_df.withColumn(
                DELIVERY_COLUMN, F.floor(F.spark_partition_id() / num_slots)
            )

        self._inboxes.append(
            ReplaySource(
                self.folder / "replay" / f"input-{len(self._inboxes)}",
                rows,
                order,
                split,
            )
        )
        return self._inboxes[-1].stream()

    def execute(self, pipeline: Pipeline) -> None:
        if self._inboxes:
            pipeline.expect(sum(source.row_count for source in self._inboxes))
        delivery_ids = sorted(
            {
                delivery_id
                for source in self._inboxes
                for delivery_id in source.pending()
            }
        )
        for delivery_id in delivery_ids:
            for source in self._inboxes:
                source.deliver(delivery_id)
            if delivery_id != delivery_ids[-1]:
                pipeline.drain()
        pipeline.drain(is_last=True)
