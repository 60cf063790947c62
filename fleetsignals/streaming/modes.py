"""Input modes for streaming jobs: tail a growing table, or ``Replay`` a stored one."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame

from fleetsignals.session import task_slots
from fleetsignals.sources.dataset import read_input_stream, id_column
from fleetsignals.sources.paths import SharedPath
from fleetsignals.sources.tables import AppendTable
from fleetsignals.streaming.clock import RECORD_CLOCK, Clock
from fleetsignals.streaming.pipeline import Pipeline, Stages
from fleetsignals.streaming.settling import WatermarkOutput, WatermarkStage


class StreamRun(ABC):
    """A single run of a streaming job, with its tables and checkpoints stored in ``folder``."""

    def __init__(self, folder: SharedPath, mode: str) -> None:
        # Checkpoints are not compatible across modes. After a replay, for example, every new row would be late.
        mode_file = folder / "mode.txt"
        if not mode_file.exists():
            mode_file.write_text(mode)
        elif (previous_mode := mode_file.read_text()) != mode:
            raise ValueError(
                f"{folder.uri} holds a run in {previous_mode} mode; use another folder to {mode}"
            )
        self.folder = folder

    @abstractmethod
    def read_input(
        self, data_dir: str, table: str, fields: Sequence[str] | None = None
    ) -> DataFrame:
        """Read an input table as a stream, with all columns or only the log position columns and ``fields``."""

    @abstractmethod
    def execute(self, pipeline: Pipeline) -> None:
        """Run ``pipeline`` on the input."""

    def read_in_any_order(
        self, data_dir: str, table: str, fields: Sequence[str] | None = None
    ) -> DataFrame:
        """Like ``read_input``, for jobs whose results do not depend on arrival order."""
        return self.read_input(data_dir, table, fields)

    def read_for_parsing(self, data_dir: str, table: str) -> DataFrame:
        """Repartition ``read_in_any_order`` across all task slots.

        A micro-batch may be a single file, and parsing costs more than the shuffle.
        """
        return self.read_in_any_order(data_dir, table).repartition(
            task_slots(self.folder.spark), id_column(table)
        )

    def clock(self, clock: Clock = RECORD_CLOCK) -> Clock:
        """Return ``clock`` configured for this mode."""
        return clock

    def execute_stages(self, *tiers: Stages) -> None:
        """Run a pipeline of the given tiers."""
        self.execute(Pipeline(self.folder, *tiers))

    def execute_settling(
        self,
        name: str,
        readings_df: DataFrame,
        output: WatermarkOutput,
        partitions: int = 1,
    ) -> None:
        """Run a single watermark stage that updates ``output`` from the stream ``readings_df``."""
        self.execute_stages(
            {
                name: WatermarkStage(
                    self.folder / name,
                    readings_df,
                    [output],
                    self.clock(),
                    partitions=partitions,
                )
            }
        )

    def execute_into(self, name: str, stream_df: DataFrame) -> DataFrame:
        """Run a single stage that appends ``stream_df`` to the table ``name``, and return the table's contents."""
        table = AppendTable(self.folder / name, stream_df.schema)
        self.execute_stages({name: table.sink(stream_df)})
        return table.read()


class StreamMode(Protocol):
    """An execution mode for streaming jobs."""

    def begin(self, folder: SharedPath) -> StreamRun:
        """Create or resume a run in ``folder``."""


@dataclass(frozen=True)
class Follow:
    """Tail the input table's directory, reading files in place as they are added in arrival order.

    The job runs until it fails or is stopped. With ``once``, it processes the available input and defers the last few
    seconds to the next run, which finalizes them even if no new data has arrived.
    """

    once: bool = False

    def begin(self, folder: SharedPath) -> StreamRun:
        """Create or resume a run in ``folder``."""
        return _FollowingRun(folder, self.once)


class _FollowingRun(StreamRun):
    def __init__(self, folder: SharedPath, once: bool) -> None:
        super().__init__(folder, "follow")
        self._once = once

    def read_input(
        self, data_dir: str, table: str, fields: Sequence[str] | None = None
    ) -> DataFrame:
        return read_input_stream(self.folder.spark, data_dir, table, fields)

    def execute(self, pipeline: Pipeline) -> None:
        pipeline.run(self._once)
