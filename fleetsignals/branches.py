"""Per-detector streaming branches: telemetry to a persisted signal table, then to a persisted alert table."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fleetsignals.detection import event_time
from fleetsignals.detection.crash import CRASH_INPUTS, CrashRule, detect_crashes
from fleetsignals.detection.engine import (
    ENGINE_INPUTS,
    EngineRule,
    detect_engine_faults,
)
from fleetsignals.detection.signals import CRASH, ENGINE, SignalKind, to_records
from fleetsignals.functions.times import MICROSECOND, shift_time
from fleetsignals.schemas import KEY_AND_VALUE
from fleetsignals.sources.paths import SharedPath
from fleetsignals.sources.tables import AppendTable
from fleetsignals.sources.topics import Topics
from fleetsignals.streaming.clock import DEVICE_CLOCK, LATENESS, Clock
from fleetsignals.streaming.settling import (
    DetectionOutput,
    WatermarkOutput,
    WatermarkStage,
)
from fleetsignals.triage.agent import FAILED
from fleetsignals.triage.answers import TriageResultStore
from fleetsignals.triage.models import Model

logger = logging.getLogger(__name__)


class Branch(ABC):
    """The tables and stages for one signal kind, stored under ``base_dir``."""

    def __init__(
        self, base_dir: SharedPath, kind: SignalKind, sensors: tuple[str, ...]
    ) -> None:
        self.kind = kind
        self.signals = AppendTable(base_dir / kind.signal_table, kind.signals)
        # The alert table is a projection of the stored triage results.
        self.answers = TriageResultStore(
            base_dir / kind.alert_table, kind.signals, kind
        )
        self.alerts = AppendTable(base_dir / kind.alert_table, kind.alerts)
        self.failed_signals = AppendTable(
            base_dir / self._named("failed_signals"), self.answers.table.schema
        )
        self.set_aside = AppendTable(
            base_dir / self._named("set_aside"), event_time.EXCLUSION_COUNTS
        )
        self._folder = base_dir
        self._sensors = sensors

    @abstractmethod
    def findings(self, clock: Clock) -> DetectionOutput:
        """Return the output that computes ``signals``, assuming readings arrive at their ``clock`` timestamp."""

    @abstractmethod
    def set_aside_cause(self) -> Column:
        """Return the reason a reading is excluded from event-time detection, or null if it is eligible."""

    def inputs(self, clock: Clock) -> tuple[str, ...]:
        """Return the event schema fields required for detection on ``clock``."""
        return (
            (*self._sensors, clock.column)
            if clock.column == DEVICE_CLOCK.column
            else self._sensors
        )

    def outputs(self, clock: Clock) -> list[WatermarkOutput]:
        """Return the detection outputs for ``clock``: ``signals``, plus ``set_aside`` when using event time."""
        output = self.findings(clock)
        if clock.column != DEVICE_CLOCK.column:
            return [output]
        exclusion_cause = self.set_aside_cause()
        # A signal's eligible readings arrive within its time range, extended by LATENESS on both sides.
        arrival_time_output = replace(
            output,
            find=lambda readings: output.find(
                event_time.filter_eligible_readings(readings, exclusion_cause)
            ),
            final_at=shift_time(output.final_at, LATENESS),
            reach=output.reach + 2 * LATENESS,
        )
        return [
            arrival_time_output,
            event_time.ExclusionCounts(self.set_aside, exclusion_cause),
        ]

    def detection_stages(
        self, telemetry: DataFrame, clock: Clock
    ) -> dict[str, WatermarkStage]:
        """Build the stage that updates ``outputs`` from a telemetry stream."""
        name = self._named("detection")
        return {
            name: WatermarkStage(
                self._folder / name, telemetry, self.outputs(clock), clock
            )
        }

    def triage_stages(self, model: Model) -> dict[str, DataStreamWriter]:
        """Build the stage that triages each stored signal once. Model failures also go to ``failed_signals``."""

        def triage_batch(signals: DataFrame, batch_id: int) -> None:
            failed = self.answers.ask(signals, model, batch_id).filter(
                F.col("status") == FAILED
            )
            if example := failed.first():
                logger.warning(
                    "The model failed with %s; see %s",
                    example.agent_error,
                    self.failed_signals.path.uri,
                )
                self.failed_signals.append(failed, batch_id)

        return {
            self._named("triage"): self.signals.read_stream().writeStream.foreachBatch(
                triage_batch
            )
        }

    def publishing_stages(
        self, topics: Topics, with_alerts: bool = True
    ) -> dict[str, DataStreamWriter]:
        """Build the stages that publish stored signals and alerts as JSON to topics named after their tables."""
        tables = {self.kind.signal_table: self.signals} | (
            {self.kind.alert_table: self.alerts} if with_alerts else {}
        )
        return {
            f"publish_{name}": topics.open(name, KEY_AND_VALUE).sink(
                to_records(table.read_stream(), table.schema)
            )
            for name, table in tables.items()
        }

    def _named(self, suffix: str) -> str:
        return f"{self.kind.name.lower()}_{suffix}"


class CrashBranch(Branch):
    """Crash detection and triage."""

    def __init__(self, base_dir: SharedPath, rule: CrashRule = CrashRule()) -> None:
        super().__init__(base_dir, CRASH, CRASH_INPUTS)
        self._rule = rule

    def findings(self, clock: Clock) -> DetectionOutput:
        return DetectionOutput(
            self.signals,
            lambda readings: detect_crashes(readings, self._rule, clock),
            final_at=F.col("signal_time"),
            reach=self._rule.max_gap,
            key=("vehicle_id", "signal_time", "speed_kmph", "accel_mag"),
        )

    def set_aside_cause(self) -> Column:
        return event_time.crash_exclusion_cause()


class EngineBranch(Branch):
    """Engine fault detection and triage."""

    def __init__(self, base_dir: SharedPath, rule: EngineRule = EngineRule()) -> None:
        super().__init__(base_dir, ENGINE, ENGINE_INPUTS)
        self._rule = rule

    def findings(self, clock: Clock) -> DetectionOutput:
        return DetectionOutput(
            self.signals,
            lambda readings: detect_engine_faults(readings, self._rule, clock),
            final_at=shift_time("window_end", -MICROSECOND),
            reach=self._rule.window,
            key=("vehicle_id", "window_end"),
        )

    def set_aside_cause(self) -> Column:
        return event_time.engine_exclusion_cause(self._rule.step)
