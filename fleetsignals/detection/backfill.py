"""Incremental backfill of event-time signals for late-arriving data."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetsignals.detection.crash import CrashRule, detect_crashes
from fleetsignals.detection.engine import EngineRule, detect_engine_faults
from fleetsignals.detection.signals import DETECTOR_INPUTS, ENGINE, union_kinds
from fleetsignals.functions.times import (
    MINUTE,
    floor_time,
    on_utc_day,
    shift_time,
    utc_date,
)
from fleetsignals.schemas import (
    BIGINT,
    DOUBLE,
    LOG_POSITION,
    STRING,
    TIMESTAMP,
    event_fields,
    struct,
)
from fleetsignals.sources.paths import SharedPath
from fleetsignals.sources.tables import VersionedTable
from fleetsignals.sources.workspace import materialize
from fleetsignals.streaming.clock import DEVICE_CLOCK

HISTORY = struct(LOG_POSITION, event_fields(("event_time", *DETECTOR_INPUTS)))
SIGNALS = struct(
    kind=STRING,
    record_id=BIGINT,
    vehicle_id=STRING,
    signal_time=TIMESTAMP,
    reason=STRING,
    speed_delta=DOUBLE,
    accel_mag=DOUBLE,
    stddev_load=DOUBLE,
    load_range=DOUBLE,
)

_INTERVAL_KEY = ["vehicle_id", "stretch"]


class SignalBackfill:
    """Maintains a reading history and a signal table that always matches a full recompute over that history.

    A reading can only affect signals within seconds of it, so each load recomputes just the affected per-vehicle
    intervals, each about a minute long. Only the history partitions for those intervals' days are read, and only the
    corresponding signal partitions are overwritten.
    """

    def __init__(
        self,
        base_dir: SharedPath,
        crash_rule: CrashRule = CrashRule(),
        engine_rule: EngineRule = EngineRule(),
    ) -> None:
        engine_rule.require_fixed_windows()
        self._crash_rule = crash_rule
        self._engine_rule = engine_rule
        self._stretch = engine_rule.window * math.ceil(
            max(MINUTE, crash_rule.max_gap) / engine_rule.window
        )

        event_day = F.coalesce(utc_date("event_time").cast("string"), F.lit("untimed"))
        partition_key = F.concat(
            event_day, F.lit("_"), utc_date("ingest_time").cast("string")
        )
        self.history = VersionedTable(base_dir / "history", HISTORY, partition_key)
        self.signals = VersionedTable(
            base_dir / "signals", SIGNALS, utc_date(self._signal_stretch())
        )

    def catch_up(self, telemetry: DataFrame) -> None:
        """Load the ingest days after the last loaded day in order, reloading that day if its row count has grown."""
        for day, row_count in sorted(
            telemetry.groupBy(utc_date("ingest_time")).count().collect()
        ):
            if _progress_label(day, row_count) > (self.signals.label or ""):
                self._load(telemetry, day, row_count)

    def load_day(self, telemetry: DataFrame, day: date) -> None:
        """Merge the readings ingested on one UTC day. This operation is idempotent."""
        self._load(
            telemetry, day, telemetry.filter(on_utc_day("ingest_time", day)).count()
        )

    def _load(self, telemetry: DataFrame, day: date, row_count: int) -> None:
        written_partitions = self.history.replace_partitions(
            telemetry.filter(on_utc_day("ingest_time", day))
        )
        intervals = materialize(
            self._stretches_around(self._usable_history(written_partitions))
        )
        by_day = intervals.groupBy(utc_date("stretch").cast("string")).agg(
            F.max("is_affected")
        )
        is_day_affected = dict(by_day.collect())
        affected_days = [
            name for name, is_affected in is_day_affected.items() if is_affected
        ]
        affected = intervals.filter("is_affected")

        required_partitions = [
            name
            for name in self.history.partitions()
            if name.partition("_")[0] in is_day_affected
        ]
        readings = self._usable_history(required_partitions).join(
            intervals, _INTERVAL_KEY, "left_semi"
        )
        updates, existing = (
            signals.withColumn("stretch", self._signal_stretch())
            for signals in (self._detect(readings), self.signals.read(affected_days))
        )
        merged = existing.join(affected, _INTERVAL_KEY, "left_anti").union(
            updates.join(affected, _INTERVAL_KEY, "left_semi")
        )
        progress = max(_progress_label(day, row_count), self.signals.label or "")
        self.signals.replace_partitions(merged, affected_days, progress)

    def _usable_history(self, partitions: list[str]) -> DataFrame:
        readings = self.history.read(partitions).dropna(
            subset=["vehicle_id", "event_time"]
        )
        return readings.withColumn("stretch", floor_time("event_time", self._stretch))

    def _stretches_around(self, readings: DataFrame) -> DataFrame:
        """Return the intervals whose signals ``readings`` can affect, plus the preceding ones needed for lookback."""
        current_interval = F.col("stretch")
        successor_interval = floor_time(
            shift_time("event_time", self._crash_rule.max_gap), self._stretch
        )
        candidates = [
            (shift_time(current_interval, -self._stretch), False),
            (current_interval, True),
            (successor_interval, True),
        ]
        structs = [
            F.struct(start.alias("stretch"), F.lit(flag).alias("is_affected"))
            for start, flag in candidates
        ]
        intervals = readings.select("vehicle_id", F.inline(F.array(*structs)))
        return intervals.groupBy(*_INTERVAL_KEY).agg(
            F.max("is_affected").alias("is_affected")
        )

    def _detect(self, readings: DataFrame) -> DataFrame:
        crashes = detect_crashes(readings, self._crash_rule, DEVICE_CLOCK)
        faults = detect_engine_faults(
            readings, self._engine_rule, DEVICE_CLOCK, record_id=F.min("record_id")
        )
        return union_kinds(crashes, faults).select(*SIGNALS.names)

    def _signal_stretch(self) -> Column:
        window_start = shift_time("signal_time", -self._engine_rule.window)
        start = F.when(F.col("kind") == ENGINE.name, window_start).otherwise(
            F.col("signal_time")
        )
        return floor_time(start, self._stretch)


def _progress_label(day: date, row_count: int) -> str:
    """Format a day and its loaded row count as a progress label that sorts in load order."""
    return f"{day.isoformat()} {row_count:020d}"
