"""Combine crash and engine signals, and convert them to and from JSON records."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetsignals import schemas
from fleetsignals.detection.crash import CRASH_INPUTS, detect_crashes
from fleetsignals.detection.engine import ENGINE_INPUTS, detect_engine_faults
from fleetsignals.functions.strict_json import MICROSECOND_FORMAT, serialize_object
from fleetsignals.sources.topics import keyed_record
from fleetsignals.streaming.clock import RECORD_CLOCK, Clock


@dataclass(frozen=True)
class SignalKind:
    """Metadata for a detector's output: its timestamp column, measure columns, and signal and alert schemas."""

    name: str
    time: str
    measures: tuple[str, ...]
    signals: StructType
    alerts: StructType

    @property
    def signal_table(self) -> str:
        """Name of the table or topic that holds this kind's signals."""
        return f"{self.name.lower()}_signals"

    @property
    def alert_table(self) -> str:
        """Name of the table or topic that holds this kind's alerts."""
        return f"{self.name.lower()}_alerts"


CRASH = SignalKind(
    "CRASH",
    "signal_time",
    ("speed_delta", "accel_mag"),
    schemas.CRASH_SIGNALS,
    schemas.CRASH_ALERTS,
)
ENGINE = SignalKind(
    "ENGINE",
    "window_end",
    ("avg_load", "stddev_load", "load_range"),
    schemas.ENGINE_SIGNALS,
    schemas.ENGINE_ALERTS,
)
DETECTOR_INPUTS = tuple(dict.fromkeys((*CRASH_INPUTS, *ENGINE_INPUTS)))
SIGNAL_SUMMARY = (
    "kind",
    "vehicle_id",
    "signal_time",
    "reason",
    *CRASH.measures,
    *ENGINE.measures,
)


def union_kinds(
    crash_df: DataFrame, engine_df: DataFrame, time: str = "signal_time"
) -> DataFrame:
    """Union both kinds of signals or alerts, adding ``kind`` and the ``time`` column. Missing columns are null."""
    crash_df, engine_df = (
        df.withColumns({"kind": F.lit(kind.name), time: F.col(kind.time)})
        for kind, df in ((CRASH, crash_df), (ENGINE, engine_df))
    )
    return crash_df.unionByName(engine_df, allowMissingColumns=True)


def detect_all(
    telemetry: DataFrame, clock: Clock = RECORD_CLOCK, time: str = "signal_time"
) -> DataFrame:
    """Run both detectors with their default rules and union the signals."""
    crash_df = detect_crashes(telemetry, clock=clock)
    return union_kinds(crash_df, detect_engine_faults(telemetry, clock=clock), time)


def to_records(df: DataFrame, schema: StructType) -> DataFrame:
    """Serialize signals or alerts losslessly to JSON records keyed by vehicle."""
    value = serialize_object(F.struct(*schema.names), time_format=MICROSECOND_FORMAT)
    return df.select(*keyed_record(F.col("vehicle_id"), value))


def from_records(records_df: DataFrame, schema: StructType) -> DataFrame:
    """Deserialize JSON records produced by ``to_records``."""
    return records_df.select(
        F.inline(F.array(F.from_json(F.col("record_value").cast("string"), schema)))
    )
