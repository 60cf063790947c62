"""Maintain one current-state row per vehicle."""

from __future__ import annotations

from itertools import count, takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fleetsignals.functions.geo import is_usable_fix
from fleetsignals.functions.numbers import finite_or_null
from fleetsignals.operators.grouping import aggregate_by_sorting
from fleetsignals.operators.measures import (
    Measures,
    max_measure,
    merge_measures,
    count_measure,
    measure_columns,
)
from fleetsignals.schemas import BIGINT, DOUBLE, STRING, TIMESTAMP, struct
from fleetsignals.sources.paths import SharedPath
from fleetsignals.sources.tables import AppendTable, VersionedTable

GAUGE_COLUMNS = ("speed_kmph", "engine_load_pct", "fuel_level_pct", "odometer_km")
STATE_INPUT_COLUMNS = ("vehicle_id", "event_time", *GAUGE_COLUMNS, "gps")

_STATE_SCHEMA = struct(
    vehicle_id=STRING,
    latest=struct(
        state_time=TIMESTAMP, record_id=BIGINT, **dict.fromkeys(GAUGE_COLUMNS, DOUBLE)
    ),
    fix=struct(fix_time=TIMESTAMP, record_id=BIGINT, lat=DOUBLE, lon=DOUBLE),
    last_heard=TIMESTAMP,
    readings=BIGINT,
)


class VehicleState:
    """Tracks each vehicle's latest values and position by event time rather than ingest time.

    Each micro-batch appends one change row per vehicle without reading existing state. Every ``batches_per_snapshot``
    batches, the changes are compacted into a new snapshot. The current state is the snapshot merged with later changes.
    """

    def __init__(self, path: SharedPath, batches_per_snapshot: int = 64) -> None:
        self.changes = AppendTable(path / "changes", _STATE_SCHEMA)
        self.snapshot = VersionedTable(path / "snapshot", _STATE_SCHEMA)
        self._batches_per_snapshot = batches_per_snapshot

    def sink(self, telemetry: DataFrame) -> DataStreamWriter:
        """Return a writer that upserts a telemetry stream, which may be out of order."""
        return telemetry.writeStream.foreachBatch(self.merge)

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch idempotently. Batch IDs must be consecutive, starting from 0."""
        updates = batch_df.dropna(subset="vehicle_id").select(
            "vehicle_id", *measure_columns(_state_measures())
        )
        self.changes.append(_merge_vehicle_states(updates), batch_id)
        if (
            batch_id + 1
        ) % self._batches_per_snapshot == 0 and not self.snapshot.holds_batch(batch_id):
            self.snapshot.replace(self._current(), batch_id)

    def read(self) -> DataFrame:
        """Return the current state of every vehicle."""
        latest_cols = [
            f"latest.{name}" for name in ("record_id", "state_time", *GAUGE_COLUMNS)
        ]
        position_cols = ("fix.lat", "fix.lon", "fix.fix_time")
        return self._current().select(
            "vehicle_id", *latest_cols, *position_cols, "last_heard", "readings"
        )

    def _current(self) -> DataFrame:
        snapshot_batch_id = self.snapshot.label
        batch_ids = count(0 if snapshot_batch_id is None else snapshot_batch_id + 1)
        changes = self.changes.read_batches(
            takewhile(
                lambda batch_id: self.changes.batch_folder(batch_id).exists(), batch_ids
            )
        )
        return _merge_vehicle_states(self.snapshot.read().union(changes))


def _merge_vehicle_states(df: DataFrame) -> DataFrame:
    return aggregate_by_sorting(df, ["vehicle_id"], merge_measures(_state_measures()))


def _state_measures() -> Measures:
    # Cap event time at ingest time, so a device clock that runs ahead cannot block later state updates.
    measured_at = F.least("event_time", "ingest_time")
    latest = F.struct(
        measured_at.alias("state_time"),
        "record_id",
        *[finite_or_null(name).alias(name) for name in GAUGE_COLUMNS],
    )
    gps_fix = F.struct(measured_at.alias("fix_time"), "record_id", "gps.lat", "gps.lon")
    return {
        "latest": max_measure(latest),
        "fix": max_measure(F.when(is_usable_fix(F.col("gps")), gps_fix)),
        "last_heard": max_measure(F.col("ingest_time")),
        "readings": count_measure(),
    }
