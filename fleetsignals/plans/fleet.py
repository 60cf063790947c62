"""Batch and streaming jobs for fleet reporting and monitoring."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetsignals.analysis import fleet, inspection
from fleetsignals.detection.signals import detect_all
from fleetsignals.ingest.records import decode, select_valid_records
from fleetsignals.plans.detection import crash_signals_history, engine_signals_history
from fleetsignals.schemas import STRING, struct
from fleetsignals.sources.dataset import read_input, read_telemetry
from fleetsignals.sources.tables import VersionedTable, store
from fleetsignals.sources.workspace import workspace
from fleetsignals.streaming.modes import StreamMode
from fleetsignals.streaming.replay import Replay
from fleetsignals.tracking.chatty import VehicleHeavyHitters
from fleetsignals.tracking.state import STATE_INPUT_COLUMNS, VehicleState
from fleetsignals.tracking.trips import TRIP_INPUT_COLUMNS, Trips


def vehicle_daily_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Build the daily fleet health table. If ``day`` is set, only that partition is computed and overwritten.

    One row per vehicle and UTC day: distance driven, engine and battery metrics, and signal counts.
    """
    summary = fleet.daily_summary(read_telemetry(spark, data_dir), day)
    job_dir = workspace(spark, "vehicle_daily_summary", work_dir)
    table = VersionedTable(
        job_dir / "daily_summary", summary.schema, F.col("ingest_date"), rebalance=True
    )
    table.replace_partitions(summary, [] if day is None else [day.isoformat()])
    return table.read()


def vehicle_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's top ten vehicles by trailing seven-day signal count, to prioritize follow-up calls.

    Ties are broken by crash signal count (descending), then by vehicle ID.
    """
    telemetry = read_telemetry(spark, data_dir)
    return fleet.risk_ranking(detect_all(telemetry), telemetry)


def stage_counts_hourly(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Count readings, signals and alerts per hour, and register each stage's table as a view for ad hoc SQL.

    A lagging or stalled stage appears as a drop in counts relative to its upstream stage.
    """
    job_dir = workspace(spark, "stage_counts_hourly", work_dir)
    inspection.register_views(
        read_telemetry(spark, data_dir),
        crash_signals_history(spark, data_dir, work_dir=job_dir.uri),
        engine_signals_history(spark, data_dir, work_dir=job_dir.uri),
        read_input(spark, data_dir, "alert_records"),
    )
    return inspection.hourly_stage_counts(spark)


def active_vehicles_approx(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Write ``hourly_sketches`` and use them to estimate distinct active vehicles per hour and trailing day.

    The sketches can be merged for any longer period without rescanning telemetry.
    """
    job_dir = workspace(spark, "active_vehicles_approx", work_dir)
    sketches = store(
        fleet.hourly_vehicle_sketches(read_telemetry(spark, data_dir)),
        job_dir / "hourly_sketches",
    )
    return fleet.active_vehicles(sketches)


def device_vehicle_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vehicles connected by shared devices, to trace the impact of a faulty or swapped device.

    One row per vehicle. Each group is identified by its minimum vehicle ID.
    """
    ids = select_valid_records(
        decode(
            read_input(spark, data_dir, "device_records"),
            struct(vin=STRING, device_id=STRING),
        )
    )
    return fleet.group_by_shared_device(ids.withColumnRenamed("vin", "vehicle_id"))


def vehicle_state_upsert_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    mode: StreamMode = Replay(),
) -> DataFrame:
    """Upsert one current-state row per vehicle. Late data never overwrites newer state.

    Each row holds the latest measurements, the latest valid position and the vehicle's last-seen timestamp.
    """
    run = mode.begin(workspace(spark, "vehicle_state_upsert_stream", work_dir))
    state = VehicleState(run.folder / "vehicle_state")
    readings = run.read_in_any_order(data_dir, "vehicle_telemetry", STATE_INPUT_COLUMNS)
    run.execute_stages({"vehicle_state": state.sink(readings)})
    return state.read()


def trip_sessions_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    mode: StreamMode = Replay(),
) -> DataFrame:
    """Sessionize streaming readings into trips using a five-minute inactivity gap.

    One row per trip, appended when the session closes.
    """
    run = mode.begin(workspace(spark, "trip_sessions_stream", work_dir))
    trips = Trips(run.folder)
    run.execute_settling(
        "sessions",
        run.read_input(data_dir, "vehicle_telemetry", TRIP_INPUT_COLUMNS),
        trips,
    )
    return trips.table.read()


def chatty_vehicles_approx(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    mode: StreamMode = Replay(),
) -> DataFrame:
    """Find the heavy hitters on the telemetry topic without keeping a count for every vehicle.

    Includes every vehicle with more than 0.5% of all readings. The count error is at most 0.1% of all readings.
    """
    run = mode.begin(workspace(spark, "chatty_vehicles_approx", work_dir))
    heavy_hitters = VehicleHeavyHitters(run.folder / "summary")
    readings = run.read_in_any_order(data_dir, "vehicle_telemetry", ["vehicle_id"])
    run.execute_stages({"chatty_vehicles": heavy_hitters.sink(readings)})
    return heavy_hitters.read()
