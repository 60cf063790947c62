"""Batch and streaming jobs that detect crash and engine signals."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetsignals.branches import Branch, CrashBranch, EngineBranch
from fleetsignals.detection import signals
from fleetsignals.detection.backfill import SignalBackfill
from fleetsignals.detection.correlation import live_correlations, live_escalations
from fleetsignals.detection.crash import (
    CRASH_INPUTS,
    CrashRule,
    detect_crashes,
    pair_readings,
)
from fleetsignals.detection.engine import (
    EngineRule,
    detect_engine_faults,
    window_statistics,
)
from fleetsignals.functions.times import floor_time, seconds_between
from fleetsignals.ingest import devices, records
from fleetsignals.schemas import KEY_AND_VALUE
from fleetsignals.sources.dataset import read_input, read_telemetry
from fleetsignals.sources.tables import store
from fleetsignals.sources.topics import KafkaCluster, Topics
from fleetsignals.sources.workspace import materialize, workspace
from fleetsignals.streaming.clock import DEVICE_CLOCK, RECORD_CLOCK, Clock
from fleetsignals.streaming.modes import StreamMode, StreamRun
from fleetsignals.streaming.replay import Replay
from fleetsignals.streaming.settling import (
    PARTITION_COLUMN,
    InputAdapter,
    WatermarkStage,
)


def crash_signals_history(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    rule: CrashRule = CrashRule(),
    clock: Clock = RECORD_CLOCK,
) -> DataFrame:
    """Detect crashes in historical telemetry and write them to ``crash_signals``.

    One row per reading that triggers ``rule`` relative to the vehicle's previous reading. Reruns overwrite the table.
    """
    job_dir = workspace(spark, "crash_signals_history", work_dir)
    return store(
        detect_crashes(read_telemetry(spark, data_dir), rule, clock),
        job_dir / "crash_signals",
    )


def engine_signals_history(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    rule: EngineRule = EngineRule(),
    clock: Clock = RECORD_CLOCK,
) -> DataFrame:
    """Detect windows of unstable engine load in historical telemetry and write them to ``engine_signals``.

    One row per vehicle and window that exceeds a threshold in ``rule``. Reruns overwrite the table.
    """
    job_dir = workspace(spark, "engine_signals_history", work_dir)
    return store(
        detect_engine_faults(read_telemetry(spark, data_dir), rule, clock),
        job_dir / "engine_signals",
    )


def reading_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the crash detection features by comparing each reading with the vehicle's previous one.

    The lookback is unbounded, so the previous reading is null only for a vehicle's first reading.
    """
    return pair_readings(read_telemetry(spark, data_dir)).select(
        "record_id",
        "vehicle_id",
        "ingest_time",
        "prev_time",
        seconds_between("prev_time", "ingest_time").alias("gap_s"),
        "speed_kmph",
        "prev_speed",
        "speed_delta",
        "accel_mag",
    )


def engine_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate engine load statistics per vehicle and window, including stable windows.

    ``readings`` counts all rows in a window. ``loads`` counts those with a finite load, which the statistics use.
    """
    return window_statistics(read_telemetry(spark, data_dir))


def device_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both detectors on device payloads using event time.

    One row per signal of either ``kind``, with the other kind's metrics null. Late payloads are never dropped.
    """
    payloads = records.select_valid_records(
        devices.decode_payloads(read_input(spark, data_dir, "device_records"))
    )
    required_columns = ("record_id", "event_time", *signals.DETECTOR_INPUTS)
    readings = materialize(
        devices.to_telemetry(payloads).select(*required_columns)
    ).dropna(subset="vehicle_id")
    return signals.detect_all(readings, DEVICE_CLOCK).select(*signals.SIGNAL_SUMMARY)


def signals_backfill(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Backfill event-time signals one day at a time, inserting, updating and deleting them as uploads arrive.

    After each load, the stored signals match a full recompute over all loaded readings. Returns the final signals.
    """
    backfill = SignalBackfill(workspace(spark, "signals_backfill", work_dir))
    backfill.catch_up(read_telemetry(spark, data_dir))
    return backfill.signals.read()


def crash_detect_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    mode: StreamMode = Replay(),
    rule: CrashRule = CrashRule(),
    clock: Clock = RECORD_CLOCK,
) -> DataFrame:
    """Detect hard deceleration and impacts in the stream, appending to ``crash_signals``."""
    run = mode.begin(workspace(spark, "crash_detect_stream", work_dir))
    return _run_detection(run, data_dir, CrashBranch(run.folder, rule), clock)


def engine_detect_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    mode: StreamMode = Replay(),
    rule: EngineRule = EngineRule(),
    clock: Clock = RECORD_CLOCK,
) -> DataFrame:
    """Detect unstable engine load in the stream, appending to ``engine_signals`` as windows close."""
    run = mode.begin(workspace(spark, "engine_detect_stream", work_dir))
    return _run_detection(run, data_dir, EngineBranch(run.folder, rule), clock)


def crash_detect_event_time_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    mode: StreamMode = Replay(),
) -> DataFrame:
    """Detect crashes using event time, counting dropped readings in ``crash_set_aside``."""
    return crash_detect_stream(
        spark, data_dir, work_dir=work_dir, mode=mode, clock=DEVICE_CLOCK
    )


def engine_detect_event_time_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    mode: StreamMode = Replay(),
) -> DataFrame:
    """Detect unstable engine load using event time, counting dropped readings in ``engine_set_aside``."""
    return engine_detect_stream(
        spark, data_dir, work_dir=work_dir, mode=mode, clock=DEVICE_CLOCK
    )


def engine_sliding_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    mode: StreamMode = Replay(),
    rule: EngineRule = EngineRule(slide=timedelta(seconds=5)),
) -> DataFrame:
    """Use sliding windows to detect load instability that spans a tumbling window boundary.

    ``aligned`` flags the signals that tumbling windows would also have produced.
    """
    windows = engine_detect_stream(
        spark, data_dir, work_dir=work_dir, mode=mode, rule=rule
    )
    is_aligned = floor_time("window_start", rule.window) == F.col("window_start")
    return windows.drop("reason").withColumn("aligned", is_aligned)


def records_to_signals_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    mode: StreamMode = Replay(),
    kafka: KafkaCluster | None = None,
) -> DataFrame:
    """Run both detectors on the raw JSON topic and publish their signals as JSON records.

    Records are parsed once for both detectors. Returns the signals as read back from their topics.
    """
    run = mode.begin(workspace(spark, "records_to_signals_stream", work_dir))
    schema = records.decoded_schema(signals.DETECTOR_INPUTS)
    adapter = InputAdapter(records.RecordIngestor(run.folder, schema).store, schema)
    crash = CrashBranch(run.folder)
    engine = EngineBranch(run.folder)
    clock = run.clock()
    topics = Topics(run.folder / "topics", kafka)
    raw_records = run.read_input(data_dir, "telemetry_records")
    outputs = crash.outputs(clock) + engine.outputs(clock)
    run.execute_stages(
        {
            "detection": WatermarkStage(
                run.folder / "detection", raw_records, outputs, clock, adapter
            )
        },
        crash.publishing_stages(topics, with_alerts=False)
        | engine.publishing_stages(topics, with_alerts=False),
    )
    published_signals = [
        signals.from_records(
            topics.open(kind.signal_table, KEY_AND_VALUE).read(), kind.signals
        )
        for kind in (signals.CRASH, signals.ENGINE)
    ]
    return signals.union_kinds(*published_signals).select(*signals.SIGNAL_SUMMARY)


def silent_after_crash_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    mode: StreamMode = Replay(),
) -> DataFrame:
    """Escalate crash signals after which the vehicle sends no telemetry for a minute.

    Readings in the first five seconds do not prevent escalation. One row per escalated signal, with the vehicle's
    last-seen timestamp.
    """
    run = mode.begin(workspace(spark, "silent_after_crash_stream", work_dir))
    escalations = live_escalations(run.folder / "escalations")
    run.execute_settling(
        "silence",
        run.read_input(data_dir, "vehicle_telemetry", CRASH_INPUTS),
        escalations,
    )
    return escalations.table.read()


def engine_then_crash_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    replay: Replay = Replay(),
) -> DataFrame:
    """Left join the crash signal stream to each vehicle's engine signals from the preceding five minutes.

    One row per crash signal and matching engine signal. An unmatched crash has one row with null engine columns.
    """
    run = replay.begin(workspace(spark, "engine_then_crash_stream", work_dir))
    crashes = run.stream(
        crash_signals_history(spark, data_dir, work_dir=run.folder.uri), ["signal_time"]
    )
    faults = run.stream(
        engine_signals_history(spark, data_dir, work_dir=run.folder.uri), ["window_end"]
    )
    all_signals = signals.union_kinds(crashes, faults, "ingest_time").withColumn(
        PARTITION_COLUMN, F.col("kind")
    )
    correlations = live_correlations(run.folder / "correlations")
    run.execute_settling("correlation", all_signals, correlations, partitions=2)
    return correlations.table.read()


def _run_detection(
    run: StreamRun, data_dir: str, branch: Branch, clock: Clock
) -> DataFrame:
    readings = run.read_input(data_dir, "vehicle_telemetry", branch.inputs(clock))
    run.execute_stages(branch.detection_stages(readings, run.clock(clock)))
    return branch.signals.read()
