"""Tests for how streaming operators handle batch boundaries, out-of-order data, inactivity and restarts."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from fleetsignals.branches import CrashBranch, EngineBranch
from fleetsignals.detection.correlation import live_correlations, live_escalations
from fleetsignals.detection.signals import union_kinds
from fleetsignals.plans import (
    alerts,
    detection,
    detection_sql,
    fleet,
    fleet_sql,
    ingest,
)
from fleetsignals.schemas import CRASH_HISTORY, ENGINE_SIGNALS, INT, TELEMETRY, struct
from fleetsignals.session import session_settings
from fleetsignals.sources.dataset import id_column, read_input
from fleetsignals.sources.tables import AppendTable
from fleetsignals.sources.workspace import shared_folder
from fleetsignals.streaming.clock import DEVICE_CLOCK, Clock
from fleetsignals.streaming.history import BatchHistory, compute_time_spans
from fleetsignals.streaming.modes import Follow
from fleetsignals.streaming.pipeline import Pipeline
from fleetsignals.streaming.replay import ReplaySource, Replay
from fleetsignals.streaming.settling import (
    PARTITION_COLUMN,
    DetectionOutput,
    WatermarkStage,
)
from fleetsignals.tracking.state import VehicleState
from fleetsignals.tracking.trips import Trips
from tests.support import brute_force
from tests.support.rows import (
    EPOCH,
    START,
    assert_same_rows,
    timestamp_at,
    make_df,
    pick,
    make_reading,
    collect_rows,
    run_sql,
    write_tables,
)

CLOCK = Clock(is_live=False)
PARTITIONED_TELEMETRY_SCHEMA = struct(TELEMETRY, **{PARTITION_COLUMN: INT})


def crashes(folder):
    return CrashBranch(folder).findings(CLOCK)


def engine_faults(folder):
    return EngineBranch(folder).findings(CLOCK)


class StreamOutputHarness:
    """Test harness for one telemetry stream output, rebuilt and resumed from its checkpoint for every batch."""

    def __init__(self, folder, output_factory, partitions=1):
        self.folder = folder
        self.new_output = output_factory
        self.partitions = partitions
        self.source = AppendTable(folder / "source", PARTITIONED_TELEMETRY_SCHEMA)

    def send(self, *rows, is_last=False):
        """Process a batch of rows and return all output so far."""
        self.source.append(
            make_df(self.folder.spark, rows, PARTITIONED_TELEMETRY_SCHEMA),
            len(self.source.path.names()),
        )
        output = self.new_output(self.folder / "output")
        stage = WatermarkStage(
            self.folder / "stage",
            self.source.read_stream(),
            [output],
            CLOCK,
            partitions=self.partitions,
        )
        self.pipeline = Pipeline(self.folder, {"stage": stage})
        self.pipeline.drain(is_last)
        return collect_rows(output.table.read())

    def end(self):
        return self.send(is_last=True)


def test_pair_spanning_restart_emits_signal_when_watermark_advances(folder):
    harness = StreamOutputHarness(folder, crashes)
    assert harness.send(make_reading(3500, 80)) == []
    assert harness.send(make_reading(4500, 40)) == []
    assert pick(harness.send(make_reading(10_000, vehicle="other")), "signal_time") == [
        {"signal_time": timestamp_at(4500)}
    ]
    assert len(harness.end()) == 1
    assert harness.pipeline.queries["stage"].lastProgress.stateOperators == []


def test_out_of_order_reading_splits_earlier_pair(folder):
    harness = StreamOutputHarness(folder, crashes)
    harness.send(make_reading(0, 80), make_reading(1500, 30))
    harness.send(make_reading(800, 55))
    assert harness.end() == []


def test_window_accepts_out_of_order_rows_until_closed_then_counts_them_as_late(
    folder, caplog
):
    harness = StreamOutputHarness(folder, engine_faults)
    harness.send(
        make_reading(1000, engine_load_pct=10), make_reading(11_000, vehicle="other")
    )
    assert harness.send(make_reading(2000, engine_load_pct=60)) == []
    assert pick(harness.send(make_reading(12_000, vehicle="other")), "load_range") == [
        {"load_range": 50}
    ]
    late_count_before = harness.pipeline.late_rows()["stage"]
    assert pick(harness.send(make_reading(9000, engine_load_pct=99)), "load_range") == [
        {"load_range": 50}
    ]
    assert harness.pipeline.late_rows() == {"stage": late_count_before + 1}
    assert "came late" in caplog.text


def test_crash_behind_watermark_is_detected_once_and_late_count_persists(folder):
    harness = StreamOutputHarness(folder, crashes)
    harness.send(
        make_reading(0, 80, "half late"),
        make_reading(0, 90, None),
        make_reading(500, 0, None),
        make_reading(3.6e6, vehicle="ahead"),
    )
    harness.send(
        make_reading(0, 80),
        make_reading(1000, 0),
        make_reading(1000, 10, "half late"),
        make_reading(900, 0, None),
    )
    assert sorted(row["speed_delta"] for row in harness.end()) == [-90, -80, -70]
    assert harness.pipeline.late_rows() == {"stage": 4}


def test_signals_wait_for_slowest_partition(folder):
    harness = StreamOutputHarness(folder, crashes, partitions=2)
    fast_partition_rows = [
        make_reading(0, 80),
        make_reading(1500, 30),
        make_reading(5000, 90),
        make_reading(6000, 0),
        make_reading(3.6e6),
    ]
    assert (
        harness.send(*[row | {PARTITION_COLUMN: 0} for row in fast_partition_rows])
        == []
    )
    assert harness.send(make_reading(800, 55, **{PARTITION_COLUMN: 1})) == []
    assert pick(
        harness.send(make_reading(9000, **{PARTITION_COLUMN: 1})), "speed_delta"
    ) == [{"speed_delta": -90}]
    assert harness.pipeline.late_rows() == {"stage": 0}


def test_interrupted_step_completes_after_restart(folder, monkeypatch):
    harness = StreamOutputHarness(folder, crashes)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="ZeroDivisionError"
    ):
        patch.setattr(DetectionOutput, "emit", lambda *_: 1 / 0)
        harness.send(make_reading(0, 80), make_reading(1000, 0), make_reading(9000))
    assert len(harness.send()) == len(harness.end()) == 1


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        pytest.param(
            detection.crash_detect_stream, detection_sql.CRASH_SIGNALS, id="crashes"
        ),
        pytest.param(
            detection.engine_detect_stream, detection_sql.ENGINE_SIGNALS, id="faults"
        ),
        pytest.param(fleet.trip_sessions_stream, fleet_sql.TRIPS, id="trips"),
    ],
)
def test_pre_epoch_readings_are_processed(spark, tmp_path, job, sql):
    start_offsets_ms = (0, (EPOCH - START).total_seconds() * 1000 - 60_000)
    rows = [
        make_reading(start + ms, speed, engine_load_pct=speed)
        for start in start_offsets_ms
        for ms, speed in ((0, 80), (1000, 0))
    ]
    data_dir = write_tables(tmp_path, vehicle_telemetry=rows)
    assert len(expected := run_sql(sql, data_dir)) == 2
    assert_same_rows(job(spark, data_dir), expected)


def test_history_lookup_reads_only_overlapping_batches(spark, folder):
    history = BatchHistory(AppendTable(folder, TELEMETRY))
    hour_ms = 3.6e6
    for batch_id, hours in enumerate([(0,), (5,), (10,), (0, 15)]):
        batch_df = make_df(
            spark, [make_reading(hour * hour_ms, speed=batch_id) for hour in hours]
        )
        history.add(batch_df, batch_id, compute_time_spans(batch_df))
    lookup_spans = compute_time_spans(
        make_df(spark, [make_reading(5 * hour_ms), make_reading(20 * hour_ms)])
    )
    assert [
        row.speed_kmph
        for row in BatchHistory(history.table).touching(lookup_spans).collect()
    ] == [1]


def test_device_clock_skew_does_not_make_other_vehicles_late(spark, folder):
    source = AppendTable(folder / "source", TELEMETRY)
    branch = CrashBranch(folder)
    pipeline = Pipeline(
        folder, branch.detection_stages(source.read_stream(), DEVICE_CLOCK)
    )
    batches = [
        [
            make_reading(0, 80),
            make_reading(0, vehicle="fast", event_time=timestamp_at(9e9)),
            make_reading(0, event_time=None),
        ],
        [
            make_reading(2900, 20, event_time=timestamp_at(1000)),
            make_reading(2500, 50, event_time=timestamp_at(500)),
            make_reading(60_000),
        ],
    ]
    for batch_id, rows in enumerate(batches):
        source.append(make_df(spark, rows), batch_id)
        pipeline.drain()
    assert [row.speed_delta for row in branch.signals.read().collect()] == [-60]
    assert sorted(map(tuple, branch.set_aside.read().collect())) == [
        ("ahead", 1),
        ("late", 1),
        ("untimed", 1),
    ]


def test_post_crash_silence_is_escalated_without_further_vehicle_readings(folder):
    next_reading_ms = {
        "silent": 6000,
        "just alive": 6001,
        "alive at the deadline": 61_000,
        "too late": 61_001,
    }
    harness = StreamOutputHarness(folder, live_escalations)
    assert (
        harness.send(
            *[
                make_reading(ms, speed, vehicle_id)
                for vehicle_id in next_reading_ms
                for ms, speed in ((0, 80), (1000, 0))
            ]
        )
        == []
    )
    harness.send(
        *[
            make_reading(ms, None, vehicle_id)
            for vehicle_id, ms in next_reading_ms.items()
        ]
    )
    escalations = harness.send(make_reading(80_000, vehicle="other"))
    assert sorted(
        (row["vehicle_id"], row["last_heard"], row["escalated_at"])
        for row in escalations
    ) == [
        ("silent", timestamp_at(6000), timestamp_at(61_000)),
        ("too late", timestamp_at(1000), timestamp_at(61_000)),
    ]


def test_trip_continues_across_restart_and_gap_of_exactly_five_minutes(folder):
    harness = StreamOutputHarness(folder, Trips)
    harness.send(make_reading(0), make_reading(300_000, vehicle=None))
    assert harness.send(make_reading(300_000)) == []
    harness.send(make_reading(600_001))
    assert sorted((row["started_at"], row["readings"]) for row in harness.end()) == [
        (timestamp_at(0), 2),
        (timestamp_at(600_001), 1),
    ]


@pytest.mark.parametrize("first", ["crashes", "faults"])
def test_correlation_is_independent_of_stream_arrival_order(spark, folder, first):
    rows = {
        "crashes": [
            {"record_id": ms, "vehicle_id": "V1", "signal_time": timestamp_at(ms)}
            for ms in (300_000, 9_000_000)
        ],
        "faults": [
            {"vehicle_id": "V1", "window_end": timestamp_at(ms)}
            for ms in (-10_000, 0, 300_000, 310_000, 8_000_000)
        ],
    }
    tables = {
        "crashes": AppendTable(folder / "c", CRASH_HISTORY),
        "faults": AppendTable(folder / "f", ENGINE_SIGNALS),
    }
    signals_df = union_kinds(
        *[table.read_stream() for table in tables.values()], "ingest_time"
    ).withColumn(PARTITION_COLUMN, F.col("kind"))
    output = live_correlations(folder / "output")
    pipeline = Pipeline(
        folder,
        {
            "join": WatermarkStage(
                folder / "join", signals_df, [output], CLOCK, partitions=2
            )
        },
    )
    for name in sorted(tables, key=lambda name: name != first):
        tables[name].append(make_df(spark, rows[name], tables[name].schema), 0)
        pipeline.drain()
    pipeline.drain(is_last=True)
    expected = [(300_000, 300.0), (300_000, 0.0), (9_000_000, None)]
    result_df = output.table.read().select("record_id", "lead_s")
    assert_same_rows(
        result_df,
        [{"record_id": record_id, "lead_s": lead_s} for record_id, lead_s in expected],
    )


@pytest.mark.parametrize("batches_per_snapshot", [1, 2, 64])
def test_vehicle_state_merge_is_idempotent_and_keeps_latest_values(
    spark, folder, batches_per_snapshot
):
    state = VehicleState(folder, batches_per_snapshot)
    late_rows = [make_reading(9000, 10, event_time=timestamp_at(0), gps=(1, 2))]
    for batch_id, rows in [
        (0, [make_reading(5000, 80), make_reading(0, vehicle="V2")]),
        (1, late_rows),
        (1, late_rows),
    ]:
        state.merge(make_df(spark, rows), batch_id)
    assert [row.vehicle_id for row in state.changes.read(1).collect()] == ["V1"]
    assert_same_rows(
        state.read().select(
            "vehicle_id", "speed_kmph", "lat", "last_heard", "readings"
        ),
        [
            {
                "vehicle_id": "V1",
                "speed_kmph": 80.0,
                "lat": 1.0,
                "last_heard": timestamp_at(9000),
                "readings": 2,
            },
            {
                "vehicle_id": "V2",
                "speed_kmph": 50.0,
                "lat": None,
                "last_heard": timestamp_at(0),
                "readings": 1,
            },
        ],
    )


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        pytest.param(
            detection.crash_detect_stream, detection_sql.CRASH_SIGNALS, id="crashes"
        ),
        pytest.param(
            detection.silent_after_crash_stream,
            detection_sql.SILENCE_ESCALATIONS,
            id="silence",
        ),
    ],
)
def test_result_is_independent_of_batch_boundaries(spark, awkward_dir, job, sql):
    assert_same_rows(
        job(spark, awkward_dir, mode=Replay(deliveries=5)), run_sql(sql, awkward_dir)
    )


def test_final_replay_batch_flushes_without_extra_step(spark, tmp_path, folder):
    data_dir = write_tables(
        tmp_path / "data",
        vehicle_telemetry=[make_reading(0, 80), make_reading(1000, 0)],
    )
    assert (
        detection.crash_detect_stream(spark, data_dir, work_dir=folder.uri).count() == 1
    )
    assert (folder / "crash_detection" / "steps").names() == ["0"]


def test_follow_mode_processes_appended_files_incrementally(spark, tmp_path, folder):
    deltas_per_run = []
    for rows in (
        [make_reading(0, 80)],
        [make_reading(1000, 0), make_reading(9000)],
        [make_reading(9500, 0), make_reading(20_000)],
    ):
        make_df(spark, rows).write.mode("append").parquet(
            str(tmp_path / "vehicle_telemetry.parquet")
        )
        signals_df = detection.crash_detect_stream(
            spark, str(tmp_path), work_dir=folder.uri, mode=Follow(once=True)
        )
        deltas_per_run.append(sorted(row.speed_delta for row in signals_df.collect()))
    assert deltas_per_run == [[], [-80], [-80, -50]]


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (ingest.ingest_events_stream, "ingest_requests"),
        (alerts.alert_feed_stream, "alert_records"),
        (fleet.vehicle_state_upsert_stream, "vehicle_telemetry"),
    ],
)
def test_order_independent_job_resumes_without_staging_input(
    spark, awkward_dir, tmp_path, folder, job, table
):
    input_df = read_input(spark, awkward_dir, table)
    for remainder in range(2):
        batch_df = input_df.filter(F.pmod(id_column(table), F.lit(2)) == remainder)
        batch_df.write.mode("append").parquet(str(tmp_path / f"{table}.parquet"))
        result_df = job(spark, str(tmp_path), work_dir=folder.uri)
    assert "replay" not in folder.names()
    assert_same_rows(result_df, job(spark, awkward_dir, mode=Replay(deliveries=2)))


def test_idle_run_emits_pending_crash_for_single_vehicle(spark, tmp_path, folder):
    data_dir = write_tables(
        tmp_path / "data",
        vehicle_telemetry=[make_reading(0, 80), make_reading(1000, 0)],
    )
    results = [
        detection.crash_detect_stream(
            spark, data_dir, work_dir=folder.uri, mode=Follow(once=True)
        )
        for _ in range(2)
    ]
    assert [signals_df.count() for signals_df in results] == [0, 1]


def test_ordered_backlog_is_read_in_place_in_micro_batches(spark, tmp_path, folder):
    table_dir = tmp_path / "vehicle_telemetry.parquet"
    table_dir.mkdir()
    for second, speed in enumerate((80, 0, 90, 10)):
        parquet_path = Path(
            write_tables(
                tmp_path / str(second),
                vehicle_telemetry=[make_reading(1000 * second, speed)],
            ),
            table_dir.name,
        )
        os.utime(
            parquet_path.rename(table_dir / f"{second}.parquet"),
            (0, START.timestamp() + second),
        )
    with session_settings(spark, {"spark.fleetsignals.maxBatchBytes": "1"}):
        signals_df = detection.crash_detect_stream(
            spark, str(tmp_path), work_dir=folder.uri, mode=Replay(in_place=True)
        )
    assert sorted(row.speed_delta for row in signals_df.collect()) == [-80, -80]
    assert "replay" not in folder.names()
    assert (folder / "checkpoints" / "crash_detection" / "commits").names() == [
        "0",
        "1",
        "2",
        "3",
    ]


def test_replay_rejects_changed_input(spark, tmp_path, folder):
    rows = [make_reading(0, 80), make_reading(1000, 0)]
    detection.crash_detect_stream(
        spark,
        write_tables(tmp_path / "data", vehicle_telemetry=rows[:1]),
        work_dir=folder.uri,
    )
    with pytest.raises(ValueError, match="the input has changed"):
        detection.crash_detect_stream(
            spark,
            write_tables(tmp_path / "data", vehicle_telemetry=rows),
            work_dir=folder.uri,
        )


@pytest.mark.parametrize(
    "job", [ingest.telemetry_dedup_stream, fleet.chatty_vehicles_approx]
)
def test_stream_leaves_no_temp_dirs(spark, tmp_path, folder, job):
    entries_before = shared_folder(spark).names()
    job(
        spark,
        write_tables(
            tmp_path / "data", vehicle_telemetry=[make_reading(0, event_id="a")]
        ),
        work_dir=folder.uri,
    )
    assert shared_folder(spark).names() == entries_before


def test_follow_mode_rejects_replay_work_dir(folder):
    Replay().begin(folder)
    with pytest.raises(ValueError, match="holds a run in replay mode"):
        Follow().begin(folder)


def test_stage_failure_stops_all_queries(spark, folder):
    source = AppendTable(folder / "source", TELEMETRY)
    target = AppendTable(folder / "copy", TELEMETRY)
    source.append(make_df(spark, [make_reading(0)]), 0)
    failing_writer = (
        source.read_stream()
        .selectExpr("raise_error('broken')")
        .writeStream.format("noop")
    )
    with pytest.raises(StreamingQueryException, match="broken"):
        Pipeline(
            folder,
            {"healthy": target.sink(source.read_stream())},
            {"failing": failing_writer},
        ).run()
    assert spark.streams.active == []


def test_interrupted_replay_resumes_and_rerun_is_idempotent(
    spark, sample_dir, folder, monkeypatch
):
    original_deliver = ReplaySource.deliver

    def fail_after_first_batch(source, through):
        if through > 0:
            raise InterruptedError
        original_deliver(source, through)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ReplaySource, "deliver", fail_after_first_batch)
        detection.crash_detect_stream(
            spark, sample_dir, work_dir=folder.uri, mode=Replay(deliveries=3)
        )
    expected = run_sql(detection_sql.CRASH_SIGNALS, sample_dir)
    for _ in range(2):
        assert_same_rows(
            detection.crash_detect_stream(spark, sample_dir, work_dir=folder.uri),
            expected,
        )


def test_failure_between_batch_writes_causes_no_data_loss_or_duplicates(
    spark, sample_dir, folder, monkeypatch
):
    original_append = AppendTable.append

    def fail_on_quarantine(table, rows, batch):
        if table.path.uri.endswith("quarantine"):
            raise OSError("the storage went away")
        original_append(table, rows, batch)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="the storage went away"
    ):
        patch.setattr(AppendTable, "append", fail_on_quarantine)
        ingest.telemetry_decode_stream(spark, sample_dir, work_dir=folder.uri)
    expected = [
        brute_force.flatten_record(row)
        for row in brute_force.decode_telemetry(sample_dir)
    ]
    assert_same_rows(
        ingest.telemetry_decode_stream(spark, sample_dir, work_dir=folder.uri), expected
    )
    assert spark.streams.active == []
