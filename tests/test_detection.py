"""Tests for detection rule boundary conditions and the signal tables."""

from __future__ import annotations

import math
from datetime import date, timedelta
from itertools import permutations

import pytest

from fleetsignals.detection import tuning
from fleetsignals.detection.backfill import SignalBackfill
from fleetsignals.detection.crash import CrashRule, detect_crashes
from fleetsignals.detection.engine import (
    EngineRule,
    detect_engine_faults,
    window_statistics,
)
from fleetsignals.plans import detection, detection_sql, fleet, fleet_sql, tuning_sql
from fleetsignals.sources.dataset import read_input, read_telemetry
from fleetsignals.streaming.replay import Replay
from tests.support import brute_force
from tests.support.rows import (
    assert_same_rows,
    timestamp_at,
    make_df,
    make_reading,
    collect_rows,
    run_sql,
    write_tables,
)

IMPACT_ACCEL = (0.0, 0.0, 30.0)
DAY_MS = 86_400_000

# Each case: readings as (milliseconds, speed[, accel]), and expected signals as (milliseconds, reason, delta, magnitude).
CRASH_CASES = {
    "impact on the first reading": ([(0, 80, IMPACT_ACCEL)], []),
    "drop of exactly 40": ([(0, 80), (1000, 40)], [(1000, "HARD_DECEL", -40, 1)]),
    "drop just short": ([(0, 80), (1000, 40.5)], []),
    "magnitude of exactly 25": (
        [(0, 80), (1000, 80, (15, 20, 0))],
        [(1000, "IMPACT_SPIKE", 0, 25)],
    ),
    "both tests": (
        [(0, 80), (1000, 25, IMPACT_ACCEL)],
        [(1000, "HARD_DECEL", -55, 30)],
    ),
    "gap of exactly 2 s": (
        [(58_000, 80), (60_000, 20)],
        [(60_000, "HARD_DECEL", -60, 1)],
    ),
    "gap just over": ([(0, 80), (2000.001, 20, IMPACT_ACCEL)], []),
    "no accelerometer": (
        [(0, 80), (1000, 30, None)],
        [(1000, "HARD_DECEL", -50, None)],
    ),
    "null speed": (
        [(0, 80), (1000, None, IMPACT_ACCEL), (2000, 10)],
        [(1000, "IMPACT_SPIKE", None, 30)],
    ),
    "non-finite numbers": ([(0, math.inf), (1000, 0, (math.nan, 0, 0))], []),
    "gradual stop": ([(0, 90), (1000, 60), (2000, 30)], []),
    "unrounded doubles": ([(0, 64.1), (1000, 24.1)], []),
    "out of order": ([(1000, 20), (0, 80)], [(1000, "HARD_DECEL", -60, 1)]),
    "tie": ([(0, 80), (0, 30)], [(0, "HARD_DECEL", -50, 1)]),
    "across midnight": ([(-1, 80), (0, 30)], [(0, "HARD_DECEL", -50, 1)]),
    "no cooldown": (
        [(0, 100), (1, 55), (2, 10)],
        [(1, "HARD_DECEL", -45, 1), (2, "HARD_DECEL", -45, 1)],
    ),
}

# Each case: loads at one-second intervals, then the expected mean, stddev, range and whether a signal is emitted.
ENGINE_CASES = {
    "one load": ([55], (55, None, 0, False)),
    "deviation of exactly 15": ([40, 55, 70], (55, 15, 30, False)),
    "deviation alone": ([40, 62], (51, 15.556349, 22, True)),
    "range of exactly 40": ([35, *[55] * 8, 75], (55, 9.428090, 40, False)),
    "range alone": ([*[55] * 9, 96], (59.1, 12.965338, 41, True)),
    "unusable loads": ([10, None, math.nan, math.inf, 90], (50, 56.568542, 80, True)),
    "only nulls": ([None, None], (None, None, None, False)),
    "finer than hundredths": ([1 / 3, 100 / 3], (101 / 6, 23.334524, 33, True)),
    "steepest normal ramp": (range(35, 72, 4), (53, 12.110601, 36, False)),
}


def make_case_readings(name, readings):
    return [
        make_reading(ms, speed, name, **dict(zip(["accel"], accel)))
        for ms, speed, *accel in readings
    ]


@pytest.fixture(scope="module", params=["table", "stream"])
def crash_case_signals(request, spark, tmp_path_factory):
    rows = [
        row
        for name, (readings, _) in CRASH_CASES.items()
        for row in make_case_readings(name, readings)
    ]
    data_dir = write_tables(tmp_path_factory.mktemp("cases"), vehicle_telemetry=rows)
    job = (
        detection.crash_signals_history
        if request.param == "table"
        else detection.crash_detect_stream
    )
    return collect_rows(job(spark, data_dir))


@pytest.mark.parametrize("case", CRASH_CASES)
def test_crash_rule(crash_case_signals, case):
    signals = [signal for signal in crash_case_signals if signal["vehicle_id"] == case]
    actual = sorted(
        (s["signal_time"], s["reason"], s["speed_delta"], s["accel_mag"])
        for s in signals
    )
    assert actual == [(timestamp_at(ms), *rest) for ms, *rest in CRASH_CASES[case][1]]


@pytest.mark.parametrize("case", ENGINE_CASES)
def test_engine_rule(spark, case):
    loads, (*expected_stats, expects_signal) = ENGINE_CASES[case]
    telemetry = make_df(
        spark,
        [make_reading(1000 * n, engine_load_pct=load) for n, load in enumerate(loads)],
    )
    (window,) = window_statistics(telemetry).collect()
    assert [window.avg_load, window.stddev_load, window.load_range] == pytest.approx(
        expected_stats
    )
    assert detect_engine_faults(telemetry).count() == expects_signal


def test_load_spike_across_window_boundary_requires_sliding_windows(spark):
    telemetry = make_df(
        spark,
        [
            make_reading(9999, engine_load_pct=10),
            make_reading(10_000, engine_load_pct=95),
        ],
    )
    assert detect_engine_faults(telemetry).count() == 0
    (signal,) = collect_rows(
        detect_engine_faults(telemetry, EngineRule(slide=timedelta(seconds=5)))
    )
    assert (signal["window_start"], signal["window_end"]) == (
        timestamp_at(5000),
        timestamp_at(15_000),
    )


def test_stddev_at_threshold_is_exact_for_any_row_order(spark):
    orderings = sorted(set(permutations([40.1, 40.1, 55.1, 70.1, 70.1])))
    rows = [
        make_reading(0, vehicle=str(ordering), engine_load_pct=load)
        for ordering in orderings
        for load in ordering
    ]
    statistics = window_statistics(make_df(spark, rows).repartition(3)).select(
        "avg_load", "stddev_load"
    )
    assert set(map(tuple, statistics.collect())) == {(55.1, 15.0)}


@pytest.mark.parametrize("middle", [49.4, 49.401])
@pytest.mark.parametrize("pairs", [1, 20_000])
def test_stddev_at_threshold_is_exact_for_any_sample_size_and_precision(
    spark, middle, pairs
):
    loads = [middle, *[round(middle - 15, 3), round(middle + 15, 3)] * pairs]
    telemetry = make_df(
        spark, [make_reading(0, engine_load_pct=load) for load in loads]
    )
    assert window_statistics(telemetry).select("avg_load", "stddev_load").collect() == [
        (middle, 15.0)
    ]


def test_thresholds_are_configurable(spark):
    telemetry = make_df(
        spark, [make_reading(0, 80), make_reading(5000, 50, accel=IMPACT_ACCEL)]
    )
    expected = {
        CrashRule(): [],
        CrashRule(max_gap=timedelta(seconds=5)): ["IMPACT_SPIKE"],
        CrashRule(30, max_gap=timedelta(hours=1)): ["HARD_DECEL"],
        CrashRule(None, None, timedelta(seconds=5)): [],
    }
    assert {
        rule: [row.reason for row in detect_crashes(telemetry, rule).collect()]
        for rule in expected
    } == expected


def test_rejects_invalid_rules():
    with pytest.raises(ValueError, match="max_gap"):
        CrashRule(max_gap=timedelta(seconds=-1))
    with pytest.raises(ValueError, match="slide"):
        EngineRule(slide=timedelta(seconds=11))


def test_settings_sweep_with_multiple_passes(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(tuning, "SETTINGS_PER_PASS", 3)
    settings = read_input(spark, awkward_dir, "detector_settings")
    result = tuning.sweep_crash_settings(read_telemetry(spark, awkward_dir), settings)
    assert_same_rows(result, run_sql(tuning_sql.CRASH_SIGNALS_PER_SETTING, awkward_dir))


def test_detects_signals_from_device_payloads(spark, data_dir):
    readings = [
        row
        for row in brute_force.normalize_payloads(data_dir)
        if row["vehicle_id"] is not None
    ]
    expected = run_sql(detection_sql.ALL_SIGNALS_BY_DEVICE_TIME, data_dir, readings)
    assert_same_rows(detection.device_signals(spark, data_dir), expected)


def test_detects_signals_from_serialized_records(spark, data_dir):
    expected = run_sql(
        detection_sql.ALL_SIGNALS, data_dir, brute_force.decode_telemetry(data_dir)
    )
    assert_same_rows(
        detection.records_to_signals_stream(spark, data_dir, mode=Replay(deliveries=3)),
        expected,
    )


@pytest.mark.parametrize(
    "job", [detection.crash_signals_history, detection.engine_signals_history]
)
def test_history_job_is_idempotent(spark, sample_dir, folder, job):
    first_run = collect_rows(job(spark, sample_dir, work_dir=folder.uri))
    assert_same_rows(job(spark, sample_dir, work_dir=folder.uri), first_run)


def test_daily_summary_rerun_overwrites_only_target_day(spark, tmp_path, folder):
    before = [
        make_reading(-1000, 80),
        make_reading(0, 80),
        make_reading(500, vehicle="gone"),
        make_reading(DAY_MS),
    ]
    after = [
        make_reading(-1000, 90),
        make_reading(0, 30),
        make_reading(DAY_MS),
        make_reading(DAY_MS + 1),
    ]
    old_dir, new_dir = (
        write_tables(tmp_path / n, vehicle_telemetry=rows)
        for n, rows in (("old", before), ("new", after))
    )
    day = date(2026, 1, 1)
    fleet.vehicle_daily_summary(spark, old_dir, work_dir=folder.uri)
    expected = [
        row
        for row in run_sql(fleet_sql.DAILY_SUMMARY, old_dir)
        if row["ingest_date"] != day
    ]
    expected += [
        row
        for row in run_sql(fleet_sql.DAILY_SUMMARY, new_dir)
        if row["ingest_date"] == day
    ]
    assert_same_rows(
        fleet.vehicle_daily_summary(spark, new_dir, work_dir=folder.uri, day=day),
        expected,
    )


def test_backfill_inserts_updates_and_deletes_signals_for_late_data(spark, folder):
    def make_late_reading(millis, speed, vehicle):
        return make_reading(2 * DAY_MS, speed, vehicle, event_time=timestamp_at(millis))

    telemetry = make_df(
        spark,
        [
            *(
                make_reading(0, 80, "withdrawn"),
                make_reading(1500, 30, "withdrawn"),
                make_late_reading(800, 55, "withdrawn"),
            ),
            *(
                make_reading(0, 80, "changed"),
                make_reading(1500, 30, "changed"),
                make_late_reading(800, 90, "changed"),
            ),
            *(make_reading(0, 10, "added"), make_late_reading(-500, 70, "added")),
            *(
                make_reading(DAY_MS, 80, "untouched"),
                make_reading(DAY_MS + 1, 0, "untouched"),
            ),
        ],
    )

    def get_speed_deltas(backfill):
        return sorted(
            (row.vehicle_id, row.speed_delta)
            for row in backfill.signals.read().collect()
        )

    initial = SignalBackfill(folder)
    initial.load_day(telemetry, date(2026, 1, 1))
    initial.load_day(telemetry, date(2026, 1, 2))
    assert get_speed_deltas(initial) == [
        ("changed", -50),
        ("untouched", -80),
        ("withdrawn", -50),
    ]
    untouched_files = initial.signals.read(["2026-01-02"]).inputFiles()

    resumed = SignalBackfill(folder)
    resumed.catch_up(telemetry)
    resumed.load_day(telemetry, date(2026, 1, 1))
    assert get_speed_deltas(resumed) == [
        ("added", -60),
        ("changed", -60),
        ("untouched", -80),
    ]
    assert resumed.signals.read(["2026-01-02"]).inputFiles() == untouched_files
    assert resumed.history.read().count() == telemetry.count()


def test_backfill_completes_partially_loaded_day(spark, folder):
    morning = [make_reading(0, 80)]
    evening = [make_reading(DAY_MS - 1, 0, event_time=timestamp_at(1000))]
    backfill = SignalBackfill(folder)
    backfill.catch_up(make_df(spark, morning))
    backfill.catch_up(make_df(spark, morning + evening))
    assert [row.speed_delta for row in backfill.signals.read().collect()] == [-80]
