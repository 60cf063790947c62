"""Check each job that can be expressed in SQL against its reference query, on realistic and edge-case data."""

from __future__ import annotations

import inspect
import re

import pytest

from fleetsignals.operators.timeline import SKEW_SETTING
from fleetsignals.plans import (
    crashes,
    crashes_sql,
    detection,
    detection_sql,
    fleet,
    fleet_sql,
    health,
    health_sql,
    ingest,
    ingest_sql,
    tuning,
    tuning_sql,
)
from fleetsignals.session import session_settings
from fleetsignals.streaming.replay import Replay
from tests.support.rows import assert_same_rows, get_physical_plan, run_sql

SQL_BY_JOB = {
    ingest.telemetry_dedup_stream: ingest_sql.FIRST_ARRIVALS,
    ingest.telemetry_retention: ingest_sql.RETAINED_MINUTES,
    detection.crash_signals_history: detection_sql.CRASH_HISTORY,
    detection.engine_signals_history: detection_sql.ENGINE_SIGNALS,
    detection.reading_deltas: detection_sql.READING_DELTAS,
    detection.engine_window_stats: detection_sql.WINDOW_STATISTICS,
    detection.signals_backfill: detection_sql.BACKFILLED_SIGNALS,
    detection.crash_detect_stream: detection_sql.CRASH_SIGNALS,
    detection.engine_detect_stream: detection_sql.ENGINE_SIGNALS,
    detection.crash_detect_event_time_stream: detection_sql.DEVICE_CLOCK_CRASH_SIGNALS,
    detection.engine_detect_event_time_stream: detection_sql.DEVICE_CLOCK_ENGINE_SIGNALS,
    detection.engine_sliding_stream: detection_sql.SLIDING_ENGINE_SIGNALS,
    detection.silent_after_crash_stream: detection_sql.SILENCE_ESCALATIONS,
    detection.engine_then_crash_stream: detection_sql.CRASHES_WITH_PRECEDING_ENGINE_SIGNALS,
    tuning.crash_threshold_sweep: tuning_sql.CRASH_SIGNALS_PER_SETTING,
    tuning.engine_threshold_sweep: tuning_sql.ENGINE_SIGNALS_PER_SETTING,
    tuning.crash_detector_scorecard: tuning_sql.SCORECARD,
    tuning.crash_blind_spots: tuning_sql.BLIND_SPOTS,
    tuning.clock_choice_diff: tuning_sql.CLOCK_AGREEMENT,
    tuning.late_readings_audit: tuning_sql.LATE_READINGS,
    tuning.set_aside_readings: tuning_sql.EXCLUDED_READINGS,
    crashes.crash_incidents: crashes_sql.INCIDENTS,
    crashes.crash_context: crashes_sql.CONTEXT,
    crashes.multi_vehicle_collisions: crashes_sql.COLLISIONS,
    crashes.crash_witnesses: crashes_sql.WITNESSES,
    crashes.crash_hotspots: crashes_sql.HOTSPOTS,
    health.engine_fault_episodes: health_sql.FAULT_EPISODES,
    health.trouble_code_episodes: health_sql.CODE_EPISODES,
    health.trouble_code_signal_lift: health_sql.CODE_LIFT,
    health.trouble_code_sets: health_sql.FREQUENT_CODE_SETS,
    health.telemetry_field_profile: health_sql.FIELD_PROFILE,
    health.stuck_sensor_runs: health_sql.STUCK_LOAD_RUNS,
    health.speed_gps_cross_check: health_sql.SPEED_CONTRADICTIONS,
    health.device_clock_skew: health_sql.CLOCK_SKEW,
    fleet.vehicle_daily_summary: fleet_sql.DAILY_SUMMARY,
    fleet.vehicle_risk_ranking: fleet_sql.RISK_RANKING,
    fleet.stage_counts_hourly: fleet_sql.HOURLY_STAGE_COUNTS,
    fleet.vehicle_state_upsert_stream: fleet_sql.VEHICLE_STATE,
    fleet.trip_sessions_stream: fleet_sql.TRIPS,
}


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(spark, data_dir, job):
    expected = run_sql(SQL_BY_JOB[job], data_dir)
    options = dict.fromkeys(
        inspect.signature(job).parameters.keys() & {"mode", "replay"},
        Replay(deliveries=3),
    )
    result = job(spark, data_dir, **options)
    assert expected, "the data should give the job something to find"
    assert result.columns == list(expected[0])
    assert not re.search("CartesianProduct|NestedLoopJoin", get_physical_plan(result))
    assert_same_rows(result, expected)


@pytest.mark.parametrize(
    "job",
    [
        tuning.crash_blind_spots,
        tuning.engine_threshold_sweep,
        tuning.late_readings_audit,
        crashes.crash_context,
        health.trouble_code_episodes,
    ],
)
def test_job_matches_reference_sql_with_skew_handling(
    spark, awkward_dir, monkeypatch, job
):
    monkeypatch.setattr("fleetsignals.operators.timeline.MAX_SLICE_ROWS", 500)
    with session_settings(spark, {SKEW_SETTING: "true"}):
        assert_same_rows(job(spark, awkward_dir), run_sql(SQL_BY_JOB[job], awkward_dir))
