"""DuckDB reference SQL for the triage jobs when run with the stub model."""

from fleetsignals.plans.detection_sql import CRASH_HISTORY, ENGINE_SIGNALS

_VERDICT_JSON = """
    '{"severity":"' || severity || '","explanation":"' || reason || '","recommended_action":"'
    || CASE WHEN severity IN ('CRITICAL', 'HIGH') THEN 'escalate' ELSE 'monitor' END || '"}'
"""

_GRADED_CRASHES = f"""(
    SELECT
        *,
        CASE
            WHEN vehicle_id IS NULL OR speed_delta IS NULL OR accel_mag IS NULL THEN NULL
            WHEN speed_delta <= -40 AND accel_mag >= 25 THEN 'CRITICAL'
            WHEN speed_delta <= -80 THEN 'HIGH'
            WHEN speed_delta <= -40 THEN 'MEDIUM'
            ELSE 'LOW'
        END AS severity
    FROM ({CRASH_HISTORY})
)"""

CRASH_ALERTS = f"SELECT vehicle_id, signal_time, {_VERDICT_JSON} AS alert_json FROM {_GRADED_CRASHES}"

CRASH_ALERTS_BY_RECORD = f"SELECT record_id, vehicle_id, signal_time, {_VERDICT_JSON} AS alert_json FROM {_GRADED_CRASHES}"

_GRADED_FAULTS = f"""(
    SELECT
        *,
        CASE
            WHEN vehicle_id IS NULL THEN NULL
            WHEN load_range > 80 THEN 'CRITICAL'
            WHEN round(stddev_load, 11) > 15 AND load_range > 40 THEN 'HIGH'
            WHEN load_range > 40 THEN 'MEDIUM'
            ELSE 'LOW'
        END AS severity
    FROM ({ENGINE_SIGNALS})
)"""

ENGINE_ALERTS = f"SELECT vehicle_id, window_end, {_VERDICT_JSON} AS alert_json FROM {_GRADED_FAULTS}"

SEVERITY_CHANGES = f"""
WITH signals AS (
    SELECT 'CRASH' AS kind, vehicle_id, signal_time AS alert_time, record_id, severity, accel_mag AS intensity
    FROM {_GRADED_CRASHES}
    UNION ALL
    SELECT 'ENGINE', vehicle_id, window_end, NULL, severity, load_range / 2 FROM {_GRADED_FAULTS}
),
ranked AS (
    SELECT
        *,
        ['LOW', 'MEDIUM', 'HIGH', 'CRITICAL'] AS levels,
        list_position(levels, severity) AS old_rank,
        1 + (intensity > 20)::INT + (intensity > 30)::INT + (intensity > 45)::INT + 0 * old_rank AS new_rank
    FROM signals
)
SELECT
    kind, vehicle_id, alert_time, record_id, severity AS old_severity, levels[new_rank] AS new_severity,
    coalesce(['lowered', 'same', 'raised'][sign(new_rank - old_rank) + 2], 'skipped') AS change
FROM ranked
"""

RETRY_OUTCOMES = f"""
WITH tried AS (SELECT *, (record_id % 5 + 5) % 5 AS failures FROM {_GRADED_CRASHES})
SELECT
    record_id, vehicle_id, signal_time,
    CASE WHEN severity IS NULL THEN 'skipped' WHEN failures < 3 THEN 'answered' ELSE 'failed' END AS status,
    CASE WHEN severity IS NULL THEN 0 ELSE least(failures + 1, 3) END::INTEGER AS attempts,
    CASE WHEN status = 'answered' THEN {_VERDICT_JSON} END AS alert_json,
    CASE WHEN status = 'failed' THEN 'ConnectionError: rehearsed outage on call 3' END AS agent_error
FROM tried
"""
