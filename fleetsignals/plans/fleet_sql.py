"""DuckDB reference queries for the fleet jobs, written for clarity rather than scale."""

from fleetsignals.plans.detection_sql import (
    CRASH_HISTORY,
    ENGINE_SIGNALS,
    IDENTIFIED_READINGS,
    READINGS,
    readings_with_previous,
)

_SIGNALS = f"""(
    SELECT vehicle_id, signal_time AS time, true AS is_crash FROM ({CRASH_HISTORY})
    UNION ALL
    SELECT vehicle_id, window_start, false FROM ({ENGINE_SIGNALS})
)"""

DAILY_SUMMARY = f"""
WITH days AS (
    SELECT
        vehicle_id,
        ingest_time::DATE AS ingest_date,
        count(*) AS readings,
        coalesce(sum(speed_kmph * gap_s / 3600) FILTER (speed_kmph > 0 AND gap_s <= 60), 0) AS distance_km,
        max(speed_kmph) AS max_speed_kmph,
        avg(engine_load_pct) AS avg_load,
        max(coolant_temp_c) AS max_coolant_c,
        min(battery_voltage) AS min_battery_voltage
    FROM {readings_with_previous(IDENTIFIED_READINGS)}
    GROUP BY ALL
)
SELECT days.*, count(*) FILTER (is_crash) AS crash_signals, count(*) FILTER (NOT is_crash) AS engine_signals
FROM days LEFT JOIN {_SIGNALS} s ON s.vehicle_id = days.vehicle_id AND time::DATE = ingest_date
GROUP BY ALL
"""

RISK_RANKING = f"""
WITH totals AS (
    SELECT
        report_date, vehicle_id,
        count(*) FILTER (is_crash) AS crash_signals,
        count(*) FILTER (NOT is_crash) AS engine_signals,
        count(DISTINCT time::DATE)::INTEGER AS signal_days
    FROM (SELECT DISTINCT ingest_time::DATE AS report_date FROM {READINGS})
    JOIN {_SIGNALS} ON time::DATE BETWEEN report_date - 6 AND report_date
    WHERE vehicle_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    report_date,
    row_number() OVER (
        PARTITION BY report_date ORDER BY crash_signals + engine_signals DESC, crash_signals DESC, vehicle_id
    )::INTEGER AS place,
    vehicle_id, crash_signals, engine_signals, signal_days
FROM totals
QUALIFY place <= 10
"""

HOURLY_STAGE_COUNTS = f"""
WITH of_readings AS (
    SELECT date_trunc('hour', ingest_time) AS hour_start, count(*) AS rows, count(DISTINCT vehicle_id) AS senders
    FROM {READINGS}
    GROUP BY ALL
),
of_signals AS (
    SELECT date_trunc('hour', time) AS hour_start, count(*) FILTER (is_crash) AS crash, count(*) - crash AS engine
    FROM {_SIGNALS}
    GROUP BY hour_start
),
of_alerts AS (
    SELECT
        date_trunc('hour', make_timestamp(epoch_us(ingest_time))) AS hour_start,
        count(DISTINCT record_id) FILTER (topic = 'crash_alerts') AS crash,
        count(DISTINCT record_id) - crash AS engine
    FROM alert_records
    GROUP BY hour_start
)
SELECT
    hour_start,
    coalesce(r.rows, 0) AS readings, coalesce(r.senders, 0) AS vehicles,
    coalesce(s.crash, 0) AS crash_signals, coalesce(s.engine, 0) AS engine_signals,
    coalesce(a.crash, 0) AS crash_alerts, coalesce(a.engine, 0) AS engine_alerts
FROM of_readings r FULL JOIN of_signals s USING (hour_start) FULL JOIN of_alerts a USING (hour_start)
"""

VEHICLE_STATE = f"""
WITH timed AS (
    SELECT *, CASE WHEN event_time <= ingest_time THEN event_time ELSE ingest_time END AS time
    FROM {IDENTIFIED_READINGS}
),
latest AS (
    SELECT DISTINCT ON (vehicle_id) * FROM timed ORDER BY time DESC, record_id DESC
),
fixes AS (
    SELECT DISTINCT ON (vehicle_id) * FROM timed WHERE has_fix ORDER BY time DESC, record_id DESC
),
totals AS (SELECT vehicle_id, max(ingest_time) AS last_heard, count(*) AS readings FROM timed GROUP BY ALL)
SELECT
    vehicle_id, l.record_id, l.time AS state_time,
    l.speed_kmph, l.engine_load_pct, l.fuel_level_pct, l.odometer_km,
    f.lat, f.lon, f.time AS fix_time, last_heard, readings
FROM latest l JOIN totals USING (vehicle_id) LEFT JOIN fixes f USING (vehicle_id)
"""

TRIPS = f"""
WITH marked AS (
    SELECT *, coalesce(ingest_time - lag(ingest_time) OVER w > INTERVAL 5 MINUTES, true) AS opens
    FROM {IDENTIFIED_READINGS}
    WINDOW w AS (PARTITION BY vehicle_id ORDER BY ingest_time, record_id)
),
numbered AS (
    SELECT *, count_if(opens) OVER (PARTITION BY vehicle_id ORDER BY ingest_time, record_id) AS trip FROM marked
)
SELECT
    vehicle_id, min(ingest_time) AS started_at, max(ingest_time) AS ended_at, count(*) AS readings,
    avg(speed_kmph) AS avg_speed_kmph, max(speed_kmph) AS max_speed_kmph, avg(engine_load_pct) AS avg_load
FROM numbered
GROUP BY vehicle_id, trip
"""
