"""DuckDB reference SQL for the tuning jobs, written for clarity rather than scale."""

from fleetsignals.plans.detection_sql import (
    CRASH_HISTORY,
    IDENTIFIED_READINGS,
    READINGS,
    crash_signals,
    finite,
    readings_with_previous,
    window_start,
)

_SIGNALS_PER_SETTING = f"""(
    SELECT
        setting_id, vehicle_id, ingest_time,
        coalesce(speed_delta <= -{finite("min_drop_kmph")}, false) AS is_hard_decel
    FROM detector_settings JOIN {readings_with_previous()}
        ON epoch_us(ingest_time) - epoch_us(prev_time) <= max_gap_ms::BIGINT * 1000
    WHERE is_hard_decel OR accel_mag >= {finite("min_accel")}
)"""

CRASH_SIGNALS_PER_SETTING = f"""
SELECT
    setting_id,
    count(is_hard_decel) AS signals,
    count(*) FILTER (is_hard_decel) AS hard_decel,
    count(*) FILTER (NOT is_hard_decel) AS impact_spike,
    count(DISTINCT vehicle_id) AS vehicles
FROM detector_settings LEFT JOIN {_SIGNALS_PER_SETTING} USING (setting_id)
GROUP BY setting_id
"""

ENGINE_SIGNALS_PER_SETTING = f"""
WITH tested AS (
    SELECT
        setting_id, vehicle_id, true AS is_window,
        round(stddev_samp(engine_load_pct), 11) > {finite("max_stddev")} AS passes_stddev,
        max(engine_load_pct) - min(engine_load_pct) > {finite("max_range")} AS passes_range
    FROM detector_settings JOIN {READINGS} ON window_seconds > 0 AND engine_load_pct IS NOT NULL
    GROUP BY setting_id, max_stddev, max_range, vehicle_id, {window_start("ingest_time", "window_seconds")}
)
SELECT
    setting_id,
    count(is_window) AS windows,
    count(*) FILTER (passes_stddev OR passes_range) AS signals,
    count(*) FILTER (passes_stddev) AS by_stddev,
    count(*) FILTER (passes_range) AS by_range,
    count(DISTINCT vehicle_id) FILTER (passes_stddev OR passes_range) AS vehicles
FROM detector_settings LEFT JOIN tested USING (setting_id)
GROUP BY setting_id
"""

SCORECARD = f"""
WITH cases AS (
    SELECT vehicle_id, epoch_us(occurred_at) AS occurred_us, confirmed
    FROM crash_reviews
    WHERE vehicle_id IS NOT NULL AND occurred_at IS NOT NULL AND confirmed IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY vehicle_id, occurred_at ORDER BY reviewed_at DESC, review_id DESC) = 1
),
flagged AS (
    SELECT DISTINCT setting_id, cases.*
    FROM cases JOIN {_SIGNALS_PER_SETTING} s
        ON s.vehicle_id = cases.vehicle_id AND abs(epoch_us(ingest_time) - occurred_us) <= 5000000
),
counts AS (
    SELECT
        setting_id,
        count(*) FILTER (confirmed) AS caught,
        (SELECT count(*) FROM cases WHERE confirmed) - caught AS missed,
        count(*) FILTER (NOT confirmed) AS false_alarms,
        (SELECT count(*) FROM cases WHERE NOT confirmed) - false_alarms AS rightly_quiet
    FROM detector_settings LEFT JOIN flagged USING (setting_id)
    GROUP BY setting_id
)
SELECT
    *,
    caught / nullif(caught + false_alarms, 0) AS precision_rate,
    caught / nullif(caught + missed, 0) AS recall_rate
FROM counts
"""

BLIND_SPOTS = f"""
WITH readings AS {readings_with_previous(IDENTIFIED_READINGS)},
drops AS (
    SELECT r.record_id, max(p.speed_kmph) - r.speed_kmph AS recent_drop
    FROM readings r JOIN readings p
        ON p.vehicle_id = r.vehicle_id
        AND p.ingest_time BETWEEN r.ingest_time - INTERVAL 3 SECONDS AND r.ingest_time
    WHERE p.ingest_time < r.ingest_time OR p.record_id < r.record_id
    GROUP BY r.record_id, r.speed_kmph
)
SELECT
    record_id, vehicle_id, ingest_time,
    CASE
        WHEN gap_s IS NULL AND accel_mag >= 25 THEN 'first_reading'
        WHEN gap_s > 2 AND (accel_mag >= 25 OR gap_s <= 10 AND speed_delta <= -40) THEN 'after_gap'
        WHEN recent_drop >= 40 THEN 'split_drop'
    END AS cause,
    speed_delta, accel_mag, recent_drop
FROM readings LEFT JOIN drops USING (record_id)
WHERE cause IS NOT NULL AND record_id NOT IN (SELECT record_id FROM ({CRASH_HISTORY}))
"""

CLOCK_AGREEMENT = f"""
SELECT
    r.record_id, r.vehicle_id, ingest_time, event_time, i.reason AS ingest_reason, e.reason AS event_reason,
    CASE
        WHEN i.reason = e.reason THEN 'same'
        WHEN i.reason <> e.reason THEN 'other_reason'
        WHEN i.reason IS NOT NULL THEN 'ingest_only'
        ELSE 'event_only'
    END AS agreement
FROM {READINGS} r
LEFT JOIN ({CRASH_HISTORY}) i ON i.record_id = r.record_id
LEFT JOIN ({crash_signals(time="event_time")}) e ON e.record_id = r.record_id
WHERE i.reason IS NOT NULL OR e.reason IS NOT NULL
"""

LATE_READINGS = f"""
WITH classified AS (
    SELECT *, CASE WHEN event_time <= ingest_time + INTERVAL 2 SECONDS THEN event_time END AS usable_time
    FROM {READINGS}
),
arrivals AS (
    SELECT
        *,
        max(usable_time) OVER (
            ORDER BY ingest_time, record_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS newest
    FROM classified
),
judged AS (SELECT *, unnest([2, 10, 60, 600]) AS delay_s FROM arrivals)
SELECT
    ingest_time::DATE AS ingest_date,
    delay_s,
    count(*) AS readings,
    count(*) - count(event_time) AS untimed,
    count(event_time) - count(usable_time) AS ahead,
    count(*) FILTER (usable_time + to_seconds(delay_s) <= newest) AS late_for_crash,
    count(*) FILTER ({window_start("usable_time")} + to_seconds(10 + delay_s) <= newest) AS late_for_engine
FROM judged
GROUP BY ALL
"""

EXCLUDED_READINGS = f"""
WITH judged AS (
    SELECT *, 'CRASH' AS kind, event_time AS due FROM {READINGS}
    UNION ALL
    SELECT *, 'ENGINE', {window_start("event_time")} + INTERVAL 10 SECONDS FROM {READINGS}
)
SELECT
    ingest_time::DATE AS ingest_date,
    kind,
    CASE
        WHEN event_time IS NULL THEN 'untimed'
        WHEN event_time > ingest_time + INTERVAL 2 SECONDS THEN 'ahead'
        WHEN due <= ingest_time - INTERVAL 2 SECONDS THEN 'late'
    END AS cause,
    count(*) AS readings
FROM judged
WHERE cause IS NOT NULL
GROUP BY ALL
"""
