"""DuckDB reference queries for the health jobs, written for clarity rather than scale."""

from fleetsignals.plans.crashes_sql import distance_m
from fleetsignals.plans.detection_sql import (
    CRASH_HISTORY,
    ENGINE_SIGNALS,
    IDENTIFIED_READINGS,
    IS_UNSTABLE,
    window_start,
    windows,
)

FAULT_EPISODES = f"""
WITH numbered AS (
    SELECT
        *, window_start - to_seconds(10 * row_number() OVER (PARTITION BY vehicle_id ORDER BY window_start)) AS run
    FROM ({ENGINE_SIGNALS})
),
episodes AS (
    SELECT
        vehicle_id, min(window_start) AS started_at, max(window_end) AS ended_at, count(*) AS windows,
        max(stddev_load) AS peak_stddev, max(load_range) AS peak_range
    FROM numbered
    GROUP BY vehicle_id, run
)
SELECT
    e.*,
    count(*) AS readings,
    max(coolant_temp_c) AS max_coolant_c,
    coalesce(array_to_string(list_sort(list_distinct(flatten(list(r.codes)))), ','), '') AS codes
FROM episodes e JOIN {IDENTIFIED_READINGS} r
    ON r.vehicle_id = e.vehicle_id AND ingest_time >= started_at AND ingest_time < ended_at
GROUP BY e.vehicle_id, started_at, ended_at, windows, peak_stddev, peak_range
"""

CODE_EPISODES = f"""
WITH numbered AS (
    SELECT *, row_number() OVER w AS place, lead(ingest_time) OVER w AS next_time
    FROM {IDENTIFIED_READINGS}
    WHERE codes IS NOT NULL
    WINDOW w AS (PARTITION BY vehicle_id ORDER BY ingest_time, record_id)
),
mentions AS (
    SELECT *, place - row_number() OVER (PARTITION BY vehicle_id, code ORDER BY place) AS run
    FROM (SELECT *, unnest(codes) AS code FROM numbered)
)
SELECT
    arg_min(record_id, place) AS first_record_id, code, vehicle_id,
    min(ingest_time) AS first_seen, max(ingest_time) AS last_seen, count(*) AS readings,
    arg_max_null(next_time, place) AS cleared_at
FROM mentions
GROUP BY vehicle_id, code, run
"""

CODE_LIFT = f"""
WITH judged AS (
    SELECT vehicle_id, window_start, {IS_UNSTABLE} AS is_unstable FROM {windows(IDENTIFIED_READINGS)}
),
carried AS (
    SELECT DISTINCT vehicle_id, {window_start("ingest_time")} AS window_start, unnest(codes) AS code
    FROM {IDENTIFIED_READINGS}
)
SELECT
    code,
    count(*) AS windows,
    count(*) FILTER (is_unstable) AS unstable_windows,
    count(DISTINCT vehicle_id) AS vehicles,
    unstable_windows / windows AS unstable_rate,
    unstable_rate / nullif((SELECT avg(is_unstable::INTEGER) FROM judged), 0) AS lift
FROM carried JOIN judged USING (vehicle_id, window_start)
GROUP BY code
"""

FREQUENT_CODE_SETS = f"""
WITH members AS (
    SELECT DISTINCT (vehicle_id, ingest_time::DATE) AS basket, unnest(codes) AS code FROM {IDENTIFIED_READINGS}
),
counted AS (
    SELECT
        *,
        count(DISTINCT basket) OVER () AS all_baskets,
        count(*) OVER (PARTITION BY code) / all_baskets AS share
    FROM members
    QUALIFY count(*) OVER (PARTITION BY code) >= 2
),
sets AS (
    SELECT a.code AS code_a, b.code AS code_b, NULL AS code_c, a.all_baskets, a.share * b.share AS by_chance
    FROM counted a JOIN counted b ON b.basket = a.basket AND b.code > a.code
    UNION ALL
    SELECT a.code, b.code, c.code, a.all_baskets, a.share * b.share * c.share
    FROM counted a
    JOIN counted b ON b.basket = a.basket AND b.code > a.code
    JOIN counted c ON c.basket = a.basket AND c.code > b.code
)
SELECT code_a, code_b, code_c, count(*) AS baskets, baskets / all_baskets AS support, support / by_chance AS lift
FROM sets
GROUP BY code_a, code_b, code_c, all_baskets, by_chance
HAVING baskets >= 2 AND 100 * baskets >= 2 * all_baskets
"""

FIELD_PROFILE = """
WITH limits (field, low, high) AS (
    VALUES
        ('engine_load_pct', 0, 100), ('throttle_pct', 0, 100), ('fuel_level_pct', 0, 100),
        ('speed_kmph', 0, NULL), ('engine_rpm', 0, NULL), ('maf_gps', 0, NULL),
        ('battery_voltage', 0, NULL), ('odometer_km', 0, NULL),
        ('gps.lat', -90, 90), ('gps.lon', -180, 180), ('gps.heading', 0, 360)
),
sensors AS (
    SELECT
        make_timestamp(epoch_us(ingest_time))::DATE AS ingest_date,
        speed_kmph, engine_rpm::DOUBLE AS engine_rpm, engine_load_pct, throttle_pct, coolant_temp_c,
        intake_air_temp_c, maf_gps, fuel_level_pct, battery_voltage, odometer_km,
        accel.x AS "accel.x", accel.y AS "accel.y", accel.z AS "accel.z",
        gps.lat AS "gps.lat", gps.lon AS "gps.lon",
        gps.heading AS "gps.heading", gps.altitude_m AS "gps.altitude_m"
    FROM vehicle_telemetry
),
observed AS (FROM sensors UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (ingest_date)))))
SELECT
    ingest_date, field,
    count(*) AS readings,
    count(*) - count(value) AS null_values,
    count(*) FILTER (NOT isfinite(value)) AS non_finite,
    count(*) FILTER (isfinite(value) AND (value < low OR value > high)) AS out_of_range,
    min(value) FILTER (isfinite(value)) AS min_value,
    max(value) FILTER (isfinite(value)) AS max_value,
    avg(value) FILTER (isfinite(value)) AS mean_value
FROM observed LEFT JOIN limits USING (field)
GROUP BY ALL
"""

STUCK_LOAD_RUNS = f"""
WITH marked AS (
    SELECT
        *,
        coalesce(
            engine_load_pct <> lag(engine_load_pct) OVER w
            OR ingest_time - lag(ingest_time) OVER w > INTERVAL 60 SECONDS,
            true
        ) AS opens
    FROM {IDENTIFIED_READINGS}
    WHERE engine_load_pct IS NOT NULL
    WINDOW w AS (PARTITION BY vehicle_id ORDER BY ingest_time, record_id)
),
numbered AS (
    SELECT *, count_if(opens) OVER (PARTITION BY vehicle_id ORDER BY ingest_time, record_id) AS run FROM marked
)
SELECT
    max(record_id) FILTER (opens) AS first_record_id,
    vehicle_id,
    min(ingest_time) AS started_at,
    max(ingest_time) AS ended_at,
    count(*) AS readings,
    max(engine_load_pct) AS engine_load_pct,
    max(speed_kmph) - min(speed_kmph) AS speed_range
FROM numbered
GROUP BY vehicle_id, run
HAVING readings >= 10 AND speed_range > 0
"""

SPEED_CONTRADICTIONS = f"""
WITH kept AS (
    FROM {IDENTIFIED_READINGS}
    WHERE event_time IS NOT NULL AND speed_kmph IS NOT NULL AND has_fix
    QUALIFY record_id = min(record_id) OVER (PARTITION BY vehicle_id, event_time)
)
SELECT
    r.record_id, r.vehicle_id, r.event_time,
    (epoch_us(r.event_time) - epoch_us(p.event_time)) / 1e6 AS gap_s,
    r.speed_kmph,
    {distance_m("r", "p")} / gap_s * 3.6 AS gps_speed_kmph,
    r.record_id IN (SELECT record_id FROM ({CRASH_HISTORY})) AS raised_signal
FROM kept r ASOF JOIN kept p ON p.vehicle_id = r.vehicle_id AND r.event_time > p.event_time
WHERE gap_s <= 5 AND abs(r.speed_kmph - gps_speed_kmph) >= 40
"""

CLOCK_SKEW = f"""
WITH lags AS (
    SELECT
        vehicle_id,
        (epoch_us(ingest_time) - epoch_us(event_time)) / 1e6 AS lag_s,
        event_time < lag(event_time IGNORE NULLS) OVER w AS steps_back
    FROM {IDENTIFIED_READINGS}
    WINDOW w AS (PARTITION BY vehicle_id ORDER BY ingest_time, record_id)
)
SELECT
    vehicle_id,
    count(*) AS readings,
    count(lag_s) AS timed,
    min(lag_s) AS min_lag_s,
    list(lag_s ORDER BY lag_s NULLS LAST)[(timed + 1) // 2] AS median_lag_s,
    max(lag_s) AS max_lag_s,
    count(*) FILTER (steps_back) AS backward_steps,
    CASE
        WHEN timed = 0 THEN 'none' WHEN median_lag_s > 2 THEN 'behind' WHEN median_lag_s < -2 THEN 'ahead'
        ELSE 'good'
    END AS clock
FROM lags
GROUP BY vehicle_id
"""
