"""DuckDB reference queries for the detection jobs, written for clarity rather than scale."""

from __future__ import annotations


def finite(expr: str) -> str:
    """Return SQL that replaces NaN and infinite values of ``expr`` with null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def window_start(time: str, seconds: str = "10") -> str:
    """Return SQL for the start of the epoch-aligned tumbling window containing ``time``."""
    return f"time_bucket(to_seconds({seconds}), {time}, TIMESTAMP '1970-01-01')"


# Telemetry with UTC timestamps, nulls for non-finite values and invalid GPS fixes, and normalized trouble codes.
# DuckDB's upper() maps characters one-to-one, so the sharp s is expanded first to match Unicode case mapping.
READINGS = f"""(
    SELECT
        record_id, vehicle_id, event_id,
        make_timestamp(epoch_us(ingest_time)) AS ingest_time,
        make_timestamp(epoch_us(event_time)) AS event_time,
        {finite("speed_kmph")} AS speed_kmph,
        {finite("engine_load_pct")} AS engine_load_pct,
        {finite("throttle_pct")} AS throttle_pct,
        {finite("coolant_temp_c")} AS coolant_temp_c,
        {finite("battery_voltage")} AS battery_voltage,
        {finite("fuel_level_pct")} AS fuel_level_pct,
        {finite("odometer_km")} AS odometer_km,
        CASE WHEN isfinite(accel.x) AND isfinite(accel.y) AND isfinite(accel.z)
            THEN sqrt(accel.x * accel.x + accel.y * accel.y + accel.z * accel.z)
        END AS accel_mag,
        coalesce(abs(gps.lat) <= 90 AND abs(gps.lon) <= 180 AND (gps.lat <> 0 OR gps.lon <> 0), false) AS has_fix,
        CASE WHEN has_fix THEN gps.lat END AS lat,
        CASE WHEN has_fix THEN gps.lon END AS lon,
        list_distinct(
            [upper(replace(trim(code, ' '), 'ß', 'SS')) FOR code IN dtc_codes IF trim(code, ' ') <> '']
        ) AS codes
    FROM vehicle_telemetry
)"""


def readings_with_previous(readings: str = READINGS, time: str = "ingest_time") -> str:
    """Return SQL that adds the vehicle's previous timestamp and speed, and their deltas, to each reading."""
    return f"""(
    SELECT
        *,
        lag({time}) OVER w AS prev_time,
        (epoch_us({time}) - epoch_us(lag({time}) OVER w)) / 1e6 AS gap_s,
        lag(speed_kmph) OVER w AS prev_speed,
        speed_kmph - lag(speed_kmph) OVER w AS speed_delta
    FROM {readings}
    WHERE {time} IS NOT NULL
    WINDOW w AS (PARTITION BY vehicle_id ORDER BY {time}, record_id)
)"""


def crash_signals(readings: str = READINGS, time: str = "ingest_time") -> str:
    """Return SQL for crash signals, using ``time`` as the timestamp."""
    return f"""
SELECT
    record_id, vehicle_id, {time} AS signal_time, speed_kmph, prev_speed, speed_delta, accel_mag,
    CASE WHEN speed_delta <= -40 THEN 'HARD_DECEL' ELSE 'IMPACT_SPIKE' END AS reason
FROM {readings_with_previous(readings, time)}
WHERE gap_s <= 2 AND (speed_delta <= -40 OR accel_mag >= 25)
"""


def windows(readings: str = READINGS, time: str = "ingest_time") -> str:
    """Return SQL for the engine load statistics and minimum record ID per vehicle and window."""
    return f"""(
    SELECT
        vehicle_id,
        {window_start(time)} AS window_start,
        window_start + INTERVAL 10 SECONDS AS window_end,
        count(*) AS readings,
        count(engine_load_pct) AS loads,
        avg(engine_load_pct) AS avg_load,
        min(engine_load_pct) AS min_load,
        max(engine_load_pct) AS max_load,
        max_load - min_load AS load_range,
        stddev_samp(engine_load_pct) AS stddev_load,
        min(record_id) AS record_id
    FROM {readings}
    WHERE {time} IS NOT NULL
    GROUP BY vehicle_id, window_start
)"""


# Round so that floating-point error cannot push a standard deviation of exactly 15 over the threshold.
IS_UNSTABLE = "coalesce(round(stddev_load, 11) > 15 OR load_range > 40, false)"


def engine_signals(readings: str = READINGS, time: str = "ingest_time") -> str:
    """Return SQL for engine signals, using ``time`` as the timestamp."""
    return f"""
SELECT
    vehicle_id, window_start, window_end, avg_load, stddev_load, load_range,
    'ENGINE_LOAD_INSTABILITY' AS reason
FROM {windows(readings, time)}
WHERE {IS_UNSTABLE}
"""


def all_signals(time: str) -> str:
    """Return SQL for the union of crash and engine signals, using ``time`` as the timestamp."""
    return f"""
SELECT 'CRASH' AS kind, vehicle_id, signal_time, reason, speed_delta, accel_mag
FROM ({crash_signals(time=time)})
UNION ALL BY NAME
SELECT 'ENGINE' AS kind, vehicle_id, window_end AS signal_time, reason, avg_load, stddev_load, load_range
FROM ({engine_signals(time=time)})
"""


IDENTIFIED_READINGS = f"(FROM {READINGS} WHERE vehicle_id IS NOT NULL)"
CRASH_HISTORY = crash_signals()
CRASH_SIGNALS = f"SELECT * EXCLUDE (record_id) FROM ({CRASH_HISTORY})"
ENGINE_SIGNALS = engine_signals()
ALL_SIGNALS = all_signals("ingest_time")
ALL_SIGNALS_BY_DEVICE_TIME = all_signals("event_time")
WINDOW_STATISTICS = f"SELECT * EXCLUDE (record_id) FROM {windows()}"

READING_DELTAS = f"""
SELECT record_id, vehicle_id, ingest_time, prev_time, gap_s, speed_kmph, prev_speed, speed_delta, accel_mag
FROM {readings_with_previous()}
"""

_NOT_AHEAD = f"FROM {READINGS} WHERE event_time <= ingest_time + INTERVAL 2 SECONDS"
_ON_TIME = f"({_NOT_AHEAD} AND event_time > ingest_time - INTERVAL 2 SECONDS)"
_IN_OPEN_WINDOW = f"({_NOT_AHEAD} AND {window_start('event_time')} > ingest_time - INTERVAL 12 SECONDS)"
DEVICE_CLOCK_CRASH_SIGNALS = (
    f"SELECT * EXCLUDE (record_id) FROM ({crash_signals(_ON_TIME, 'event_time')})"
)
DEVICE_CLOCK_ENGINE_SIGNALS = engine_signals(_IN_OPEN_WINDOW, "event_time")

SLIDING_ENGINE_SIGNALS = f"""
SELECT * EXCLUDE (reason), true AS aligned FROM ({ENGINE_SIGNALS})
UNION ALL
SELECT
    vehicle_id, window_start + INTERVAL 5 SECONDS, window_end + INTERVAL 5 SECONDS,
    avg_load, stddev_load, load_range, false
FROM ({engine_signals(time="(ingest_time - INTERVAL 5 SECONDS)")})
"""

BACKFILLED_SIGNALS = f"""
SELECT
    'CRASH' AS kind, record_id, vehicle_id, signal_time, reason, speed_delta, accel_mag,
    NULL::DOUBLE AS stddev_load, NULL::DOUBLE AS load_range
FROM ({crash_signals(IDENTIFIED_READINGS, "event_time")})
UNION ALL
SELECT
    'ENGINE', record_id, vehicle_id, window_end, 'ENGINE_LOAD_INSTABILITY', NULL, NULL, stddev_load, load_range
FROM {windows(IDENTIFIED_READINGS, "event_time")}
WHERE {IS_UNSTABLE}
"""

SILENCE_ESCALATIONS = f"""
SELECT
    s.record_id, s.vehicle_id, signal_time, reason,
    max(r.ingest_time) AS last_heard,
    signal_time + INTERVAL 60 SECONDS AS escalated_at
FROM ({CRASH_HISTORY}) s
JOIN {READINGS} r ON r.vehicle_id = s.vehicle_id AND r.ingest_time <= signal_time + INTERVAL 60 SECONDS
GROUP BY ALL
HAVING last_heard <= signal_time + INTERVAL 5 SECONDS
"""

CRASHES_WITH_PRECEDING_ENGINE_SIGNALS = f"""
SELECT
    record_id, c.vehicle_id, signal_time, c.reason, window_end, stddev_load, load_range,
    (epoch_us(signal_time) - epoch_us(window_end)) / 1e6 AS lead_s
FROM ({CRASH_HISTORY}) c
LEFT JOIN ({ENGINE_SIGNALS}) e
    ON e.vehicle_id = c.vehicle_id AND signal_time BETWEEN window_end AND window_end + INTERVAL 300 SECONDS
WHERE c.vehicle_id IS NOT NULL
"""
