"""DuckDB reference queries for the crash investigation jobs, written for clarity rather than scale."""

from __future__ import annotations

from fleetsignals.plans.detection_sql import CRASH_HISTORY, READINGS


def distance_m(left: str, right: str) -> str:
    """Return SQL for the haversine distance in metres between two table aliases with ``lat`` and ``lon``."""
    return f"""2 * 6371000 * asin(least(1, sqrt(
        pow(sin(radians({left}.lat - {right}.lat) / 2), 2)
        + cos(radians({left}.lat)) * cos(radians({right}.lat)) * pow(sin(radians({left}.lon - {right}.lon) / 2), 2)
    )))"""


_CRASHES_WITH_LOCATION = f"""(
    SELECT record_id, s.vehicle_id, signal_time, lat, lon
    FROM ({CRASH_HISTORY}) s JOIN {READINGS} USING (record_id)
    WHERE has_fix
)"""

INCIDENTS = f"""
WITH marked AS (
    SELECT *, coalesce(signal_time - lag(signal_time) OVER w > INTERVAL 30 SECONDS, true) AS opens
    FROM ({CRASH_HISTORY})
    WHERE vehicle_id IS NOT NULL
    WINDOW w AS (PARTITION BY vehicle_id ORDER BY signal_time, record_id)
),
numbered AS (
    SELECT *, count_if(opens) OVER (PARTITION BY vehicle_id ORDER BY signal_time, record_id) AS incident
    FROM marked
)
SELECT
    max(record_id) FILTER (opens) AS incident_id,
    vehicle_id,
    min(signal_time) AS started_at,
    max(signal_time) AS ended_at,
    count(*) AS signals,
    count(*) FILTER (reason = 'HARD_DECEL') AS hard_decels,
    max(prev_speed) FILTER (opens) AS entry_speed,
    min(speed_delta) AS worst_delta,
    max(accel_mag) AS peak_accel
FROM numbered
GROUP BY vehicle_id, incident
"""

CONTEXT = f"""
WITH related AS (
    SELECT
        s.record_id, s.vehicle_id, signal_time, r.speed_kmph, lat, lon, has_fix, ingest_time,
        (ingest_time, r.record_id) AS position,
        position < (signal_time, s.record_id) AS is_earlier,
        position > (signal_time, s.record_id) AS is_later,
        abs(epoch_us(ingest_time) - epoch_us(signal_time)) <= 30000000 AS is_near
    FROM ({CRASH_HISTORY}) s JOIN {READINGS} r USING (vehicle_id)
)
SELECT
    record_id, vehicle_id, signal_time,
    count(*) FILTER (is_near AND is_earlier) AS readings_before,
    count(*) FILTER (is_near AND is_later) AS readings_after,
    max(speed_kmph) FILTER (is_near AND is_earlier) AS max_speed_before,
    arg_max(speed_kmph, position) FILTER (is_near AND is_later) AS last_speed_after,
    arg_max(lat, position) FILTER (has_fix AND NOT is_later) AS lat,
    arg_max(lon, position) FILTER (has_fix AND NOT is_later) AS lon,
    max(ingest_time) FILTER (has_fix AND NOT is_later) AS fix_time
FROM related
GROUP BY ALL
"""

COLLISIONS = f"""
WITH located AS {_CRASHES_WITH_LOCATION}
SELECT
    a.record_id AS record_id_a, b.record_id AS record_id_b, a.vehicle_id AS vehicle_a, b.vehicle_id AS vehicle_b,
    abs(epoch_us(a.signal_time) - epoch_us(b.signal_time)) / 1e6 AS gap_s,
    {distance_m("a", "b")} AS distance_m
FROM located a JOIN located b ON a.record_id < b.record_id AND a.vehicle_id <> b.vehicle_id
WHERE gap_s <= 5 AND distance_m <= 50
"""

WITNESSES = f"""
SELECT
    s.record_id, r.vehicle_id AS witness_id, s.vehicle_id,
    count(*) AS readings,
    min({distance_m("s", "r")}) AS nearest_m,
    min(ingest_time) AS first_seen,
    max(ingest_time) AS last_seen
FROM {_CRASHES_WITH_LOCATION} s JOIN {READINGS} r
    ON ingest_time BETWEEN signal_time - INTERVAL 30 SECONDS AND signal_time + INTERVAL 30 SECONDS
WHERE has_fix AND r.vehicle_id <> s.vehicle_id AND {distance_m("s", "r")} <= 200
GROUP BY ALL
"""

HOTSPOTS = f"""
WITH RECURSIVE located AS {_CRASHES_WITH_LOCATION},
near AS (
    SELECT a.record_id, b.record_id AS other_id FROM located a JOIN located b ON {distance_m("a", "b")} <= 100
),
counted AS (SELECT record_id, count(*) AS neighbours FROM near GROUP BY record_id),
from_cores AS (SELECT near.* FROM near JOIN counted USING (record_id) WHERE neighbours >= 3),
reached AS (
    SELECT record_id AS core_id, other_id AS record_id FROM from_cores
    UNION
    SELECT core_id, other_id FROM reached JOIN from_cores USING (record_id)
),
named AS (SELECT record_id, min(core_id) AS hotspot_id FROM reached GROUP BY record_id)
SELECT
    record_id, lat, lon, neighbours,
    CASE WHEN neighbours >= 3 THEN 'core' WHEN hotspot_id IS NOT NULL THEN 'border' ELSE 'noise' END AS role,
    hotspot_id,
    nullif(count(hotspot_id) OVER (PARTITION BY hotspot_id), 0) AS hotspot_size
FROM located JOIN counted USING (record_id) LEFT JOIN named USING (record_id)
"""
