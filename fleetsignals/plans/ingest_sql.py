"""DuckDB reference queries for deduplication and retention. Its JSON parser is too lenient for other ingest jobs."""

from fleetsignals.plans.detection_sql import CRASH_HISTORY, ENGINE_SIGNALS, READINGS

from fleetsignals.plans.detection_sql import READINGS

FIRST_ARRIVALS = f"""
SELECT record_id, vehicle_id, event_id, ingest_time, event_time
FROM {READINGS}
QUALIFY coalesce(vehicle_id, '') = '' OR coalesce(event_id, '') = ''
    OR row_number() OVER (PARTITION BY vehicle_id, event_id ORDER BY ingest_time, record_id) = 1
"""

RETAINED_MINUTES = f"""
WITH evidence AS (
    SELECT r.record_id
    FROM {READINGS} r JOIN ({CRASH_HISTORY}) c ON r.vehicle_id IS NOT DISTINCT FROM c.vehicle_id
    WHERE r.ingest_time BETWEEN c.signal_time - INTERVAL 30 SECONDS AND c.signal_time + INTERVAL 30 SECONDS
    UNION
    SELECT r.record_id
    FROM {READINGS} r JOIN ({ENGINE_SIGNALS}) e ON r.vehicle_id IS NOT DISTINCT FROM e.vehicle_id
    WHERE r.ingest_time >= e.window_start AND r.ingest_time < e.window_end
),
aged AS (SELECT *, ingest_time::DATE < max(ingest_time::DATE) OVER () - 2 AS expired FROM {READINGS})
SELECT
    vehicle_id,
    date_trunc('minute', ingest_time) AS minute_start,
    expired,
    count(*) AS readings,
    count(*) FILTER (NOT expired OR record_id IN (FROM evidence)) AS kept,
    avg(speed_kmph) AS avg_speed_kmph,
    max(speed_kmph) AS max_speed_kmph,
    avg(engine_load_pct) AS avg_load
FROM aged
GROUP BY vehicle_id, minute_start, expired
"""
