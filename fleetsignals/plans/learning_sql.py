"""DuckDB reference SQL for the parts of the ML jobs' output that SQL can express: labels and train/test splits."""

INSPECTION_SPLITS = """
SELECT
    inspection_id, i.vehicle_id, count(record_id) AS readings, fault_found AS label,
    CASE
        WHEN label IS NULL OR readings = 0 THEN 'unused'
        WHEN min(inspection_id) OVER (PARTITION BY i.vehicle_id) % 5 = 0 THEN 'test'
        ELSE 'train'
    END AS split
FROM engine_inspections i
LEFT JOIN vehicle_telemetry t ON t.vehicle_id = i.vehicle_id AND ingest_time < inspected_at
GROUP BY inspection_id, i.vehicle_id, fault_found
"""
