"""SQL views for inspecting each stage of the application."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetsignals.alerts.feed import build_feed_from_records, kind_from_topic
from fleetsignals.detection.signals import CRASH, ENGINE
from fleetsignals.operators.duplicates import deduplicate_records

_HOURLY_COUNTS = """
WITH stages AS (
    SELECT 'readings' AS stage, ingest_time AS time, vehicle_id FROM vehicle_telemetry
    UNION ALL SELECT 'crash_signals', signal_time, NULL FROM crash_signals
    UNION ALL SELECT 'engine_signals', window_start, NULL FROM engine_signals
    UNION ALL SELECT kind, ingest_time, NULL FROM alert_records GROUP BY record_id, kind, ingest_time
)
SELECT
    timestamp_micros(unix_micros(time) - pmod(unix_micros(time), 3600000000)) AS hour_start,
    count_if(stage = 'readings') AS readings,
    count(DISTINCT vehicle_id) AS vehicles,
    count_if(stage = 'crash_signals') AS crash_signals,
    count_if(stage = 'engine_signals') AS engine_signals,
    count_if(stage = :crash) AS crash_alerts,
    count_if(stage = :engine) AS engine_alerts
FROM stages
GROUP BY hour_start
"""


def register_views(
    telemetry: DataFrame,
    crash_signals: DataFrame,
    engine_signals: DataFrame,
    alert_records: DataFrame,
) -> None:
    """Register each stage's table as a temporary view.

    ``alert_records`` keeps the raw records; ``crash_alerts`` and ``engine_alerts`` are deduplicated and parsed.
    """
    feed = build_feed_from_records(deduplicate_records(alert_records))
    views = {
        "vehicle_telemetry": telemetry,
        CRASH.signal_table: crash_signals,
        ENGINE.signal_table: engine_signals,
        "alert_records": alert_records.withColumn("kind", kind_from_topic()),
        **{
            kind.alert_table: feed.filter(F.col("kind") == kind.name)
            for kind in (CRASH, ENGINE)
        },
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def hourly_stage_counts(spark: SparkSession) -> DataFrame:
    """Count readings, vehicles, signals and alerts per UTC hour from the registered views."""
    return spark.sql(_HOURLY_COUNTS, args={"crash": CRASH.name, "engine": ENGINE.name})
