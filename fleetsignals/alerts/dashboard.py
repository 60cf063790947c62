"""Streaming dashboard of alert counts per hour, kind and severity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fleetsignals.alerts.feed import (
    UNKNOWN,
    build_feed_from_records,
    normalize_severity,
)
from fleetsignals.functions.times import HOUR, floor_time, to_micros, utc_date
from fleetsignals.schemas import BIGINT, LOG_POSITION, STRING, TIMESTAMP, struct
from fleetsignals.sources.paths import SharedPath
from fleetsignals.sources.tables import AppendTable, VersionedTable
from fleetsignals.sources.workspace import cached
from fleetsignals.streaming.history import BatchHistory, is_within, compute_time_spans

DASHBOARD_KEY = struct(hour_start=TIMESTAMP, kind=STRING, level=STRING)
DASHBOARD = struct(
    DASHBOARD_KEY, alerts=BIGINT, vehicles=BIGINT, last_alert_at=TIMESTAMP
)

_CLASSIFIED_ALERTS = struct(LOG_POSITION, kind=STRING, level=STRING, vehicle_id=STRING)


def classify_alerts(records: DataFrame) -> DataFrame:
    """Return each record's log position, ``kind``, ``vehicle_id`` and ``level`` (severity, OTHER or UNPARSEABLE)."""
    level = F.when(F.col("unparseable"), "UNPARSEABLE").otherwise(
        normalize_severity(F.col("severity"))
    )
    return (
        build_feed_from_records(records)
        .withColumn("level", level)
        .select(*_CLASSIFIED_ALERTS.names)
    )


def hourly_alert_counts(classified_alerts: DataFrame) -> DataFrame:
    """Aggregate classified alerts by hour, kind and level. Duplicate records are counted once."""
    return classified_alerts.groupBy(
        floor_time("ingest_time", HOUR).alias("hour_start"), "kind", "level"
    ).agg(
        F.count_distinct("record_id").alias("alerts"),
        F.count_distinct(F.nullif("vehicle_id", F.lit(UNKNOWN))).alias("vehicles"),
        F.max("ingest_time").alias("last_alert_at"),
    )


def dashboard_table(path: SharedPath) -> VersionedTable:
    """Return the dashboard table, partitioned by day so that updates rewrite only the affected days."""
    return VersionedTable(path, DASHBOARD, utc_date("hour_start"), rebalance=True)


def dashboard_stage(records: DataFrame, dashboard: VersionedTable) -> DataStreamWriter:
    """Return an idempotent stream writer that recomputes the hours affected by each micro-batch, regardless of age."""
    history = BatchHistory(
        AppendTable(dashboard.path / "graded_alerts", _CLASSIFIED_ALERTS)
    )
    hour_micros = to_micros(HOUR)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        if spans := compute_time_spans(batch):
            history.add(classify_alerts(batch), batch_id, spans)
            hours = [
                (
                    lo // hour_micros * hour_micros,
                    (hi // hour_micros + 1) * hour_micros - 1,
                )
                for lo, hi in spans
            ]
            classified_alerts = history.touching(hours).filter(
                is_within(F.col("ingest_time"), hours)
            )
            with cached(hourly_alert_counts(classified_alerts)) as hourly_counts:
                dashboard.upsert(hourly_counts, DASHBOARD_KEY.names)

    return records.writeStream.foreachBatch(upsert)
