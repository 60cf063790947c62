"""Telemetry retention: keep recent days in full, and downsample older days to summaries and signal evidence."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetsignals.detection.signals import CRASH, detect_all
from fleetsignals.functions.numbers import finite_or_null, stable_mean
from fleetsignals.functions.times import (
    MICROSECOND,
    MINUTE,
    floor_time,
    shift_time,
    utc_date,
)
from fleetsignals.schemas import (
    BIGINT,
    CRASH_HISTORY,
    DOUBLE,
    ENGINE_SIGNALS,
    STRING,
    TELEMETRY,
    TIMESTAMP,
    struct,
)
from fleetsignals.sources.paths import SharedPath
from fleetsignals.sources.tables import AppendTable, VersionedTable

RETENTION_DAYS = 3
CRASH_EVIDENCE_WINDOW = timedelta(seconds=30)

_MEASURES_SCHEMA = struct(avg_speed_kmph=DOUBLE, max_speed_kmph=DOUBLE, avg_load=DOUBLE)
_SUMMARIES_SCHEMA = struct(
    struct(vehicle_id=STRING, minute_start=TIMESTAMP, readings=BIGINT), _MEASURES_SCHEMA
)
_SIGNALS_SCHEMA = struct(
    kind=STRING,
    **{field.name: field.dataType for field in (*CRASH_HISTORY, *ENGINE_SIGNALS)},
)


class RetainedTelemetry:
    """A ``telemetry`` table partitioned by day, plus the ``signals`` and per-minute ``summaries`` of expired days."""

    def __init__(self, base_dir: SharedPath) -> None:
        self.telemetry = VersionedTable(
            base_dir / "vehicle_telemetry", TELEMETRY, utc_date("ingest_time")
        )
        self.summaries = VersionedTable(
            base_dir / "minute_summaries", _SUMMARIES_SCHEMA, utc_date("minute_start")
        )
        self.signals = AppendTable(base_dir / "signals", _SIGNALS_SCHEMA)

    def load(self, telemetry: DataFrame) -> None:
        """Load ``telemetry`` incrementally, overwriting partitions from the latest stored day onward."""
        if days := self.telemetry.partitions():
            telemetry = telemetry.filter(
                F.col("ingest_time") >= _utc_midnight(days[-1])
            )
        self.telemetry.replace_partitions(telemetry, label=self.telemetry.label)

    def expire(self, retention_days: int = RETENTION_DAYS) -> list[str]:
        """Downsample days before the ``retention_days`` ending at the latest reading, and return the superseded files.

        Readings are removed last, in a single commit that also records the first fully retained day.
        """
        days = self.telemetry.partitions()
        prev_cutoff = self.telemetry.label or ""
        cutoff = (
            (
                date.fromisoformat(days[-1]) - timedelta(days=retention_days - 1)
            ).isoformat()
            if days
            else ""
        )
        expiring_days = [day for day in days if prev_cutoff <= day < cutoff]
        if not expiring_days:
            return []
        # A crash just after the cutoff has evidence before it, so store signals up to one evidence window past it.
        evidence_start = shift_time("signal_time", -CRASH_EVIDENCE_WINDOW)
        signals = detect_all(self.telemetry.read([*expiring_days, cutoff])).filter(
            evidence_start <= _utc_midnight(cutoff)
        )
        self.signals.append(
            (
                signals.filter(evidence_start > _utc_midnight(prev_cutoff))
                if prev_cutoff
                else signals
            ),
            cutoff,
        )

        readings = self.telemetry.read(expiring_days)
        self.summaries.replace_partitions(_summarize_by_minute(readings))
        self.telemetry.replace_partitions(
            _select_evidence_readings(readings, self.signals.read()),
            expiring_days,
            cutoff,
        )
        return readings.inputFiles()

    def minutes(self) -> DataFrame:
        """Return the ``expired`` flag, original summary and retained reading count (``kept``) per vehicle and minute."""
        retained = _summarize_by_minute(self.telemetry.read()).withColumns(
            {"expired": F.lit(False), "kept": F.col("readings")}
        )
        combined = retained.unionByName(
            self.summaries.read().withColumn("expired", F.lit(True)),
            allowMissingColumns=True,
        )
        readings, *measures = (
            F.max_by(name, "expired").alias(name)
            for name in ("readings", *_MEASURES_SCHEMA.names)
        )
        retained_count = F.coalesce(F.max("kept"), F.lit(0)).alias("kept")
        is_expired = F.max("expired").alias("expired")
        return combined.groupBy("vehicle_id", "minute_start").agg(
            is_expired, readings, retained_count, *measures
        )


def _utc_midnight(day: str) -> Column:
    return F.lit(datetime.combine(date.fromisoformat(day), time(), timezone.utc))


def _summarize_by_minute(readings: DataFrame) -> DataFrame:
    return readings.groupBy(
        "vehicle_id", floor_time("ingest_time", MINUTE).alias("minute_start")
    ).agg(
        F.count("*").alias("readings"),
        stable_mean(finite_or_null("speed_kmph")).alias("avg_speed_kmph"),
        F.max(finite_or_null("speed_kmph")).alias("max_speed_kmph"),
        stable_mean(finite_or_null("engine_load_pct")).alias("avg_load"),
    )


def _select_evidence_readings(readings: DataFrame, signals: DataFrame) -> DataFrame:
    """Return readings near a crash signal or inside an unstable window, using vehicle and minute as join keys."""
    is_crash = F.col("kind") == CRASH.name
    start = F.when(
        is_crash, shift_time("signal_time", -CRASH_EVIDENCE_WINDOW)
    ).otherwise(F.col("window_start"))
    end = F.when(is_crash, shift_time("signal_time", CRASH_EVIDENCE_WINDOW)).otherwise(
        shift_time("window_end", -MICROSECOND)
    )
    minute = F.explode(F.array(floor_time(start, MINUTE), floor_time(end, MINUTE)))
    spans = signals.select("vehicle_id", start, end, minute).toDF(
        "signalling_id", "first", "last", "minute"
    )
    join_conditions = [
        F.equal_null("vehicle_id", "signalling_id"),
        floor_time("ingest_time", MINUTE) == F.col("minute"),
        F.col("ingest_time").between(F.col("first"), F.col("last")),
    ]
    return readings.join(spans, join_conditions, "left_semi")
