"""Audits of delivered alerts for completeness, latency, schema conformance and accuracy."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetsignals.alerts.feed import (
    SEVERITIES,
    VERDICT,
    parse_alerts,
    normalize_severity,
    verdict_columns,
    verdict_text,
)
from fleetsignals.detection.signals import CRASH, ENGINE
from fleetsignals.functions import strict_json
from fleetsignals.functions.times import (
    MILLISECOND,
    SECOND,
    floor_time,
    to_micros,
    micros_between,
    utc_date,
)
from fleetsignals.operators.duplicates import deduplicate_records
from fleetsignals.operators.measures import max_measure, min_measure
from fleetsignals.operators.ranks import exact_percentiles
from fleetsignals.operators.surroundings import aggregate_around
from fleetsignals.operators.timeline import Timeline
from fleetsignals.sources.workspace import materialize

LATENCY_TARGET = timedelta(seconds=10)
LATENCY_PERCENTILES = {"p50_s": 50, "p95_s": 95, "p99_s": 99, "max_s": 100}
REVIEW_TOLERANCE = timedelta(seconds=5)
INSPECTION_PERIOD = timedelta(days=7)
MATCH_KEY = ("kind", "vehicle_id", "match_time")


def deduplicate_alerts(records: DataFrame) -> DataFrame:
    """Deduplicate and parse alert topic records, adding the UTC ingestion date as ``ingest_date``."""
    return parse_alerts(deduplicate_records(records)).withColumn(
        "ingest_date", utc_date("ingest_time")
    )


def prepare_signals_for_matching(signals: DataFrame) -> DataFrame:
    """Add ``match_time``: the signal's ``alert_time`` truncated to milliseconds, the precision of serialized alerts."""
    return signals.withColumn("match_time", floor_time("alert_time", MILLISECOND))


def prepare_alerts_for_matching(alerts: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Keep alerts that have a vehicle ID and do not predate ``telemetry``; rename ``alert_time`` to ``match_time``."""
    (min_ingest_micros,) = telemetry.agg(F.unix_micros(F.min("ingest_time"))).first()
    is_covered = F.unix_micros("alert_time") >= F.lit(min_ingest_micros)
    return alerts.filter(F.isnotnull("vehicle_id") & is_covered).withColumnRenamed(
        "alert_time", "match_time"
    )


def reconcile(signals: DataFrame, alerts: DataFrame) -> DataFrame:
    """Count matchable signals and alerts per kind, vehicle and time, and add a reconciliation ``status``."""
    tagged_keys = signals.dropna(subset="vehicle_id").select(
        *MATCH_KEY, F.lit(True).alias("is_signal")
    )
    tagged_keys = tagged_keys.union(alerts.select(*MATCH_KEY, F.lit(False)))
    status = (
        F.when(F.col("alerts") == 0, "no_alert")
        .when(F.col("signals") == 0, "no_signal")
        .when(F.col("signals") == F.col("alerts"), "matched")
        .otherwise("count_differs")
    )
    return (
        tagged_keys.groupBy(*MATCH_KEY)
        .agg(
            F.count_if("is_signal").alias("signals"),
            F.count_if(~F.col("is_signal")).alias("alerts"),
        )
        .withColumnRenamed("match_time", "alert_time")
        .withColumn("status", status)
    )


def latency_by_day(alerts: DataFrame) -> DataFrame:
    """Compute exact percentiles of signal-to-feed latency per day and kind."""
    group_cols = ["ingest_date", "kind"]
    latency = micros_between("alert_time", "ingest_time").alias("latency")
    latencies = materialize(alerts.select(*group_cols, latency).dropna())
    counts = latencies.groupBy(*group_cols).agg(
        F.count("*").alias("alerts"),
        F.count_if(F.col("latency") > to_micros(LATENCY_TARGET)).alias("over_10_s"),
    )
    percentiles = exact_percentiles(
        latencies, group_cols, "latency", LATENCY_PERCENTILES
    )
    in_seconds = {name: F.col(name) / to_micros(SECOND) for name in LATENCY_PERCENTILES}
    return counts.join(percentiles.withColumns(in_seconds), group_cols)


def conformance_by_day(alerts: DataFrame) -> DataFrame:
    """Count alerts per day, kind and verdict validation outcome: ``conforms`` or the first failed check."""
    answer = F.col("answer")
    keys = F.sort_array(F.map_keys(F.col("verdict").try_cast(strict_json.ANY_OBJECT)))
    has_required_text = (verdict_text("explanation") != "") & (
        verdict_text("recommended_action") != ""
    )
    outcome = (
        F.when(F.col("unparseable"), "bad_record")
        .when(
            answer.isNull()
            | F.is_variant_null(answer)
            | (strict_json.as_string(answer) == ""),
            "no_answer",
        )
        .when(F.isnull("verdict"), "not_json")
        .when(keys.isNull(), "not_object")
        .when(keys != F.lit(sorted(VERDICT.names)), "wrong_keys")
        .when(
            ~verdict_text("severity").isin(*SEVERITIES).eqNullSafe(True), "bad_severity"
        )
        .when(has_required_text, "conforms")
        .otherwise("bad_text")
    )
    counts = alerts.groupBy("ingest_date", "kind", outcome.alias("outcome")).agg(
        F.count("*").alias("alerts")
    )
    daily_total = F.sum("alerts").over(Window.partitionBy("ingest_date", "kind"))
    return counts.withColumn("share", F.col("alerts") / daily_total)


def outcomes_by_severity(
    alerts: DataFrame, reviews: DataFrame, inspections: DataFrame
) -> DataFrame:
    """Count total, manually ``checked`` and confirmed (``upheld``) alerts per kind and severity level.

    A crash alert is matched to the latest review of a crash within ``REVIEW_TOLERANCE`` of it. An engine alert is
    matched to the first inspection in the following ``INSPECTION_PERIOD``.
    """
    timeline = Timeline(time="time", tiebreak=("finding_id",))
    level = normalize_severity(verdict_columns()["severity"]).alias("level")
    valid_alerts = alerts.select(
        "record_id", "kind", "vehicle_id", F.col("alert_time").alias("time"), level
    ).dropna()
    probes = materialize(valid_alerts).withColumn(
        "finding_id", F.lit(None).cast("bigint")
    )

    def normalize_findings(findings: DataFrame, *source_cols: str) -> DataFrame:
        target_cols = ["time", "finding_id", "is_real"]
        return findings.withColumnsRenamed(dict(zip(source_cols, target_cols))).dropna(
            subset=target_cols
        )

    crashes, faults = (
        probes.filter(F.col("kind") == kind.name) for kind in (CRASH, ENGINE)
    )
    latest = max_measure(F.struct("reviewed_at", "finding_id", "is_real"))
    earliest = min_measure(F.struct("time", "finding_id", "is_real"))
    reviews = normalize_findings(reviews, "occurred_at", "review_id", "confirmed")
    inspections = normalize_findings(
        inspections, "inspected_at", "inspection_id", "fault_found"
    )
    reviewed = aggregate_around(
        crashes,
        reviews,
        timeline,
        REVIEW_TOLERANCE,
        {"before": latest},
        {"after": latest},
    )
    inspected = aggregate_around(
        faults, inspections, timeline, INSPECTION_PERIOD, {}, {"after": earliest}
    )
    return (
        inspected.select("kind", "level", "after.is_real")
        .union(
            reviewed.select("kind", "level", F.greatest("before", "after")["is_real"])
        )
        .groupBy("kind", "level")
        .agg(
            F.count("*").alias("alerts"),
            F.count("is_real").alias("checked"),
            F.count_if("is_real").alias("upheld"),
        )
        .withColumn("upheld_rate", F.try_divide("upheld", "checked"))
    )
