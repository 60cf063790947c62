"""Jobs that produce, deliver and audit the alert feed."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetsignals.alerts import audit
from fleetsignals.alerts.cooldown import Cooldown
from fleetsignals.alerts.dashboard import dashboard_stage, dashboard_table
from fleetsignals.alerts.feed import FEED, VERDICT, build_feed_from_records
from fleetsignals.alerts.reader import FeedReader, read_alert_topics
from fleetsignals.application import (
    DEVICES_TOPIC,
    REQUESTS_TOPIC,
    TOPICS_FOLDER,
    AppConfig,
    Application,
)
from fleetsignals.branches import CrashBranch, EngineBranch
from fleetsignals.detection.signals import DETECTOR_INPUTS, detect_all
from fleetsignals.functions.times import to_micros
from fleetsignals.sources.dataset import read_input, read_telemetry
from fleetsignals.sources.tables import AppendTable
from fleetsignals.sources.topics import KafkaCluster, Topics
from fleetsignals.sources.workspace import workspace
from fleetsignals.streaming.modes import StreamMode, StreamRun
from fleetsignals.streaming.replay import DELIVERY_COLUMN, ReplaySource, Replay
from fleetsignals.streaming.settling import WatermarkStage
from fleetsignals.triage.hosted import get_session_model
from fleetsignals.triage.models import Model


def requests_to_alerts_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    mode: StreamMode = Replay(),
    config: AppConfig = AppConfig(),
) -> DataFrame:
    """Run the end-to-end pipeline from request bodies through both detectors and model triage to the alert feed.

    Returns the feed, with one row per signal.
    """
    run = mode.begin(
        workspace(spark, "requests_to_alerts_stream", work_dir or config.work_dir)
    )
    return _run_application(run, data_dir, replace(config, source=REQUESTS_TOPIC))


def devices_to_alerts_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    mode: StreamMode = Replay(),
    config: AppConfig = AppConfig(),
) -> DataFrame:
    """Run the end-to-end pipeline on dongle payloads, so that dongle-equipped vehicles also get live alerts.

    Payloads are also stored as telemetry. Returns the feed, with one row per signal.
    """
    run = mode.begin(
        workspace(spark, "devices_to_alerts_stream", work_dir or config.work_dir)
    )
    return _run_application(run, data_dir, replace(config, source=DEVICES_TOPIC))


def alert_topics_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    mode: StreamMode = Replay(),
    model: Model | None = None,
    kafka: KafkaCluster | None = None,
) -> DataFrame:
    """Detect and triage signals, publish signals and alerts as JSON records, and return the subscriber's feed."""
    run = mode.begin(workspace(spark, "alert_topics_stream", work_dir))
    crash = CrashBranch(run.folder)
    engine = EngineBranch(run.folder)
    topics = Topics(run.folder / TOPICS_FOLDER, kafka)
    clock = run.clock()
    model = model or get_session_model(spark)
    readings = run.read_input(data_dir, "vehicle_telemetry", DETECTOR_INPUTS)
    feed = AppendTable(run.folder / "alert_feed", FEED)
    outputs = crash.outputs(clock) + engine.outputs(clock)
    run.execute_stages(
        {
            "detection": WatermarkStage(
                run.folder / "detection", readings, outputs, clock
            )
        },
        crash.triage_stages(model) | engine.triage_stages(model),
        crash.publishing_stages(topics) | engine.publishing_stages(topics),
        {
            "alert_feed": feed.sink(
                build_feed_from_records(read_alert_topics(topics, "earliest"))
            )
        },
    )
    return feed.read()


def alert_feed_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    mode: StreamMode = Replay(),
) -> DataFrame:
    """Merge the alert topics into one readable feed. ``alert_feed`` retains the raw bytes of unparseable records.

    Returns one row per delivered record. A model response that is not JSON is used as the explanation.
    """
    run = mode.begin(workspace(spark, "alert_feed_stream", work_dir))
    records = run.read_for_parsing(data_dir, "alert_records")
    feed = run.execute_into("alert_feed", build_feed_from_records(records))
    return feed.select(
        "record_id", "kind", "unparseable", "vehicle_id", *VERDICT.names, "message"
    )


def alert_feed_from_latest(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    joins_before_end: timedelta = timedelta(days=7),
    stops_before_end: timedelta = timedelta(days=3),
) -> DataFrame:
    """Replay alerts to a reader that starts at the latest offset, stops, and catches up after a restart.

    The reader subscribes and stops at the given intervals before the last alert. ``reader_run`` identifies the run that
    delivered each row.
    """
    folder = workspace(spark, "alert_feed_from_latest", work_dir)
    records = read_input(spark, data_dir, "alert_records")
    (end_us,) = records.agg(F.unix_micros(F.max("ingest_time"))).first()
    age_us = F.lit(end_us) - F.unix_micros("ingest_time")
    backlog, while_reading, while_stopped = range(3)
    delivery = (
        F.when(age_us >= to_micros(joins_before_end), backlog)
        .when(age_us >= to_micros(stops_before_end), while_reading)
        .otherwise(while_stopped)
    )
    source = ReplaySource(
        folder / "replay",
        records,
        ["record_id"],
        lambda _: records.withColumn(DELIVERY_COLUMN, delivery),
    )
    reader = FeedReader(folder / "reader", source.stream())
    source.deliver(backlog)
    reader.join()
    for delivery_id in (while_reading, while_stopped):
        source.deliver(delivery_id)
        reader.next_run().drain()
    return reader.feed.read().select(
        "record_id", "ingest_time", "reader_run", "kind", "vehicle_id", "severity"
    )


def alert_cooldown_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    mode: StreamMode = Replay(),
) -> DataFrame:
    """Throttle alert storms to at most one notification a minute per vehicle and kind, unless severity increases.

    Returns one decision per parseable alert: ``notify``, ``escalate``, or ``suppress`` with the sent alert that caused
    the suppression.
    """
    run = mode.begin(workspace(spark, "alert_cooldown_stream", work_dir))
    records = run.read_input(data_dir, "alert_records")
    cooldown = Cooldown(run.folder)
    run.execute_stages({"cooldown": cooldown.sink(records)})
    return cooldown.decisions.read()


def alert_counts_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    mode: StreamMode = Replay(),
) -> DataFrame:
    """Maintain a live dashboard table of alert and vehicle counts per hour, kind and severity.

    Rows are updated while their hourly window is open. Redelivered records are counted only once.
    """
    run = mode.begin(workspace(spark, "alert_counts_stream", work_dir))
    dashboard = dashboard_table(run.folder / "dashboard")
    records = run.read_input(data_dir, "alert_records")
    run.execute_stages({"dashboard": dashboard_stage(records, dashboard)})
    return dashboard.read()


def signal_alert_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile signals with delivered alerts to find missing, duplicate or orphaned alerts.

    Returns one row per kind, vehicle and millisecond present on either side. Alerts that predate the first reading are
    excluded.
    """
    telemetry = read_telemetry(spark, data_dir)
    signals = audit.prepare_signals_for_matching(
        detect_all(telemetry, time="alert_time")
    )
    return audit.reconcile(
        signals,
        audit.prepare_alerts_for_matching(
            _read_distinct_alerts(spark, data_dir), telemetry
        ),
    )


def alert_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure alert delivery latency against the target of a few seconds.

    Returns one row per day and kind, with exact percentiles of signal-to-feed latency in seconds.
    """
    return audit.latency_by_day(_read_distinct_alerts(spark, data_dir))


def verdict_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track how often model responses conform to the verdict format, and how they deviate.

    Returns one row per day, kind and outcome, with its share of the alerts for that day and kind.
    """
    return audit.conformance_by_day(_read_distinct_alerts(spark, data_dir))


def verdict_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether higher-severity alerts are confirmed more often by operator reviews and workshop inspections.

    Returns one row per kind and severity, with the share of reviewed alerts that were confirmed.
    """
    findings = (
        read_input(spark, data_dir, table)
        for table in ("crash_reviews", "engine_inspections")
    )
    return audit.outcomes_by_severity(_read_distinct_alerts(spark, data_dir), *findings)


def _run_application(run: StreamRun, data_dir: str, config: AppConfig) -> DataFrame:
    config = replace(config, work_dir=run.folder.uri, clock=run.clock(config.clock))
    application = Application(
        run.folder.spark, config, run.read_input(data_dir, config.source)
    )
    run.execute(application.pipeline)
    return application.feed.read()


def _read_distinct_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.deduplicate_alerts(read_input(spark, data_dir, "alert_records"))
