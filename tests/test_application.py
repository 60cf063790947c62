"""End-to-end tests for the application and the CLI."""

from __future__ import annotations

import json
import time
from datetime import timedelta

import pytest

from fleetsignals import cli
from fleetsignals.alerts.feed import FEED
from fleetsignals.application import AppConfig, Application
from fleetsignals.detection.crash import CrashRule
from fleetsignals.detection.engine import EngineRule
from fleetsignals.plans import alerts, triage_sql
from fleetsignals.schemas import RECORDS, REQUESTS
from fleetsignals.sources.tables import AppendTable
from fleetsignals.sources.topics import KafkaCluster
from fleetsignals.streaming.clock import DEVICE_CLOCK, RECORD_CLOCK
from fleetsignals.streaming.replay import Replay
from fleetsignals.triage.hosted import BedrockModel
from tests.support import brute_force
from tests.support.rows import (
    assert_same_rows,
    timestamp_at,
    make_df,
    make_reading,
    run_sql,
    write_tables,
)


def make_request(second, *events):
    """Build an ingest request from (vehicle, speed, load) event tuples."""
    common = {
        "event_time": timestamp_at(1000 * second).isoformat(),
        "accel": {"x": 0, "y": 0, "z": 1},
    }
    body = [
        {**dict(zip(("vehicle_id", "speed_kmph", "engine_load_pct"), event)), **common}
        for event in events
    ]
    return {
        "request_id": second,
        "ingest_time": timestamp_at(1000 * second),
        "body": json.dumps(body),
    }


SAMPLE_REQUESTS = [
    make_request(0, ("crashing", 90, 50), ("ailing", 50, 5), ("calm", 50, 50)),
    make_request(1, ("crashing", 5, 50), ("ailing", 50, 95), ("calm", 53, 54)),
    make_request(2, ("calm", 0, 50), ("refused with its batch", "fast", 50)),
    make_request(30, ("calm", 50, 50)),
]


def expected_feed(data_dir, readings=None):
    sources = [
        ("CRASH", triage_sql.CRASH_ALERTS, "signal_time"),
        ("ENGINE", triage_sql.ENGINE_ALERTS, "window_end"),
    ]
    return [
        {
            **brute_force.format_alert(kind, alert["vehicle_id"], alert["alert_json"]),
            "alert_time": alert[time_column],
        }
        for kind, sql, time_column in sources
        for alert in run_sql(sql, data_dir, readings)
    ]


def test_requests_produce_alerts(spark, data_dir):
    events = sorted(
        brute_force.read_accepted_events(data_dir),
        key=lambda e: (e[0]["request_id"], e[1]),
    )
    readings = [
        {
            **event,
            "record_id": index,
            "ingest_time": request["ingest_time"],
            "event_time": None,
            "engine_rpm": None,
        }
        for index, (request, _, event) in enumerate(events)
    ]
    feed = alerts.requests_to_alerts_stream(spark, data_dir, mode=Replay(deliveries=3))
    assert_same_rows(feed, expected_feed(data_dir, readings))


def test_device_payloads_produce_alerts(spark, data_dir):
    expected = expected_feed(data_dir, brute_force.normalize_payloads(data_dir))
    assert_same_rows(alerts.devices_to_alerts_stream(spark, data_dir), expected)


def test_subscriber_receives_published_alerts(spark, data_dir):
    expected = expected_feed(data_dir)
    for alert in expected:
        alert["alert_time"] = brute_force.parse_timestamp(
            alert["alert_time"].isoformat()
        )
    assert_same_rows(alerts.alert_topics_stream(spark, data_dir), expected)


@pytest.mark.parametrize(
    "clock", [RECORD_CLOCK, DEVICE_CLOCK], ids=lambda clock: clock.column
)
def test_application_alerts_on_requests_posted_after_startup(spark, folder, clock):
    application = Application(spark, AppConfig(folder.uri, clock=clock))
    application.pipeline.start()
    try:
        # No later reading arrives, so only the idle timeout can finalize the signals.
        application.source.append(make_df(spark, SAMPLE_REQUESTS[:-1], REQUESTS), 0)
        deadline = time.monotonic() + 120
        while application.feed.read().count() < 2 and time.monotonic() < deadline:
            time.sleep(0.5)
    finally:
        application.pipeline.stop()
    assert spark.streams.active == []
    feed = application.feed.read().select("kind", "vehicle_id", "severity").collect()
    assert sorted(map(tuple, feed)) == [
        ("CRASH", "crashing", "HIGH"),
        ("ENGINE", "ailing", "CRITICAL"),
    ]
    assert [row.request_id for row in application.quarantine.read().collect()] == [2]


def test_application_reads_telemetry_topic_and_deduplicates_redeliveries(spark, folder):
    def make_record(second, **event):
        value = json.dumps({"vehicle_id": "V1", "speed_kmph": 80, **event}).encode()
        return {
            "record_id": second,
            "ingest_time": timestamp_at(1000 * second),
            "record_value": value,
        }

    impact = make_record(1, accel={"x": 0, "y": 0, "z": 30})
    application = Application(spark, AppConfig(folder.uri, source="vehicle_telemetry"))
    for batch_id, records in enumerate(
        [
            [make_record(0), impact],
            [impact, {**make_record(2), "record_value": b"{"}, make_record(30)],
        ]
    ):
        application.source.append(make_df(spark, records, RECORDS), batch_id)
        application.pipeline.drain()
    assert [row.explanation for row in application.feed.read().collect()] == [
        "IMPACT_SPIKE"
    ]
    assert [row.record_id for row in application.quarantine.read().collect()] == [2]


def test_configuration_from_json():
    config = AppConfig.from_settings(
        {
            "work_dir": "/shared/fleet",
            "clock": "event_time",
            "crash_rule": {"min_drop_kmph": 30, "max_gap": 2.5},
            "engine_rule": {"window": 20, "max_range": None},
            "model": {
                "provider": "bedrock",
                "region": "eu-west-1",
                "model_id": "some-model",
            },
            "kafka": {"bootstrap_servers": "broker.example:9092"},
        }
    )
    assert config == AppConfig(
        "/shared/fleet",
        CrashRule(30, 25, timedelta(seconds=2.5)),
        EngineRule(timedelta(seconds=20), 15, None),
        DEVICE_CLOCK,
        BedrockModel(region="eu-west-1", model_id="some-model"),
        KafkaCluster("broker.example:9092"),
    )


def test_cli_lists_every_job_with_description(capsys):
    cli.main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(cli.discover_jobs())


def test_cli_runs_job_with_configured_thresholds(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        vehicle_telemetry=[make_reading(0, 80), make_reading(1000, 50)],
    )
    config = tmp_path / "config.json"
    output = str(tmp_path / "output")
    config.write_text(
        json.dumps({"crash_rule": {"min_drop_kmph": 30}, "engine_rule": {"window": 5}})
    )
    cli.main(
        [
            "run",
            "crash_signals_history",
            "--data",
            data_dir,
            "--config",
            str(config),
            "--output",
            output,
        ]
    )
    assert [row.speed_delta for row in spark.read.parquet(output).collect()] == [-30]


def test_cli_queries_stages_with_sql(spark, tmp_path, capsys):
    data_dir = write_tables(
        tmp_path / "data",
        vehicle_telemetry=[make_reading(0, 80), make_reading(1000, 0)],
    )
    cli.main(
        [
            "sql",
            "SELECT reason FROM crash_signals ANTI JOIN crash_alerts USING (vehicle_id)",
            "--data",
            data_dir,
        ]
    )
    assert "HARD_DECEL" in capsys.readouterr().out


def test_cli_runs_application_and_subscribes_to_alert_topics(spark, folder, tmp_path):
    topic_names = {
        "ingest_requests": "eu.posts",
        "crash_alerts": "eu.urgent",
        "engine_alerts": "eu.workshop",
    }
    application = Application(spark, AppConfig(folder.uri, topic_names=topic_names))
    application.source.append(make_df(spark, SAMPLE_REQUESTS, REQUESTS), 0)
    config = tmp_path / "config.json"
    config.write_text(
        json.dumps(
            {"work_dir": folder.uri, "publish": True, "topic_names": topic_names}
        )
    )
    for command in (
        ["subscribe"],
        ["live"],
        ["subscribe"],
        ["subscribe", "--reader", "late"],
    ):
        cli.main([*command, str(config), "--once"])

    early_df, late_df = (
        AppendTable(folder / "readers" / name / "feed", FEED).read()
        for name in ("default", "late")
    )
    assert (application.feed.read().count(), late_df.count()) == (2, 0)
    assert_same_rows(early_df, application.feed.read())
    assert set((folder / "topics").names()) & {
        *topic_names,
        *topic_names.values(),
    } == set(topic_names.values())


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (
            ["run", "reading_deltas", "--data", "anywhere", "--mode", "follow"],
            "takes no --mode",
        ),
        (["live", "missing.json"], "cannot use missing.json"),
    ],
)
def test_cli_rejects_invalid_arguments(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        cli.main(arguments)
    assert complaint in capsys.readouterr().err
