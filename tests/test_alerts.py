"""Tests for the alert feed and its downstream jobs."""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict
from datetime import timedelta

from fleetsignals.alerts.cooldown import ALERTS, Cooldown
from fleetsignals.alerts.dashboard import dashboard_stage, dashboard_table
from fleetsignals.alerts.feed import RECORD_FEED, build_feed_from_records
from fleetsignals.alerts.reader import FeedReader
from fleetsignals.plans import alerts, detection_sql
from fleetsignals.schemas import ALERT_RECORDS
from fleetsignals.sources.tables import AppendTable
from fleetsignals.streaming.pipeline import Pipeline
from fleetsignals.streaming.replay import Replay
from tests.support import brute_force
from tests.support.rows import (
    assert_same_rows,
    timestamp_at,
    make_df,
    pick,
    read_rows,
    collect_rows,
    run_sql,
)

SEVERITY_LEVELS = list(brute_force.SEVERITY_ICONS)


def make_alert(record_id, response='{"severity":"LOW"}', vehicle="V1"):
    """Build a ``crash_alerts`` topic record with a fake model response."""
    value = json.dumps({"vehicle_id": vehicle, "alert_json": response}).encode()
    return {
        "record_id": record_id,
        "ingest_time": timestamp_at(record_id),
        "topic": "crash_alerts",
        "record_value": value,
    }


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def test_message_formatting(spark):
    cases = {
        '{"severity":"CRITICAL","explanation":"e","recommended_action":"a"}': (
            "🔴 [CRASH] V1  severity=CRITICAL\n    why:    e\n    action: a"
        ),
        '{"severity":"high"}': "🟠 [CRASH] V1  severity=HIGH",
        '{"severity":"urgent","recommended_action":"a"}': "⚪ [CRASH] V1  severity=URGENT\n    action: a",
        '{"severity":3}': "⚪ [CRASH] V1  severity=?",
        "[1]": "⚪ [CRASH] V1  severity=?",
        '{"severity":"LOW"} bye': '⚪ [CRASH] V1  severity=?\n    why:    {"severity":"LOW"} bye',
    }
    records = make_df(
        spark,
        [make_alert(index, response) for index, response in enumerate(cases)],
        ALERT_RECORDS,
    )
    assert [
        row.message
        for row in build_feed_from_records(records).orderBy("record_id").collect()
    ] == list(cases.values())


def test_feed_keeps_all_records_and_raw_bytes_of_unparseable_ones(
    spark, data_dir, folder
):
    result = alerts.alert_feed_stream(spark, data_dir, work_dir=folder.uri)
    expected = brute_force.feed(data_dir)
    assert_same_rows(result, pick(expected, *result.columns))
    stored = (
        AppendTable(folder / "alert_feed", RECORD_FEED).read().filter("unparseable")
    )
    unparseable = [row for row in expected if row["unparseable"]]
    assert_same_rows(
        stored.select("record_id", "record_value"),
        pick(unparseable, "record_id", "record_value"),
    )


def test_new_reader_starts_from_latest_and_resumes_without_data_loss(spark, data_dir):
    feed = brute_force.feed(data_dir)
    end = feed[-1]["ingest_time"]
    expected = [
        {**row, "reader_run": 1 if row["ingest_time"] <= end - timedelta(days=3) else 2}
        for row in feed
        if row["ingest_time"] > end - timedelta(days=7)
    ]
    result = alerts.alert_feed_from_latest(spark, data_dir)
    assert {row["reader_run"] for row in expected} == {1, 2}
    assert_same_rows(result, pick(expected, *result.columns))


def test_reader_subscribed_to_empty_topic_skips_no_records_on_restart(spark, folder):
    topic = AppendTable(folder / "topic", ALERT_RECORDS)
    FeedReader(folder / "reader", topic.read_stream()).join()
    topic.append(make_df(spark, [make_alert(1)], ALERT_RECORDS), 0)
    restarted = FeedReader(folder / "reader", topic.read_stream())
    restarted.next_run().drain()
    assert pick(collect_rows(restarted.feed.read()), "record_id", "reader_run") == [
        {"record_id": 1, "reader_run": 1}
    ]


def test_cooldown(spark, data_dir):
    expected, last_sent = [], {}
    for row in brute_force.deduplicate_feed(data_dir):
        if row["unparseable"]:
            continue
        row["rank"] = (
            SEVERITY_LEVELS.index(row["severity"]) + 1
            if row["severity"] in SEVERITY_LEVELS
            else 0
        )
        last = last_sent.get((row["vehicle_id"], row["kind"]))
        if (
            row["vehicle_id"] == "?"
            or last is None
            or row["ingest_time"] - last["ingest_time"] >= timedelta(minutes=1)
        ):
            decision = "notify"
        else:
            decision = "escalate" if row["rank"] > last["rank"] else "suppress"
        if decision != "suppress":
            last_sent[row["vehicle_id"], row["kind"]] = row
        covered_by = last["record_id"] if decision == "suppress" else None
        expected.append({**row, "decision": decision, "covered_by": covered_by})
    result = alerts.alert_cooldown_stream(spark, data_dir, mode=Replay(deliveries=4))
    assert {row["decision"] for row in expected} == {"notify", "escalate", "suppress"}
    assert_same_rows(result, pick(expected, *result.columns))


def test_cooldown_state_survives_restart_and_batch_replay(spark, folder):
    def make_batch(*events):
        rows = [
            {"record_id": ms, "ingest_time": timestamp_at(ms), "severity": severity}
            for ms, severity in events
        ]
        return make_df(
            spark,
            [{**row, "kind": "CRASH", "vehicle_id": "V1"} for row in rows],
            ALERTS,
        )

    first = make_batch((-1000, "MEDIUM"))
    second = make_batch((0, "MEDIUM"), (1000, "HIGH"), (60_999, "LOW"), (61_000, "LOW"))
    for batch_id, batch_df in [(0, first), (0, first), (1, second), (1, second)]:
        Cooldown(folder).merge(batch_df, batch_id)
    decisions = Cooldown(folder).decisions.read().orderBy("record_id").collect()
    assert [row.decision for row in decisions] == [
        "notify",
        "suppress",
        "escalate",
        "suppress",
        "notify",
    ]
    assert [row.covered_by for row in decisions] == [None, -1000, None, 1000, None]
    assert [row.record_id for row in Cooldown(folder).recent.read().collect()] == [
        61_000
    ]


def test_dashboard(spark, data_dir):
    def group_key(row):
        level = (
            "UNPARSEABLE"
            if row["unparseable"]
            else row["severity"] if row["severity"] in SEVERITY_LEVELS else "OTHER"
        )
        return (
            row["ingest_time"].replace(minute=0, second=0, microsecond=0),
            row["kind"],
            level,
        )

    expected = [
        {
            **dict(zip(("hour_start", "kind", "level"), group)),
            "alerts": len(rows),
            "vehicles": len({row["vehicle_id"] for row in rows} - {None, "?"}),
            "last_alert_at": rows[-1]["ingest_time"],
        }
        for group, rows in group_rows(
            brute_force.deduplicate_feed(data_dir), group_key
        ).items()
    ]
    assert_same_rows(
        alerts.alert_counts_stream(spark, data_dir, mode=Replay(deliveries=4)), expected
    )


def test_dashboard_shows_partial_hour_and_deduplicates_redeliveries(spark, folder):
    topic = AppendTable(folder / "topic", ALERT_RECORDS)
    dashboard = dashboard_table(folder / "dashboard")
    pipeline = Pipeline(
        folder, {"dashboard": dashboard_stage(topic.read_stream(), dashboard)}
    )
    steps = [
        ([make_alert(1)], (1, 1)),
        ([make_alert(1), make_alert(2), make_alert(3, vehicle="V2")], (3, 2)),
    ]
    for batch_id, (records, expected_counts) in enumerate(steps):
        topic.append(make_df(spark, records, ALERT_RECORDS), batch_id)
        pipeline.drain()
        assert [(row.alerts, row.vehicles) for row in dashboard.read().collect()] == [
            expected_counts
        ]

    for batch_id, records in enumerate(
        [[make_alert(9**10)], [make_alert(4), make_alert(2)]], len(steps)
    ):
        topic.append(make_df(spark, records, ALERT_RECORDS), batch_id)
        pipeline.drain()
    assert [row.alerts for row in dashboard.read().orderBy("hour_start").collect()] == [
        4,
        1,
    ]


def test_signal_alert_reconciliation(spark, data_dir):
    def truncate_to_millis(timestamp):
        return timestamp.replace(microsecond=timestamp.microsecond // 1000 * 1000)

    sources = [
        ("CRASH", detection_sql.CRASH_SIGNALS, "signal_time"),
        ("ENGINE", detection_sql.ENGINE_SIGNALS, "window_end"),
    ]
    signal_counts = Counter(
        (kind, row["vehicle_id"], truncate_to_millis(row[time_column]))
        for kind, sql, time_column in sources
        for row in run_sql(sql, data_dir)
        if row["vehicle_id"] is not None
    )
    start = min(row["ingest_time"] for row in read_rows(data_dir, "vehicle_telemetry"))
    alert_counts = Counter(
        (row["kind"], row["vehicle_id"], row["alert_time"])
        for row in brute_force.deduplicate_feed(data_dir)
        if isinstance(row["value"].get("vehicle_id"), str)
        and row["alert_time"]
        and row["alert_time"] >= start
    )
    expected = []
    for key in signal_counts | alert_counts:
        status = (
            "matched" if signal_counts[key] == alert_counts[key] else "count_differs"
        )
        status = (
            "no_alert"
            if not alert_counts[key]
            else "no_signal" if not signal_counts[key] else status
        )
        values = (*key, signal_counts[key], alert_counts[key], status)
        expected.append(
            dict(
                zip(
                    ("kind", "vehicle_id", "alert_time", "signals", "alerts", "status"),
                    values,
                )
            )
        )
    assert_same_rows(alerts.signal_alert_reconcile(spark, data_dir), expected)


def test_latency(spark, data_dir):
    timestamped = [
        row for row in brute_force.deduplicate_feed(data_dir) if row["alert_time"]
    ]
    expected = []
    for (day, kind), rows in group_rows(
        timestamped, lambda row: (row["ingest_time"].date(), row["kind"])
    ).items():
        latencies = sorted(
            (row["ingest_time"] - row["alert_time"]).total_seconds() for row in rows
        )
        expected.append(
            {
                "ingest_date": day,
                "kind": kind,
                "alerts": len(rows),
                "over_10_s": sum(latency > 10 for latency in latencies),
                **{
                    f"p{p}_s": latencies[math.ceil(p * len(rows) / 100) - 1]
                    for p in (50, 95, 99)
                },
                "max_s": latencies[-1],
            }
        )
    assert_same_rows(alerts.alert_latency(spark, data_dir), expected)


def conformance_of(row):
    response = row["value"].get("alert_json")
    verdict = (
        brute_force.parse_json(response) if isinstance(response, str) else response
    )
    if row["unparseable"]:
        return "bad_record"
    if response in (None, ""):
        return "no_answer"
    if not isinstance(verdict, dict):
        return "not_json" if verdict is brute_force.INVALID else "not_object"
    if set(verdict) != {"severity", "explanation", "recommended_action"}:
        return "wrong_keys"
    if verdict["severity"] not in SEVERITY_LEVELS:
        return "bad_severity"
    return "conforms" if all(map(brute_force.string, verdict.values())) else "bad_text"


def test_conformance(spark, data_dir):
    groups = group_rows(
        brute_force.deduplicate_feed(data_dir),
        lambda row: (row["ingest_time"].date(), row["kind"]),
    )
    expected = [
        {
            "ingest_date": day,
            "kind": kind,
            "outcome": outcome,
            "alerts": count,
            "share": count / len(rows),
        }
        for (day, kind), rows in groups.items()
        for outcome, count in Counter(map(conformance_of, rows)).items()
    ]
    assert_same_rows(alerts.verdict_conformance(spark, data_dir), expected)


def test_outcomes_by_severity(spark, data_dir):
    reviews, inspections = (
        group_rows(
            [row for row in read_rows(data_dir, table) if None not in row.values()],
            lambda row: row["vehicle_id"],
        )
        for table in ("crash_reviews", "engine_inspections")
    )

    def get_outcome(row):
        vehicle = row["vehicle_id"]
        time = row["alert_time"]
        if row["kind"] == "CRASH":
            crash_matches = [
                r
                for r in reviews.get(vehicle, [])
                if abs(r["occurred_at"] - time) <= timedelta(seconds=5)
            ]
            return max(
                crash_matches,
                key=lambda r: (r["reviewed_at"], r["review_id"]),
                default={},
            ).get("confirmed")
        engine_matches = [
            r
            for r in inspections.get(vehicle, [])
            if timedelta(0) <= r["inspected_at"] - time <= timedelta(days=7)
        ]
        return min(
            engine_matches,
            key=lambda r: (r["inspected_at"], r["inspection_id"]),
            default={},
        ).get("fault_found")

    def group_key(row):
        return row["kind"], (
            row["severity"] if row["severity"] in SEVERITY_LEVELS else "OTHER"
        )

    feed = brute_force.deduplicate_feed(data_dir)
    valid_alerts = [
        row
        for row in feed
        if isinstance(row["value"].get("vehicle_id"), str) and row["alert_time"]
    ]
    expected = []
    for (kind, level), rows in group_rows(valid_alerts, group_key).items():
        outcomes = [
            outcome for outcome in map(get_outcome, rows) if outcome is not None
        ]
        counts = {
            "alerts": len(rows),
            "checked": len(outcomes),
            "upheld": sum(outcomes),
        }
        expected.append(
            {
                "kind": kind,
                "level": level,
                **counts,
                "upheld_rate": sum(outcomes) / len(outcomes) if outcomes else None,
            }
        )
    assert_same_rows(alerts.verdict_outcomes(spark, data_dir), expected)
