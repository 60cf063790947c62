"""Tests for telemetry validation, publishing, decoding and deduplication."""

from __future__ import annotations

import json
import math
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fleetsignals.ingest import records, requests, validation
from fleetsignals.ingest.deduplication import DeduplicatedTelemetry
from fleetsignals.plans import ingest, ingest_sql
from fleetsignals.schemas import EVENT, POSTED_RECORDS, RECORDS, REQUESTS, TELEMETRY
from fleetsignals.session import session_settings
from fleetsignals.sources.tables import AppendTable, read_versioned_table
from fleetsignals.sources.topics import FolderTopic
from fleetsignals.streaming.pipeline import Pipeline
from fleetsignals.streaming.replay import Replay
from tests.support import brute_force
from tests.support.rows import (
    assert_same_rows,
    timestamp_at,
    make_df,
    pick,
    read_rows,
    make_reading,
    collect_rows,
    run_sql,
    write_tables,
)

MINIMAL_EVENT = {"vehicle_id": "V1", "speed_kmph": 80, "engine_load_pct": 55}
JSON_TYPES = {
    type(None): "null",
    bool: "boolean",
    int: "number",
    float: "number",
    str: "string",
    list: "array",
}


def make_requests_df(spark, *bodies):
    rows = [
        {"request_id": n, "ingest_time": timestamp_at(n), "body": json.dumps(body)}
        for n, body in enumerate(bodies)
    ]
    return make_df(spark, rows, REQUESTS)


def test_validation_reports_each_error_type(spark):
    cases = [
        (MINIMAL_EVENT, []),
        ([], []),
        (
            {
                **MINIMAL_EVENT,
                "speed_kmph": " 82.5 ",
                "engine_rpm": 3200.0,
                "throttle_pct": True,
            },
            [],
        ),
        (
            {
                **MINIMAL_EVENT,
                "vehicle_id": "",
                "speed_kmph": -5,
                "event_time": "not a time",
                "tyre_kpa": 230,
            },
            [],
        ),
        ("text", [(-1, "", "bad_body")]),
        ([MINIMAL_EVENT, 7], [(1, "", "wrong_type")]),
        ({"vehicle_id": "V1", "speed_kmph": 80}, [(0, "engine_load_pct", "missing")]),
        ({**MINIMAL_EVENT, "speed_kmph": None}, [(0, "speed_kmph", "wrong_type")]),
        ({**MINIMAL_EVENT, "speed_kmph": "fast"}, [(0, "speed_kmph", "wrong_type")]),
        ({**MINIMAL_EVENT, "engine_rpm": 3200.5}, [(0, "engine_rpm", "wrong_type")]),
        ({**MINIMAL_EVENT, "vehicle_id": 7}, [(0, "vehicle_id", "wrong_type")]),
        (
            {**MINIMAL_EVENT, "accel": {"x": 0, "y": 0}, "gps": []},
            [(0, "accel.z", "missing"), (0, "gps", "wrong_type")],
        ),
        ({**MINIMAL_EVENT, "dtc_codes": None}, [(0, "dtc_codes", "wrong_type")]),
    ]
    errors_df = validation.explode_errors(
        validation.validate_events(
            make_requests_df(spark, *[body for body, _ in cases])
        )
    )
    expected = [
        (request_id, *error)
        for request_id, (_, case_errors) in enumerate(cases)
        for error in case_errors
    ]
    assert sorted(map(tuple, errors_df.collect())) == expected


def test_validation_errors(spark, data_dir):
    expected = []
    for request in brute_force.validate_requests(data_dir):
        errors = [
            (pos, *error)
            for pos, (_, event_errors) in enumerate(request["events"] or [])
            for error in event_errors
        ]
        for pos, field, problem in (
            [(-1, "", "bad_body")] if request["events"] is None else errors
        ):
            expected.append(
                {
                    "request_id": request["request_id"],
                    "pos": pos,
                    "field": field,
                    "problem": problem,
                }
            )
    assert_same_rows(ingest.ingest_validation_errors(spark, data_dir), expected)


def test_receipts(spark, data_dir):
    expected = [
        {
            "request_id": request["request_id"],
            "status": "accepted" if request["accepted"] else "refused",
            "events": None if events is None else len(events),
            "bad_events": (
                None if events is None else sum(bool(errors) for _, errors in events)
            ),
            "accepted": len(events) if request["accepted"] else 0,
            "topic": "vehicle_telemetry" if request["accepted"] else None,
        }
        for request in brute_force.validate_requests(data_dir)
        for events in [request["events"]]
    ]
    assert_same_rows(ingest.ingest_receipts(spark, data_dir), expected)


def test_publishes_accepted_events_and_quarantines_rejected_requests(
    spark, data_dir, folder
):
    result = ingest.ingest_events_stream(spark, data_dir, work_dir=folder.uri)

    events = brute_force.read_accepted_events(data_dir)
    expected = [
        {
            "request_id": request["request_id"],
            "pos": pos,
            "ingest_time": request["ingest_time"],
            "record_key": event["vehicle_id"] or None,
            **{name: event[name] for name in EVENT.names[:6]},
            "dtc_count": len(event["dtc_codes"]),
            "field_count": len(event),
            "null_count": list(event.values()).count(None),
        }
        for request, pos, event in events
    ]
    assert_same_rows(result, expected)
    records = collect_rows(
        FolderTopic(folder / "vehicle_telemetry", POSTED_RECORDS).read()
    )
    payloads = {
        (record["request_id"], record["pos"]): brute_force.parse_json(
            record["record_value"]
        )
        for record in records
    }
    for request, pos, event in events:
        # Spark's variant type cannot preserve an extra field whose value overflows a double.
        if math.inf not in event.values():
            assert payloads[request["request_id"], pos] == round_oversized_integers(
                event
            )

    rejected = collect_rows(
        AppendTable(folder / "refused_requests", requests.REJECTED_REQUESTS).read()
    )
    expected_rejected = [
        request
        for request in brute_force.validate_requests(data_dir)
        if not request["accepted"]
    ]
    assert_same_rows(
        pick(rejected, *REQUESTS.names), pick(expected_rejected, *REQUESTS.names)
    )
    assert all(request["faults"] for request in rejected)


def round_oversized_integers(event):
    """Convert integers of more than 38 digits to doubles, as ingestion does for extra fields."""
    return {
        name: float(v) if type(v) is int and abs(v) >= 10**38 else v
        for name, v in event.items()
    }


@pytest.mark.parametrize(("atomic", "positions"), [(True, []), (False, [0, 2])])
def test_invalid_event_rejects_whole_request_only_in_atomic_mode(
    spark, folder, atomic, positions
):
    replay = Replay(1).begin(folder)
    topic = FolderTopic(folder / "topic", POSTED_RECORDS)
    rejected_table = AppendTable(folder / "refused", requests.REJECTED_REQUESTS)
    stream = replay.stream(
        make_requests_df(spark, [MINIMAL_EVENT, {}, MINIMAL_EVENT]), ["request_id"]
    )
    replay.execute_stages(
        {"ingest": requests.ingest_stage(stream, topic, rejected_table, atomic)}
    )
    assert sorted(record["pos"] for record in collect_rows(topic.read())) == positions
    assert rejected_table.read().count() == 1


def test_salvage_recovers_valid_events_from_rejected_requests(spark, data_dir, folder):
    result = ingest.ingest_salvage_events(spark, data_dir, work_dir=folder.uri)

    validated_requests = brute_force.validate_requests(data_dir)
    expected = [
        {
            "request_id": request["request_id"],
            "pos": pos,
            "outcome": (
                "quarantined"
                if errors
                else "accepted" if request["accepted"] else "salvaged"
            ),
            "faults": len(errors),
            "vehicle_id": event.get("vehicle_id"),
            **{
                name: None if errors else event[name]
                for name in ("speed_kmph", "engine_load_pct")
            },
            "event_time": brute_force.parse_timestamp(event.get("event_time")),
            "dtc_codes": event.get("dtc_codes"),
            "extras": sorted(set(event) - set(EVENT.names)),
        }
        for request in validated_requests
        for pos, (event, errors) in enumerate(request["events"] or [])
    ]
    assert_same_rows(result, pick(expected, *result.columns))

    stored = collect_rows(read_versioned_table(folder / "vehicle_telemetry"))
    stored = [
        {**row, "extras": sorted(json.loads(row["extras"] or "{}"))} for row in stored
    ]
    columns = ("request_id", "pos", "speed_kmph", "event_time", "dtc_codes", "extras")
    assert_same_rows(
        pick(stored, *columns),
        pick([row for row in expected if not row["faults"]], *columns),
    )
    malformed_body_count = sum(
        request["events"] is None for request in validated_requests
    )
    assert (
        read_versioned_table(folder / "quarantine").count()
        == len(expected) - len(stored) + malformed_body_count
    )


def test_extra_fields(spark, data_dir):
    occurrences_by_field = defaultdict(list)
    for request, _, event in brute_force.read_accepted_events(data_dir):
        for name in set(event) - set(EVENT.names):
            json_type = JSON_TYPES.get(type(event[name]), "object")
            occurrences_by_field[name, json_type].append(
                (request["ingest_time"], event["vehicle_id"])
            )
    expected = [
        {
            "field": name,
            "json_type": json_type,
            "events": len(occurrences),
            "vehicles": len({vehicle for _, vehicle in occurrences}),
            "first_seen": min(occurrences)[0],
            "last_seen": max(occurrences)[0],
        }
        for (name, json_type), occurrences in occurrences_by_field.items()
    ]
    assert_same_rows(ingest.ingest_extra_fields(spark, data_dir), expected)


def read_unparseable_records(data_dir, table):
    parseable_ids = {
        metadata["record_id"]
        for metadata, _ in brute_force.read_parseable_records(data_dir, table)
    }
    records = {record["record_id"]: record for record in read_rows(data_dir, table)}
    return [
        record
        for record_id, record in records.items()
        if record_id not in parseable_ids
    ]


def test_decoding_stores_each_record_once(spark, data_dir, folder):
    result = ingest.telemetry_decode_stream(spark, data_dir, work_dir=folder.uri)
    assert_same_rows(
        result,
        [
            brute_force.flatten_record(row)
            for row in brute_force.decode_telemetry(data_dir)
        ],
    )
    quarantine = AppendTable(folder / "quarantine", RECORDS)
    assert_same_rows(
        quarantine.read(), read_unparseable_records(data_dir, "telemetry_records")
    )


def test_normalizes_device_payloads_to_telemetry_schema(spark, data_dir, folder):
    result = ingest.device_payload_normalize(spark, data_dir, work_dir=folder.uri)
    expected = [
        {
            **brute_force.flatten_record(row),
            "dtc_count": None if row["dtc_codes"] is None else len(row["dtc_codes"]),
        }
        for row in brute_force.normalize_payloads(data_dir)
    ]
    assert_same_rows(result, expected)
    assert read_versioned_table(folder / "vehicle_telemetry").schema == TELEMETRY
    assert_same_rows(
        read_versioned_table(folder / "quarantine"),
        read_unparseable_records(data_dir, "device_records"),
    )


def json_safe(value):
    if isinstance(value, dict):
        return {name: json_safe(field_value) for name, field_value in value.items()}
    return None if isinstance(value, float) and not math.isfinite(value) else value


def test_republished_records_round_trip_in_arrival_order(spark, data_dir, folder):
    published_df = ingest.telemetry_republish(spark, data_dir, work_dir=folder.uri)
    published_by_id = {row["record_id"]: row for row in collect_rows(published_df)}

    telemetry = read_rows(data_dir, "vehicle_telemetry")
    assert len(published_by_id) == len(telemetry)
    for row in telemetry:
        event_time = row["event_time"] and row["event_time"].isoformat(
            timespec="milliseconds"
        ).replace("+00:00", "Z")
        schema_fields = {name: json_safe(row[name]) for name in EVENT.names}
        event = {
            **brute_force.as_dict(brute_force.parse_json(row["extras"])),
            **schema_fields,
            "event_time": event_time,
        }
        record = published_by_id[row["record_id"]]
        assert brute_force.parse_json(record["record_value"]) == event
        assert (record["record_key"], record["ingest_time"]) == (
            row["vehicle_id"] or None,
            row["ingest_time"],
        )
        assert (record["event_time_text"], record["field_count"]) == (
            event_time,
            len(event),
        )

    arrivals_by_key = defaultdict(list)
    for file in sorted(Path(folder.uri).rglob("*.parquet")):
        for record in pq.read_table(file).to_pylist():
            arrivals_by_key[record["record_key"]].append(
                (record["ingest_time"], record["record_id"])
            )
    assert all(arrivals == sorted(arrivals) for arrivals in arrivals_by_key.values())


def test_deduplication_counts_duplicates_and_is_idempotent_on_batch_replay(
    spark, folder
):
    first_batch = [
        make_reading(0, event_id="a"),
        make_reading(1, event_id="a"),
        make_reading(2, event_id=""),
        make_reading(3, event_id=""),
    ]
    second_batch = [
        make_reading(9e9, 99.0, event_id="a"),
        make_reading(9e9, event_id="A"),
        make_reading(9e9, vehicle="V2", event_id="a"),
    ]
    deduplicated = DeduplicatedTelemetry(folder)
    source = AppendTable(folder / "source", TELEMETRY)
    pipeline = Pipeline(folder, {"merge": deduplicated.sink(source.read_stream())})
    for batch_id, rows in enumerate([first_batch, second_batch]):
        source.append(make_df(spark, rows), batch_id)
        pipeline.drain()
    # Delete the checkpoint commit so that Spark replays the last micro-batch.
    for commit in Path(folder.uri, "checkpoints", "merge", "commits").glob("*1*"):
        commit.unlink()
    pipeline.drain()
    assert_same_rows(
        deduplicated.telemetry.read(),
        make_df(spark, [first_batch[0], *first_batch[2:], *second_batch[1:]]),
    )
    assert sorted(map(tuple, deduplicated.counts.read().collect())) == [
        (0, 4, 1),
        (1, 3, 1),
    ]


def test_deduplication_scans_large_batch_at_most_four_times(spark, folder):
    deduplicated = DeduplicatedTelemetry(folder)
    source = AppendTable(folder / "source", TELEMETRY)
    source.append(
        make_df(
            spark,
            [make_reading(millis, event_id=str(millis % 7)) for millis in range(10)],
        ),
        0,
    )
    pipeline = Pipeline(folder, {"merge": deduplicated.sink(source.read_stream())})
    # Disable automatic broadcast joins to simulate a batch too large to broadcast.
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        pipeline.drain()

    tracker = spark.sparkContext.statusTracker()
    jobs = map(
        tracker.getJobInfo, tracker.getJobIdsForGroup(pipeline.queries["merge"].runId)
    )
    task_counts = [
        tracker.getStageInfo(stage_id).numTasks
        for job in jobs
        for stage_id in job.stageIds
    ]
    # A batch includes both file and state partitions, so the stages with the most tasks are those that scan it.
    assert task_counts.count(max(task_counts)) <= 4
    assert deduplicated.counts.read().collect() == [(0, 10, 3)]


def test_deduplication_handles_edge_case_rows_and_empty_batch(spark, folder):
    incomplete_keys = [(None, "a"), ("", "a"), ("V1", None), ("V1", "")]
    unkeyed_rows = [
        make_reading(0, vehicle=vehicle, event_id=event_id)
        for vehicle, event_id in incomplete_keys * 2
    ]
    original = make_reading(1, event_id="a")
    duplicate = make_reading(2, event_id="a")
    with_time = make_reading(3, event_id="b")
    without_time = make_reading(4, event_id="b", ingest_time=None)
    late_duplicate = make_reading(0, event_id="a")
    deduplicated = DeduplicatedTelemetry(folder)
    source = AppendTable(folder / "source", TELEMETRY)
    pipeline = Pipeline(folder, {"merge": deduplicated.sink(source.read_stream())})
    for batch_id, rows in enumerate(
        [
            [
                *unkeyed_rows,
                original,
                original,
                duplicate,
                duplicate,
                with_time,
                without_time,
            ],
            [],
            [late_duplicate],
        ]
    ):
        source.append(make_df(spark, rows), batch_id)
        pipeline.drain()

    assert_same_rows(
        deduplicated.telemetry.read(),
        make_df(spark, [*unkeyed_rows, original, original, without_time]),
    )
    assert_same_rows(
        deduplicated.repeats.read(),
        pick(
            [duplicate, duplicate, with_time, late_duplicate],
            *deduplicated.repeats.schema.names,
        ),
    )
    assert sorted(deduplicated.counts.read().collect()) == [
        (0, 14, 3),
        (1, 0, 0),
        (2, 1, 1),
    ]


def test_late_and_duplicate_records_are_stored_exactly_once(spark, folder):
    def make_batch(*hours):
        rows = [
            {
                "record_id": hour,
                "ingest_time": timestamp_at(hour * 3.6e6),
                "record_value": b"{}",
            }
            for hour in hours
        ]
        return make_df(spark, rows, RECORDS)

    for batch_id, batch_df in [
        (0, make_batch(0, 100, 100)),
        (1, make_batch(3, 0, 101, 3)),
        (1, make_batch(3, 0, 101, 3)),
        (2, make_batch(3)),
    ]:
        records.RecordIngestor(folder).store(batch_df, batch_id)
    assert sorted(
        row.record_id
        for row in records.RecordIngestor(folder).telemetry.read().collect()
    ) == [0, 3, 100, 101]


def test_numbers_in_extra_fields_preserve_value_and_type(spark, tmp_path, folder):
    extras = f'"big": {"1234567" * 6}, "huge": 1e999, "nested": [-0.0, {{"a\\"1": 1E-400}}], "text": "1e999 \\\\"'
    event = (
        f'{{"vehicle_id": "V1", "speed_kmph": 8e1, "engine_load_pct": 55, {extras}}}'
    )
    request_rows = [
        {"request_id": n, "ingest_time": timestamp_at(n), "body": body}
        for n, body in enumerate([event, f"[{event}]"])
    ]
    data_dir = write_tables(
        tmp_path / "data",
        ingest_requests=request_rows,
        vehicle_telemetry=[make_reading(0, 80, extras=event)],
    )

    ingest.ingest_events_stream(spark, data_dir, work_dir=(folder / "ingest").uri)
    ingest.ingest_salvage_events(spark, data_dir, work_dir=folder.uri)
    payloads = [
        row.record_value
        for row in FolderTopic(folder / "ingest" / "vehicle_telemetry", POSTED_RECORDS)
        .read()
        .collect()
    ]
    payloads += [
        row.record_value
        for row in ingest.telemetry_republish(spark, data_dir).collect()
    ]
    assert [json.loads(payload)["speed_kmph"] for payload in payloads] == [80] * 3
    payloads += [
        row.extras
        for row in read_versioned_table(folder / "vehicle_telemetry").collect()
    ]

    def parse_with_raw_floats(payload):
        return json.loads(payload, parse_float=lambda literal: ("number", literal))

    expected = parse_with_raw_floats(f"{{{extras}}}")
    assert [
        {name: parse_with_raw_floats(payload)[name] for name in expected}
        for payload in payloads
    ] == [expected] * 5


def test_daily_retention_runs_preserve_signal_context_across_midnight(
    spark, tmp_path, folder
):
    day_ms = 86_400_000
    rows = [
        make_reading(day_ms + ms, speed)
        for ms, speed in ((-40_000, 80), (-500, 80), (500, 0), (20_000, 0), (40_000, 0))
    ]
    for run_index, last_day in enumerate((3, 4, 4)):
        rows.append(make_reading(last_day * day_ms + run_index))
        data_dir = write_tables(tmp_path / str(run_index), vehicle_telemetry=rows)
        minute_rollups = collect_rows(
            ingest.telemetry_retention(spark, data_dir, work_dir=folder.uri)
        )
        assert_same_rows(minute_rollups, run_sql(ingest_sql.RETAINED_MINUTES, data_dir))
    assert sum(row["readings"] - row["kept"] for row in minute_rollups) == 2
