"""Jobs that ingest and republish telemetry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetsignals.ingest import devices, records, requests, validation
from fleetsignals.ingest.deduplication import DeduplicatedTelemetry
from fleetsignals.schemas import LOG_POSITION, POSTED_RECORDS, RECORDS
from fleetsignals.sources.dataset import read_input, read_telemetry
from fleetsignals.sources.tables import AppendTable, store
from fleetsignals.sources.topics import KafkaCluster, Topics, record_key
from fleetsignals.sources.workspace import cached, workspace
from fleetsignals.streaming.modes import StreamMode
from fleetsignals.streaming.replay import Replay
from fleetsignals.tracking.retention import RetainedTelemetry


def ingest_events_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    mode: StreamMode = Replay(),
    topic: str = requests.TELEMETRY_TOPIC,
    kafka: KafkaCluster | None = None,
) -> DataFrame:
    """Validate ingest requests and publish each accepted event as a JSON record keyed by vehicle.

    A request with any validation error is written in full to ``refused_requests``. Returns the published events as
    read back from the topic.
    """
    run = mode.begin(workspace(spark, "ingest_events_stream", work_dir))
    output_topic = Topics(run.folder, kafka).open(topic, POSTED_RECORDS)
    rejected_table = AppendTable(
        run.folder / "refused_requests", requests.REJECTED_REQUESTS
    )
    raw_requests = run.read_for_parsing(data_dir, "ingest_requests")
    run.execute_stages(
        {"ingest": requests.ingest_stage(raw_requests, output_topic, rejected_table)}
    )
    return requests.describe_published(output_topic.read())


def ingest_validation_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all telemetry schema violations in request bodies and their events.

    One row per error, with the event position, field path and error type: ``missing``, ``wrong_type``, or
    ``bad_body`` at position -1. Ranges and undeclared fields are not checked.
    """
    return validation.explode_errors(_read_checked_events(spark, data_dir))


def ingest_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build receipts showing whether each request was accepted and how many events were queued.

    One row per request. Any invalid event causes the whole request to be rejected; an empty array is accepted.
    """
    return validation.build_receipts(
        read_input(spark, data_dir, "ingest_requests"), requests.TELEMETRY_TOPIC
    )


def ingest_salvage_events(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Ingest events individually to recover valid readings from rejected requests.

    Writes valid events to ``vehicle_telemetry``, and invalid events and bodies to ``quarantine``. Returns each
    event's outcome.
    """
    job_dir = workspace(spark, "ingest_salvage_events", work_dir)
    events = requests.classify_events(_read_checked_events(spark, data_dir))
    is_valid = ~validation.has_errors()
    store(requests.select_valid_events(events), job_dir / "vehicle_telemetry")
    store(
        requests.bad_events(events, read_input(spark, data_dir, "ingest_requests")),
        job_dir / "quarantine",
    )
    return events.filter(validation.is_event()).select(
        "request_id",
        "pos",
        "outcome",
        F.size("faults").alias("faults"),
        "vehicle_id",
        *[
            F.when(is_valid, F.col(name)).alias(name)
            for name in ("speed_kmph", "engine_load_pct")
        ],
    )


def ingest_extra_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: undeclared fields in ingested events, their types and when they were first seen.

    One row per top-level field name and JSON type, over the events of accepted requests.
    """
    return requests.undeclared_field_usage(_read_checked_events(spark, data_dir))


def telemetry_decode_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    mode: StreamMode = Replay(),
) -> DataFrame:
    """Decode the raw JSON topic into a typed table, writing malformed records to ``quarantine``.

    Redelivered records are deduplicated, and fields of the wrong type become null. Returns the flattened table.
    """
    run = mode.begin(workspace(spark, "telemetry_decode_stream", work_dir))
    ingestor = records.RecordIngestor(run.folder)
    raw_records = run.read_input(data_dir, "telemetry_records")
    run.execute_stages(
        {"decoding": raw_records.writeStream.foreachBatch(ingestor.store)}
    )
    return records.flatten(ingestor.telemetry.read())


def device_payload_normalize(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Normalize device payloads to the telemetry schema and store them, so the same detectors can read them.

    Malformed records are written to ``quarantine``.
    """
    job_dir = workspace(spark, "device_payload_normalize", work_dir)
    with cached(
        devices.decode_payloads(read_input(spark, data_dir, "device_records"))
    ) as decoded:
        store(records.select_malformed_records(decoded), job_dir / "quarantine")
        telemetry = store(
            devices.to_telemetry(records.select_valid_records(decoded)),
            job_dir / "vehicle_telemetry",
        )
    return devices.flatten_device_telemetry(telemetry)


def telemetry_republish(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    topic: str = requests.TELEMETRY_TOPIC,
    kafka: KafkaCluster | None = None,
) -> DataFrame:
    """Republish stored telemetry as keyed JSON records, preserving arrival order per vehicle.

    Use this to bootstrap a consumer or recover from downstream data loss. Returns the records read back from the topic.
    """
    output_topic = Topics(
        workspace(spark, "telemetry_republish", work_dir), kafka
    ).open(topic, RECORDS)
    output_topic.append_in_order(
        read_telemetry(spark, data_dir),
        record_key(F.col("vehicle_id")),
        records.encode,
        "all",
    )
    value = F.col("record_value").cast("string")
    return output_topic.read().select(
        *LOG_POSITION.names,
        F.col("record_key").cast("string"),
        value,
        F.get_json_object(value, "$.event_time").alias("event_time_text"),
        F.size(F.json_object_keys(value)).alias("field_count"),
    )


def telemetry_dedup_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    mode: StreamMode = Replay(),
) -> DataFrame:
    """Deduplicate the telemetry stream into a table, counting dropped duplicates in ``merge_counts``.

    Keeps the first arrival per vehicle ID and event ID. Returns the IDs and timestamps of the retained events.
    """
    run = mode.begin(workspace(spark, "telemetry_dedup_stream", work_dir))
    deduplicated = DeduplicatedTelemetry(run.folder)
    run.execute_stages(
        {
            "deduplication": deduplicated.sink(
                run.read_input(data_dir, "vehicle_telemetry")
            )
        }
    )
    return deduplicated.telemetry.read().select(
        "record_id", "vehicle_id", "event_id", "ingest_time", "event_time"
    )


def telemetry_retention(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Apply the retention policy to a stored copy of telemetry.

    The latest three days are kept in full. Older days keep only summaries and the readings that support a signal.
    One row per vehicle and minute, with the number of retained readings. The job is idempotent.
    """
    retained = RetainedTelemetry(workspace(spark, "telemetry_retention", work_dir))
    retained.load(read_telemetry(spark, data_dir))
    retained.expire()
    return retained.minutes()


def _read_checked_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.validate_events(read_input(spark, data_dir, "ingest_requests"))
