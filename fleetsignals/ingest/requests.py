"""Conversion of validated events into published records, typed telemetry and quarantine entries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import ArrayType, StructType

from fleetsignals.functions import strict_json
from fleetsignals.functions.evaluation import with_computed
from fleetsignals.functions.times import parse_instant
from fleetsignals.ingest.records import build_decoder, select_valid_records
from fleetsignals.ingest.validation import (
    VALIDATION_ERROR,
    POSTED_EVENT,
    build_event_validator,
    is_event,
    has_errors,
    explode_errors,
)
from fleetsignals.schemas import EVENT, INT, REQUEST_POSITION, REQUESTS, struct
from fleetsignals.sources.tables import AppendTable
from fleetsignals.sources.topics import Topic, keyed_record
from fleetsignals.sources.workspace import cached, materialize

TELEMETRY_TOPIC = "vehicle_telemetry"
REJECTED_REQUESTS = struct(
    REQUESTS, faults=ArrayType(struct(struct(pos=INT), VALIDATION_ERROR))
)


class RequestIngestor:
    """Publishes events from a request stream and quarantines invalid requests with their validation errors.

    If ``atomic`` is true, one invalid event rejects the whole request; otherwise its valid events are still published.
    ``store`` returns the published events as readings with the declared ``fields``.
    """

    def __init__(
        self,
        topic: Topic,
        quarantine: AppendTable,
        atomic: bool = True,
        fields: StructType = EVENT,
    ) -> None:
        self._decode = build_decoder(fields)
        self._quarantine = quarantine
        self._topic = topic
        self._atomic = atomic
        self._check = build_event_validator()
        self._record = keyed_record(
            F.col("event.vehicle_id"),
            strict_json.serialize_object(_with_defaults(), F.col("extras")),
        )

    def publish(self, batch: DataFrame, batch_id: int) -> None:
        """Publish or quarantine the requests in one micro-batch."""
        with cached(
            self._check(batch).select(*REQUEST_POSITION.names, "faults", *self._record)
        ) as events:
            self._quarantine.append(select_invalid_requests(batch, events), batch_id)
            valid = events.filter(is_event() & ~has_errors())
            if self._atomic:
                valid = valid.join(
                    self._quarantine.read(batch_id), "request_id", "left_anti"
                )
            self._topic.append(valid, batch_id)

    def store(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Publish one micro-batch to a file-backed topic and return its readings."""
        self.publish(batch, batch_id)
        return select_valid_records(self._decode(self._topic.read(batch_id)))


def ingest_stage(
    requests: DataFrame, topic: Topic, quarantine: AppendTable, atomic: bool = True
) -> DataStreamWriter:
    """Return a stream writer that processes each micro-batch of requests with a ``RequestIngestor``."""
    return requests.writeStream.foreachBatch(
        RequestIngestor(topic, quarantine, atomic).publish
    )


def select_invalid_requests(requests: DataFrame, validated: DataFrame) -> DataFrame:
    """Return the requests that failed validation, with all their errors in ``faults``."""
    all_errors = F.sort_array(F.collect_list(F.struct("pos", *VALIDATION_ERROR.names)))
    return requests.join(
        explode_errors(validated).groupBy("request_id").agg(all_errors.alias("faults")),
        "request_id",
    )


def describe_published(records: DataFrame) -> DataFrame:
    """Parse published records and return the key, main values and field counts of each."""
    fields = F.col("fields")
    summary_fields = (
        "vehicle_id",
        "event_id",
        "event_time",
        "speed_kmph",
        "engine_rpm",
        "engine_load_pct",
    )
    parsed = F.parse_json(F.col("record_value").cast("string")).cast(
        strict_json.ANY_OBJECT
    )
    return with_computed(records, "fields", parsed).select(
        *REQUEST_POSITION.names,
        F.col("record_key").cast("string"),
        *[
            fields[name].try_cast(POSTED_EVENT[name].dataType).alias(name)
            for name in summary_fields
        ],
        F.array_size(fields["dtc_codes"].try_cast("array<string>")).alias("dtc_count"),
        F.size(fields).alias("field_count"),
        F.size(
            F.filter(F.map_values(fields), lambda value: F.is_variant_null(value))
        ).alias("null_count"),
    )


def classify_events(validated: DataFrame) -> DataFrame:
    """Convert validated rows to typed telemetry with their ``faults`` and an ``outcome``.

    The outcome is ``quarantined`` for a row with validation errors, whose JSON is retained in ``text``; ``salvaged``
    for a valid event whose request also contains an invalid one; and ``accepted`` otherwise.
    """
    typed_columns = {name: _with_defaults()[name] for name in EVENT.names}
    typed_columns["event_time"] = parse_instant(typed_columns["event_time"])
    typed_columns["engine_rpm"] = typed_columns["engine_rpm"].try_cast(INT)
    events = materialize(
        validated.select(
            *REQUEST_POSITION.names,
            *[value.alias(name) for name, value in typed_columns.items()],
            F.nullif(F.col("extras"), F.lit("{}")).alias("extras"),
            "faults",
            F.when(has_errors(), F.to_json("sent")).alias("text"),
        )
    )
    rejected_requests = (
        events.filter(has_errors())
        .select("request_id", F.lit(True).alias("is_refused"))
        .distinct()
    )
    outcome = (
        F.when(has_errors(), "quarantined")
        .when(F.col("is_refused"), "salvaged")
        .otherwise("accepted")
    )
    return (
        events.join(rejected_requests, "request_id", "left")
        .withColumn("outcome", outcome)
        .drop("is_refused")
    )


def select_valid_events(events: DataFrame) -> DataFrame:
    """Return the accepted and salvaged rows from ``classify_events`` as plain telemetry."""
    return events.filter(is_event() & ~has_errors()).select(
        *REQUEST_POSITION.names, *EVENT.names, "extras"
    )


def bad_events(events: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the quarantined rows from ``classify_events``. For a malformed body, ``text`` holds the raw body."""
    invalid = events.filter(has_errors()).select(
        *REQUEST_POSITION.names, "faults", "text"
    )
    bodies = requests.select("request_id", F.col("body").alias("text"))
    return invalid.filter(is_event()).unionByName(
        invalid.filter(~is_event()).drop("text").join(bodies, "request_id")
    )


def undeclared_field_usage(validated: DataFrame) -> DataFrame:
    """Summarize the usage of undeclared top-level fields in accepted requests, by field name and JSON type."""
    json_types = F.transform_values(
        _undeclared_fields(), lambda _, value: strict_json.type_name(value)
    )
    return (
        with_computed(validated, "types", json_types)
        .select("request_id", "ingest_time", "event.vehicle_id", "faults", "types")
        .filter(has_errors() | (F.size("types") > 0))
        .withColumn(
            "is_refused", F.bool_or(has_errors()).over(Window.partitionBy("request_id"))
        )
        .filter(~F.col("is_refused"))
        .select(
            "ingest_time", "vehicle_id", F.explode("types").alias("field", "json_type")
        )
        .groupBy("field", "json_type")
        .agg(
            F.count("*").alias("events"),
            F.count_distinct("vehicle_id").alias("vehicles"),
            F.min("ingest_time").alias("first_seen"),
            F.max("ingest_time").alias("last_seen"),
        )
    )


def _with_defaults() -> Column:
    return F.col("event").withField(
        "dtc_codes", F.coalesce("event.dtc_codes", F.array())
    )


def _undeclared_fields() -> Column:
    return strict_json.omit_fields(
        F.col("sent").try_cast(strict_json.ANY_OBJECT), EVENT.names
    )
