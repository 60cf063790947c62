"""Validation of request bodies against the telemetry schema."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from fleetsignals.functions import strict_json
from fleetsignals.functions.evaluation import bind, with_computed
from fleetsignals.functions.numbers import is_finite
from fleetsignals.ingest.records import undeclared_text
from fleetsignals.schemas import BIGINT, BOOLEAN, EVENT, STRING, struct

# Required event fields. Nested fields are required only when their parent object is present.
REQUIRED_FIELDS = (
    "vehicle_id",
    "speed_kmph",
    "engine_load_pct",
    "accel.x",
    "accel.y",
    "accel.z",
    "gps.lat",
    "gps.lon",
)
NON_NULL_FIELDS = (*REQUIRED_FIELDS, "dtc_codes")

# Ingestion passes event_time through as an arbitrary string and accepts any 64-bit engine_rpm.
POSTED_EVENT = struct(
    **{f.name: f.dataType for f in EVENT} | {"event_time": STRING, "engine_rpm": BIGINT}
)
VALIDATION_ERROR = struct(field=STRING, problem=STRING)
WHOLE_BODY_POS = -1

# A JSON number with optional leading and trailing spaces.
_NUMERIC_STRING_PATTERN = r"\A *-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)? *\z"


def validate_events(requests: DataFrame) -> DataFrame:
    """Validate requests whose ``body`` is a JSON event or an array of events, returning one row per event.

    Each row has the request ID and ingest time, the event's ``pos``, its raw JSON value in ``sent``, its declared
    fields in ``event``, its undeclared fields as a JSON string in ``extras``, and its validation errors in ``faults``.
    A body that is not exactly one JSON object or array produces one row at position -1. An empty array produces one
    row with a null position and no errors.
    """
    return build_event_validator()(requests)


def build_event_validator() -> Callable[[DataFrame], DataFrame]:
    """Return a ``validate_events`` function whose large expressions are built once and reused across micro-batches."""
    raw_event, fields = F.col("sent"), F.col("fields")
    typed_event = strict_json.as_type(fields, POSTED_EVENT, _coerce_number)
    body_error = F.when(F.col("pos") == WHOLE_BODY_POS, _error_struct("", "bad_body"))
    errors = F.array(body_error, *_event_errors(raw_event, fields, F.col("event")))

    def validate(requests: DataFrame) -> DataFrame:
        return (
            _explode_bodies(requests)
            .withColumn(
                "fields",
                raw_event.try_cast(strict_json.to_variant_schema(POSTED_EVENT)),
            )
            .transform(with_computed, "event", typed_event)
            .transform(with_computed, "faults", errors)
            .transform(with_computed, "faults", F.array_compact("faults"))
            .drop("fields")
        )

    return validate


def has_errors() -> Column:
    """Return whether a validated row has any errors."""
    return F.size("faults") > 0


def is_event() -> Column:
    """Return whether a validated row represents an event rather than a malformed body or an empty array."""
    return F.coalesce(F.col("pos") != WHOLE_BODY_POS, F.lit(False))


def explode_errors(validated: DataFrame) -> DataFrame:
    """Return one row per validation error."""
    return validated.select("request_id", "pos", F.inline("faults"))


def build_receipts(requests: DataFrame, topic: str) -> DataFrame:
    """Compute each request's status and the number of events accepted for ``topic``, without a shuffle."""

    def is_invalid(raw_event: Column) -> Column:
        def check_for_errors(fields: Column) -> Column:
            typed_event = strict_json.as_type(fields, POSTED_EVENT, _coerce_number)
            return bind(
                typed_event,
                lambda event: F.coalesce(
                    *_event_errors(raw_event, fields, event)
                ).isNotNull(),
            )

        return bind(
            raw_event.try_cast(strict_json.to_variant_schema(POSTED_EVENT)),
            check_for_errors,
        )

    is_accepted = F.col("bad_events") == 0
    return with_computed(
        _with_events(requests),
        "bad_events",
        F.array_size(F.filter("events", is_invalid)),
    ).select(
        "request_id",
        F.when(is_accepted, "accepted").otherwise("refused").alias("status"),
        F.array_size("events").alias("events"),
        "bad_events",
        F.when(is_accepted, F.array_size("events")).otherwise(0).alias("accepted"),
        F.when(is_accepted, topic).alias("topic"),
    )


def _with_events(requests: DataFrame) -> DataFrame:
    """Parse each body into an ``events`` array, which is null unless the body is a single JSON object or array."""
    return with_computed(
        requests, "events", bind(strict_json.parse(F.col("body")), _extract_events)
    )


def _extract_events(document: Column) -> Column:
    single_event = F.when(
        document.isNotNull() & F.col("body").rlike(r"\A\s*\{"), F.array(document)
    )
    return F.coalesce(single_event, document.try_cast(strict_json.ANY_ARRAY))


def _explode_bodies(requests: DataFrame) -> DataFrame:
    body = F.col("body")
    lossless_extras = strict_json.rewrite_preserving_numbers(
        body, lambda value: F.transform(_extract_events(value), undeclared_text)
    )
    position = F.when(F.col("is_bad_body"), WHOLE_BODY_POS).otherwise(F.col("pos"))
    extras = F.coalesce(F.get("verbatim", "pos"), undeclared_text(F.col("sent")))
    return (
        _with_events(requests)
        .withColumn(
            "verbatim",
            F.when(
                F.isnotnull("events") & strict_json.may_have_lossy_number(body),
                lossless_extras,
            ),
        )
        .withColumn("is_bad_body", F.isnull("events"))
        .select(
            "request_id",
            "ingest_time",
            "is_bad_body",
            "verbatim",
            F.posexplode_outer("events").alias("pos", "sent"),
        )
        .select(
            "request_id",
            position.alias("pos"),
            "ingest_time",
            "sent",
            extras.alias("extras"),
        )
    )


def _event_errors(raw_event: Column, fields: Column, event: Column) -> list[Column]:
    is_non_object = raw_event.isNotNull() & event.isNull()
    return [
        F.when(is_non_object, _error_struct("", "wrong_type")),
        *_field_errors(raw_event, fields, event, POSTED_EVENT),
    ]


def _coerce_number(value: Column, kind: DataType) -> Column:
    """Coerce a JSON value to a numeric type. Clients may also send numbers as booleans or numeric strings."""
    text = strict_json.as_string(value)
    is_numeric_string = text.rlike(_NUMERIC_STRING_PATTERN) & is_finite(
        text.try_cast("double")
    )
    parsed = F.when(is_numeric_string, strict_json.parse_number(text, kind))
    return F.coalesce(
        strict_json.as_number(value, kind),
        strict_json.as_type(value, BOOLEAN).cast(kind),
        parsed,
    )


def _field_errors(
    raw_event: Column,
    raw_fields: Column,
    typed_fields: Column,
    schema: StructType,
    prefix: str = "",
) -> Iterator[Column]:
    """Yield each field's validation error, or null. Only a field whose typed value is null can have an error."""
    for field in schema:
        path = prefix + field.name
        value = raw_fields[field.name]
        if isinstance(field.dataType, StructType):
            yield from _field_errors(
                raw_event, value, typed_fields[field.name], field.dataType, f"{path}."
            )
            value = F.try_variant_get(raw_event, f"$.{path}", "variant")
        is_present = (
            value.isNotNull()
            if path in NON_NULL_FIELDS
            else value.isNotNull() & ~F.is_variant_null(value)
        )
        error = F.when(is_present, _error_struct(path, "wrong_type"))
        if path in REQUIRED_FIELDS:
            error = error.when(raw_fields.isNotNull(), _error_struct(path, "missing"))
        yield F.when(typed_fields[field.name].isNull(), error)


def _error_struct(field: str, problem: str) -> Column:
    return F.struct(F.lit(field).alias("field"), F.lit(problem).alias("problem"))
