"""Encoding and decoding of the telemetry wire format: one UTF-8 JSON object per keyed record."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetsignals.functions import strict_json
from fleetsignals.functions.evaluation import bind, with_computed
from fleetsignals.schemas import (
    EVENT,
    KEY_AND_VALUE,
    LOG_POSITION,
    RECORDS,
    event_fields,
    struct,
)
from fleetsignals.sources.paths import SharedPath
from fleetsignals.sources.tables import AppendTable
from fleetsignals.sources.topics import keyed_record
from fleetsignals.sources.workspace import cached
from fleetsignals.streaming.redeliveries import RedeliveryDeduplicator


def decoded_schema(fields: Collection[str] = tuple(EVENT.names)) -> StructType:
    """Return the schema of decoded records: the log position plus the given declared fields."""
    return struct(LOG_POSITION, event_fields(fields))


def decode(records: DataFrame, schema: StructType = EVENT) -> DataFrame:
    """Parse each record's value into a ``payload`` struct, which is null unless the value is one valid JSON object.

    Fields that are missing, have the wrong JSON type or overflow their column type are null. The raw key and value are
    retained only for malformed records.
    """
    return build_decoder(schema)(records)


def build_decoder(schema: StructType) -> Callable[[DataFrame], DataFrame]:
    """Return a ``decode`` function whose large expressions are built once and reused across micro-batches."""
    fields = strict_json.parse(
        strict_json.decode_utf8(F.col("record_value")),
        strict_json.to_variant_schema(schema),
    )
    payload = F.col("payload")
    columns = {
        "payload": strict_json.as_type(payload, schema),
        **{name: F.when(payload.isNull(), F.col(name)) for name in KEY_AND_VALUE.names},
    }
    return lambda records: with_computed(records, "payload", fields).withColumns(
        columns
    )


def select_valid_records(decoded: DataFrame) -> DataFrame:
    """Return the successfully decoded records, with the payload fields as top-level columns."""
    position_columns = [
        name
        for name in decoded.columns
        if name not in ("payload", *KEY_AND_VALUE.names)
    ]
    return decoded.filter(F.isnotnull("payload")).select(*position_columns, "payload.*")


def select_malformed_records(decoded: DataFrame) -> DataFrame:
    """Return the records that failed to decode, in their raw form."""
    return decoded.filter(F.isnull("payload")).drop("payload")


class RecordIngestor:
    """Deduplicates a stream, writing valid records to ``telemetry`` and raw malformed records to ``quarantine``.

    The ``telemetry`` table uses ``schema``, and by default records are decoded with its declared fields. For other
    formats, pass a ``payload`` schema and a ``to_readings`` function that converts the decoded rows.
    """

    def __init__(
        self,
        folder: SharedPath,
        schema: StructType = decoded_schema(),
        payload: StructType | None = None,
        to_readings: Callable[[DataFrame], DataFrame] = lambda payloads: payloads,
    ) -> None:
        self.telemetry = AppendTable(folder / "vehicle_telemetry", schema)
        self.quarantine = AppendTable(folder / "quarantine", RECORDS)
        self._redeliveries = RedeliveryDeduplicator(folder)
        self._decode = build_decoder(payload or event_fields(schema.names))
        self._to_readings = to_readings

    def store(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Write one micro-batch idempotently and return its readings."""
        with cached(
            self._decode(self._redeliveries.first_deliveries(batch, batch_id))
        ) as decoded:
            self.telemetry.append(
                self._to_readings(select_valid_records(decoded)), batch_id
            )
            self.quarantine.append(select_malformed_records(decoded), batch_id)
        return self.telemetry.read(batch_id)


def undeclared_text(event: Column) -> Column:
    """Serialize the fields of a JSON object that are not in the telemetry schema to a JSON string."""
    return F.to_json(
        strict_json.omit_fields(event.try_cast(strict_json.ANY_OBJECT), EVENT.names)
    )


def encode(telemetry: DataFrame) -> DataFrame:
    """Serialize stored telemetry to records keyed by vehicle.

    Every declared field is written, including nulls, and non-finite numbers become null because JSON cannot represent
    them. Fields in ``extras`` are merged into the top level unless they collide with a declared field.
    """

    def serialize_extras(fields: Column) -> Column:
        undeclared = strict_json.omit_fields(fields, EVENT.names)
        is_unchanged = fields.isNotNull() & (F.size(undeclared) == F.size(fields))
        rewritten = strict_json.rewrite_preserving_numbers(
            F.col("extras"), lambda value: F.array(undeclared_text(value))
        )
        return F.when(is_unchanged, F.col("extras")).when(
            fields.isNotNull(), rewritten[0]
        )

    event = strict_json.nullify_non_finite(F.struct(*EVENT.names), EVENT)
    extras = bind(
        strict_json.parse(F.col("extras"), strict_json.ANY_OBJECT), serialize_extras
    )
    value = strict_json.serialize_object(event, extras)
    return telemetry.select(
        *LOG_POSITION.names, *keyed_record(F.col("vehicle_id"), value)
    )


def flatten(telemetry: DataFrame) -> DataFrame:
    """Flatten structs to scalar columns (``accel_x``, ``gps_lat``, etc.) and join trouble codes into ``dtc_text``."""
    columns = []
    for field in telemetry.schema:
        if isinstance(field.dataType, StructType):
            columns += [
                F.col(field.name)[child].alias(f"{field.name}_{child}")
                for child in field.dataType.names
            ]
        elif field.name == "dtc_codes":
            columns.append(F.array_join("dtc_codes", ",").alias("dtc_text"))
        else:
            columns.append(F.col(field.name))
    return telemetry.select(*columns)
