"""Map dongle payloads to the common telemetry schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetsignals.functions.strict_json import serialize_object
from fleetsignals.functions.times import from_epoch_millis
from fleetsignals.ingest.records import RecordIngestor, decode, flatten
from fleetsignals.operators.duplicates import deduplicate_records
from fleetsignals.schemas import (
    BOOLEAN,
    DEVICE_PAYLOAD,
    DOUBLE,
    LOG_POSITION,
    STRING,
    TELEMETRY,
    struct,
)
from fleetsignals.sources.paths import SharedPath

# Maps each telemetry sensor column to its metric name in the dongle payload.
COLUMN_TO_METRIC = {
    "speed_kmph": "vehicle_speed_kmh",
    "engine_rpm": "engine_rpm",
    "engine_load_pct": "engine_load_percentage",
    "coolant_temp_c": "coolant_temp_celsius",
    "fuel_level_pct": "fuel_level_percentage",
    "battery_voltage": "battery_voltage",
    "maf_gps": "mass_air_flow_g_s",
}
# Dongle fields that are not in the telemetry schema and are stored in ``extras``.
DEVICE_EXTRAS = struct(device_id=STRING, ignition_status=BOOLEAN, gps_speed_kmh=DOUBLE)


def decode_payloads(records_df: DataFrame) -> DataFrame:
    """Deduplicate redelivered records from the dongle topic and decode their payloads."""
    return decode(deduplicate_records(records_df), DEVICE_PAYLOAD)


def to_telemetry(payloads: DataFrame) -> DataFrame:
    """Map successfully decoded payloads to the telemetry schema. Columns that dongles do not report are null."""
    accel = F.struct(
        "accelerometer.x_axis", "accelerometer.y_axis", "accelerometer.z_axis"
    )
    gps = F.struct(
        "location.latitude",
        "location.longitude",
        "location.heading_degrees",
        F.lit(None),
    )
    column_mapping = {
        "record_id": F.col("record_id"),
        "ingest_time": F.col("ingest_time"),
        "vehicle_id": F.col("vin"),
        "event_time": from_epoch_millis(F.col("timestamp")),
        **{
            column: F.col("metrics")[metric]
            for column, metric in COLUMN_TO_METRIC.items()
        },
        "dtc_codes": F.col("diagnostics.active_dtcs"),
        "accel": F.when(F.isnotnull("accelerometer"), accel),
        "gps": F.when(F.isnotnull("location"), gps),
        "extras": serialize_object(
            F.struct("device_id", "ignition_status", "location.gps_speed_kmh")
        ),
    }
    return payloads.select(
        *[
            column_mapping.get(field.name, F.lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in TELEMETRY
        ]
    )


def build_device_ingestor(base_path: SharedPath) -> RecordIngestor:
    """Build an ingestor that stores each streamed payload exactly once as a telemetry reading."""
    return RecordIngestor(base_path, TELEMETRY, DEVICE_PAYLOAD, to_telemetry)


def flatten_device_telemetry(telemetry: DataFrame) -> DataFrame:
    """Flatten the dongle-reported fields to scalar columns, with ``dtc_count`` taken from the original code array."""
    extras = F.from_json("extras", DEVICE_EXTRAS)
    return flatten(telemetry.withColumn("dtc_count", F.array_size("dtc_codes"))).select(
        *LOG_POSITION.names,
        "vehicle_id",
        extras["device_id"].alias("device_id"),
        extras["ignition_status"].alias("ignition_status"),
        "event_time",
        *COLUMN_TO_METRIC,
        *[f"gps_{field}" for field in ("lat", "lon", "heading")],
        *[f"accel_{axis}" for axis in ("x", "y", "z")],
        "dtc_text",
        "dtc_count",
    )
