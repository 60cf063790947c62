"""Explicit schemas for the input and intermediate tables. Schema inference is never used."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampType()


def struct(*bases: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``bases``, followed by ``fields`` as nullable fields."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


# The sixteen declared fields of a telemetry event.
EVENT = struct(
    vehicle_id=STRING,
    event_id=STRING,
    event_time=TIMESTAMP,
    speed_kmph=DOUBLE,
    engine_rpm=INT,
    engine_load_pct=DOUBLE,
    throttle_pct=DOUBLE,
    coolant_temp_c=DOUBLE,
    intake_air_temp_c=DOUBLE,
    maf_gps=DOUBLE,
    fuel_level_pct=DOUBLE,
    battery_voltage=DOUBLE,
    odometer_km=DOUBLE,
    dtc_codes=ArrayType(STRING),
    accel=struct(x=DOUBLE, y=DOUBLE, z=DOUBLE),
    gps=struct(lat=DOUBLE, lon=DOUBLE, heading=DOUBLE, altitude_m=DOUBLE),
)

# The nested payload sent by plug-in dongles; its timestamp is in epoch milliseconds.
DEVICE_PAYLOAD = struct(
    device_id=STRING,
    vin=STRING,
    timestamp=BIGINT,
    ignition_status=BOOLEAN,
    metrics=struct(
        engine_rpm=INT,
        vehicle_speed_kmh=DOUBLE,
        coolant_temp_celsius=DOUBLE,
        engine_load_percentage=DOUBLE,
        fuel_level_percentage=DOUBLE,
        battery_voltage=DOUBLE,
        mass_air_flow_g_s=DOUBLE,
    ),
    location=struct(
        latitude=DOUBLE, longitude=DOUBLE, gps_speed_kmh=DOUBLE, heading_degrees=DOUBLE
    ),
    accelerometer=struct(x_axis=DOUBLE, y_axis=DOUBLE, z_axis=DOUBLE),
    diagnostics=struct(dtc_count=INT, active_dtcs=ArrayType(STRING)),
)

LOG_POSITION = struct(record_id=BIGINT, ingest_time=TIMESTAMP)
REQUEST_POSITION = struct(request_id=BIGINT, pos=INT, ingest_time=TIMESTAMP)
KEY_AND_VALUE = struct(record_key=BINARY, record_value=BINARY)

TELEMETRY = struct(LOG_POSITION, EVENT, extras=STRING)
REQUESTS = struct(request_id=BIGINT, ingest_time=TIMESTAMP, body=STRING)
RECORDS = struct(LOG_POSITION, KEY_AND_VALUE)
POSTED_RECORDS = struct(REQUEST_POSITION, KEY_AND_VALUE)
ALERT_RECORDS = struct(LOG_POSITION, topic=STRING, record_value=BINARY)

CRASH_REVIEWS = struct(
    review_id=BIGINT,
    vehicle_id=STRING,
    occurred_at=TIMESTAMP,
    reviewed_at=TIMESTAMP,
    confirmed=BOOLEAN,
)
ENGINE_INSPECTIONS = struct(
    inspection_id=BIGINT, vehicle_id=STRING, inspected_at=TIMESTAMP, fault_found=BOOLEAN
)
DETECTOR_SETTINGS = struct(
    setting_id=BIGINT,
    setting_name=STRING,
    min_drop_kmph=DOUBLE,
    min_accel=DOUBLE,
    max_gap_ms=INT,
    window_seconds=INT,
    max_stddev=DOUBLE,
    max_range=DOUBLE,
)

CRASH_SIGNALS = struct(
    vehicle_id=STRING,
    signal_time=TIMESTAMP,
    speed_kmph=DOUBLE,
    prev_speed=DOUBLE,
    speed_delta=DOUBLE,
    accel_mag=DOUBLE,
    reason=STRING,
)
# A crash signal together with the ID of the reading that raised it.
CRASH_HISTORY = struct(struct(record_id=BIGINT), CRASH_SIGNALS)
ENGINE_SIGNALS = struct(
    vehicle_id=STRING,
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    avg_load=DOUBLE,
    stddev_load=DOUBLE,
    load_range=DOUBLE,
    reason=STRING,
)
CRASH_ALERTS = struct(vehicle_id=STRING, signal_time=TIMESTAMP, alert_json=STRING)
ENGINE_ALERTS = struct(vehicle_id=STRING, window_end=TIMESTAMP, alert_json=STRING)


def event_fields(names: Collection[str]) -> StructType:
    """Return the event schema restricted to the fields in ``names``."""
    return StructType([field for field in EVENT if field.name in names])
