"""Row-by-row Python reference implementations of the JSON rules, used to verify the Spark results."""

from __future__ import annotations

import json
import math
import re
from datetime import datetime, timedelta
from typing import Any

from fleetsignals.schemas import EVENT
from tests.support.rows import EPOCH, Record, read_rows

INVALID = object()
TEXT_FIELDS = ("vehicle_id", "event_id", "event_time")
NESTED_FIELDS = {
    "accel": ("x", "y", "z"),
    "gps": ("lat", "lon", "heading", "altitude_m"),
}
REQUIRED_FIELDS = {
    "vehicle_id",
    "speed_kmph",
    "engine_load_pct",
    "accel.x",
    "accel.y",
    "accel.z",
    "gps.lat",
    "gps.lon",
}
SEVERITY_ICONS = {"LOW": "🟢", "MEDIUM": "🟡", "HIGH": "🟠", "CRITICAL": "🔴"}


def parse_json(text: str | bytes | None) -> Any:
    """Strictly parse ``text`` as a single JSON value, returning ``INVALID`` on failure."""

    def reject_duplicate_keys(pairs: list[tuple[str, Any]]) -> dict:
        if len(dict(pairs)) < len(pairs):
            raise ValueError("repeated key")
        return dict(pairs)

    try:
        text = text.decode() if isinstance(text, bytes) else text
        return json.loads(
            text, object_pairs_hook=reject_duplicate_keys, parse_constant=int
        )
    except (TypeError, ValueError):
        return INVALID


def string(value: Any) -> str | None:
    return value if isinstance(value, str) else None


def as_string_list(value: Any) -> list[str] | None:
    return (
        value
        if isinstance(value, list) and all(isinstance(item, str) for item in value)
        else None
    )


def number(value: Any) -> float | None:
    return (
        float(value) if type(value) in (int, float) and math.isfinite(value) else None
    )


def as_integer(value: Any, bits: int) -> int | None:
    is_representable = (
        number(value) is not None
        and value == int(value)
        and -(2 ** (bits - 1)) <= value < 2 ** (bits - 1)
    )
    return int(value) if is_representable else None


def parse_timestamp(value: Any) -> datetime | None:
    match = re.fullmatch(
        r"(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d)(?:\.(\d+))?(Z|[+-]\d\d:\d\d)",
        string(value) or "",
    )
    try:
        return datetime.strptime(
            f"{match[1]}.{(match[2] or '0')[:3]}{match[3]}", "%Y-%m-%dT%H:%M:%S.%f%z"
        )
    except (TypeError, ValueError):
        return None


def validate_event(raw_event: Any) -> tuple[Record, list[tuple[str, str]]]:
    """Return the event as it would be published, along with its validation errors."""
    if not isinstance(raw_event, dict):
        return {}, [("", "wrong_type")]
    errors = []

    def coerce_field(name: str, value: Any) -> Any:
        if name in TEXT_FIELDS:
            return string(value)
        if name == "dtc_codes":
            return as_string_list(value)
        if name in NESTED_FIELDS:
            return (
                validate_fields(value, NESTED_FIELDS[name], f"{name}.")
                if isinstance(value, dict)
                else None
            )
        if isinstance(value, bool):
            value = int(value)
        elif isinstance(value, str) and value.strip() == value.strip(" "):
            value = parse_json(value)
        return as_integer(value, 64) if name == "engine_rpm" else number(value)

    def validate_fields(
        fields: dict, names: tuple[str, ...], prefix: str = ""
    ) -> Record:
        coerced = {name: coerce_field(name, fields.get(name)) for name in names}
        for name, path in (
            (name, prefix + name) for name in names if coerced[name] is None
        ):
            if name not in fields:
                errors.extend([(path, "missing")] * (path in REQUIRED_FIELDS))
            elif (
                fields[name] is not None
                or path in REQUIRED_FIELDS
                or path == "dtc_codes"
            ):
                errors.append((path, "wrong_type"))
        return coerced

    event = validate_fields(raw_event, tuple(EVENT.names))
    return {**raw_event, **event, "dtc_codes": event["dtc_codes"] or []}, errors


def validate_requests(data_dir: str) -> list[Record]:
    """Return requests with ``accepted`` and ``events``, a list of (event, errors) or None for an invalid body."""
    requests = read_rows(data_dir, "ingest_requests")
    for request in requests:
        body = parse_json(request["body"])
        raw_events = (
            [body]
            if isinstance(body, dict)
            else body if isinstance(body, list) else None
        )
        request["events"] = (
            None
            if raw_events is None
            else [validate_event(event) for event in raw_events]
        )
        request["accepted"] = raw_events is not None and not any(
            errors for _, errors in request["events"]
        )
    return requests


def read_accepted_events(data_dir: str) -> list[tuple[Record, int, Record]]:
    """Return (request, position, event) for every event in the accepted requests."""
    accepted = [
        request for request in validate_requests(data_dir) if request["accepted"]
    ]
    return [
        (request, pos, event)
        for request in accepted
        for pos, (event, _) in enumerate(request["events"])
    ]


def read_parseable_records(data_dir: str, table: str) -> list[tuple[Record, dict]]:
    """Deduplicate by ``record_id`` and return (metadata, payload) for each record whose value is a JSON object."""
    records_by_id = {
        record["record_id"]: record for record in read_rows(data_dir, table)
    }
    parsed = [
        (record, parse_json(record["record_value"]))
        for record in records_by_id.values()
    ]
    return [
        (
            {"record_id": record["record_id"], "ingest_time": record["ingest_time"]},
            value,
        )
        for record, value in parsed
        if isinstance(value, dict)
    ]


def as_dict(value: Any) -> dict:
    return value if isinstance(value, dict) else {}


def decode_telemetry(data_dir: str) -> list[Record]:
    return [
        {
            **metadata,
            **{name: number(value.get(name)) for name in EVENT.names},
            **{name: string(value.get(name)) for name in TEXT_FIELDS},
            **{
                name: {
                    subfield: number(as_dict(value.get(name)).get(subfield))
                    for subfield in subfields
                }
                for name, subfields in NESTED_FIELDS.items()
            },
            "event_time": parse_timestamp(value.get("event_time")),
            "engine_rpm": as_integer(value.get("engine_rpm"), 32),
            "dtc_codes": as_string_list(value.get("dtc_codes")),
        }
        for metadata, value in read_parseable_records(data_dir, "telemetry_records")
    ]


def normalize_payloads(data_dir: str) -> list[Record]:
    rows = []
    for metadata, value in read_parseable_records(data_dir, "device_records"):
        metrics = as_dict(value.get("metrics"))
        location = as_dict(value.get("location"))
        try:
            event_time = EPOCH + timedelta(
                milliseconds=as_integer(value.get("timestamp"), 64)
            )
        except (TypeError, OverflowError):
            event_time = None
        ignition = value.get("ignition_status")
        rows.append(
            {
                **metadata,
                "vehicle_id": string(value.get("vin")),
                "device_id": string(value.get("device_id")),
                "ignition_status": ignition if isinstance(ignition, bool) else None,
                "event_time": event_time,
                "speed_kmph": number(metrics.get("vehicle_speed_kmh")),
                "engine_rpm": as_integer(metrics.get("engine_rpm"), 32),
                "engine_load_pct": number(metrics.get("engine_load_percentage")),
                "coolant_temp_c": number(metrics.get("coolant_temp_celsius")),
                "fuel_level_pct": number(metrics.get("fuel_level_percentage")),
                "battery_voltage": number(metrics.get("battery_voltage")),
                "maf_gps": number(metrics.get("mass_air_flow_g_s")),
                "gps": {
                    "lat": number(location.get("latitude")),
                    "lon": number(location.get("longitude")),
                    "heading": number(location.get("heading_degrees")),
                },
                "accel": {
                    axis: number(
                        as_dict(value.get("accelerometer")).get(f"{axis}_axis")
                    )
                    for axis in "xyz"
                },
                "dtc_codes": as_string_list(
                    as_dict(value.get("diagnostics")).get("active_dtcs")
                ),
            }
        )
    return rows


def flatten_record(row: Record) -> Record:
    scalars = {
        name: value
        for name, value in row.items()
        if name not in (*NESTED_FIELDS, "dtc_codes")
    }
    nested = {
        f"{name}_{subfield}": value
        for name in NESTED_FIELDS
        for subfield, value in row[name].items()
    }
    return {
        **scalars,
        **nested,
        "dtc_text": None if row["dtc_codes"] is None else ",".join(row["dtc_codes"]),
    }


def format_alert(kind: str, vehicle_id: Any, model_response: Any) -> Record:
    """Build the alert feed columns for a parseable alert."""
    parsed_response = (
        parse_json(model_response)
        if isinstance(model_response, str)
        else model_response
    )
    fields = (
        {"explanation": model_response}
        if parsed_response is INVALID
        else as_dict(parsed_response)
    )
    vehicle_id = vehicle_id if isinstance(vehicle_id, str) else "?"
    severity = (string(fields.get("severity")) or "?").upper()
    explanation = string(fields.get("explanation")) or ""
    action = string(fields.get("recommended_action")) or ""
    lines = [
        f"{SEVERITY_ICONS.get(severity, '⚪')} [{kind}] {vehicle_id}  severity={severity}"
    ]
    lines += [
        f"    {label:<8}{text}"
        for label, text in (("why:", explanation), ("action:", action))
        if text
    ]
    return {
        "kind": kind,
        "vehicle_id": vehicle_id,
        "severity": severity,
        "explanation": explanation,
        "recommended_action": action,
        "message": "\n".join(lines),
    }


def feed(data_dir: str) -> list[Record]:
    """Return the alert feed in ingestion order, including duplicates, with each parsed JSON object in ``value``."""
    rows = []
    for record in read_rows(data_dir, "alert_records"):
        kind = "CRASH" if record["topic"] == "crash_alerts" else "ENGINE"
        value = parse_json(record["record_value"])
        unparseable = not isinstance(value, dict)
        value = as_dict(value)
        row = format_alert(kind, value.get("vehicle_id"), value.get("alert_json"))
        if unparseable:
            row = {
                **dict.fromkeys(row),
                "kind": kind,
                "message": f"[{kind}] (unparseable)",
            }
        alert_time = parse_timestamp(
            value.get("signal_time" if kind == "CRASH" else "window_end")
        )
        rows.append(
            {
                **record,
                **row,
                "unparseable": unparseable,
                "alert_time": alert_time,
                "value": value,
            }
        )
    return sorted(rows, key=lambda row: (row["ingest_time"], row["record_id"]))


def deduplicate_feed(data_dir: str) -> list[Record]:
    return list({row["record_id"]: row for row in feed(data_dir)}.values())
