"""Generate a small fleet dataset of edge cases.

All data is synthetic, including the malformed JSON and the model responses. Readings have tied timestamps, fall exactly
on thresholds and time slice boundaries, and cross midnight, a pole and the antimeridian. The data is skewed: one vehicle
produces a third of the readings.
"""

from __future__ import annotations

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any

from fleetsignals.schemas import EVENT
from tests.support.rows import EPOCH, Record, timestamp_at, write_tables

VEHICLES = ["busy"] * 5 + [
    None,
    "",
    "a",
    "A",
    " a",
    "ü‐1",
    "?",
    "😀",
    "x speed_delta=-99.0 accel_mag=99.0 reason=R",
]
GAPS_MS = [
    0,
    0,
    0.001,
    250,
    500,
    1000,
    1000,
    1000,
    1000,
    1999.999,
    2000,
    2000.001,
    3000,
    5000,
    10_000,
]
PAUSES_MS = [30_000, 30_001, 55_000, 58_000, 60_000, 60_001, 300_000, 300_001]
LAGS_MS = [0] * 6 + [
    500,
    1500,
    1999,
    2000,
    2001,
    -1500,
    -2000,
    -2001,
    9000,
    61_000,
    86_400_000,
    172_800_000,
]
PLACES = [(48.0, 11.0), (0.0, 180.0), (90.0, 0.0), (0.0, 0.0)]
INVALID_NUMBERS = [None, math.nan, math.inf, -math.inf]
DTC_CODES = ["P1", "p1", " P2 ", "P3", "ß4", "", None, "\tP5"]

EDGE_CASE_JSON = [
    *(
        "null",
        "true",
        "false",
        "[]",
        "{}",
        '["P1",null]',
        '["a","b"]',
        "[1]",
        '""',
        '"text"',
    ),
    *(
        "0",
        "-0.0",
        "7",
        "2.5",
        "3.0",
        "1e3",
        "1E-30",
        "1e999",
        "2147483648",
        "9223372036854775807",
    ),
    *(
        "9223372036854775808",
        "-9223372036854775808",
        "123456789012345678901234567890123456789012345",
    ),
    *(
        "-62135596800000",
        "-62135596800001",
        "253402300799999",
        "253402300800000",
        '"1500-03-01T00:00:00+01:00"',
    ),
    *(
        '"12"',
        '" 1.5e2 "',
        '"1e999"',
        '"NaN"',
        '"0x10"',
        '"1d"',
        '"+1"',
        '"01"',
        '"1."',
        '"1,5"',
        '"true"',
        '"1\\n"',
    ),
    *(
        '{"x":1,"y":"2","z":true,"w":0}',
        '{"x":1,"y":null}',
        '{"lat":1,"lon":2,"heading":"NE"}',
        '{"lon":1}',
    ),
    *(
        '"2026-02-30T00:00:00Z"',
        '"2026-01-01T00:00:00"',
        '"2026-01-01 00:00:00Z"',
        '"0000-01-01T00:00:00Z"',
    ),
    *(
        '"1969-12-31T23:59:59.9999999999Z"',
        '"2026-03-08T02:30:00.5-03:30"',
        '"2026-01-01T24:00:00Z"',
    ),
]
EXTRAS_JSON = [
    '{"gear":3,"gps":1,"a":{"b":null}}',
    '{"a":1} x',
    "{}",
    " { } ",
    "[1]",
    '\n{ "huge": 1e999, "": "\\ud800" } ',
]
EXTRA_FIELD_NAMES = ["gear", "Speed_Kmph", "cab.temp", "außen", "", 'qu"ote']
MODEL_RESPONSES = [
    *(
        json.dumps(
            {"severity": severity, "explanation": "why", "recommended_action": "act"}
        )
        for severity in ["LOW", "MEDIUM", "HIGH", "CRITICAL"] * 4
        + ["low", " HIGH", "straße", "", None, 3]
    ),
    *(
        ' {"severity":"HIGH","explanation":"","recommended_action":"a"}\n',
        '{"severity":"LOW"}',
        "{}",
    ),
    *(
        '{"severity":"LOW","explanation":1,"recommended_action":"a"}',
        '{"severity":"LOW","severity":"HIGH"}',
    ),
    *(
        '```json\n{"severity":"LOW"}\n```',
        '{"severity":"LOW"} done',
        '{"severity":"LOW"}] x',
        "100% sure",
    ),
    *(
        "",
        " ",
        "null",
        "17",
        '"HIGH"',
        "[1]",
        "NaN",
        None,
        5,
        {"severity": "high", "explanation": "nested"},
    ),
]


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> str:
    """Write all input tables to ``output_dir``."""
    rng = random.Random(seed)
    telemetry = _readings(rng, bursts=60)
    return write_tables(
        output_dir,
        vehicle_telemetry=telemetry,
        ingest_requests=_generate_requests(rng),
        telemetry_records=_records(
            rng, [(row, _generate_event_json(rng, row)) for row in _readings(rng, 25)]
        ),
        device_records=_records(
            rng, [(row, _generate_payload_json(rng, row)) for row in _readings(rng, 25)]
        ),
        alert_records=_generate_alerts(rng, telemetry),
        crash_reviews=_generate_reviews(rng, telemetry),
        engine_inspections=_generate_inspections(rng, telemetry),
        detector_settings=_settings(),
    )


def _readings(rng: random.Random, bursts: int) -> list[Record]:
    rows = [row for _ in range(bursts) for row in _generate_burst(rng)]
    rows += _generate_pile_ups(rng, rows[0])
    rows += [
        {**row, "ingest_time": row["ingest_time"] + _random_duration(rng, LAGS_MS[:9])}
        for row in rng.sample(rows, 30)
    ]
    rng.shuffle(rows)
    return [{**row, "record_id": record_id} for record_id, row in enumerate(rows, -20)]


def _generate_burst(rng: random.Random) -> list[Record]:
    def maybe_corrupt(value: float) -> float | None:
        return value if rng.random() > 0.06 else rng.choice(INVALID_NUMBERS)

    vehicle_id, (lat, lon), has_constant_load = (
        rng.choice(VEHICLES),
        rng.choice(PLACES),
        rng.random() < 0.3,
    )
    ingest_time = timestamp_at(
        rng.choice([0, 0, 0, 1, 4, 9]) * 86_400_000 + rng.randrange(-12, 4) * 10_000
    )
    dtc_codes, rows = [], []
    for _ in range(rng.randrange(1, 70)):
        ingest_time += _random_duration(
            rng, GAPS_MS if rng.random() > 0.06 else PAUSES_MS
        )
        if rng.random() < 0.15:
            dtc_codes = rng.choices(DTC_CODES, k=rng.randrange(5))
        lat_offset = rng.randrange(-8, 9) * 0.0004
        lon_offset = rng.randrange(-8, 9) * (20 if lat == 90 else 0.0004)
        gps_fix = {
            "lat": maybe_corrupt(lat + lat_offset),
            "lon": (lon + lon_offset + 180) % 360 - 180,
            "heading": maybe_corrupt(400.0),
        }
        accel = dict(
            zip(
                "xyz",
                rng.choice([(0, 0, 1)] * 12 + [(15, 20, 0), (0, 0, 30), (0, 0, 24.9)]),
            )
        )
        rows.append(
            {
                "ingest_time": ingest_time,
                "vehicle_id": vehicle_id,
                "event_id": rng.choice(
                    [None, "", *(f"e{rng.randrange(300)}" for _ in range(6))]
                ),
                "event_time": rng.choice(
                    [ingest_time - _random_duration(rng, LAGS_MS)] * 20
                    + [None, EPOCH - _random_duration(rng, GAPS_MS)]
                ),
                "speed_kmph": maybe_corrupt(
                    rng.choice([0, 0, 24.1, 40, 60, 64.1, 80, 80, 80, 80, 100, -5])
                ),
                "engine_rpm": rng.choice([None, 0, 800, 2500, 3100, 65535]),
                "engine_load_pct": maybe_corrupt(
                    0.1
                    if has_constant_load
                    else rng.choice([40, 55, 55, 70, 35, 75, 127.5, 1 / 3])
                ),
                **{
                    name: maybe_corrupt(rng.randrange(-5, 1100) / 10)
                    for name in EVENT.names[6:13]
                },
                "dtc_codes": dtc_codes if rng.random() > 0.1 else None,
                "accel": (
                    {**accel, "y": maybe_corrupt(accel["y"])}
                    if rng.random() > 0.05
                    else None
                ),
                "gps": gps_fix if rng.random() > 0.2 else None,
                "extras": rng.choice([None] * 5 + EXTRAS_JSON),
            }
        )
    return rows


def _generate_pile_ups(rng: random.Random, template: Record) -> list[Record]:
    """Generate multi-vehicle crash readings around midnight, across the antimeridian and near a pole."""
    coordinates = [
        (10.0, 179.9999),
        (10.0, -179.9999),
        (10.0, 180.0),
        (89.9999, 0.0),
        (89.9999, 170.0),
        (90.0, -60.0),
    ]
    return [
        {
            **template,
            "vehicle_id": f"piled {vehicle_index}",
            "ingest_time": timestamp_at(start_ms + 1000 * step),
            "accel": {"x": 0.0, "y": 0.0, "z": 40.0},
            "gps": {"lat": lat, "lon": lon},
        }
        for vehicle_index, (lat, lon) in enumerate(coordinates * 2)
        for start_ms in [rng.choice([-7000, -2000, -1000, 3000])]
        for step in range(3)
    ]


def _random_duration(rng: random.Random, choices_ms: list[float]) -> timedelta:
    return timedelta(milliseconds=rng.choice(choices_ms))


def _generate_object_json(
    rng: random.Random, fields: dict[str, Any], edge_case_rate: float
) -> str:
    """Serialize ``fields`` to JSON, replacing about ``edge_case_rate`` of them with edge cases and omitting a few."""

    def serialize(value: Any) -> str:
        if rng.random() < edge_case_rate:
            return rng.choice(EDGE_CASE_JSON)
        if isinstance(value, dict):
            return _generate_object_json(rng, value, edge_case_rate)
        if isinstance(value, float) and not math.isfinite(value):
            return "0"
        return json.dumps(
            value.isoformat() if isinstance(value, datetime) else value,
            ensure_ascii=False,
        )

    entries = [
        f"{json.dumps(name)}: {serialize(value)}"
        for name, value in fields.items()
        if rng.random() > edge_case_rate / 4
    ]
    return "{" + ", ".join(entries) + "}"


def _generate_event_json(
    rng: random.Random, row: Record, edge_case_rate: float = 0.06
) -> str:
    extras = {
        name: rng.choice([1, "N", None, [1], {"k": True}, False])
        for name in EXTRA_FIELD_NAMES
        if rng.random() < 0.1
    }
    return _generate_object_json(
        rng, {**{name: row[name] for name in EVENT.names}, **extras}, edge_case_rate
    )


def _generate_payload_json(rng: random.Random, row: Record) -> str:
    payload = {
        "device_id": rng.choice(
            [None, "", f"{row['vehicle_id']}"[-1:].lower(), f"own {row['vehicle_id']}"]
        ),
        "vin": row["vehicle_id"],
        "timestamp": row["event_time"]
        and (row["event_time"] - EPOCH) // timedelta(milliseconds=1),
        "ignition_status": rng.random() < 0.9,
        "metrics": {
            "engine_rpm": row["engine_rpm"],
            "vehicle_speed_kmh": row["speed_kmph"],
            "coolant_temp_celsius": row["coolant_temp_c"],
            "engine_load_percentage": row["engine_load_pct"],
            "fuel_level_percentage": row["fuel_level_pct"],
            "battery_voltage": row["battery_voltage"],
            "mass_air_flow_g_s": row["maf_gps"],
        },
        "location": row["gps"]
        and dict(
            zip(("latitude", "longitude", "heading_degrees"), row["gps"].values())
        ),
        "accelerometer": row["accel"]
        and {f"{axis}_axis": value for axis, value in row["accel"].items()},
        "diagnostics": {"dtc_count": 99, "active_dtcs": row["dtc_codes"]},
    }
    return _generate_object_json(rng, payload, 0.04)


def _maybe_corrupt_json(rng: random.Random, text: str) -> str | None:
    """Return ``text`` with optional whitespace padding or, occasionally, a null, malformed or non-object payload."""
    if rng.random() > 0.08:
        return rng.choice(["", " \n"]) + text + rng.choice(["", "\t"])
    suffixes = [" x", "]", "}", ",1", ",1]", text]
    invalid_payloads = [
        None,
        "",
        "7",
        '"s"',
        "null",
        "[]",
        f"[[{text}]]",
        '{"a":NaN}',
        '{"a":{"b":1,"b":2}}',
        "{'a':1}",
    ]
    return rng.choice(
        [
            text[:-1],
            "\ufeff" + text,
            *(text + suffix for suffix in suffixes),
            *invalid_payloads,
        ]
    )


def _records(rng: random.Random, messages: list[tuple[Record, str]]) -> list[Record]:
    records = []
    for row, text in messages:
        value = _maybe_corrupt_json(rng, text)
        value_bytes = (
            b'{"vehicle_id":"\xff"}'
            if rng.random() < 0.01
            else None if value is None else value.encode()
        )
        records.append({**row, "record_key": b"unused", "record_value": value_bytes})
    return records + rng.choices(records, k=40)


def _generate_requests(rng: random.Random) -> list[Record]:
    rows = sorted(_readings(rng, 40), key=lambda row: row["ingest_time"])
    for row in rows:
        row["dtc_codes"] = [code for code in row["dtc_codes"] or [] if code is not None]
    request_ids = rng.sample(range(10_000), len(rows))
    requests = []
    while rows:
        batch = [rows.pop() for _ in range(min(len(rows), rng.choice([1, 1, 2, 4])))]
        events = ",".join(
            _generate_event_json(rng, row, rng.choice([0, 0, 0.15])) for row in batch
        )
        body = events if len(batch) == 1 and rng.random() < 0.7 else f"[{events}]"
        requests.append(
            {
                "request_id": request_ids.pop(),
                "ingest_time": batch[0]["ingest_time"],
                "body": _maybe_corrupt_json(rng, body),
            }
        )
    return requests


def _generate_alerts(rng: random.Random, telemetry: list[Record]) -> list[Record]:
    messages = []
    for record_id, row in enumerate(rng.choices(telemetry, k=1200)):
        topic = rng.choice(["crash_alerts"] * 5 + ["engine_alerts"] * 4 + ["other"])
        signal_time = row["ingest_time"]
        window_end = (
            signal_time
            - (signal_time - EPOCH) % timedelta(seconds=10)
            + timedelta(seconds=10)
        )
        fields = {
            "vehicle_id": row["vehicle_id"],
            "signal_time": signal_time,
            "window_end": window_end,
        }
        metadata = {
            "record_id": record_id,
            "ingest_time": signal_time + _random_duration(rng, LAGS_MS),
            "topic": topic,
        }
        messages.append(
            (
                metadata,
                _generate_object_json(
                    rng, {**fields, "alert_json": rng.choice(MODEL_RESPONSES)}, 0.04
                ),
            )
        )
    return _records(rng, messages)


def _generate_reviews(rng: random.Random, telemetry: list[Record]) -> list[Record]:
    return [
        {
            "review_id": review_id,
            "vehicle_id": row["vehicle_id"],
            "occurred_at": rng.choice(
                [row["ingest_time"] + _random_duration(rng, [0, 0, 5000, -5000, 5001])]
                * 9
                + [None]
            ),
            "reviewed_at": timestamp_at(rng.randrange(3)),
            "confirmed": rng.choice([True, True, False, False, None]),
        }
        for review_id, row in enumerate(rng.choices(telemetry[:200], k=300), -7)
    ]


def _generate_inspections(rng: random.Random, telemetry: list[Record]) -> list[Record]:
    return [
        {
            "inspection_id": inspection_id,
            "vehicle_id": rng.choice([row["vehicle_id"]] * 9 + ["never heard"]),
            "inspected_at": row["ingest_time"] - _random_duration(rng, LAGS_MS),
            "fault_found": rng.choice([True, False, None]),
        }
        for inspection_id, row in enumerate(rng.choices(telemetry, k=80))
    ]


def _settings() -> list[Record]:
    columns = (
        "min_drop_kmph",
        "min_accel",
        "max_gap_ms",
        "window_seconds",
        "max_stddev",
        "max_range",
    )
    candidates = [
        (40, 25, 2000, 10, 15, 40),
        (40, 25, 2000, 10, 15, 40),
        (None, 25, 0, 7, None, 35),
        (20, math.nan, 300_000, 3600, math.inf, -1),
        (-math.inf, -math.inf, 2000, 5, -math.inf, math.nan),
        (0, 1, 1000, 60, 0, None),
        (40, 25, None, None, 15, 40),
        (40, 25, -1, 0, 15, 40),
    ]
    return [
        {"setting_id": setting_id, **dict(zip(columns, values))}
        for setting_id, values in enumerate(candidates, -1)
    ]
