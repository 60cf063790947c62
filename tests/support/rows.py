"""Helpers for building test data and comparing results regardless of row order."""

from __future__ import annotations

import io
import math
from collections.abc import Iterable, Mapping
from contextlib import redirect_stdout
from datetime import datetime, timedelta, timezone
from itertools import count
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetsignals.schemas import TELEMETRY
from fleetsignals.sources.dataset import INPUT_SCHEMAS

Record = dict[str, Any]

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
START = datetime(2026, 1, 1, tzinfo=timezone.utc)

_record_ids = count(1)


def timestamp_at(millis: float) -> datetime:
    """Return the timestamp ``millis`` milliseconds after ``START`` (midnight UTC)."""
    return START + timedelta(milliseconds=millis)


def make_reading(
    millis: float,
    speed: float | None = 50.0,
    vehicle: str | None = "V1",
    **overrides: Any,
) -> Record:
    """Build a reading with the next record id and normal defaults; ``accel`` and ``gps`` accept tuples."""
    row = {
        "record_id": next(_record_ids),
        "ingest_time": timestamp_at(millis),
        "event_time": timestamp_at(millis),
        "vehicle_id": vehicle,
        "speed_kmph": speed,
        "engine_load_pct": 50.0,
        "accel": (0.0, 0.0, 1.0),
        **overrides,
    }
    for name, subfields in (("accel", "xyz"), ("gps", ("lat", "lon"))):
        if isinstance(row.get(name), tuple):
            row[name] = dict(zip(subfields, row[name]))
    return row


def make_df(
    spark: SparkSession, rows: Iterable[Record], schema: StructType = TELEMETRY
) -> DataFrame:
    """Create a DataFrame from the rows, filling missing fields with null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def write_tables(data_dir: Path, **tables: list[Record]) -> str:
    """Write the input tables to ``data_dir`` as Parquet; omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def read_rows(data_dir: str, table: str) -> list[Record]:
    """Read an input table's rows without Spark."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> list[Record]:
    """Collect a DataFrame as a list of dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def run_sql(
    sql: str, data_dir: str, telemetry: list[Record] | None = None
) -> list[Record]:
    """Run SQL in DuckDB against the tables in ``data_dir``, optionally overriding the telemetry rows."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        if telemetry is not None:
            connection.register(
                "vehicle_telemetry",
                pa.Table.from_pylist(telemetry, to_arrow_schema(TELEMETRY)),
            )
        result = connection.execute(sql)
        columns = [column[0] for column in result.description]
        return [dict(zip(columns, map(_ensure_utc, row))) for row in result.fetchall()]


def pick(rows: Iterable[Mapping[str, Any]], *columns: str) -> list[Record]:
    """Select the given columns from each row."""
    return [{name: row[name] for name in columns} for row in rows]


def assert_same_rows(
    actual: DataFrame | list[Record], expected: DataFrame | list[Record]
) -> None:
    """Assert that the rows match, including duplicates, ignoring order and floating-point rounding error."""
    actual, expected = (
        collect_rows(rows) if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert actual_row.keys() == expected_row.keys()
        diffs = [
            name
            for name in expected_row
            if not _is_close(actual_row[name], expected_row[name])
        ]
        assert (
            not diffs
        ), f"{diffs} differ ({len(actual)} and {len(expected)} rows):\n{actual_row}\n{expected_row}"
    assert len(actual) == len(expected)


def _ensure_utc(value: Any) -> Any:
    return (
        value.replace(tzinfo=timezone.utc)
        if isinstance(value, datetime) and value.tzinfo is None
        else value
    )


def _is_close(left: Any, right: Any) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def _sort_key(row: Record) -> tuple:
    """Sort by non-float fields first, so rounding error cannot reorder rows that differ in those fields."""
    values = [row[name] for name in sorted(row)]
    exact = [
        (
            str(v - EPOCH)
            if isinstance(v, datetime)
            else "" if isinstance(v, float) else repr(v)
        )
        for v in values
    ]
    return exact, [f"{value + 0.0:.6e}" for value in values if isinstance(value, float)]
