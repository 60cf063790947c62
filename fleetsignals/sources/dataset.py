"""Readers for the input tables, each a Parquet file or directory named ``<table>.parquet`` in the data directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fleetsignals import schemas
from fleetsignals.session import max_batch_bytes
from fleetsignals.sources.paths import SharedPath

INPUT_SCHEMAS = {
    "vehicle_telemetry": schemas.TELEMETRY,
    "ingest_requests": schemas.REQUESTS,
    "telemetry_records": schemas.RECORDS,
    "device_records": schemas.RECORDS,
    "alert_records": schemas.ALERT_RECORDS,
    "crash_reviews": schemas.CRASH_REVIEWS,
    "engine_inspections": schemas.ENGINE_INSPECTIONS,
    "detector_settings": schemas.DETECTOR_SETTINGS,
}


def id_column(table: str) -> str:
    """Return the name of the table's ID column, which also breaks ties between rows with the same ingest time."""
    return INPUT_SCHEMAS[table].names[0]


def read_input(
    spark: SparkSession, data_dir: str, table: str, fields: Sequence[str] | None = None
) -> DataFrame:
    """Read an input table with its declared schema, selecting all columns or the ID, ingest time and ``fields``."""
    return (
        spark.read.schema(INPUT_SCHEMAS[table])
        .parquet(_path(data_dir, table))
        .select(_columns(table, fields))
    )


def read_input_stream(
    spark: SparkSession, data_dir: str, table: str, fields: Sequence[str] | None = None
) -> DataFrame:
    """Stream an input table's existing and new files. A backlog is read in micro-batches, oldest file first."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[table]).option(
        "maxBytesPerTrigger", max_batch_bytes(spark)
    )
    path = _path(data_dir, table)
    if SharedPath(spark, path).is_file():
        # The file stream source requires a directory or a glob, so use a glob that matches only this file.
        path = _path(data_dir, f"{{{table}}}")
    return reader.parquet(path).select(_columns(table, fields))


def read_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed telemetry log."""
    return read_input(spark, data_dir, "vehicle_telemetry")


def _path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def _columns(table: str, fields: Sequence[str] | None) -> list[str]:
    return (
        list(INPUT_SCHEMAS[table].names)
        if fields is None
        else [id_column(table), "ingest_time", *fields]
    )
