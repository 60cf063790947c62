"""Helpers for creating a Spark session or working with one provided by the caller."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Unlike the default INT96, this encoding has statistics, so time filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A pipeline's stages together generate more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Each streaming query runs in a cloned session. Separate class loaders would prevent reuse of generated classes.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site costs several JVM calls per Column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings. Jobs do not require these settings to run."""
    builder = SparkSession.builder.appName("fleetsignals")
    if master is not None:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def task_slots(spark: SparkSession) -> int:
    """Return the parallelism to use where adaptive query execution cannot choose it.

    A cluster may not have all its executors yet, so the shuffle partition count is used as a lower bound there.
    """
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if is_single_machine(spark)
        else max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def max_batch_bytes(spark: SparkSession) -> int:
    """How many bytes of files one micro-batch reads: ``spark.fleetsignals.maxBatchBytes``, or one split per task."""
    return int(
        spark.conf.get("spark.fleetsignals.maxBatchBytes", None)
        or task_slots(spark) * 128 * 2**20
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings`` to the session, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def register_pickle_by_value() -> None:
    """Pickle this package's functions by value, so executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
