"""Shared storage for job tables, checkpoints and intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from fleetsignals.session import is_single_machine, session_settings
from fleetsignals.sources.paths import SharedPath

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Each Arrow batch sent to Python has several off-heap copies, and the default limit is 32 times as large.
SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}

_MATERIALIZE_SETTINGS = {
    # Shuffle files are not needed once the result is written, so Spark can delete them immediately.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # By default Parquet puts at least 100 rows in a page, however wide, and its codecs use page-sized off-heap buffers.
    "parquet.page.size.row.check.min": "1",
    **SMALL_BATCHES,
}


def shared_folder(spark: SparkSession) -> SharedPath:
    """Return the directory that is accessible to all executors and survives executor loss.

    Clusters configure it with ``spark.checkpoint.dir``. Only a single-machine session may leave it unset.
    """
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return SharedPath(spark, checkpoint_dir)
    if is_single_machine(spark):
        return SharedPath(spark, _single_machine_folder())
    raise RuntimeError(
        f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
    )


def workspace(
    spark: SparkSession, job_name: str, work_dir: str | None = None
) -> SharedPath:
    """Return ``work_dir`` if given, so later runs can resume there, or else a new job directory in shared storage."""
    if work_dir is not None:
        return SharedPath(spark, work_dir)
    return shared_folder(spark) / f"{job_name}-{uuid.uuid4().hex}"


def store(rows: DataFrame, uri: str) -> None:
    """Write ``rows`` as a new Parquet table, keeping executor off-heap memory usage low."""
    with session_settings(rows.sparkSession, _MATERIALIZE_SETTINGS):
        rows.write.parquet(uri)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and read them back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    path = workspace(spark, "intermediate")
    store(rows, path.uri)
    return spark.read.schema(rows.schema).parquet(path.uri)


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows``. Like ``materialize``, but preserves partitioning and row order."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_folder(spark).uri)
    with session_settings(spark, _MATERIALIZE_SETTINGS):
        return rows.select("*").checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block. Spark recomputes partitions lost with an executor."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@cache
def _single_machine_folder() -> str:
    return tempfile.mkdtemp(prefix="fleetsignals-")
