"""Crash and engine fault detection on a raw topic with uneven partition lag."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetsignals.branches import CrashBranch, EngineBranch
from fleetsignals.detection.crash import detect_crashes
from fleetsignals.detection.engine import detect_engine_faults
from fleetsignals.detection.signals import DETECTOR_INPUTS, SIGNAL_SUMMARY, union_kinds
from fleetsignals.ingest.records import RecordIngestor, decoded_schema
from fleetsignals.schemas import BIGINT, INT, struct
from fleetsignals.sources.tables import AppendTable
from fleetsignals.streaming.modes import StreamRun
from fleetsignals.streaming.settling import (
    PARTITION_COLUMN,
    InputAdapter,
    WatermarkStage,
)

_ORIGIN_SCHEMA = struct(record_id=BIGINT, **{PARTITION_COLUMN: INT})


def detect_across_partitions(
    run: StreamRun, records: DataFrame, num_partitions: int
) -> DataFrame:
    """Detect, store and return the signals in a stream of raw records with a ``topic_partition`` column.

    Each signal carries the ``record_id`` and partition of its source reading, or of the reading with the lowest id in
    its window. A vehicle's readings are ordered across partitions, so signals are only emitted once the slowest
    partition has caught up.
    """
    origin_aggs = {
        "record_id": F.min("record_id"),
        PARTITION_COLUMN: F.min_by(PARTITION_COLUMN, "record_id"),
    }
    detectors = {
        CrashBranch(run.folder): lambda readings: detect_crashes(
            readings, carry=[PARTITION_COLUMN]
        ),
        EngineBranch(run.folder): lambda readings: detect_engine_faults(
            readings, **origin_aggs
        ),
    }
    outputs = []
    for branch, detect in detectors.items():
        table = AppendTable(
            branch.signals.path, struct(_ORIGIN_SCHEMA, branch.signals.schema)
        )
        outputs.append(replace(branch.findings(run.clock()), table=table, find=detect))

    schema = struct(decoded_schema(DETECTOR_INPUTS), **{PARTITION_COLUMN: INT})
    adapter = InputAdapter(RecordIngestor(run.folder, schema).store, schema)
    run.execute_stages(
        {
            "detection": WatermarkStage(
                run.folder / "detection",
                records,
                outputs,
                run.clock(),
                adapter,
                num_partitions,
            )
        }
    )
    kind_col, *summary_cols = SIGNAL_SUMMARY
    return union_kinds(*[output.table.read() for output in outputs]).select(
        kind_col, *_ORIGIN_SCHEMA.names, *summary_cols
    )
