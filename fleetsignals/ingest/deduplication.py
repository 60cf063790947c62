"""Deduplicate events, keeping the first arrival regardless of how late a duplicate arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fleetsignals.operators.grouping import aggregate_by_sorting
from fleetsignals.schemas import BIGINT, LOG_POSITION, TELEMETRY, event_fields, struct
from fleetsignals.sources.paths import SharedPath
from fleetsignals.sources.tables import AppendTable
from fleetsignals.sources.workspace import cached
from fleetsignals.streaming.pipeline import for_each_batch

EVENT_KEY = ["vehicle_id", "event_id"]
DUPLICATES = struct(LOG_POSITION, event_fields(EVENT_KEY))
MERGE_COUNTS = struct(batch_id=BIGINT, received=BIGINT, repeats=BIGINT)


def find_duplicates(candidates_df: DataFrame) -> DataFrame:
    """Return readings whose event was already seen in this batch or an earlier one, in the ``DUPLICATES`` schema.

    ``candidates_df`` holds the batch's readings whose event has a running arrival ``total`` above 1. It is read twice.
    """
    first_id = F.when(
        F.count("*") == F.max("total"),
        F.min_by("record_id", F.struct("ingest_time", "record_id")),
    )
    first_ids_df = aggregate_by_sorting(
        candidates_df, EVENT_KEY, [first_id.alias("first_id")]
    )
    return (
        candidates_df.join(first_ids_df, EVENT_KEY)
        .filter(~F.equal_null("record_id", "first_id"))
        .select(*DUPLICATES.names)
    )


class DeduplicatedTelemetry:
    """A deduplicated telemetry table, with a log (``repeats``) and per-batch counts of the dropped duplicates.

    Spark's state store counts arrivals per event, on disk and without a watermark, so duplicates can arrive arbitrarily
    late and each batch looks up only its own keys. Duplicates are detected from ids alone; full rows are only filtered.
    """

    def __init__(self, base_path: SharedPath) -> None:
        self.telemetry = AppendTable(base_path / "vehicle_telemetry", TELEMETRY)
        self.repeats = AppendTable(base_path / "repeats", DUPLICATES)
        self.counts = AppendTable(base_path / "merge_counts", MERGE_COUNTS)

    def sink(self, telemetry: DataFrame) -> DataStreamWriter:
        """Return a stream writer that deduplicates and appends telemetry. The input must be in arrival order."""
        totals_df = (
            _filter_valid_keys(telemetry)
            .groupBy(*EVENT_KEY)
            .agg(F.count("*").alias("total"))
            .filter(F.col("total") > 1)
        )
        readings_and_totals_df = telemetry.unionByName(
            totals_df, allowMissingColumns=True
        )
        return for_each_batch(
            readings_and_totals_df, self._merge, F.count_if(F.isnull("total"))
        ).outputMode("update")

    def _merge(
        self, readings_and_totals_df: DataFrame, batch_id: int, received_count: int
    ) -> None:
        """Append the batch's new events, and log and count its duplicates. Idempotent if the batch is replayed."""
        batch_df = readings_and_totals_df.filter(F.isnull("total"))
        totals_df = readings_and_totals_df.dropna(subset="total").select(
            *EVENT_KEY, "total"
        )
        with cached(
            _filter_valid_keys(batch_df)
            .select(*DUPLICATES.names)
            .join(totals_df, EVENT_KEY)
        ) as candidates_df:
            self.repeats.append(find_duplicates(candidates_df), batch_id)
        duplicates_df = self.repeats.read(batch_id)
        self.telemetry.append(
            batch_df.join(duplicates_df, "record_id", "left_anti"), batch_id
        )
        counts_df = duplicates_df.select(
            F.lit(batch_id).cast(BIGINT),
            F.lit(received_count).cast(BIGINT),
            F.count("*"),
        )
        self.counts.append(counts_df.toDF(*MERGE_COUNTS.names), batch_id)


def _filter_valid_keys(readings_df: DataFrame) -> DataFrame:
    """Filter out readings with a null or empty vehicle or event id. They cannot be matched, so are never duplicates."""
    return readings_df.filter((F.col("vehicle_id") != "") & (F.col("event_id") != ""))
