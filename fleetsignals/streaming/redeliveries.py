"""Streaming deduplication of redelivered records, with no limit on how late a duplicate can arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetsignals.operators.duplicates import deduplicate_records
from fleetsignals.schemas import BIGINT, BOOLEAN, LOG_POSITION, struct
from fleetsignals.sources.paths import SharedPath
from fleetsignals.sources.tables import AppendTable
from fleetsignals.streaming.history import BatchHistory, compute_time_spans


class RedeliveryDeduplicator:
    """Deduplicates records across micro-batches by storing all seen record ids in ``folder``.

    Duplicates have the same ``ingest_time``, so a micro-batch is compared only with earlier batches that overlap it in
    time. Duplicates are detected by id alone, and only the payloads of duplicated records are shuffled.
    """

    def __init__(self, folder: SharedPath) -> None:
        self._seen = BatchHistory(AppendTable(folder / "seen_records", LOG_POSITION))
        self._repeated = AppendTable(
            folder / "repeated_records", struct(record_id=BIGINT, is_new=BOOLEAN)
        )

    def first_deliveries(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return one row per record not seen in an earlier micro-batch. Retrying a batch returns the same rows."""
        spans = compute_time_spans(batch_df)
        self._seen.add(batch_df, batch_id, spans)
        seen_df = self._seen.touching(spans, other_than=batch_id).withColumn(
            "is_new", F.lit(False)
        )
        deliveries_df = (
            self._seen.table.read(batch_id)
            .withColumn("is_new", F.lit(True))
            .union(seen_df)
        )
        id_flags_df = deliveries_df.groupBy("record_id").agg(
            F.every("is_new").alias("is_new"),
            (F.some("is_new") & (F.count("*") > 1)).alias("is_repeated"),
        )
        self._repeated.append(id_flags_df.filter("is_repeated"), batch_id)

        duplicate_ids_df = self._repeated.read(batch_id)
        new_duplicates_df = batch_df.join(
            duplicate_ids_df.filter("is_new"), "record_id", "left_semi"
        )
        return batch_df.join(duplicate_ids_df, "record_id", "left_anti").union(
            deduplicate_records(new_duplicates_df)
        )
