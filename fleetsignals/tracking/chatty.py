"""Heavy-hitter detection: find the vehicles with the most readings, using space independent of fleet size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fleetsignals.schemas import BIGINT, STRING, struct
from fleetsignals.sources.paths import SharedPath
from fleetsignals.sources.tables import VersionedTable
from fleetsignals.sources.workspace import cached

# The row with a null vehicle ID holds the total reading count.
_SUMMARY_SCHEMA = struct(vehicle_id=STRING, readings=BIGINT)


class VehicleHeavyHitters:
    """A mergeable Misra-Gries summary (Agarwal et al., "Mergeable Summaries", 2012) of readings per vehicle.

    Stores at most ``num_counters`` vehicles. Given ``n`` total readings, a vehicle's count is never overestimated and
    is underestimated by at most ``n / (num_counters + 1)``, regardless of row order or batch boundaries.
    """

    def __init__(self, path: SharedPath, num_counters: int = 1000) -> None:
        self.summary = VersionedTable(path, _SUMMARY_SCHEMA)
        self._counters = num_counters

    def sink(self, telemetry: DataFrame) -> DataStreamWriter:
        """Return a writer that merges a telemetry stream into the summary."""
        return telemetry.writeStream.foreachBatch(self.merge)

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Add a micro-batch's counts, then decrement every vehicle's count by the largest evicted count."""
        if self.summary.holds_batch(batch_id):
            return
        batch_counts = batch_df.dropna(subset="vehicle_id").rollup("vehicle_id").count()
        counts = (
            self.summary.read()
            .union(batch_counts)
            .groupBy("vehicle_id")
            .agg(F.sum("readings").alias("readings"))
        )
        is_vehicle = F.isnotnull("vehicle_id")
        readings = F.col("readings")
        with cached(
            counts.orderBy(is_vehicle, readings.desc()).limit(self._counters + 2)
        ) as top_counts_with_total:
            decrement = top_counts_with_total.filter(is_vehicle).select(
                F.when(F.count("*") > self._counters, F.min(readings)).otherwise(0)
            )
            adjusted_count = F.when(
                is_vehicle, readings - decrement.scalar()
            ).otherwise(readings)
            self.summary.replace(
                top_counts_with_total.withColumn("readings", adjusted_count).filter(
                    readings > 0
                ),
                batch_id,
            )

    def read(self, min_share: float = 0.005) -> DataFrame:
        """Return every vehicle that may exceed ``min_share`` of the ``total``, with its estimated count."""
        summary = self.summary.read()
        total = summary.filter(F.isnull("vehicle_id")).select("readings").scalar()
        may_exceed = F.col("readings") > (min_share - 1 / (self._counters + 1)) * F.col(
            "total"
        )
        return summary.dropna().withColumn("total", total).filter(may_exceed)
