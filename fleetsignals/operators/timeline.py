"""Per-key time ordering and time slicing.

A window partitioned only by key would put a high-volume vehicle's entire history into one task. Operators built on a
``Timeline`` partition by short time slices instead, and carry only one or two rows between slices.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fleetsignals.functions.times import MINUTE, floor_time
from fleetsignals.session import task_slots
from fleetsignals.sources.workspace import materialize

SLICE = "_slice"
SKEW_SETTING = "spark.fleetsignals.crowded"
# Skewed data is split into range partitions averaging half this many rows.
MAX_SLICE_ROWS = 1_000_000


@dataclass(frozen=True)
class Timeline:
    """Ordering of each key's rows by ``time`` and then ``tiebreak``. Null is treated as a regular key.

    Time slicing only distributes a key's rows if their timestamps are spread out; a stuck clock or a burst of
    duplicates causes skew. With ``crowded`` set, operators range-partition by row count instead, at the cost of
    materializing a copy. Callers opt in here, or for a whole session by setting ``spark.fleetsignals.crowded`` to true.
    """

    keys: tuple[str, ...] = ("vehicle_id",)
    time: str = "ingest_time"
    tiebreak: tuple[str, ...] = ("record_id",)
    slice: timedelta = MINUTE
    crowded: bool | None = None

    @property
    def order(self) -> tuple[str, ...]:
        """The sort columns within a key."""
        return (self.time, *self.tiebreak)

    @property
    def cell(self) -> tuple[str, ...]:
        """The columns identifying one key's slice. Spark sorts fastest with the highest-cardinality column first."""
        return (SLICE, *self.keys)

    def slice_start(self) -> Column:
        """Return the start time of each row's slice."""
        return floor_time(self.time, self.slice)

    def as_configured(self, df: DataFrame) -> Timeline:
        """Return this timeline with ``crowded`` read from the session config of ``df``, unless already set."""
        if self.crowded is not None:
            return self
        return replace(
            self,
            crowded=df.sparkSession.conf.get(SKEW_SETTING, "false").lower() == "true",
        )

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add ``SLICE``: each row's slice start or, if ``crowded``, its range partition id as a synthetic timestamp."""
        if not self.as_configured(df).crowded:
            return df.withColumn(SLICE, self.slice_start())
        return with_range_partition(df, (*self.keys, *self.order), SLICE).withColumn(
            SLICE, F.timestamp_seconds(SLICE)
        )

    def within_slice(self) -> WindowSpec:
        """Return the ordered window partitioned by key and the ``SLICE`` column."""
        return Window.partitionBy(*self.cell).orderBy(*self.order)

    def is_last_in_slice(self) -> Column:
        """Return a window expression that is true for the key's last row in each slice."""
        return F.lead(self.time).over(self.within_slice()).isNull()

    def sharing_a_slice(self, df: DataFrame, other_df: DataFrame) -> DataFrame:
        """Semi-join ``df`` to ``other_df`` on key and ``SLICE``.

        ``df`` is not shuffled if there are few enough distinct join keys for Spark to broadcast them.
        """
        join_keys = other_df.select(
            *[F.col(name).alias(f"_wanted_{name}") for name in self.cell]
        ).distinct()
        join_conditions = [
            F.col(name).eqNullSafe(F.col(f"_wanted_{name}")) for name in self.cell
        ]
        return df.join(join_keys, join_conditions, "left_semi")


def with_range_partition(
    df: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Range-partition ``df`` by ``order`` into roughly equal partitions and add the partition id as ``output_col``."""
    num_partitions = max(
        task_slots(df.sparkSession), math.ceil(2 * df.count() / MAX_SLICE_ROWS)
    )
    return materialize(
        df.repartitionByRange(num_partitions, *order).withColumn(
            output_col, F.spark_partition_id()
        )
    )
