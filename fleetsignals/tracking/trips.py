"""Sessionize each vehicle's readings into trips."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetsignals.functions.numbers import finite_or_null
from fleetsignals.functions.times import is_within_span, floor_time, to_micros
from fleetsignals.operators.measures import (
    Measures,
    max_measure,
    min_measure,
    merge_measures,
    count_measure,
    total,
    measure_columns,
)
from fleetsignals.schemas import BIGINT, DOUBLE, STRING, TIMESTAMP, struct
from fleetsignals.sources.paths import SharedPath
from fleetsignals.sources.tables import AppendTable
from fleetsignals.sources.workspace import cached
from fleetsignals.streaming.history import BatchHistory
from fleetsignals.streaming.settling import WatermarkStep

TRIP_INPUT_COLUMNS = ("vehicle_id", "speed_kmph", "engine_load_pct")
MAX_PAUSE = timedelta(minutes=5)

_TRIP_BASE_SCHEMA = struct(
    vehicle_id=STRING, started_at=TIMESTAMP, ended_at=TIMESTAMP, readings=BIGINT
)
_OPEN_TRIPS_SCHEMA = struct(
    _TRIP_BASE_SCHEMA,
    speeds=BIGINT,
    speed_sum=DOUBLE,
    max_speed_kmph=DOUBLE,
    loads=BIGINT,
    load_sum=DOUBLE,
)
TRIPS_SCHEMA = struct(
    _TRIP_BASE_SCHEMA, avg_speed_kmph=DOUBLE, max_speed_kmph=DOUBLE, avg_load=DOUBLE
)


class Trips:
    """A ``WatermarkStage`` output that writes trips to ``table``. A gap longer than ``max_gap`` ends a trip.

    Open trips are persisted between steps as running aggregates. Late readings that arrive after their trip has closed
    form a separate trip.
    """

    def __init__(self, base_dir: SharedPath, max_gap: timedelta = MAX_PAUSE) -> None:
        self.table = AppendTable(base_dir / "trips", TRIPS_SCHEMA)
        self.reach = max_gap
        self._open = AppendTable(base_dir / "open_trips", _OPEN_TRIPS_SCHEMA)

    def emit(self, readings: BatchHistory, step: WatermarkStep) -> None:
        segments = self._open.read_batches([step.number - 1] if step.number else [])
        if step.takes_batch:
            segments = segments.unionByName(
                self._parts(readings.table.read(step.batch_id))
            )
        averages = {
            "avg_speed_kmph": F.try_divide("speed_sum", "speeds"),
            "avg_load": F.try_divide("load_sum", "loads"),
        }
        is_closed = F.unix_micros("ended_at") + to_micros(self.reach) <= step.until
        with cached(self._joined(segments)) as trips:
            self.table.append(
                trips.filter(is_closed).withColumns(averages), step.number
            )
            self._open.append(trips.filter(~is_closed), step.number)

    def _parts(self, readings: DataFrame) -> DataFrame:
        """Pre-aggregate readings before the shuffle; those in one ``max_gap``-sized bucket always share a trip."""
        time_bucket = floor_time("ingest_time", self.reach).alias("period")
        measures_df = readings.dropna(subset="vehicle_id").select(
            "vehicle_id", time_bucket, *measure_columns(_trip_measures())
        )
        return (
            measures_df.groupBy("vehicle_id", "period")
            .agg(*merge_measures(_trip_measures()))
            .drop("period")
        )

    def _joined(self, segments: DataFrame) -> DataFrame:
        vehicle_window = Window.partitionBy("vehicle_id").orderBy("started_at")
        prev_max_end = F.max("ended_at").over(
            vehicle_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        with_gap_flag = segments.withColumn(
            "follows_pause", ~is_within_span(prev_max_end, "started_at", self.reach)
        )
        with_trip_id = with_gap_flag.withColumn(
            "trip", F.count_if("follows_pause").over(vehicle_window)
        )
        return with_trip_id.groupBy("vehicle_id", "trip").agg(
            *merge_measures(_trip_measures())
        )


def _trip_measures() -> Measures:
    speed = finite_or_null("speed_kmph")
    load = finite_or_null("engine_load_pct")
    return {
        "started_at": min_measure(F.col("ingest_time")),
        "ended_at": max_measure(F.col("ingest_time")),
        "readings": count_measure(),
        "speeds": count_measure(speed.isNotNull()),
        "speed_sum": total(speed),
        "max_speed_kmph": max_measure(speed),
        "loads": count_measure(load.isNotNull()),
        "load_sum": total(load),
    }
