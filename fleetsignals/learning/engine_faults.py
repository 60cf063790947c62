"""Prediction of engine faults found at workshop inspections from the vehicle's prior telemetry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetsignals.detection.engine import WINDOW
from fleetsignals.functions.times import MINUTE
from fleetsignals.learning.classifier import (
    Features,
    clip_feature,
    split_by_id,
    with_probability,
)
from fleetsignals.learning.store import ModelStore
from fleetsignals.operators.grouping import with_group_measures
from fleetsignals.operators.measures import Measures, min_measure, count_measure, total
from fleetsignals.operators.previous import with_previous
from fleetsignals.operators.running import as_of
from fleetsignals.operators.timeline import Timeline

UNUSED = "unused"

_LOAD_JUMP_PCT = 15
_HOT_COOLANT_C = 98


def score_inspections(
    inspections: DataFrame, telemetry: DataFrame, store: ModelStore
) -> DataFrame:
    """Return each inspection with its ``label``, its ``split`` and the fault probability given prior telemetry.

    All inspections of a vehicle share a split, so test vehicles never leak into the training data.
    """
    first_inspection = {"first_visit": min_measure(F.col("inspection_id"))}
    inspections = with_group_measures(
        inspections, "vehicle_id", first_inspection, "inspection_id"
    )
    has_history = F.col("readings") > 0
    split = F.when(
        has_history & F.isnotnull("label"), split_by_id(F.col("first_visit"))
    ).otherwise(UNUSED)
    dataset = (
        _with_history(inspections, telemetry)
        .withColumns(
            {
                "readings": F.coalesce("readings", F.lit(0)),
                "label": F.col("fault_found"),
            }
        )
        .withColumn("split", split)
    )
    score = F.when(has_history, F.col("score")).alias("score")
    scored = with_probability(dataset, _features(), store)
    return scored.select(
        "inspection_id", "vehicle_id", "readings", "label", "split", score
    )


def _with_history(inspections: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Add point-in-time aggregates over the readings strictly before each inspection."""

    def in_range_or_null(name: str, low: float, high: float) -> Column:
        return F.when(F.col(name).between(low, high), F.col(name))

    readings = telemetry.dropna(subset="vehicle_id").select(
        "vehicle_id",
        "ingest_time",
        "record_id",
        in_range_or_null("engine_load_pct", 0, 100).alias("load"),
        in_range_or_null("coolant_temp_c", 0, 150).alias("coolant"),
        (F.size("dtc_codes") > 0).alias("has_codes"),
    )
    timeline = Timeline(slice=10 * MINUTE).as_configured(readings)
    readings = with_previous(readings, timeline, {"prev_load": "load"}, WINDOW)
    # A null record_id sorts an inspection before all readings with the same timestamp.
    probes = inspections.withColumns(
        {"ingest_time": F.col("inspected_at"), "record_id": F.lit(None).cast("bigint")}
    )
    return as_of(probes, readings, timeline, _history_aggregates())


def _history_aggregates() -> Measures:
    load_change = F.abs(F.col("load") - F.col("prev_load"))
    return {
        "readings": count_measure(),
        "with_codes": count_measure(F.col("has_codes")),
        "load_steps": count_measure(load_change.isNotNull()),
        "load_jumps": count_measure(load_change > _LOAD_JUMP_PCT),
        "load_step_total": total(F.rint(load_change)),
        "coolant_values": count_measure(F.isnotnull("coolant")),
        "coolant_hot": count_measure(F.col("coolant") > _HOT_COOLANT_C),
        "coolant_total": total(F.rint("coolant")),
    }


def _features() -> Features:
    """Build features for the symptoms of a failing engine: unstable load, overheating and trouble codes."""
    return {
        "share_of_load_jumps": F.sqrt(
            clip_feature(F.try_divide("load_jumps", "load_steps"), 0, 1, 0)
        ),
        "mean_load_step": F.log1p(
            clip_feature(F.try_divide("load_step_total", "load_steps"), 0, 50, 2)
        ),
        "mean_coolant": clip_feature(
            F.try_divide("coolant_total", "coolant_values"), 80, 110, 90
        ),
        "share_running_hot": F.sqrt(
            clip_feature(F.try_divide("coolant_hot", "coolant_values"), 0, 1, 0)
        ),
        "share_with_codes": clip_feature(
            F.try_divide("with_codes", "readings"), 0, 1, 0
        ),
        "history_size": F.log1p("readings"),
    }
