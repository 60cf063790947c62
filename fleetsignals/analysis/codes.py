"""Diagnostic trouble code (DTC) analysis: active episodes, engine signal lift and co-occurrence."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetsignals.detection.engine import EngineRule, window_statistics
from fleetsignals.functions.codes import clean_codes
from fleetsignals.functions.times import DAY, floor_time
from fleetsignals.operators.itemsets import ITEM_COLUMNS, frequent_pairs_and_triples
from fleetsignals.operators.measures import max_measure, count_measure
from fleetsignals.operators.previous import with_previous
from fleetsignals.operators.runs import RunRule, find_runs
from fleetsignals.operators.timeline import Timeline
from fleetsignals.sources.workspace import materialize


def find_code_episodes(telemetry: DataFrame) -> DataFrame:
    """For each vehicle and code, find the runs of consecutive readings that report the code, and when it cleared.

    Readings with null ``dtc_codes`` are ignored; an empty array clears all codes.
    """
    readings = telemetry.dropna(subset=["vehicle_id", "dtc_codes"]).select(
        "vehicle_id",
        "ingest_time",
        "record_id",
        clean_codes("dtc_codes").alias("codes"),
    )
    timeline = Timeline().as_configured(readings)
    prev_codes = F.coalesce("prev_codes", F.array())
    # Include the reading that clears a code as the last row of that code's run.
    code_states = (
        with_previous(readings, timeline, {"prev_codes": "codes"})
        .withColumn("code", F.explode(F.array_union("codes", prev_codes)))
        .withColumn("is_new", ~F.array_contains(prev_codes, F.col("code")))
        .withColumn("is_on", F.array_contains("codes", F.col("code")))
    )
    is_active = F.col("is_on")
    ingest_time = F.col("ingest_time")
    measures = {
        "last_seen": max_measure(F.when(is_active, ingest_time)),
        "readings": count_measure(is_active),
        "cleared_at": max_measure(F.when(~is_active, ingest_time)),
    }
    code_timeline = replace(timeline, keys=("vehicle_id", "code"))
    runs = find_runs(
        code_states,
        code_timeline,
        RunRule(opens="is_new"),
        measures,
        {"first_record_id": "record_id"},
    )
    first_seen = F.col("started_at").alias("first_seen")
    return runs.select("first_record_id", "code", "vehicle_id", first_seen, *measures)


def codes_per_period(
    telemetry: DataFrame, period: timedelta, period_col: str
) -> DataFrame:
    """Return distinct codes per known vehicle and epoch-aligned ``period``, with the period start in ``period_col``."""
    return (
        telemetry.filter(F.isnotnull("vehicle_id") & (F.size("dtc_codes") > 0))
        .withColumn(period_col, floor_time("ingest_time", period))
        .select(
            "vehicle_id", period_col, F.explode(clean_codes("dtc_codes")).alias("code")
        )
        .distinct()
    )


def code_signal_lift(
    telemetry: DataFrame, rule: EngineRule = EngineRule()
) -> DataFrame:
    """Compute each code's lift: the instability rate of windows with that code, divided by the baseline rate."""
    rule.require_fixed_windows()
    window_keys = ["vehicle_id", "window_start"]
    statistics = window_statistics(telemetry.dropna(subset="vehicle_id"), rule)
    windows = materialize(
        statistics.select(*window_keys, rule.is_unstable().alias("is_unstable"))
    )
    baseline_rate = windows.select(F.avg(F.col("is_unstable").cast("int"))).scalar()
    return (
        codes_per_period(telemetry, rule.window, "window_start")
        .join(windows.filter("is_unstable"), window_keys, "left")
        .groupBy("code")
        .agg(
            F.count("*").alias("windows"),
            F.count("is_unstable").alias("unstable_windows"),
            F.count_distinct("vehicle_id").alias("vehicles"),
        )
        .withColumn("unstable_rate", F.col("unstable_windows") / F.col("windows"))
        .withColumn("lift", F.try_divide("unstable_rate", baseline_rate))
    )


def find_frequent_code_sets(
    telemetry: DataFrame, min_support: Fraction = Fraction(2, 100), min_baskets: int = 2
) -> DataFrame:
    """Find pairs and triples of codes that frequently co-occur for the same vehicle and day."""
    daily_codes = codes_per_period(telemetry, DAY, "day")
    itemsets = frequent_pairs_and_triples(
        daily_codes, ("vehicle_id", "day"), "code", min_support, min_baskets
    )
    return itemsets.withColumnsRenamed(
        dict(zip(ITEM_COLUMNS, ("code_a", "code_b", "code_c")))
    )
