"""Engine health analysis across multiple windows: fault episodes and load baselines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetsignals.analysis.codes import codes_per_period
from fleetsignals.detection.engine import EngineRule, detect_engine_faults
from fleetsignals.functions.numbers import finite_or_null, is_finite
from fleetsignals.functions.times import HOUR, shift_time
from fleetsignals.operators.clipping import clip_outliers
from fleetsignals.operators.measures import max_measure, total, union_measure
from fleetsignals.operators.runs import RunRule, find_runs
from fleetsignals.operators.timeline import Timeline
from fleetsignals.sources.workspace import materialize


def find_fault_episodes(
    telemetry: DataFrame, rule: EngineRule = EngineRule()
) -> DataFrame:
    """Merge each vehicle's adjacent unstable windows into episodes, with peak coolant temperature and trouble codes.

    Metrics are pre-aggregated per window to avoid joining raw readings to episodes.
    """
    rule.require_fixed_windows()
    window_keys = ["vehicle_id", "window_start"]
    signals = detect_engine_faults(
        telemetry.dropna(subset="vehicle_id"),
        rule,
        rows=F.count("*"),
        coolant=F.max(finite_or_null("coolant_temp_c")),
    )
    signals = materialize(signals)
    codes = codes_per_period(telemetry, rule.window, "window_start").join(
        signals, window_keys, "left_semi"
    )
    windows = signals.join(
        codes.groupBy(*window_keys).agg(F.collect_list("code").alias("codes")),
        window_keys,
        "left",
    )
    measures = {
        "peak_stddev": max_measure(F.col("stddev_load")),
        "peak_range": max_measure(F.col("load_range")),
        "readings": total(F.col("rows")),
        "max_coolant_c": max_measure(F.col("coolant")),
        "codes": union_measure(F.col("codes")),
    }
    timeline = Timeline(time="window_start", tiebreak=(), slice=HOUR, crowded=False)
    return (
        find_runs(windows, timeline, RunRule(rule.window), measures)
        .withColumns(
            {
                "ended_at": shift_time("ended_at", rule.window),
                "codes": F.array_join("codes", ","),
            }
        )
        .withColumnRenamed("length", "windows")
    )


def compute_load_baselines(telemetry: DataFrame, num_stddevs: float = 3.0) -> DataFrame:
    """Compute each vehicle's baseline engine load: the mean and standard deviation after iterative sigma clipping."""
    loads = telemetry.filter(F.isnotnull("vehicle_id") & is_finite("engine_load_pct"))
    return clip_outliers(
        loads, "vehicle_id", "engine_load_pct", num_stddevs
    ).withColumnsRenamed(
        {
            "total": "loads",
            "passes": "rounds",
            "mean": "base_load",
            "stddev": "base_stddev",
        }
    )
