"""Backtest many candidate thresholds in one pass over historical data, and score them against reviewed cases."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from fleetsignals.detection.crash import (
    HARD_DECEL,
    IMPACT_SPIKE,
    CrashRule,
    pair_readings,
)
from fleetsignals.detection.engine import EngineRule, load_aggregates
from fleetsignals.functions.numbers import finite_or_null, is_finite
from fleetsignals.functions.times import (
    MILLISECOND,
    MINUTE,
    SECOND,
    floor_time,
    to_micros,
)
from fleetsignals.operators.measures import Measure
from fleetsignals.operators.surroundings import aggregate_around
from fleetsignals.operators.timeline import Timeline
from fleetsignals.sources.workspace import materialize

# Maximum time difference between a reviewed case and a matching signal.
REVIEW_TOLERANCE = timedelta(seconds=5)
# Settings are inlined in the query plan as literals, one page at a time. A page's outcomes fit in a bigint bitmask.
SETTINGS_PER_PASS = 32

_THRESHOLDS = ("min_drop_kmph", "min_accel", "max_stddev", "max_range")
_DISABLED_CRASH_RULE = CrashRule(min_drop_kmph=None, min_accel=None)


@dataclass(frozen=True)
class Setting:
    """A candidate detector configuration. ``engine_rule`` is ``None`` if the window duration is invalid."""

    setting_id: int
    crash_rule: CrashRule
    engine_rule: EngineRule | None

    @classmethod
    def from_row(cls, row: Row) -> Setting:
        """Build a setting from a ``detector_settings`` row. Thresholds must be finite or null."""
        crash_rule = _DISABLED_CRASH_RULE
        engine_rule = None
        if row.max_gap_ms is not None and row.max_gap_ms >= 0:
            crash_rule = CrashRule(
                row.min_drop_kmph, row.min_accel, row.max_gap_ms * MILLISECOND
            )
        if row.window_seconds is not None and row.window_seconds > 0:
            engine_rule = EngineRule(
                row.window_seconds * SECOND, row.max_stddev, row.max_range
            )
        return cls(row.setting_id, crash_rule, engine_rule)

    def outcome(self, **columns: Column) -> Column:
        """Build a struct of this setting's id and the given columns."""
        aliased_cols = [column.alias(name) for name, column in columns.items()]
        return F.struct(
            F.lit(self.setting_id).cast("bigint").alias("setting_id"), *aliased_cols
        )


def sweep_crash_settings(telemetry: DataFrame, settings_df: DataFrame) -> DataFrame:
    """Count the crash signals each setting would raise, in total and by reason, and the distinct vehicles affected."""
    count_exprs = {
        "signals": F.count("*"),
        "hard_decel": F.count_if(F.col("reason") == HARD_DECEL),
        "impact_spike": F.count_if(F.col("reason") == IMPACT_SPIKE),
        "vehicles": F.count_distinct("vehicle_id"),
    }
    return _count_per_setting(
        settings_df,
        [_crash_signals(telemetry, page) for page in _paginate_settings(settings_df)],
        count_exprs,
    )


def sweep_engine_settings(telemetry: DataFrame, settings_df: DataFrame) -> DataFrame:
    """Count evaluated windows, engine signals (in total and by threshold) and affected vehicles for each setting."""
    is_signal = F.col("by_stddev") | F.col("by_range")
    count_exprs = {
        "windows": F.count("*"),
        "signals": F.count_if(is_signal),
        "by_stddev": F.count_if("by_stddev"),
        "by_range": F.count_if("by_range"),
        "vehicles": F.count_distinct(F.when(is_signal, F.col("vehicle_id"))),
    }
    pages = _paginate_settings(settings_df.filter(F.col("window_seconds") > 0))
    return _count_per_setting(
        settings_df, [_evaluate_windows(telemetry, page) for page in pages], count_exprs
    )


def score_crash_settings(
    telemetry: DataFrame, settings_df: DataFrame, reviews_df: DataFrame
) -> DataFrame:
    """Compute each setting's confusion matrix, precision and recall against the latest operator verdict per case."""
    cases_df = (
        reviews_df.dropna(subset=["vehicle_id", "occurred_at", "confirmed"])
        .groupBy("vehicle_id", "occurred_at")
        .agg(
            F.max_by("confirmed", F.struct("reviewed_at", "review_id")).alias("is_real")
        )
    )
    is_real = F.col("is_real")
    is_flagged = F.col("is_flagged")
    true_positives = F.col("caught")
    count_exprs = {
        "caught": F.count_if(is_real & is_flagged),
        "missed": F.count_if(is_real & ~is_flagged),
        "false_alarms": F.count_if(~is_real & is_flagged),
        "rightly_quiet": F.count_if(~is_real & ~is_flagged),
    }
    return (
        _count_per_setting(
            settings_df,
            [
                _evaluate_cases(cases_df, telemetry, page)
                for page in _paginate_settings(settings_df)
            ],
            count_exprs,
        )
        .withColumn(
            "precision_rate",
            F.try_divide(true_positives, true_positives + F.col("false_alarms")),
        )
        .withColumn(
            "recall_rate",
            F.try_divide(true_positives, true_positives + F.col("missed")),
        )
    )


def _paginate_settings(settings_df: DataFrame) -> Iterator[list[Setting]]:
    remaining_df = settings_df.withColumns(
        {name: finite_or_null(name) for name in _THRESHOLDS}
    )
    while rows := remaining_df.orderBy("setting_id").take(SETTINGS_PER_PASS):
        yield [Setting.from_row(row) for row in rows]
        remaining_df = remaining_df.filter(F.col("setting_id") > rows[-1].setting_id)


def _count_per_setting(
    settings_df: DataFrame,
    outcome_dfs: Sequence[DataFrame],
    count_exprs: Mapping[str, Column],
) -> DataFrame:
    """Aggregate each page's outcomes by setting. Settings with no outcomes get zero counts."""
    zeros_df = settings_df.select(
        "setting_id", *[F.lit(0).alias(name) for name in count_exprs]
    )
    counts_df = reduce(
        DataFrame.union,
        [df.groupBy("setting_id").agg(*count_exprs.values()) for df in outcome_dfs],
        zeros_df,
    )
    return counts_df.groupBy("setting_id").agg(
        *[F.sum(name).alias(name) for name in count_exprs]
    )


def _crash_signals(telemetry: DataFrame, page: Sequence[Setting]) -> DataFrame:
    """Return one row per (setting, reading) pair that raises a crash signal."""
    outcomes = F.array(
        *[setting.outcome(reason=setting.crash_rule.reason()) for setting in page]
    )
    return (
        _candidate_readings(telemetry, page)
        .select("vehicle_id", F.inline(outcomes))
        .dropna(subset="reason")
    )


def _evaluate_cases(
    cases_df: DataFrame, telemetry: DataFrame, page: Sequence[Setting]
) -> DataFrame:
    """Return one row per setting and case, flagged by OR-ing the bitmasks (one bit per setting) of nearby readings."""
    setting_bits = [
        setting.crash_rule.reason().isNotNull().cast("bigint") * (1 << i)
        for i, setting in enumerate(page)
    ]
    signal_mask = Measure(sum(setting_bits), F.bit_or)
    probes_df = cases_df.withColumns(
        {"ingest_time": F.col("occurred_at"), "record_id": F.lit(None).cast("bigint")}
    )
    candidates_df = materialize(_candidate_readings(telemetry, page))
    case_masks_df = aggregate_around(
        probes_df,
        candidates_df,
        Timeline(),
        REVIEW_TOLERANCE,
        {"before": signal_mask},
        {"after": signal_mask},
    )

    combined_mask = F.coalesce("before", F.lit(0)).bitwiseOR(
        F.coalesce("after", F.lit(0))
    )
    outcomes = [
        setting.outcome(is_flagged=F.getbit(combined_mask, F.lit(i)) == 1)
        for i, setting in enumerate(page)
    ]
    return case_masks_df.select("is_real", F.inline(F.array(*outcomes)))


def _candidate_readings(telemetry: DataFrame, page: Sequence[Setting]) -> DataFrame:
    """Prefilter paired readings with the page's loosest thresholds, keeping all that could raise a signal."""
    rules = [setting.crash_rule for setting in page]
    loosest_rule = CrashRule(
        min(
            (rule.min_drop_kmph for rule in rules if rule.min_drop_kmph is not None),
            default=None,
        ),
        min(
            (rule.min_accel for rule in rules if rule.min_accel is not None),
            default=None,
        ),
        max(rule.max_gap for rule in rules),
    )
    return pair_readings(telemetry, within=loosest_rule.max_gap).filter(
        loosest_rule.reason().isNotNull()
    )


def _evaluate_windows(telemetry: DataFrame, page: Sequence[Setting]) -> DataFrame:
    """Return the stddev and range check results for each setting and each window of that setting's size."""
    outcomes = [
        setting.outcome(
            applies=F.col("size") == to_micros(setting.engine_rule.window),
            by_stddev=setting.engine_rule.exceeds_stddev(),
            by_range=setting.engine_rule.exceeds_range(),
        )
        for setting in page
    ]
    stats_df = _window_statistics_by_size(
        telemetry, {setting.engine_rule.window for setting in page}
    )
    return stats_df.select("vehicle_id", F.inline(F.array(*outcomes))).filter("applies")


def _window_statistics_by_size(
    telemetry: DataFrame, sizes: Iterable[timedelta]
) -> DataFrame:
    """Compute engine load statistics per vehicle and window, for each window ``size`` in microseconds.

    Sizes that divide a minute evenly share one shuffle by vehicle and minute, and rows are exploded only after it.
    Dense data is partially aggregated before the shuffle instead.
    """
    sizes_by_span = defaultdict(list)
    for size in sorted(sizes):
        sizes_by_span[size if MINUTE % size else MINUTE].append(to_micros(size))
    loads_df = telemetry.select("vehicle_id", "ingest_time", "engine_load_pct").filter(
        is_finite("engine_load_pct")
    )
    ingest_micros = F.unix_micros("ingest_time")

    stats_dfs = []
    for span, span_sizes in sizes_by_span.items():
        bucketed_df = loads_df.withColumn("span", floor_time("ingest_time", span))
        if (
            len(span_sizes) > 1
            and not Timeline(slice=span).as_configured(loads_df).crowded
        ):
            bucketed_df = bucketed_df.repartition("vehicle_id", "span")
        stats_dfs.append(
            bucketed_df.withColumn("size", F.explode(F.lit(span_sizes)))
            .groupBy(
                "vehicle_id",
                "span",
                "size",
                (ingest_micros - F.pmod(ingest_micros, F.col("size"))).alias("start"),
            )
            .agg(*load_aggregates())
        )
    return reduce(DataFrame.union, stats_dfs)
