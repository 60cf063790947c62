"""Classification of crash signals as real crashes or false positives, trained on operator reviews."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetsignals.detection.crash import CrashRule
from fleetsignals.detection.tuning import REVIEW_TOLERANCE
from fleetsignals.functions.numbers import finite_or_null, is_finite
from fleetsignals.learning.classifier import (
    Features,
    clip_feature,
    split_by_id,
    with_probability,
)
from fleetsignals.learning.store import ModelStore
from fleetsignals.operators.measures import (
    max_measure,
    min_measure,
    count_measure,
    total,
)
from fleetsignals.operators.surroundings import aggregate_around
from fleetsignals.operators.timeline import Timeline
from fleetsignals.sources.workspace import materialize

# Features cover this interval before and after a signal, so its score is only available after this delay.
FEATURE_WINDOW = timedelta(seconds=10)


def score_crash_signals(
    signals: DataFrame, telemetry: DataFrame, reviews: DataFrame, store: ModelStore
) -> DataFrame:
    """Return each crash signal with its review ``label``, its ``split`` and the probability that it is a real crash."""
    probes = materialize(signals.withColumn("ingest_time", F.col("signal_time")))
    dataset = _with_nearby_speeds(probes, telemetry).join(
        _label_signals(probes, reviews), "record_id"
    )
    scored = with_probability(dataset, _features(), store)
    return scored.select(
        "record_id", "vehicle_id", "signal_time", "label", "split", "score"
    )


def _label_signals(signals: DataFrame, reviews: DataFrame) -> DataFrame:
    """Derive each signal's label and split from its vehicle's latest completed review within ``REVIEW_TOLERANCE``."""
    completed = reviews.dropna(subset=["vehicle_id", "occurred_at", "confirmed"])
    probes = signals.select(
        "record_id",
        "vehicle_id",
        F.col("signal_time").alias("occurred_at"),
        F.lit(None).cast("bigint").alias("review_id"),
    )
    latest = max_measure(F.struct("reviewed_at", "review_id", "confirmed"))
    timeline = Timeline(time="occurred_at", tiebreak=("review_id",))
    reviewed = aggregate_around(
        probes,
        completed,
        timeline,
        REVIEW_TOLERANCE,
        {"before": latest},
        {"after": latest},
    )
    review = F.greatest("before", "after")
    split = split_by_id(review["review_id"])
    return reviewed.select(
        "record_id", review["confirmed"].alias("label"), split.alias("split")
    )


def _with_nearby_speeds(signals: DataFrame, telemetry: DataFrame) -> DataFrame:
    speed = finite_or_null("speed_kmph")
    measures_before = {
        "speeds_before": count_measure(is_finite("speed_kmph")),
        "fastest_before": max_measure(speed),
    }
    measures_after = {
        "speeds_after": count_measure(is_finite("speed_kmph")),
        "speed_total_after": total(speed),
        "slowest_after": min_measure(speed),
    }
    return aggregate_around(
        signals, telemetry, Timeline(), FEATURE_WINDOW, measures_before, measures_after
    )


def _features() -> Features:
    """Build the crash confirmation features.

    After a real crash a vehicle stops moving or stops reporting; after a pothole or a sensor dropout it keeps driving.
    """
    rule = CrashRule()
    delta = F.col("speed_delta")
    accel = F.col("accel_mag")
    mean_speed_after = F.try_divide("speed_total_after", "speeds_after")
    return {
        "speed": clip_feature("speed_kmph", 0, 150, 50),
        "speed_delta": clip_feature(delta, -120, 20, 0),
        "accel_mag": clip_feature(accel, 0, 80, 1),
        "has_accel": accel.isNotNull(),
        "passes_both_tests": (
            rule.is_hard_decel(delta) & rule.is_impact(accel)
        ).eqNullSafe(True),
        "mean_speed_after": clip_feature(mean_speed_after, 0, 150, 0),
        "slowest_after": clip_feature("slowest_after", 0, 30, 0),
        "share_of_speed_kept": clip_feature(
            F.try_divide(mean_speed_after, "fastest_before"), 0, 1, 0
        ),
        "share_of_reporting_kept": clip_feature(
            F.try_divide("speeds_after", "speeds_before"), 0, 1, 0
        ),
        "is_silent_after": mean_speed_after.isNull(),
    }
