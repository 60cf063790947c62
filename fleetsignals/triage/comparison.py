"""Compare two models' triage results for the same signals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetsignals.alerts.feed import SEVERITIES, parse_answers, verdict_text
from fleetsignals.triage.agent import SKIPPED

_SIGNAL_KEY_COLUMNS = ("kind", "vehicle_id", "alert_time", "record_id")


def compare_severities(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return ``old_severity``, ``new_severity`` and ``change`` for each triaged signal.

    ``change`` is raised, lowered or same; skipped if the signal had no prompt; or unknown if either severity is missing.
    """
    old_df, new_df = (
        parse_answers(results).select(
            *_SIGNAL_KEY_COLUMNS,
            "status",
            F.upper(verdict_text("severity")).alias(name),
        )
        for results, name in ((old_df, "old_severity"), (new_df, "new_severity"))
    )
    old_rank, new_rank = (
        F.array_position(F.lit(list(SEVERITIES)), F.max(name))
        for name in ("old_severity", "new_severity")
    )
    direction = (
        F.when(new_rank > old_rank, "raised")
        .when(new_rank < old_rank, "lowered")
        .otherwise("same")
    )
    is_skipped = F.every(F.col("status") == SKIPPED)
    change = (
        F.when(is_skipped, SKIPPED)
        .when(old_rank * new_rank > 0, direction)
        .otherwise("unknown")
    )
    return (
        old_df.unionByName(new_df, allowMissingColumns=True)
        .groupBy(*_SIGNAL_KEY_COLUMNS)
        .agg(
            *[F.max(name).alias(name) for name in ("old_severity", "new_severity")],
            change.alias("change"),
        )
    )
