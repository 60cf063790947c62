"""Deduplication of records redelivered by a topic, even when a single record is heavily duplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame


def deduplicate_records(df: DataFrame) -> DataFrame:
    """Drop exact duplicate rows. Each task deduplicates its own partition before the shuffle."""
    return df.distinct()
