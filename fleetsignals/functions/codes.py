"""Diagnostic trouble codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_codes(codes: Column | str) -> Column:
    """Trim, uppercase, deduplicate and sort an array of codes, dropping null and empty values."""
    normalized_codes = F.transform(codes, lambda code: F.upper(F.trim(code)))
    return F.sort_array(
        F.array_distinct(F.filter(normalized_codes, lambda code: code != ""))
    )
