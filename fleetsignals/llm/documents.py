"""Shared helpers for handling ids, words and lines in document tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetsignals.functions.evaluation import bind
from fleetsignals.sources.workspace import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

MAX_BROADCAST_BYTES = 32 * 2**20
_ROW_BYTES = 32


def deduplicate_by_doc_id(documents: DataFrame) -> DataFrame:
    """Return exactly one row per ``doc_id``, preserving all columns.

    Rows with a null id are dropped because results cannot reference them. Among duplicates, the row whose text sorts
    last is kept. Only rows with duplicate ids are shuffled.
    """
    valid = documents.filter(F.col("doc_id").isNotNull())
    duplicate_ids = (
        valid.groupBy("doc_id").count().filter(F.col("count") > 1).select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return valid
    duplicate_ids = materialize_lookup(duplicate_ids)
    join_condition = valid["doc_id"] == duplicate_ids["doc_id"]
    max_row = F.max_by(
        F.struct("*"), F.struct(text_or_empty(), F.to_json(F.struct("*")))
    )
    deduplicated = (
        valid.join(duplicate_ids, join_condition, "left_semi")
        .groupBy("doc_id")
        .agg(max_row.alias("row"))
    )
    return valid.join(duplicate_ids, join_condition, "left_anti").union(
        deduplicated.select("row.*")
    )


def materialize_lookup(lookup: DataFrame, extra_bytes: Column | int = 0) -> DataFrame:
    """Materialize a lookup table and add a broadcast hint if its estimated size is small enough.

    Broadcasting avoids shuffling the document text. Larger tables fall back to a regular join. ``extra_bytes`` is the
    per-row size of array and string columns.
    """
    materialized = materialize(lookup)
    estimated_bytes = (
        materialized.agg(F.sum(F.lit(_ROW_BYTES) + extra_bytes)).first()[0] or 0
    )
    return (
        F.broadcast(materialized)
        if estimated_bytes <= MAX_BROADCAST_BYTES
        else materialized
    )


def exclude_documents(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows of ``documents`` whose ``doc_id`` is not in ``excluded``."""
    excluded_ids = materialize_lookup(excluded.select("doc_id"))
    return documents.join(
        excluded_ids, documents["doc_id"] == excluded_ids["doc_id"], "left_anti"
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def explode_nonblank_lines(documents: DataFrame, *columns: str | Column) -> DataFrame:
    """Return one row per non-blank line, with ``doc_id``, ``columns``, ``line_no`` (zero-based) and ``line``."""
    texts = documents.select("doc_id", *columns, "text")
    lines = texts.select(
        *texts.columns[:-1],
        F.posexplode(F.split("text", "\n")).alias("line_no", "line"),
    )
    return lines.filter(F.col("line").rlike(WORD_PATTERN))


def remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the lines at ``line_numbers`` from ``text``. A null array leaves the text unchanged."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")

    return F.when(line_numbers.isNull(), text).otherwise(
        bind(F.split(text, "\n"), join_remaining_lines)
    )
