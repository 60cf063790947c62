"""Detect benchmark contamination in training documents using a positional index."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetsignals.llm.documents import deduplicate_by_doc_id, exclude_documents
from fleetsignals.llm.positional_index import (
    build_index,
    find_phrases,
    indexed_documents,
)
from fleetsignals.sources.workspace import materialize

WINDOW_WORDS = 10


def measure_contamination(
    index: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    slop: int = 2,
) -> DataFrame:
    """Compute per-document contamination metrics from a materialized ``build_index`` result.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words covered by an exact match of a benchmark item's n-gram),
    ``item_ids`` (the matched items, sorted as strings), ``contaminated`` (``n_hit > 0``) and ``n_near_matches``
    (matches with 1 to ``slop`` inserted words, counted per item; these do not count as hits).

    Null and empty texts in either input have no words, and long texts are not truncated. Words in overlapping matches
    are counted once, as are duplicate items. Items with a null id contribute to ``n_hit`` but not to ``item_ids``.
    An empty benchmark flags no documents. Extra columns are ignored.
    """
    is_exact = F.col("gap") == 0
    preceding_rows = (
        Window.partitionBy("doc_id")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    covered_until = F.greatest(
        "start", F.max(F.when(is_exact, F.col("end"))).over(preceding_rows)
    )
    match_stats = (
        find_phrases(index, benchmark, ngram_size, slop)
        .withColumn("new_words", F.greatest(F.col("end") - covered_until, F.lit(0)))
        .groupBy("doc_id")
        .agg(
            F.sum(F.when(is_exact, F.col("new_words"))).alias("n_hit"),
            F.sort_array(F.collect_set(F.when(is_exact, F.col("item_id")))).alias(
                "item_ids"
            ),
            F.count_if(~is_exact).alias("n_near_matches"),
        )
    )
    return (
        indexed_documents(index)
        .join(match_stats, "doc_id", "left")
        .fillna(0, ["n_hit", "n_near_matches"])
        .withColumns(
            {
                "item_ids": F.coalesce("item_ids", F.array()),
                "contaminated": F.col("n_hit") > 0,
            }
        )
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Drop documents that match any benchmark n-gram within ``slop``, preserving all columns.

    Documents with no words are kept. Null and duplicate ids are handled by ``deduplicate_by_doc_id``.
    """
    documents = deduplicate_by_doc_id(documents)
    matches = find_phrases(
        materialize(build_index(documents)), benchmark, ngram_size, slop
    )
    return exclude_documents(documents, matches.select("doc_id").distinct())
