"""Rule-based quality filtering using only DataFrame operations.

Some rules apply to each document independently. The main rule removes boilerplate: lines shared by many documents from
the same host, such as menus or notices. Documents with too little remaining content are rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetsignals.functions.evaluation import bind
from fleetsignals.llm.documents import (
    WORD_PATTERN,
    deduplicate_by_doc_id,
    materialize_lookup,
    text_or_empty,
    remove_lines,
    explode_nonblank_lines,
)
from fleetsignals.sources.workspace import materialize

_SYMBOL = "[#*$%&|<>]"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality rules.

    A document fails the base rules if it has fewer than ``min_words`` words, or if more than ``max_repeat_percent``
    percent of them fall within repeated n-grams of ``repeat_window`` words.

    A line is removed if it appears in more than ``max_line_share`` of its host's documents. That threshold is raised to
    ``min_line_documents`` for small hosts and capped at ``max_line_documents`` for large ones. A document is flagged as
    ``depleted`` if removal leaves less than ``min_kept_share`` of its characters, or fewer than ``min_kept_chars``.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_line_share: float = 0.005
    min_line_documents: int = 5
    max_line_documents: int = 1000
    min_kept_share: float = 0.3
    min_kept_chars: int = 50


def apply_quality_rules(
    documents: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """Return each document's metrics, its ``base_failed``, ``depleted`` and ``kept`` flags, and its cleaned ``text``.

    Metrics are computed before cleaning: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines that
    contain a word and duplicate an earlier line) and ``n_repeat_words``. ``n_removed_lines`` and ``removed_chars``
    count the removed boilerplate.

    Boilerplate matching normalises case, whitespace and numbers. Documents with identical text count once, so
    duplicates do not turn the original into boilerplate. A count exactly at a threshold passes. Documents with a null
    ``host`` are grouped as one host. Null text is treated as empty and fails; long texts are not truncated. Null and
    duplicate ids are handled by ``deduplicate_by_doc_id``, other columns are ignored, and empty input produces an
    empty result.
    """
    texts = documents.select(
        "doc_id", F.xxhash64(host).alias("host"), text_or_empty().alias("text")
    )
    texts = deduplicate_by_doc_id(texts)
    removals = materialize_lookup(
        _find_frequent_lines(texts, rules), 4 * F.size("removed")
    )
    metrics = (
        _compute_text_metrics(texts, rules.repeat_window)
        .join(removals, "doc_id", "left")
        .fillna(0, "removed_chars")
    )

    n_words = F.col("n_words")
    n_chars = F.col("chars")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    min_chars = F.greatest(rules.min_kept_share * n_chars, F.lit(rules.min_kept_chars))
    depleted = F.col("removed").isNotNull() & (
        n_chars - F.col("removed_chars") < min_chars
    )
    return metrics.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & ~depleted).alias("kept"),
        depleted.alias("depleted"),
        F.coalesce(F.array_size("removed"), F.lit(0))
        .cast("bigint")
        .alias("n_removed_lines"),
        "removed_chars",
        remove_lines(F.col("text"), F.col("removed")).alias("text"),
    )


def _find_frequent_lines(texts: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the line numbers and total length of lines above the host's frequency threshold, per affected document."""
    collapsed = F.trim(F.regexp_replace(F.lower("line"), r"\s{2,}|[\x09-\x0D]", " "))
    normalised = F.regexp_replace(collapsed, r"\d+", "0")
    lines = explode_nonblank_lines(texts, "host", F.xxhash64("text").alias("content"))
    lines = materialize(
        lines.withColumns({"chars": F.length("line"), "line": F.xxhash64(normalised)})
    )

    host_counts = lines.groupBy("host").agg(
        F.count_distinct("content").alias("host_documents")
    )
    line_counts = lines.groupBy("host", "line").agg(
        F.count_distinct("content").alias("documents")
    )
    threshold = F.least(
        rules.max_line_share * F.col("host_documents"), F.lit(rules.max_line_documents)
    )
    candidates = line_counts.filter(F.col("documents") > rules.min_line_documents)
    boilerplate = materialize(
        candidates.join(materialize(host_counts), "host").filter(
            F.col("documents") > threshold
        )
    )
    lines_to_remove = lines.join(boilerplate, ["host", "line"], "left_semi")
    return lines_to_remove.groupBy("doc_id").agg(
        F.collect_list("line_no").alias("removed"),
        F.sum("chars").alias("removed_chars"),
    )


def _compute_text_metrics(texts: DataFrame, repeat_window: int) -> DataFrame:
    tokenized = texts.withColumns(
        {
            "words": F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0),
            "lines": F.filter(
                F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
        }
    )
    metrics = {
        "chars": F.length("text"),
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count("text", F.lit(_SYMBOL)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": bind(
            F.col("words"), lambda words: _count_repeated_words(words, repeat_window)
        ),
    }
    return tokenized.select(
        "doc_id",
        "text",
        *[value.cast("bigint").alias(name) for name, value in metrics.items()],
    )


def _count_repeated_words(words: Column, ngram_size: int) -> Column:
    """Count the words covered by n-grams of length ``ngram_size`` that occur more than once."""
    starts = F.sequence(F.lit(0), F.size(words) - ngram_size)

    # Fast path: most texts have no repeats, which distinct hashes prove without building and sorting the n-grams.
    hashes = F.transform(
        starts,
        lambda pos: F.xxhash64(*[words[pos + offset] for offset in range(ngram_size)]),
    )
    all_distinct = F.size(F.array_distinct(hashes)) > F.size(words) - ngram_size

    def find_repeat_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, idx: Column) -> Column:
            return ngram["window"].isin(
                F.get(ngrams, idx - 1)["window"], F.get(ngrams, idx + 1)["window"]
            )

        return F.sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(positions: Column) -> Column:
        increments = F.transform(
            positions,
            lambda pos, i: F.least(pos - F.get(positions, i - 1), F.lit(ngram_size)),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    def build_ngram(pos: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", F.slice(words, pos + 1, ngram_size)).alias("window"),
            pos.alias("start"),
        )

    exact_count = bind(
        bind(F.sort_array(F.transform(starts, build_ngram)), find_repeat_starts),
        count_covered_words,
    )
    return (
        F.when(F.size(words) <= ngram_size, 0)
        .when(all_distinct, 0)
        .otherwise(exact_count)
    )
