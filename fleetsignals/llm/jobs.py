"""Corpus jobs. Each takes a SparkSession and an input directory, and runs one operator over a full table."""

from __future__ import annotations

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetsignals.llm.decontamination import measure_contamination
from fleetsignals.llm.html_text import extract_main_text
from fleetsignals.llm.line_dedup import drop_repeated_lines
from fleetsignals.llm.mixing import MixConfig, plan_mix
from fleetsignals.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from fleetsignals.llm.positional_index import build_index
from fleetsignals.llm.pseudonymize import pseudonymize
from fleetsignals.llm.quality_ranker import classify_quality
from fleetsignals.llm.quality_rules import apply_quality_rules
from fleetsignals.llm.secret_scan import find_secrets, summarise_secrets
from fleetsignals.llm.token_files import read_token_files, write_token_files
from fleetsignals.sources.workspace import materialize, workspace

SOURCE_MIX = MixConfig(weights=(5, 2, 1), share=1.0, max_repeats=3)
TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 1
SURROGATE_KEY_SETTING = "spark.fleetsignals.surrogates.secret"

_log = logging.getLogger(__name__)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the ``documents``, ``pages``, ``benchmark`` or ``labels`` Parquet table."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def is_held_out() -> Column:
    """Flag the 20% of ids held out from training for classifier evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality labels for the training split."""
    return (
        read_table(spark, data_dir, "labels")
        .filter(~is_held_out())
        .select("doc_id", F.col("quality").alias("label"))
    )


def export_tokens(
    documents: DataFrame, work_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write ``documents`` as token files, read them back, and return a manifest of offsets and token id checksums.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    spark = documents.sparkSession
    output_dir = workspace(spark, "tokens", work_dir).uri
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    write_token_files(documents, output_dir, tokenizer_file, END_ID)
    manifest = read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
    # Materialize now; otherwise the caller's action would decode the files using the session's batch size.
    return materialize(manifest)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at 85% three-word shingle similarity, and keep the first document in each cluster."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=3, percent=85),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text from every web page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII with surrogates, using the key configured in ``spark.fleetsignals.surrogates.secret``."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, None)
    if not key:
        _log.warning(
            "%s is not set: with the public trial key, guesses at the originals can be checked",
            SURROGATE_KEY_SETTING,
        )
    return pseudonymize(
        read_table(spark, data_dir, "documents"), (key or "public trial key").encode()
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the documents and report each one's 10-gram overlap with the benchmark items."""
    index = materialize(build_index(read_table(spark, data_dir, "documents")))
    return measure_contamination(
        index, read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "n_near_matches",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and reject documents that are short, repetitive or mostly source boilerplate."""
    return apply_quality_rules(read_table(spark, data_dir, "documents")).drop("text")


def token_manifest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export all documents as token files and return a manifest built from those files."""
    return export_tokens(read_table(spark, data_dir, "documents"), work_dir)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that duplicate an earlier line in the corpus, exactly or within three edits."""
    return drop_repeated_lines(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many times to sample each document so that per-source word counts match the mix weights."""
    plan = plan_mix(read_table(spark, data_dir, "documents"), SOURCE_MIX)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier on 80% of the labels and score every document."""
    scores = classify_quality(
        read_table(spark, data_dir, "documents"), training_labels(spark, data_dir)
    )
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted", "strength"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan for credentials, distinguishing source-specific secrets from examples copied across many sources."""
    documents = read_table(spark, data_dir, "documents")
    return summarise_secrets(documents, find_secrets(documents))
