"""Corpus preparation pipeline: quality filtering, deduplication, decontamination, source mixing and tokenization.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All stages except the last
preserve the input schema, including extra columns, and return an empty DataFrame for empty input. Those stages drop
rows with a null ``doc_id`` and treat rows with the same ``doc_id`` as a single document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetsignals.llm.decontamination import drop_contaminated
from fleetsignals.llm.jobs import SOURCE_MIX, export_tokens, read_table, training_labels
from fleetsignals.llm.mixing import mix_sources
from fleetsignals.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from fleetsignals.llm.quality_ranker import drop_low_quality
from fleetsignals.sources.workspace import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality ranker trained on ``labels``. Null text is treated as empty."""
    return drop_low_quality(docs, training_labels(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% similarity on five-word shingles), keeping the lowest ID in each group.

    Documents with no words are always kept.
    """
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram from ``benchmark``, or a shorter benchmark item in full.

    Empty documents are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times to match the source weights. Documents with no words are dropped."""
    return mix_sources(docs, SOURCE_MIX)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all rows, including duplicates, to token files in the shared directory and return each row's location."""
    return export_tokens(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("token_output", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
