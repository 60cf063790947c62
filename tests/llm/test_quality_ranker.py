"""Tests that evaluate the quality ranker on held-out labels."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetsignals.llm import jobs
from fleetsignals.llm.quality_ranker import (
    RankerConfig,
    classify_quality,
    fit_weights,
    predict_strengths,
)
from tests.llm.support import collect_by_id, make_corpus, generate_text, read_column_map

LABELS_SCHEMA = "doc_id long, label int"


def make_degraded_text(doc_id: int) -> str:
    """Generate text whose quality decreases as ``doc_id`` increases."""
    words = generate_text(doc_id, 100).split()
    return " ".join([f"{word.upper()}!" for word in words[:doc_id]] + words[doc_id:])


def test_job_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    rows = collect_by_id(jobs.quality_scores(spark, sample_dir))
    labels = read_column_map(sample_dir, "labels", value="quality")
    assert rows.keys() == read_column_map(sample_dir, "documents").keys()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, row in rows.items()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in rows.values()
    )
    for label in (0, 1):
        predictions = [
            row.predicted
            for doc_id, row in rows.items()
            if row.held_out and labels.get(doc_id) == label
        ]
        assert predictions.count(label) / len(predictions) >= (0.95 if label else 0.7)

    flipped_label = F.when(jobs.is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    jobs.read_table(spark, sample_dir, "labels").withColumn(
        "quality", flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    documents = jobs.read_table(spark, sample_dir, "documents").select("doc_id", "text")
    documents.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_by_id(jobs.quality_scores(spark, str(tmp_path))) == rows


def test_learns_ranking_from_pairwise_preferences(spark):
    documents = make_corpus(
        spark, {doc_id: make_degraded_text(doc_id) for doc_id in range(100)}
    )
    pairs = [
        (winner, loser)
        for winner in range(0, 100, 2)
        for loser in range(winner + 2, 100, 6)
    ] + [(1, 999), (None, 1)]
    weights = fit_weights(
        documents,
        spark.createDataFrame(pairs, "winner long, loser long"),
        RankerConfig(max_pairs=300),
    )
    held_out_rows = [
        row for row in predict_strengths(documents, weights).collect() if row.doc_id % 2
    ]
    assert np.corrcoef(np.array(held_out_rows).T)[0, 1] < -0.95


def test_drop_share_rejects_lowest_quantile(spark):
    documents = make_corpus(
        spark, {doc_id: make_degraded_text(doc_id) for doc_id in range(100)}
    )
    labels_df = spark.createDataFrame(
        [(doc_id, int(doc_id < 50)) for doc_id in range(0, 100, 3)], LABELS_SCHEMA
    )
    rows = sorted(
        classify_quality(documents, labels_df, RankerConfig(drop_share=0.2)).collect(),
        key=lambda row: row.strength,
    )
    assert [row.predicted for row in rows] == [0] * 20 + [1] * 80


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0), (3, 0), (3, 1)]])
def test_all_documents_pass_without_usable_training_labels(spark, labels):
    documents = make_corpus(
        spark, {doc_id: make_degraded_text(doc_id) for doc_id in range(5)}
    )
    assert all(
        row.predicted
        for row in classify_quality(
            documents, spark.createDataFrame(labels, LABELS_SCHEMA)
        ).collect()
    )
