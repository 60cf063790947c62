"""A quality classifier trained on pairwise preferences.

In the Bradley-Terry model, each document has a *strength*, here a linear function of its text features, and is
preferred over another with probability ``sigmoid(difference in strength)``. Strengths only rank documents, so the
filtering threshold is a quantile of the strengths across the whole corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetsignals.llm.batches import split_batches, map_batches, lengths_to_offsets
from fleetsignals.llm.documents import deduplicate_by_doc_id, exclude_documents
from fleetsignals.llm.text_features import FEATURE_COUNT, text_features
from fleetsignals.session import session_settings
from fleetsignals.sources.workspace import SMALL_BATCHES, materialize

# Score assigned to a document whose strength equals the threshold.
PASS_SCORE = 0.3

_LABELS_PER_POOL = 4096
_QUANTILES = 1000
_STEPS_PER_UNIT, _MAX_STRENGTH = 256, 100.0


@dataclass(frozen=True)
class RankerConfig:
    """Training and threshold settings.

    The model is fitted on at most ``max_pairs`` preferences, sampled by a hash of their ids, with the L2 penalty
    ``ridge`` on standardised features. ``drop_share`` is the quantile of the corpus below which documents are rejected.
    If it is None, the quantile that best fits the labels is selected, at a resolution of 0.001.
    """

    max_pairs: int = 20_000
    ridge: float = 0.01
    drop_share: float | None = None


def classify_quality(
    documents: DataFrame, labels: DataFrame, config: RankerConfig = RankerConfig()
) -> DataFrame:
    """Return ``doc_id``, ``strength``, ``score`` (0 to 1) and ``predicted`` (1 if ``score >= PASS_SCORE``) per document.

    ``labels`` maps a subset of ``doc_id`` values to a ``label``: 1 for good and 0 for bad. Other values, nulls,
    conflicting labels and unknown ids are ignored. Training requires both classes; otherwise every document passes.

    Scores use only the text, untruncated, and null text is treated as empty. Identical texts get the same prediction,
    so documents tied at the quantile all pass. Null and duplicate ids are handled by ``deduplicate_by_doc_id``, other
    columns are ignored, and empty input produces an empty result.
    """
    return _classify(
        deduplicate_by_doc_id(documents.select("doc_id", "text")), labels, config
    )


def drop_low_quality(
    documents: DataFrame, labels: DataFrame, config: RankerConfig = RankerConfig()
) -> DataFrame:
    """Return the documents that pass ``classify_quality``, preserving all columns."""
    documents = deduplicate_by_doc_id(documents)
    return exclude_documents(
        documents, _classify(documents, labels, config).filter(F.col("predicted") == 0)
    )


def preferences_from_labels(labels: DataFrame) -> DataFrame:
    """Build pseudorandom pairs of a good ``winner`` and a bad ``loser``, about one per labelled document."""
    n_pools = max(1, math.ceil(labels.count() / _LABELS_PER_POOL))
    window = Window.partitionBy(F.pmod(F.xxhash64("doc_id"), n_pools)).orderBy(
        F.hash("doc_id"), "doc_id"
    )
    last_ids = [
        F.last(F.when(F.col("label") == label, F.col("doc_id")), True).over(window)
        for label in (1, 0)
    ]
    return labels.select(last_ids).toDF("winner", "loser").dropna()


def fit_weights(
    documents: DataFrame, preferences: DataFrame, config: RankerConfig = RankerConfig()
) -> np.ndarray:
    """Fit feature weights to ``preferences``, whose ``winner`` and ``loser`` columns reference ids in ``documents``.

    Pairs that reference an unknown document are ignored. If no pairs remain, all weights are 0.
    """
    pairs = preferences.select("winner", "loser").dropna()
    pairs = materialize(
        pairs.orderBy(F.xxhash64("winner", "loser")).limit(config.max_pairs)
    )
    sampled_ids = F.broadcast(
        pairs.select(F.explode(F.array("winner", "loser")).alias("doc_id"))
    )

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for chunk in split_batches(batches, "text"):
            yield chunk["doc_id"], list(text_features(chunk["text"]).astype(np.float32))

    sample = documents.select("doc_id", "text").join(sampled_ids, "doc_id", "left_semi")
    with session_settings(documents.sparkSession, SMALL_BATCHES):
        featurized = (
            map_batches(sample, featurize, "doc_id long, features array<float>")
            .toArrow()
            .sort_by("doc_id")
        )
    doc_ids = featurized["doc_id"].to_numpy()
    features = (
        featurized["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, FEATURE_COUNT)
    )
    id_pairs = np.array(sorted(pairs.collect()), np.int64).reshape(-1, 2)
    winners, losers = np.searchsorted(
        doc_ids, id_pairs[np.isin(id_pairs, doc_ids).all(axis=1)]
    ).T
    return _minimise_logistic_loss(
        (features[winners] - features[losers]).astype(float), config.ridge
    )


def predict_strengths(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """Return the ``doc_id`` and predicted ``strength`` of every row."""

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for chunk in split_batches(batches, "text"):
            yield chunk["doc_id"], (text_features(chunk["text"]) * weights).sum(axis=1)

    return map_batches(
        documents.select("doc_id", "text"),
        predict_batches,
        "doc_id long, strength double",
    )


def _classify(
    documents: DataFrame, labels: DataFrame, config: RankerConfig
) -> DataFrame:
    mean_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )
    valid_labels = materialize(
        mean_labels.filter(F.col("label").isin(0, 1)).join(
            documents.select("doc_id"), "doc_id", "left_semi"
        )
    )
    strengths = materialize(
        predict_strengths(
            documents,
            fit_weights(documents, preferences_from_labels(valid_labels), config),
        )
    )
    threshold = _compute_threshold(
        strengths.join(valid_labels, "doc_id", "left"), config.drop_share
    )
    score = 1 / (1 + (1 / PASS_SCORE - 1) * F.exp(threshold - F.col("strength")))
    return strengths.withColumns(
        {"score": score, "predicted": (score >= PASS_SCORE).cast("int")}
    )


def _minimise_logistic_loss(differences: np.ndarray, ridge: float) -> np.ndarray:
    """Minimise the mean of ``-log sigmoid(weights . difference)`` plus the L2 penalty using Newton's method."""
    weights = np.zeros(FEATURE_COUNT)
    if not len(differences):
        return weights
    # Floor the scale so that near-constant features in the sample do not get huge weights.
    scale = np.maximum(np.sqrt((differences**2).mean(axis=0)), 0.02)
    differences /= scale
    for _ in range(50):
        p_error = np.exp(-np.logaddexp(0, differences @ weights))
        gradient = ridge * weights - p_error @ differences / len(p_error)
        hessian = (differences.T * (p_error * (1 - p_error))) @ differences / len(
            p_error
        ) + ridge * np.eye(FEATURE_COUNT)
        step = np.linalg.solve(hessian, gradient)
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    return weights / scale


def _compute_threshold(strengths: DataFrame, drop_share: float | None) -> float:
    """Estimate the strength at the chosen corpus quantile from a histogram with a bounded number of bins."""
    clipped = F.least(
        F.greatest("strength", F.lit(-_MAX_STRENGTH)), F.lit(_MAX_STRENGTH)
    )
    counts = [
        F.count("*"),
        F.count_if(F.col("label") == 1),
        F.count_if(F.col("label") == 0),
    ]
    histogram = sorted(
        strengths.groupBy(F.floor(clipped * _STEPS_PER_UNIT)).agg(*counts).collect()
    )
    if not histogram:
        return 0.0
    bins, n_docs, n_good, n_bad = np.array(histogram).T
    # Cutoff i lies midway between bin i and the previous non-empty bin. Cutoff 0 rejects nothing.
    lower_edges = bins / _STEPS_PER_UNIT
    gaps = np.append(0, np.diff(bins) - 1) / _STEPS_PER_UNIT
    quantiles = (
        np.arange(_QUANTILES) / _QUANTILES
        if drop_share is None
        else np.array([drop_share])
    )
    cutoffs = np.unique(
        np.searchsorted(
            lengths_to_offsets(n_docs)[:-1], quantiles * n_docs.sum(), "right"
        )
        - 1
    )
    cost = (1 - PASS_SCORE) * lengths_to_offsets(n_good) + PASS_SCORE * (
        n_bad.sum() - lengths_to_offsets(n_bad)
    )
    best_cutoff = min(cutoffs, key=lambda cutoff: (cost[cutoff], -gaps[cutoff]))
    if best_cutoff == 0:
        return strengths.agg(F.min("strength")).first()[0] - 1
    return float(lower_edges[best_cutoff] - gaps[best_cutoff] / 2)
