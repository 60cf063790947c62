"""Detect near-duplicate documents with bottom-k MinHash sketches and verify them with exact Jaccard similarity.

1. Hash each document's shingles with a single hash function and keep the ``k`` smallest values as its sketch (Broder,
   "On the resemblance and containment of documents", 1997). Deduplicate documents with identical shingle sets.
2. Build an inverted index over the sketch values to group documents whose sketches overlap.
3. Take the ``k`` smallest values across two sketches as a sketch of the union. The fraction present in both estimates
   the similarity, and pairs well below the threshold are pruned. The first pass uses only values that occur in
   multiple documents, which never lowers the estimate.
4. Verify the remaining candidates against their full shingle sets. Only these documents' texts are read again.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetsignals.llm.batches import (
    as_bytes,
    split_batches,
    map_batches,
    lengths_to_offsets,
    run_start_mask,
)
from fleetsignals.llm.documents import (
    deduplicate_by_doc_id,
    materialize_lookup,
    exclude_documents,
)
from fleetsignals.llm.linking import (
    BLOCK_BYTES,
    PairwiseMatcher,
    group_by_pivot,
    prefilter_members,
)
from fleetsignals.llm.words import WHITE_SPACE, Words
from fleetsignals.operators.grouping import with_group_measures
from fleetsignals.operators.measures import min_measure
from fleetsignals.sources.workspace import materialize

_SENTINEL_HASH = np.iinfo(np.int64).max


@dataclass(frozen=True)
class SimilarityConfig:
    """Match criteria: a Jaccard similarity of at least ``percent`` percent over shingles of ``shingle_words`` words.

    ``miss_chance`` bounds the sketches' false negative probability for a pair exactly at the threshold. The probability
    drops sharply for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    sketch_size: int = 64
    miss_chance: float = 1e-9

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the percent must be above 0 and at most 100"
            )
        if self.min_overlap == 0:
            raise ValueError(
                "sketches of this size miss too many links at so low a threshold"
            )

    @property
    def min_overlap(self) -> int:
        """Minimum overlap of a matching pair in a full union sketch, with failure probability up to ``miss_chance``."""
        k = self.sketch_size
        threshold = self.percent / 100
        pmf = (
            math.comb(k, n) * threshold**n * (1 - threshold) ** (k - n)
            for n in range(k * self.percent // 100)
        )
        return sum(cdf <= self.miss_chance for cdf in accumulate(pmf))


def find_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest id) and ``kept`` per document.

    Text is tokenized on ASCII whitespace, with A to Z lowercased. Text shorter than a shingle yields a single shingle.
    Null text or text without words has no shingles and never matches. Texts are compared without truncation using
    64-bit shingle hashes, and the threshold is inclusive. Null and duplicate ids are handled by
    ``deduplicate_by_doc_id``, other columns are ignored, and empty input returns an empty result.
    """
    return _find_duplicate_components(
        deduplicate_by_doc_id(documents.select("doc_id", "text")),
        similarity,
        block_bytes,
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents that ``find_near_duplicates`` marks as ``kept``, with all their columns."""
    documents = deduplicate_by_doc_id(documents)
    return exclude_documents(
        documents,
        _find_duplicate_components(documents, similarity, BLOCK_BYTES).filter(
            ~F.col("kept")
        ),
    )


def _find_duplicate_components(
    documents: DataFrame, similarity: SimilarityConfig, block_bytes: int
) -> DataFrame:
    texts = documents.select(F.col("doc_id").cast("bigint").alias("node"), "text")
    sketches = materialize(_sketches(texts, similarity))
    non_empty = sketches.filter(F.col("n_shingles") > 0)
    canonical_ids = with_group_measures(
        non_empty.select("node", "digest"),
        "digest",
        {"original": min_measure(F.col("node"))},
        "node",
    )
    exact_duplicates = materialize_lookup(
        canonical_ids.filter(F.col("node") != F.col("original")).select(
            "node", "original"
        )
    )

    candidates = materialize(
        _find_candidates(
            non_empty.join(exact_duplicates, "node", "left_anti"), similarity
        )
    )
    candidate_groups = _build_candidate_groups(candidates, similarity)
    sketch_payloads = candidates.select(
        "node",
        F.col("shared").alias("payload"),
        F.lit(8 * similarity.sketch_size).alias("bytes"),
    )
    pruned_groups = materialize(
        PairwiseMatcher(
            sketch_payloads, partial(_SketchFilter.of_column, similarity), block_bytes
        ).narrow(candidate_groups)
    )

    nodes_to_verify = materialize_lookup(pruned_groups.select("node").distinct())
    sizes = materialize(
        sketches.join(nodes_to_verify, "node", "left_semi").select("node", "bytes")
    )
    text_payloads = texts.join(nodes_to_verify, "node", "left_semi").select(
        "node", F.col("text").alias("payload"), F.octet_length("text").alias("bytes")
    )
    jaccard_matcher = PairwiseMatcher(
        text_payloads,
        partial(_JaccardMatcher, similarity),
        block_bytes,
        partial(_prefilter_candidates, similarity),
        sizes,
    )
    components = jaccard_matcher.classes(pruned_groups).toDF("original", "class_id")

    all_nodes = sketches.join(exact_duplicates, "node", "left").withColumn(
        "original", F.coalesce("original", "node")
    )
    component_id = F.coalesce("class_id", "original")
    return all_nodes.join(components, "original", "left").select(
        F.col("node").alias("doc_id"),
        "n_shingles",
        component_id.alias("component_id"),
        (F.col("node") == component_id).alias("kept"),
    )


def _sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each document's distinct shingle count, shingle set digest, bottom-k sketch and text size in bytes."""

    def compute_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for chunk in split_batches(batches, "text"):
            shingle_sets = _shingle_sets(chunk["text"], similarity.shingle_words)
            digests = [hashlib.sha256(hashes).digest()[:16] for hashes in shingle_sets]
            sketches = [hashes[: similarity.sketch_size] for hashes in shingle_sets]
            yield chunk["node"], list(
                map(len, shingle_sets)
            ), digests, sketches, pc.binary_length(chunk["text"])

    return map_batches(
        texts,
        compute_sketches,
        "node long, n_shingles long, digest binary, sketch array<long>, bytes long",
    )


def _find_candidates(sketches: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return documents sharing at least ``needed`` sketch values, listed in ``shared``, longest posting list first.

    A value unique to one sketch cannot be in any intersection, so dropping it can only raise an estimate. The shared
    values can therefore replace the sketch without adding false negatives, which avoids shuffling the sketch table.
    """
    required_overlap = F.least(
        F.ceil(F.col("n_shingles") * similarity.percent / 100),
        F.lit(similarity.min_overlap),
    )
    postings = sketches.select(
        "node", required_overlap.alias("needed"), F.explode("sketch").alias("value")
    )
    doc_frequencies = materialize(
        postings.groupBy("value").count().filter(F.col("count") > 1)
    )
    rank_window = Window.partitionBy("node").orderBy(
        F.floor(F.log2("count")).desc(), F.col("value").desc()
    )
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = postings.join(doc_frequencies, "value").withColumns(
        {
            "rank": F.row_number().over(rank_window),
            "shared": F.collect_list("value").over(full_window),
        }
    )
    return ranked.filter(F.col("rank") == F.col("needed")).select(
        "node", "needed", "shared"
    )


def _build_candidate_groups(
    candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Group the documents that share a posting list, using prefix filtering.

    Matching documents share at least ``needed`` sketch values, so each can skip its ``needed - 1`` longest posting
    lists and the pair still co-occurs in the shortest list they share. This empties the lists for boilerplate phrases.
    """
    postings = candidates.select(
        "node",
        F.explode(F.slice("shared", "needed", similarity.sketch_size)).alias("value"),
    )
    return group_by_pivot(
        with_group_measures(
            postings, "value", {"group": min_measure(F.col("node"))}, "node"
        )
    )


def _prefilter_candidates(
    similarity: SimilarityConfig, crowds: DataFrame, texts: DataFrame
) -> DataFrame:
    """Drop documents that cannot reach the threshold even if all their non-unique shingles match."""

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for chunk in split_batches(batches, "payload"):
            shingle_sets = _shingle_sets(chunk["payload"], similarity.shingle_words)
            yield np.repeat(
                chunk["node"].to_numpy(), list(map(len, shingle_sets))
            ), np.concatenate(shingle_sets)

    max_overlap = F.col("size") - F.col("unique")
    may_match = 100 * max_overlap >= similarity.percent * (
        F.col("unique") + F.greatest("least_size", max_overlap)
    )
    return prefilter_members(
        crowds,
        map_batches(texts, explode_shingles, "node long, feature long"),
        may_match,
    )


def _shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted distinct shingle hashes of each text."""
    shingles = Words.of(as_bytes(texts), WHITE_SPACE).windows(shingle_words)
    sorted_hashes = (
        np.sort(shingles.hashes[start:end])
        for start, end in pairwise(shingles.offsets.tolist())
    )
    return [hashes[run_start_mask(hashes)] for hashes in sorted_hashes]


class _SketchFilter:
    """Pair predicate that accepts the pairs that may match according to the union-sketch similarity estimate."""

    def __init__(
        self, similarity: SimilarityConfig, hash_sets: Sequence[np.ndarray]
    ) -> None:
        self._size = similarity.sketch_size
        self._min_overlap = similarity.min_overlap
        self._sketches = np.full((len(hash_sets), self._size), _SENTINEL_HASH)
        for sketch, hashes in zip(self._sketches, hash_sets):
            sketch[: len(hashes)] = hashes[: self._size]

    @classmethod
    def of_column(
        cls, similarity: SimilarityConfig, sketches: pa.Array
    ) -> _SketchFilter:
        return cls(similarity, sketches.to_numpy(zero_copy_only=False))

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        merged = np.sort(np.hstack([self._sketches[left], self._sketches[right]]))
        is_valid = merged != _SENTINEL_HASH
        is_duplicate = np.zeros_like(is_valid)
        is_duplicate[:, 1:] = merged[:, 1:] == merged[:, :-1]
        in_union_sketch = is_valid & (
            np.cumsum(~is_duplicate, axis=1, dtype=np.int16) <= self._size
        )
        overlap = (in_union_sketch & is_duplicate).sum(axis=1)
        return overlap * self._size >= self._min_overlap * (
            in_union_sketch.sum(axis=1) - overlap
        )


class _JaccardMatcher:
    """Pair predicate for the Jaccard threshold. Computes exact intersections only for pairs passing cheaper filters."""

    def __init__(self, similarity: SimilarityConfig, texts: pa.Array) -> None:
        shingle_sets = _shingle_sets(texts, similarity.shingle_words)
        self._percent = similarity.percent
        self._estimate = _SketchFilter(similarity, shingle_sets)
        self._sizes = np.array(list(map(len, shingle_sets)))
        offsets = lengths_to_offsets(self._sizes)
        shingle_ids = (
            pa.array(np.concatenate(shingle_sets))
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.intp)
        )
        doc_frequencies = np.bincount(shingle_ids)
        self._sets = np.split(shingle_ids, offsets[1:-1])
        # A shingle that occurs in only one text of this batch cannot be in any intersection.
        self._shareable = np.add.reduceat(
            doc_frequencies[shingle_ids] > 1, offsets[:-1], dtype=np.int64
        )
        self._marks = np.zeros(len(doc_frequencies), bool)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        mask = self._suffices(
            np.minimum(self._shareable[left], self._shareable[right]), left, right
        )
        mask[mask] = self._estimate(left[mask], right[mask])
        left, right = left[mask], right[mask]
        mask[mask] = self._suffices(self._intersections(left, right), left, right)
        return mask

    def _suffices(
        self, overlap: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        return 100 * overlap >= self._percent * (
            self._sizes[left] + self._sizes[right] - overlap
        )

    def _intersections(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        overlap = np.empty(len(left), np.int64)
        for start, end in pairwise([*np.flatnonzero(run_start_mask(left)), len(left)]):
            left_set, right_rows = self._sets[left[start]], right[start:end]
            self._marks[left_set] = True
            is_shared = self._marks[
                np.concatenate([self._sets[row] for row in right_rows.tolist()])
            ]
            overlap[start:end] = np.add.reduceat(
                is_shared,
                lengths_to_offsets(self._sizes[right_rows])[:-1],
                dtype=np.int64,
            )
            self._marks[left_set] = False
        return overlap
