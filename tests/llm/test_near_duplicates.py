"""Test near-duplicate detection against a brute-force comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetsignals.llm import jobs
from fleetsignals.llm.linking import PairwiseMatcher
from fleetsignals.llm.near_duplicates import (
    SimilarityConfig,
    _SketchFilter,
    find_near_duplicates,
)
from fleetsignals.llm.words import WHITE_SPACE, Words
from tests.llm.support import (
    ascii_lower,
    collect_by_id,
    make_corpus,
    near_duplicates,
    generate_text,
    split_on_whitespace,
    read_column_map,
    windows,
)


def apply_word_edits(text: str, seed: int, n_edits: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


@given(
    st.lists(st.text("abAÉé \n\0\xa0", max_size=40), min_size=1, max_size=6),
    st.integers(1, 4),
)
def test_shingle_hashes_are_equal_iff_words_are_equal(texts, width):
    actual = Words.of([text.encode() for text in texts], WHITE_SPACE).windows(width)
    expected = [
        windows(split_on_whitespace(ascii_lower(text)), width) for text in texts
    ]
    assert np.diff(actual.offsets).tolist() == list(map(len, expected))
    all_shingles = [shingle for shingles in expected for shingle in shingles]
    assert (
        len(set(zip(all_shingles, actual.hashes)))
        == len(set(all_shingles))
        == len(set(actual.hashes))
    )


def test_job_matches_brute_force(spark, sample_dir):
    expected = near_duplicates(read_column_map(sample_dir, "documents"), 3, 85)
    assert collect_by_id(jobs.near_duplicate_documents(spark, sample_dir)) == expected
    assert 0 < sum(not is_kept for *_, is_kept in expected.values()) < len(expected) / 2


def test_large_groups_chains_and_threshold_cases_are_correct_with_small_tiles(
    spark, monkeypatch
):
    monkeypatch.setattr("fleetsignals.llm.linking.MAX_UNREFINED_BLOCKS", 5)
    base_text = generate_text(0, 120)
    words = generate_text(1, 400).split()
    passage = generate_text(2, 70)
    large_group = [apply_word_edits(base_text, seed, seed % 7) for seed in range(150)]
    chain = [" ".join(words[start : start + 100]) for start in range(0, 300, 6)]
    shared_prefix_texts = [
        f"{passage} {generate_text(seed, seed % 25)}" for seed in range(10, 70)
    ]
    # One pair with 20 and 17 shingles (exactly at the threshold) and one with 20 and 16 (just below it).
    borderline_texts = [
        generate_text(3, 22),
        generate_text(3, 19),
        generate_text(4, 22),
        generate_text(4, 18),
    ]
    short_texts = ["One two", "one\tTWO", "two one", "one", "É", "é", "", None]
    texts = large_group + chain + shared_prefix_texts + borderline_texts + short_texts
    texts = dict(zip(random.Random(5).sample(range(-500, 500), len(texts)), texts))

    actual = find_near_duplicates(
        make_corpus(spark, texts), SimilarityConfig(3, 85), block_bytes=30_000
    )
    assert collect_by_id(actual) == near_duplicates(texts, 3, 85)


def test_comparison_count_is_linear_for_large_duplicate_group(spark):
    n_members = 20_000
    comparisons = spark.sparkContext.accumulator(0)

    def build_comparator(payloads):
        def match_all(left, right):
            comparisons.add(len(left))
            return np.ones(len(left), bool)

        return match_all

    nodes = spark.range(n_members).toDF("node")
    matcher = PairwiseMatcher(
        nodes.withColumns({"payload": F.lit("x"), "bytes": F.lit(1)}), build_comparator
    )
    classes = matcher.classes(nodes.withColumn("group", F.lit(0).cast("bigint")))
    assert classes.groupBy("class_id").count().collect() == [(0, n_members)]
    assert comparisons.value <= 2 * n_members


def test_documents_sharing_only_a_template_are_pruned_before_all_pairs_comparison(
    spark, monkeypatch
):
    template = generate_text(0, 60)
    candidate_ids = []
    remaining_tiles = PairwiseMatcher._remaining_tiles

    def spy(matcher, members):
        candidate_ids.extend(row.node for row in members.collect())
        return remaining_tiles(matcher, members)

    monkeypatch.setattr("fleetsignals.llm.linking.MAX_UNREFINED_BLOCKS", 1)
    monkeypatch.setattr(PairwiseMatcher, "_remaining_tiles", spy)
    texts = {
        doc_id: f"{template} {generate_text(doc_id, 6)}" for doc_id in range(1, 300)
    }
    texts[300] = f"{texts[7]} again"
    actual = find_near_duplicates(
        make_corpus(spark, texts), SimilarityConfig(3, 85), block_bytes=20_000
    )
    assert collect_by_id(actual) == near_duplicates(texts, 3, 85)
    assert set(candidate_ids) == {7, 300}


def test_each_step_joins_only_candidate_sketches_and_texts(spark, monkeypatch):
    payload_ids_by_step = {}

    def record_payloads(method_name):
        original_method = getattr(PairwiseMatcher, method_name)

        def spy(matcher, members):
            payload_ids_by_step[method_name] = sorted(
                row.node for row in matcher.payloads.collect()
            )
            return original_method(matcher, members)

        monkeypatch.setattr(PairwiseMatcher, method_name, spy)

    record_payloads("narrow")
    record_payloads("_remaining_tiles")
    large_group = {
        doc_id: apply_word_edits(generate_text(0, 120), doc_id, 1)
        for doc_id in range(30)
    }
    pair = {40: generate_text(1, 80), 41: f"{generate_text(1, 80)} again"}
    singletons = {doc_id: generate_text(doc_id, 80) for doc_id in range(50, 90)}
    texts = (
        large_group
        | pair
        | singletons
        | {90: None, 91: "", 92: " \n", 93: "one", 94: singletons[50]}
    )
    edge_case_rows = spark.createDataFrame(
        [(None, pair[40]), (41, pair[41]), (3, None)], "doc_id long, text string"
    )
    documents = make_corpus(spark, texts).unionByName(
        edge_case_rows, allowMissingColumns=True
    )

    actual = find_near_duplicates(
        documents, SimilarityConfig(3, 85), block_bytes=20_000
    )
    assert collect_by_id(actual) == near_duplicates(texts, 3, 85)
    assert payload_ids_by_step == {
        "narrow": [*large_group, *pair],
        "_remaining_tiles": [*large_group],
    }


@given(
    st.lists(
        st.sampled_from(["both", "both", "left", "right"]), min_size=1, max_size=100
    ),
    st.randoms(),
)
def test_pruning_unshared_sketch_values_rejects_no_additional_pairs(membership, rng):
    sketches = [
        np.flatnonzero(np.isin(membership, ["both", side]))[:64]
        for side in ("left", "right")
    ]
    common = np.intersect1d(*sketches)
    pruned = [
        np.array([value for value in sketch if value in common or rng.random() < 0.5])
        for sketch in sketches
    ]
    full_passes, pruned_passes = _SketchFilter(
        SimilarityConfig(3, 85), sketches + pruned
    )(np.array([0, 2]), np.array([1, 3]))
    assert pruned_passes or not full_passes


def test_rejects_config_with_high_false_negative_rate():
    with pytest.raises(ValueError, match="miss too many"):
        SimilarityConfig(percent=10, sketch_size=16)
