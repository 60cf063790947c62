"""Test the positional index against a brute-force scan of every document."""

from __future__ import annotations

import hashlib
import random

import pytest

from fleetsignals.llm import jobs
from fleetsignals.llm.decontamination import measure_contamination
from fleetsignals.llm.positional_index import build_index, find_phrases
from tests.llm.support import (
    collect_by_id,
    expected_contamination,
    make_corpus,
    tokenize_for_index,
    generate_text,
    read_column_map,
    windows,
)

ITEMS_SCHEMA = "item_id long, text string"


def contains_subsequence(span: list[str], phrase: tuple[str, ...]) -> bool:
    remaining = iter(span)
    return all(word in remaining for word in phrase)


def find_minimal_spans(words: list[str], phrase: tuple[str, ...], slop: int):
    for gap in range(slop + 1):
        for start in range(len(words) - len(phrase) - gap + 1):
            span = words[start : start + len(phrase) + gap]
            is_minimal = not any(
                contains_subsequence(subspan, phrase)
                for subspan in (span[1:], span[:-1])
            )
            if is_minimal and contains_subsequence(span, phrase):
                yield start, start + len(span), gap


def test_job_matches_brute_force_scan(spark, sample_dir):
    expected = expected_contamination(
        read_column_map(sample_dir, "documents"),
        read_column_map(sample_dir, "benchmark", "item_id").items(),
    )
    actual = {
        doc_id: row[1:6]
        for doc_id, row in collect_by_id(
            jobs.benchmark_contamination(spark, sample_dir)
        ).items()
    }
    assert actual == {
        doc_id: (
            n_words,
            n_hit,
            len(items),
            hashlib.sha256(",".join(items).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, (n_words, n_hit, items) in expected.items()
    }
    assert any(n_hit for _, n_hit, _ in expected.values())


@pytest.mark.parametrize("slop", [0, 2])
def test_exact_and_near_matches_do_not_depend_on_segments_or_blocks(spark, slop):
    rng = random.Random(slop)
    texts = {
        doc_id: " ".join(rng.choices("aaabbcde", k=rng.randrange(40)))
        for doc_id in range(60)
    }
    items = [
        (item_id, " ".join(rng.choices("abcdez", k=rng.randrange(8))))
        for item_id in range(25)
    ]
    expected = []
    for item_id, item_text in items:
        phrases = windows(tokenize_for_index(item_text), 4)
        for phrase in set(phrases):
            for doc_id, text in texts.items():
                spans = find_minimal_spans(tokenize_for_index(text), phrase, slop)
                expected += [
                    (doc_id, str(item_id), phrases.index(phrase), *span)
                    for span in spans
                ]

    index = build_index(make_corpus(spark, texts), segment_bytes=200)
    actual = find_phrases(
        index, spark.createDataFrame(items, ITEMS_SCHEMA), 4, slop, block_bytes=200
    )
    assert sorted(map(tuple, actual.collect())) == sorted(expected)


def test_matches_ignore_case_and_punctuation_but_never_span_documents(spark):
    words = generate_text(1, 14).split()
    passage = " ".join(words)
    items = [
        (10, passage),
        (9, passage),
        (9, passage),
        (None, "no name"),
        (3, None),
        (4, "..."),
        (5, "Été"),
    ]
    texts = {
        1: f"start {', '.join(words).upper()}! {passage}",
        2: " ".join(words[:9]),
        3: " ".join(words[9:]),
        4: " ".join([*words[:5], "slipped", *words[5:10]]),
        5: "it has no_name",
        6: "été Été",
    }
    index = build_index(make_corpus(spark, texts).coalesce(1))
    rows = collect_by_id(
        measure_contamination(index, spark.createDataFrame(items, ITEMS_SCHEMA))
    )
    assert {
        doc_id: (row.n_words, row.n_hit, row.item_ids) for doc_id, row in rows.items()
    } == expected_contamination(texts, items)
    assert rows[1].item_ids == ["10", "9"]
    assert (rows[4].contaminated, rows[4].n_near_matches) == (False, 2)
    assert not any(
        row.contaminated
        for row in measure_contamination(
            index, spark.createDataFrame([], ITEMS_SCHEMA)
        ).collect()
    )
