"""Test line deduplication against an all-pairs Levenshtein reference implementation."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetsignals.llm import jobs
from fleetsignals.llm.edit_distance import EditDistances
from fleetsignals.llm.line_dedup import (
    LineMatch,
    classify_lines,
    drop_repeated_lines,
    encode_utf32,
)
from fleetsignals.llm.linking import PairwiseMatcher
from tests.llm.support import (
    collect_by_id,
    make_corpus,
    find_connected_components,
    generate_text,
    read_column_map,
)


def levenshtein(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for column, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[column] + (left_char != right_char),
                    prev_row[column + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def add_typos(line: str, n_edits: int, rng: random.Random) -> str:
    for _ in range(n_edits):
        position = rng.randrange(len(line) + 1)
        n_deleted, inserted = rng.choice(
            [(1, ""), (0, rng.choice("xé𝄞")), (1, rng.choice("xé𝄞"))]
        )
        line = line[:position] + inserted + line[position + n_deleted :]
    return line


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("ab𝄞", min_size=1, max_size=14), min_size=1, max_size=6),
    st.sampled_from([0, 1, 2, 3, 5, 31]),
)
def test_banded_distance_matches_levenshtein(lines, max_edits):
    left, right = np.indices((len(lines), len(lines))).reshape(2, -1)
    expected = [
        min(levenshtein(lines[i], lines[j]), max_edits + 1) for i, j in zip(left, right)
    ]
    assert EditDistances(lines, max_edits).between(left, right).tolist() == expected


@pytest.mark.parametrize("max_edits", [0, 1, 3, 4])
def test_longer_line_probes_match_segment_of_similar_shorter_line(spark, max_edits):
    rng = random.Random(max_edits)
    match = LineMatch(max_edits, min_chars=10)
    lines = [generate_text(seed, 30)[: 10 + seed % 50] for seed in range(4000)]
    pairs = [sorted((line, add_typos(line, max_edits, rng)), key=len) for line in lines]
    indexed_pairs = [
        (node, *pair) for node, pair in enumerate(pairs) if len(pair[0]) >= 10
    ]
    df = spark.createDataFrame(
        indexed_pairs, "node long, shorter string, longer string"
    )
    shorter, longer = (
        df.select("node", encode_utf32(side).alias("wide"))
        for side in ("shorter", "longer")
    )
    matched = match.segments(shorter).intersect(match.probes(longer))
    assert matched.select("node").distinct().count() == len(indexed_pairs)


def test_classes_match_brute_force_with_large_candidate_groups(spark, monkeypatch):
    monkeypatch.setattr("fleetsignals.llm.linking.MAX_UNREFINED_BLOCKS", 5)
    rng = random.Random(1)
    lines = [
        add_typos(generate_text(seed % 12, 5), rng.randrange(6), rng)
        for seed in range(200)
    ]
    lines += [
        f"Copyright of this page: {generate_text(seed, 3)[:7]}" for seed in range(40)
    ]
    lines += [f"Page {number} of the annual report" for number in range(0, 40_000, 997)]
    lines += ["short", "shorT", "short", "", "  "] * 2
    rng.shuffle(lines)
    texts = {doc_id: "\n".join(lines[doc_id::40]) for doc_id in range(40)}

    def are_linked(left, right):
        return (
            min(len(left), len(right)) >= 20
            and abs(len(left) - len(right)) <= 3
            and levenshtein(left, right) <= 3
        )

    components = find_connected_components(
        {line for line in lines if line.strip()}, are_linked
    )
    first_occurrences, expected = {}, {}
    for doc_id, text in texts.items():
        for line_no, line in enumerate(text.split("\n")):
            if line in components:
                expected[doc_id, line_no] = first_occurrences.setdefault(
                    components[line], (doc_id, line_no)
                )

    actual = classify_lines(make_corpus(spark, texts), block_bytes=12_000).collect()
    assert {
        (row.doc_id, row.line_no): (row.first_doc_id, row.first_line_no)
        for row in actual
    } == expected
    assert (
        sum(row.kept for row in actual)
        == len({row.class_id for row in actual})
        == len(first_occurrences)
    )


def test_large_group_of_templated_lines_is_split_on_variable_part(spark, monkeypatch):
    rng = random.Random(2)
    group_sizes = []
    remaining_tiles = PairwiseMatcher._remaining_tiles

    def spy(matcher, members):
        group_sizes.extend(
            size for _, size in members.groupBy("group").count().collect()
        )
        return remaining_tiles(matcher, members)

    monkeypatch.setattr("fleetsignals.llm.linking.MAX_UNREFINED_BLOCKS", 1)
    monkeypatch.setattr(PairwiseMatcher, "_remaining_tiles", spy)
    lines = [
        f"Thank you for your order, whose number is {rng.getrandbits(56):x}."
        for _ in range(1200)
    ]
    lines += [add_typos(line, 3, rng) for line in lines[:300]] + [
        line[:-3] for line in lines[300:320]
    ]
    left, right = np.triu_indices(len(lines), 1)
    is_close = EditDistances(lines, 3).are_close(left, right)
    close_pairs = set(zip(left[is_close].tolist(), right[is_close].tolist()))
    expected = find_connected_components(
        range(len(lines)), lambda i, j: (i, j) in close_pairs
    )

    actual = classify_lines(
        make_corpus(spark, enumerate(lines)), block_bytes=30_000
    ).collect()
    assert {row.doc_id: row.first_doc_id for row in actual} == expected
    assert max(group_sizes) < len(lines) / 10


def test_keeps_only_first_line_of_each_class(spark):
    long_line = generate_text(1, 3000)
    texts = {
        2: f"All rights reserved, 2024.\n\nown\nown\nX{long_line[1:]}!",
        1: f"{long_line}\nAll rights reserved, 2019.",
    }
    rows = collect_by_id(drop_repeated_lines(make_corpus(spark, texts)))
    assert rows[1] == (1, texts[1], 0, [])
    assert rows[2] == (2, "\nown", 3, [(0, 1, 1), (3, 2, 2), (4, 1, 0)])


def test_job_removes_duplicates_and_line_counts_reconcile(spark, sample_dir):
    texts = read_column_map(sample_dir, "documents")
    rows = collect_by_id(jobs.deduplicated_lines(spark, sample_dir))
    output_lines = [
        line for row in rows.values() for line in row.text.split("\n") if line.strip()
    ]
    input_lines = [
        line
        for text in texts.values()
        for line in (text or "").split("\n")
        if line.strip()
    ]
    assert len(output_lines) == len(set(output_lines)) < len(set(input_lines))
    assert len(output_lines) + sum(row.n_removed for row in rows.values()) == len(
        input_lines
    )
