"""Test source mixing against exact fractional targets, and check that its rounding is unbiased."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest

from fleetsignals.llm import jobs
from fleetsignals.llm.mixing import MixConfig, mix_sources, plan_mix
from tests.llm.support import (
    collect_by_id,
    make_corpus,
    split_on_whitespace,
    read_column_map,
)


def compute_target_sizes(sizes: Counter) -> dict:
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle((5, 2, 1))
        )
    )
    capped_targets = {}
    while True:
        word_budget = sum(sizes.values()) - sum(capped_targets.values())
        shares = {
            source: Fraction(word_budget * weight, sum(weights.values()))
            for source, weight in weights.items()
        }
        sources_over_cap = [
            source for source, share in shares.items() if share > 3 * sizes[source]
        ]
        if not sources_over_cap:
            return capped_targets | shares
        for source in sources_over_cap:
            capped_targets[source] = 3 * sizes[source]
            del weights[source]


def assert_meets_targets(rows, texts, sources):
    sizes = Counter()
    for doc_id, text in texts.items():
        assert rows[doc_id].size == len(split_on_whitespace(text))
        sizes[sources[doc_id]] += rows[doc_id].size
    for source, target in compute_target_sizes(sizes).items():
        source_rows = [row for doc_id, row in rows.items() if sources[doc_id] == source]
        assert all(
            row.source_size == sizes[source]
            and row.target == pytest.approx(float(target))
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 0.01
        )
        assert all(
            row.taken == row.copies * row.size <= 3 * row.size for row in source_rows
        )
        assert all(
            abs(row.copies - target / sizes[source]) < 1
            for row in source_rows
            if row.size
        )


def test_job_meets_every_target(spark, sample_dir):
    rows = collect_by_id(jobs.source_mix(spark, sample_dir))
    assert_meets_targets(
        rows,
        read_column_map(sample_dir, "documents"),
        read_column_map(sample_dir, "documents", value="source"),
    )


def test_excess_is_redistributed_and_mix_is_deterministic(spark):
    source_names = (
        ["Z"] * 2
        + ["a"] * 200
        + ["", "é"]
        + ["￿"] * 30
        + ["𝄞"] * 12
        + [None] * 25
        + ["wordless"]
    )
    sources = dict(enumerate(source_names))
    texts = {
        doc_id: "word " * (1 + doc_id % 17) * (name != "wordless")
        for doc_id, name in sources.items()
    }
    documents = make_corpus(spark, texts, sources.get)
    config = MixConfig((5, 2, 1), fan_in=6)
    rows = collect_by_id(plan_mix(documents, config))
    assert_meets_targets(rows, texts, sources)
    copy_counts = Counter(
        row.doc_id for row in mix_sources(documents.repartition(7), config).collect()
    )
    assert copy_counts == {
        doc_id: row.copies for doc_id, row in rows.items() if row.copies
    }


def test_sampling_is_not_biased_by_document_length(spark):
    texts = {doc_id: "word " * (1, 7, 40)[doc_id % 3] for doc_id in range(9000)}
    documents = make_corpus(
        spark, texts, lambda doc_id: "wanted" if doc_id < 6000 else "other"
    )
    rows = plan_mix(documents, MixConfig({"wanted": 1}, share=0.2)).collect()
    assert not any(row.copies for row in rows if row.source == "other")
    for size in (1, 7, 40):
        assert sum(
            row.copies for row in rows if row.size == size
        ) / 2000 == pytest.approx(0.3, abs=0.04)
