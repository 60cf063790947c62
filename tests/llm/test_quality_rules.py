"""Tests that compare the quality rules with a pure-Python reference implementation."""

from __future__ import annotations

import random
import re
from collections import Counter

from fleetsignals.llm import jobs
from fleetsignals.llm.quality_rules import QualityRules, apply_quality_rules
from tests.llm.support import (
    collect_by_id,
    make_corpus,
    generate_text,
    split_on_whitespace,
    read_column_map,
)


def measures(text: str | None) -> tuple:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 20 or 100 * n_repeated_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        base_failed,
    )


def test_job_metrics_match_reference_and_most_documents_pass(spark, sample_dir):
    texts = read_column_map(sample_dir, "documents")
    rows = collect_by_id(jobs.quality_verdicts(spark, sample_dir))
    assert {doc_id: row[1:7] for doc_id, row in rows.items()} == {
        doc_id: measures(t) for doc_id, t in texts.items()
    }
    assert not any(row.kept and row.base_failed for row in rows.values())
    assert sum(row.kept for row in rows.values()) > 0.95 * sum(
        not row.base_failed for row in rows.values()
    )


def test_metrics_match_reference_on_edge_case_texts(spark):
    rng = random.Random(1)
    phrase = generate_text(1, 9)
    texts = [
        "".join(
            rng.choices(["a ", "b\n", "a\t", "𝄞#\r\n", " "], [9, 2, 4, 1, 1], k=size)
        )
        for size in range(90)
    ]
    # 18 repeated words out of 60 is exactly at the 30% threshold; 18 out of 59 exceeds it.
    texts += [
        f"{phrase} {generate_text(2, n_filler_words)} {phrase}"
        for n_filler_words in (42, 41)
    ] + ["x " * 8, "x " * 9, "a\xa0b\v\fc"]
    rows = collect_by_id(apply_quality_rules(make_corpus(spark, enumerate(texts))))
    assert [rows[doc_id][1:7] for doc_id in range(len(texts))] == list(
        map(measures, texts)
    )
    assert (rows[90].base_failed, rows[91].base_failed) == (False, True)


def test_removes_per_host_boilerplate_and_rejects_depleted_documents(spark):
    boilerplate = f"{generate_text(0, 30)} since 1999"
    hosts = {
        doc_id: [None, "on the limit", "copies"][doc_id // 10] for doc_id in range(30)
    }
    texts = {
        doc_id: f"{generate_text(doc_id + 1, 40)}\n{boilerplate}"
        for doc_id in (0, 1, 10, 11, 12)
    }
    texts[2] = (
        f"  {boilerplate.upper().replace('1999', '2024')}\r\n\n{generate_text(3, 40)}"
    )
    texts[3] = f"{boilerplate}\n{generate_text(4, 5)}"
    texts |= dict.fromkeys(range(20, 30), generate_text(5, 40))

    rows = collect_by_id(
        apply_quality_rules(
            make_corpus(spark, texts, hosts.get), QualityRules(min_line_documents=3)
        )
    )
    assert {doc_id for doc_id, row in rows.items() if row.text != texts[doc_id]} == {
        0,
        1,
        2,
        3,
    }
    assert (rows[0].text, rows[2].text, rows[2].n_removed_lines) == (
        generate_text(1, 40),
        f"\n{generate_text(3, 40)}",
        1,
    )
    assert [
        (doc_id, row.depleted, row.base_failed)
        for doc_id, row in rows.items()
        if not row.kept
    ] == [(3, True, False)]
