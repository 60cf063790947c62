"""Tests that compare the secret scanner with a Python regex reference. All credentials are synthetic."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from fleetsignals.llm import jobs
from fleetsignals.llm.secret_scan import (
    OwnershipConfig,
    find_secrets,
    summarise_secrets,
)
from tests.llm.support import collect_by_id, make_corpus, read_column_map

SECRET_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def assert_known_patterns_detected(rows, texts):
    assert rows.keys() == texts.keys()
    for doc_id, text in texts.items():
        matches = sorted(
            (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
            for pattern_index, (kind, pattern, group, min_chars) in enumerate(
                SECRET_PATTERNS
            )
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_chars
        )
        expected_spans = [span for *_, span in matches]
        expected_counts = [
            sum(pattern_index == i for _, pattern_index, _ in matches) for i in range(3)
        ]
        assert rows[doc_id][1:5] == (
            *expected_counts,
            hashlib.sha256(",".join(expected_spans).encode()).hexdigest(),
        )
        assert [
            span
            for span in rows[doc_id].spans.split(",")
            if span and not span.startswith("owned")
        ] == expected_spans


def test_job_detects_all_known_patterns(spark, sample_dir):
    rows = collect_by_id(jobs.secret_findings(spark, sample_dir))
    assert_known_patterns_detected(rows, read_column_map(sample_dir, "documents"))
    assert any(row.n_live for row in rows.values())


def test_offsets_count_code_points_and_rejected_matches_consume_input(spark):
    rng = random.Random(1)
    fragments = [
        "Token",
        "API_KEY",
        ":",
        " = '",
        "𝄞",
        " ",
        "\n",
        "abc",
        "0123456789ab",
        "AKIA",
        "QWERTYUI",
        "ſecret",
        "passwd=",
    ]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(300)]
    texts = dict(
        enumerate(
            [
                *texts,
                "token:token: abcdefg",
                "secret=" + "0123456789ab" * 2,
                "x " + "token=abcdef " * 3000,
            ]
        )
    )
    documents = make_corpus(spark, texts)
    assert_known_patterns_detected(
        collect_by_id(summarise_secrets(documents, find_secrets(documents))), texts
    )


def test_assignment_span_includes_key_and_hash_covers_only_value(spark):
    findings = collect_by_id(
        find_secrets(
            make_corpus(spark, {1: "𝄞 Token = 'Zr81kfQp'", 2: "passwd:Zr81kfQp"})
        )
    )
    assert [
        (row.start, row.value_start, row.end) for row in (findings[1], findings[2])
    ] == [(2, 11, 19), (0, 7, 15)]
    assert findings[1].secret_sha256 == findings[2].secret_sha256


def test_ownership_distinguishes_live_credentials_from_copied_examples(spark):
    copied_secret = "q7Lm2Xv9Tb4Rw8Nc1Zk5Hy"
    owned_secret = "Gp3s8Vd1Kq6Jw0Xe7Ut2Mz"
    forked_secret = "token=Zr81kfQp"
    rows = [
        (f"use {copied_secret} and password=tutorial7", owner, "main")
        for owner in ("ann", "bob", None)
    ]
    rows += [(f"key {owned_secret}", "ann", f"repository {i}") for i in range(12)]
    rows += [(forked_secret, ("ann", "bob")[i % 2], f"fork {i}") for i in range(10)]
    rows += [
        (
            "password=changeme1 /docs/2024-01-15-how-to-rotate-keys-1 AbstractSingletonProxyFactory",
            "bob",
            None,
        )
    ]
    documents = spark.createDataFrame(
        [(doc_id, *row) for doc_id, row in enumerate(rows)],
        "doc_id long, text string, o string, r string",
    )

    findings_df = find_secrets(documents, OwnershipConfig(owner="o", repository="r"))
    summary_df = findings_df.groupBy(
        "kind", "n_owners", "n_repositories", "verdict"
    ).agg(F.min("doc_id"), F.count("*"))
    assert sorted(map(tuple, summary_df.collect())) == [
        ("assign", 1, 1, "placeholder", 25, 1),
        ("assign", 2, 10, "example", 15, 10),
        ("assign", 3, 3, "example", 0, 3),
        ("owned", 1, 12, "live", 3, 12),
    ]
    assert (
        collect_by_id(summarise_secrets(documents, findings_df))[3].spans
        == "owned:4:26"
    )
