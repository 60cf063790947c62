"""Edge-case tests for every operator and stage: nulls, empty and long texts, duplicates, column clashes, empty input."""

from __future__ import annotations

import pytest

import corpus_pipeline
from fleetsignals.llm.decontamination import measure_contamination
from fleetsignals.llm.documents import deduplicate_by_doc_id, materialize_lookup
from fleetsignals.llm.line_dedup import drop_repeated_lines
from fleetsignals.llm.mixing import MixConfig, plan_mix
from fleetsignals.llm.near_duplicates import find_near_duplicates
from fleetsignals.llm.positional_index import build_index
from fleetsignals.llm.pseudonymize import pseudonymize
from fleetsignals.llm.quality_ranker import classify_quality
from fleetsignals.llm.quality_rules import apply_quality_rules
from fleetsignals.llm.secret_scan import find_secrets, summarise_secrets
from tests.llm.support import (
    collect_by_id,
    make_corpus,
    generate_text,
    with_clashing_columns,
)

LONG_TEXT_WORD_COUNT = 150_000
PLAIN_TEXT = generate_text(1, 40)
# The trailing email address and password are synthetic test data.
LONG_TEXT = (
    generate_text(2, LONG_TEXT_WORD_COUNT - 4)
    + " last words ann@example.org password=hunter2x"
)
ROWS = [
    (None, PLAIN_TEXT),
    (1, None),
    (2, ""),
    (3, " \n\t"),
    (4, PLAIN_TEXT),
    (4, PLAIN_TEXT),
    (5, PLAIN_TEXT),
    (6, "a"),
    (6, "b"),
    (7, LONG_TEXT),
]


def contamination(documents):
    benchmark_df = documents.sparkSession.createDataFrame(
        [(1, "Last words"), (2, None)], "item_id long, text string"
    )
    return measure_contamination(
        build_index(documents), with_clashing_columns(benchmark_df)
    )


def quality(documents):
    labels_df = documents.sparkSession.createDataFrame(
        [(4, 1), (7, 1), (2, 0), (None, 0), (5, None)], "doc_id long, label int"
    )
    return classify_quality(documents, labels_df)


def secrets(documents):
    return summarise_secrets(documents, find_secrets(documents))


# Name -> (operator, output column, expected values for documents 1 to 7). An ellipsis matches any value.
OPERATORS = {
    "near_duplicates": (find_near_duplicates, "component_id", [1, 2, 3, 4, 4, 6, 7]),
    "surrogates": (
        lambda documents: pseudonymize(documents, b"key"),
        "n_replaced",
        [0, 0, 0, 0, 0, 0, 1],
    ),
    "contamination": (contamination, "n_hit", [0, 0, 0, 0, 0, 0, 2]),
    "quality_rules": (
        apply_quality_rules,
        "n_words",
        [0, 0, 0, 40, 40, 1, LONG_TEXT_WORD_COUNT],
    ),
    "line_dedup": (
        drop_repeated_lines,
        "text",
        ["", "", " \n\t", PLAIN_TEXT, "", "b", LONG_TEXT],
    ),
    "mixing": (
        lambda documents: plan_mix(documents, MixConfig([1])),
        "size",
        [0, 0, 0, 40, 40, 1, LONG_TEXT_WORD_COUNT],
    ),
    "quality_ranker": (quality, "predicted", [0, 0, ..., 1, 1, ..., 1]),
    "secrets": (secrets, "n_assign", [0, 0, 0, 0, 0, 0, 1]),
}


@pytest.fixture
def odd(spark):
    return with_clashing_columns(
        make_corpus(spark, ROWS, lambda doc_id: None if doc_id in (1, 5) else "web")
    )


@pytest.fixture
def small_tables(spark, tmp_path):
    labels = [
        (doc_id, quality)
        for doc_id, quality in [
            (4, 1),
            (5, 1),
            (7, 1),
            (1, 0),
            (2, 0),
            (3, 0),
            (6, 0),
            (9, None),
        ]
    ]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    items = [(1, "Last words"), (None, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_edge_case_documents(odd, name):
    operator, column, expected = OPERATORS[name]
    result_df = operator(odd)
    rows = collect_by_id(result_df)
    assert sorted(rows) == [1, 2, 3, 4, 5, 6, 7]
    assert all(
        expected_value in (..., rows[doc_id][column])
        for doc_id, expected_value in enumerate(expected, 1)
    )

    empty_result_df = operator(odd.limit(0))
    assert empty_result_df.collect() == []
    assert empty_result_df.dtypes == result_df.dtypes


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_classifier", [4, 5, 7]),
        ("near_dedup", [1, 2, 3, 4, 6, 7]),
        ("decontamination", [1, 2, 3, 4, 5, 6]),
        ("mixing", [4, 5, 5, 5, 6, 7]),
    ],
)
def test_stage_filters_edge_case_documents_and_preserves_schema(
    spark, odd, small_tables, name, kept
):
    stage = dict(corpus_pipeline.STAGES)[name]
    result_df = stage(spark, odd, small_tables)
    rows = result_df.collect()
    assert result_df.dtypes == odd.dtypes
    assert sorted(row.doc_id for row in rows) == kept
    assert set(rows) <= set(odd.collect())
    assert stage(spark, odd.limit(0), small_tables).collect() == []


def test_tokenize_stage_writes_every_edge_case_row(spark, odd, small_tables):
    rows = sorted(
        corpus_pipeline.tokenize(spark, odd, small_tables).collect(),
        key=lambda row: row.start,
    )
    assert [row.doc_id for row in rows] == [1, 2, 3, 4, 4, 5, 6, 6, 7, None]
    assert [row.n_tokens for row in rows[:3]] == [1, 1, 1]
    assert rows[8].n_tokens > LONG_TEXT_WORD_COUNT
    assert corpus_pipeline.tokenize(spark, odd.limit(0), small_tables).collect() == []


def test_deduplication_tie_break_is_independent_of_row_order(spark):
    rows = [(1, "same", "a"), (1, "same", "b"), (1, None, "c"), (2, None, None)]
    for ordered_rows in (rows, rows[::-1]):
        documents = spark.createDataFrame(
            ordered_rows, "doc_id long, text string, source string"
        )
        assert sorted(map(tuple, deduplicate_by_doc_id(documents).collect())) == [
            (1, "same", "b"),
            (2, None, None),
        ]


def test_lookup_is_broadcast_only_when_measured_size_is_small(spark):
    def has_broadcast_hint(df):
        return "broadcast" in df._jdf.queryExecution().analyzed().toString()

    assert has_broadcast_hint(materialize_lookup(spark.range(100)))
    assert not has_broadcast_hint(
        materialize_lookup(spark.range(100), extra_bytes=2**20)
    )
