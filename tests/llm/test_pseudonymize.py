"""Tests for PII detection and format-preserving surrogates. All names, addresses and numbers are synthetic."""

from __future__ import annotations

import re
import unicodedata

import pytest

from fleetsignals.llm import jobs
from fleetsignals.llm.personal_data import FAMILY, FEMALE, MALE, find_mentions, luhn_sum
from fleetsignals.llm.pseudonymize import assign_surrogates, pseudonymize
from fleetsignals.llm.surrogates import generate_surrogate, match_formatting
from tests.llm.support import collect_by_id, make_corpus, read_column_map

KEY = b"test key"
PII_CASES = [
    ("email", "Ann.Lee+7@mail1.example.com"),
    ("email", "иван@пример.рф"),
    ("email", "用户@例子.测试"),
    ("phone", "(229) 555-4838"),
    ("phone", "229.555.4838"),
    ("ipv4", "57.9.160.157"),
    ("ipv6", "2001:db8::8a2e:370"),
    ("card", "4046195599780836"),
    ("card", "4046 1955 9978 0836"),
    ("ssn", "123-45-6789"),
    ("iban", "DE89 3704 0044 0532 0130 00"),
]


def extract_mentions(text: str) -> list[tuple[str, str]]:
    return [
        (mention.kind, text[mention.start : mention.end])
        for mention in find_mentions(text)
    ]


def classify_characters(text: str) -> list[str]:
    """Map each alphanumeric character to its script and Unicode category, leaving other characters unchanged."""
    return [
        unicodedata.name(c).split()[0] + unicodedata.category(c) if c.isalnum() else c
        for c in text
    ]


def extract_replacements(row) -> list[str]:
    return [row.text[span.start : span.end] for span in row.spans]


@pytest.mark.parametrize(("kind", "written"), PII_CASES)
def test_surrogate_is_valid_and_preserves_format(kind, written):
    text = f"See {written}, or {written}."
    assert extract_mentions(text) == [(kind, written)] * 2
    surrogate = match_formatting(
        written, kind, generate_surrogate(KEY, kind, find_mentions(text)[0].value, 0)
    )
    assert surrogate != written
    assert extract_mentions(surrogate) == [(kind, surrogate)]
    assert kind == "ipv6" or classify_characters(surrogate) == classify_characters(
        written
    )


@pytest.mark.parametrize(
    "text",
    [
        "Version 2.0.1 of 2024-01-15, 10:30:15",
        "1.2.3.4.5 or 300.1.1.1",
        "4046195599780837",
        "The Apache License",
        "Ana Ana",
    ],
)
def test_non_pii_text_is_not_flagged(text):
    assert extract_mentions(text) == []


def test_detects_gendered_given_names_and_family_names():
    text = "Mrs. Ottilie O'Hara met Dr. Quill and Иван Петров. Later Quill called +49 30 1234567 for Ottilie."
    assert extract_mentions(text) == [
        (FEMALE, "Ottilie"),
        (FAMILY, "O'Hara"),
        (FAMILY, "Quill"),
        (MALE, "Иван"),
        (FAMILY, "Петров"),
        (FAMILY, "Quill"),
        ("phone", "30 1234567"),
        (FEMALE, "Ottilie"),
    ]


@pytest.mark.parametrize(
    ("kind", "name", "shape"),
    [
        (FEMALE, "mary", "[a-z]+a"),
        (MALE, "john", "[a-z]+[^a]"),
        (FEMALE, "ольга", "[а-я]+[ая]"),
        (FAMILY, "петрова", "[а-я]+а"),
        (FAMILY, "петров", "[а-я]+[вн]"),
        (MALE, "νίκος", "[ά-ώ]+ς"),
    ],
)
def test_surrogate_names_match_gender_and_script(kind, name, shape):
    assert all(
        re.fullmatch(shape, generate_surrogate(KEY, kind, name, attempt))
        for attempt in range(20)
    )


def test_surrogates_are_consistent_per_entity_and_depend_on_key(spark):
    texts = {
        1: "𝄞 Mary Stone, ann@example.org, +1 (229) 555-4838.",
        2: "John Stone, ANN@example.org, 229-555-4838, bob@example.org. Stone agreed.",
    }
    rows = collect_by_id(pseudonymize(make_corpus(spark, texts), KEY))
    mary, stone, ann, phone = extract_replacements(rows[1])
    john, stone_doc2, ann_doc2, phone_doc2, bob, stone_standalone = (
        extract_replacements(rows[2])
    )
    assert rows[1].text == f"𝄞 {mary} {stone}, {ann}, +1 {phone}."
    assert stone == stone_doc2 == stone_standalone != "Stone" and mary != john
    assert ann == ann_doc2.lower() != bob and ann.split("@")[1] == bob.split("@")[1]
    assert re.sub(r"\D", "", phone) == re.sub(r"\D", "", phone_doc2)
    assert (
        collect_by_id(pseudonymize(make_corpus(spark, texts).repartition(3), KEY))
        == rows
    )
    assert generate_surrogate(b"other key", FAMILY, "stone", 0) != stone.lower()


def test_surrogates_are_unique_and_disjoint_from_originals_in_dense_value_space(spark):
    originals = {
        f"{a}.{b}.{c}.{d}"
        for a in range(1, 10)
        for b in range(1, 10)
        for c in range(1, 10)
        for d in range(1, 6)
    }
    entities_df = spark.createDataFrame(
        [("ipv4", value) for value in originals], "kind string, value string"
    )
    surrogates = {
        row.value: row.surrogate
        for row in assign_surrogates(entities_df, KEY).collect()
    }
    assert surrogates.keys() == originals
    assert len(set(surrogates.values()) - originals) == len(originals)


def test_job_replaces_all_pii_and_preserves_other_text(spark, sample_dir):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]*\w|\(\d{3}\) \d{3}-\d{4}|\b\d+\.\d+\.\d+\.\d+\b|\b\d{16}\b"
    )
    texts = read_column_map(sample_dir, "documents")
    rows = collect_by_id(jobs.pseudonymized_documents(spark, sample_dir))
    assert rows.keys() == texts.keys() and any(row.n_replaced for row in rows.values())
    for doc_id, text in texts.items():
        for value in pii_pattern.findall(text or ""):
            fails_luhn_check = value.isdigit() and luhn_sum(value) != 0
            assert (value in rows[doc_id].text) == fails_luhn_check
        assert pii_pattern.sub("?", rows[doc_id].text or "") == pii_pattern.sub(
            "?", text or ""
        )
