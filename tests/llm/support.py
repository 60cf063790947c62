"""Test corpus builders and pure-Python reference implementations of the operators."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Callable, Hashable, Iterable, Mapping
from itertools import combinations

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names that the operators use internally.
CLASHING_COLUMNS = """node group payload bytes count row line line_no length key value kind start end size host owner label kept
    copies score strength removed words chars shard edits original n_words""".split()


def make_corpus(
    spark: SparkSession,
    texts: Mapping | Iterable,
    get_source: Callable[[int], str | None] = lambda _: "web",
) -> DataFrame:
    """Create a documents DataFrame from an id-to-text mapping or from (id, text) pairs."""
    pairs = texts.items() if isinstance(texts, Mapping) else texts
    rows = [(doc_id, text, get_source(doc_id)) for doc_id, text in pairs]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with internal ones, plus one whose name needs quoting."""
    return df.withColumns({name: F.lit("extra") for name in [*CLASHING_COLUMNS, "a.b"]})


def generate_text(seed: int, n_words: int) -> str:
    """Generate ``n_words`` random words, determined by ``seed``."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 11)))
        for _ in range(n_words)
    )


def read_column_map(
    data_dir: str, table: str, key: str = "doc_id", value: str = "text"
) -> dict:
    """Read a sample table as a dict mapping its ``key`` column to its ``value`` column."""
    columns = pq.read_table(f"{data_dir}/{table}.parquet").to_pydict()
    return dict(zip(columns[key], columns[value]))


def collect_by_id(df: DataFrame) -> dict[int, Row]:
    """Collect rows into a dict keyed by ``doc_id``, asserting that the ids are unique."""
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def windows(words: list[str], width: int) -> list[tuple[str, ...]]:
    """Return all n-grams of ``width`` words. A shorter, non-empty input becomes a single n-gram."""
    return [
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, min(len(words), 1)))
    ]


def find_connected_components(
    nodes: Iterable[Hashable], are_linked: Callable[[Hashable, Hashable], bool]
) -> dict:
    """Map each node to the smallest node in its connected component by comparing all pairs."""
    components = {node: {node} for node in nodes}
    for left, right in combinations(list(components), 2):
        if components[left] is not components[right] and are_linked(left, right):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def near_duplicates(
    texts: Mapping[int, str | None], width: int, threshold_pct: int
) -> dict[int, tuple]:
    """Cluster by Jaccard similarity and return each document's id, shingle count, component id and kept flag."""
    shingles = {
        doc_id: set(windows(split_on_whitespace(ascii_lower(text)), width))
        for doc_id, text in texts.items()
    }

    def are_linked(left: int, right: int) -> bool:
        smaller, larger = sorted((len(shingles[left]), len(shingles[right])))
        overlap = (
            len(shingles[left] & shingles[right])
            if 100 * smaller >= threshold_pct * larger
            else 0
        )
        return overlap > 0 and 100 * overlap >= threshold_pct * (
            smaller + larger - overlap
        )

    components = find_connected_components(shingles, are_linked)
    return {
        doc_id: (doc_id, len(shingles[doc_id]), min_id, min_id == doc_id)
        for doc_id, min_id in components.items()
    }


def tokenize_for_index(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def expected_contamination(
    texts: Mapping[int, str | None], items: Iterable[tuple], width: int = 10
) -> dict[int, tuple]:
    """Return each document's word count, matched word count and sorted ids of matching benchmark items."""
    items_by_ngram: dict[tuple, set] = {}
    for item_id, text in items:
        for ngram in windows(tokenize_for_index(text), width):
            items_by_ngram.setdefault(ngram, set()).add(item_id)
    lengths = set(map(len, items_by_ngram))
    result = {}
    for doc_id, text in texts.items():
        words, hit_positions, matched_ids = tokenize_for_index(text), set(), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if (ngram := tuple(words[start : start + length])) in items_by_ngram:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= items_by_ngram[ngram]
        result[doc_id] = (
            len(words),
            len(hit_positions),
            sorted(str(item_id) for item_id in matched_ids - {None}),
        )
    return result
