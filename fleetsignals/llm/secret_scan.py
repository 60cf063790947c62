"""Detect secrets in text and classify them by ownership, using only DataFrame operations.

A tutorial key appears under many unrelated owners, while a leaked key appears under its actual owner. Each candidate is
therefore hashed, and its distinct repositories and owners are counted across the corpus. Detected secrets are never
shuffled, stored or returned in plaintext.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetsignals.functions.evaluation import bind
from fleetsignals.llm.documents import deduplicate_by_doc_id, text_or_empty
from fleetsignals.sources.workspace import materialize


@dataclass(frozen=True)
class SecretPattern:
    """A detection rule. The value is capture ``group``, which must end the match and be at least ``min_chars`` long."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 0


# Candidates from these patterns are always reported.
KNOWN_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "[0-9a-f]{24,}"),
)
# Any other long token is reported only if it looks random and is classified as live.
GENERIC_TOKEN_PATTERN = SecretPattern(
    "owned", "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
)

_ALL_PATTERNS = (*KNOWN_PATTERNS, GENERIC_TOKEN_PATTERN)
_FINDING_COLUMNS = ("kind", "start", "value_start", "end", "secret_sha256")
_PLACEHOLDER = r"(?i)example|sample|dummy|changeme|placeholder|redacted|your[_-]?(api|key|token|secret|pass)|(.)\2{5}"


@dataclass(frozen=True)
class OwnershipConfig:
    """Owner and repository column names, and the thresholds for classifying a candidate as a widely copied example.

    An example has at least ``example_owners`` owners, or at least ``example_repositories`` repositories across more
    than one owner.
    """

    owner: str = "source"
    repository: str = "doc_id"
    example_owners: int = 3
    example_repositories: int = 10


def find_secrets(
    documents: DataFrame, config: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """Return one row per finding: ``doc_id``, ``kind``, ``start`` and ``end`` (code point offsets, end exclusive).

    The span covers the whole match, including the key name of an assignment. The value begins at ``value_start``.

    ``secret_sha256`` identifies the value, ``n_owners`` and ``n_repositories`` are its corpus-wide distinct counts,
    and ``verdict`` is ``example`` (widely copied), ``placeholder`` (an obvious dummy value) or ``live``. Matches of the
    same kind are leftmost and non-overlapping; matches of different kinds may overlap.

    Null owners or repositories count as a single unknown value. Null and empty texts have no findings, and long texts
    are not truncated. Null and duplicate ids are handled by ``deduplicate_by_doc_id``, other columns are ignored, and
    empty input produces an empty result.
    """
    owner_hash = F.xxhash64(config.owner)
    ownership_cols = [
        owner_hash.alias("owner"),
        F.xxhash64(owner_hash, config.repository).alias("repository"),
    ]
    texts = deduplicate_by_doc_id(
        documents.select("doc_id", *ownership_cols, text_or_empty().alias("text"))
    )
    candidates = materialize(_find_candidates(texts))
    counts = candidates.groupBy("secret_sha256").agg(
        F.count_distinct("owner").alias("n_owners"),
        F.count_distinct("repository").alias("n_repositories"),
    )
    n_owners = F.col("n_owners")
    n_repositories = F.col("n_repositories")
    is_example = (n_owners >= config.example_owners) | (
        (n_owners > 1) & (n_repositories >= config.example_repositories)
    )
    verdict = (
        F.when(is_example, "example")
        .when(F.col("is_placeholder"), "placeholder")
        .otherwise("live")
    )
    return (
        candidates.join(materialize(counts), "secret_sha256")
        .filter((F.col("kind") != GENERIC_TOKEN_PATTERN.kind) | (verdict == "live"))
        .select(
            "doc_id",
            *_FINDING_COLUMNS,
            n_owners,
            n_repositories,
            verdict.alias("verdict"),
        )
    )


def summarise_secrets(documents: DataFrame, findings: DataFrame) -> DataFrame:
    """Count ``findings`` by kind and verdict, returning one row per document, including those with no findings.

    ``spans`` is a comma-separated list of ``kind:start:end``, sorted by start and then by pattern declaration order.
    ``base_sha256`` hashes the same list for the known patterns only, which do not depend on the rest of the corpus.
    """
    kind_order = F.array_position(
        F.lit([rule.kind for rule in _ALL_PATTERNS]), F.col("kind")
    )
    span = F.struct(
        "start",
        kind_order.alias("order"),
        F.concat_ws(":", "kind", "start", "end").alias("label"),
    )

    def format_spans(spans: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_list(spans))["label"], ",")

    doc_ids = documents.select("doc_id").dropna().distinct()
    return (
        doc_ids.join(findings, "doc_id", "left")
        .groupBy("doc_id")
        .agg(
            *[
                F.count_if(F.col("kind") == rule.kind).alias(f"n_{rule.kind}")
                for rule in KNOWN_PATTERNS
            ],
            F.sha2(
                format_spans(F.when(F.col("kind") != GENERIC_TOKEN_PATTERN.kind, span)),
                256,
            ).alias("base_sha256"),
            format_spans(F.when(F.col("kind").isNotNull(), span)).alias("spans"),
            F.count_if(F.col("kind") == GENERIC_TOKEN_PATTERN.kind).alias("n_owned"),
            *[
                F.count_if(F.col("verdict") == verdict).alias(f"n_{verdict}")
                for verdict in ("live", "example")
            ],
        )
    )


def _find_candidates(texts: DataFrame) -> DataFrame:
    """Return the qualifying matches of all patterns, with offsets computed as a running sum of ``advance``."""
    matches = texts.select(
        "doc_id",
        "owner",
        "repository",
        F.inline(F.concat(*map(_extract_matches, _ALL_PATTERNS))),
    )
    end = F.sum("advance").over(Window.partitionBy("doc_id", "kind").orderBy("number"))
    start_cols = {
        "start": F.col("end") - F.col("chars"),
        "value_start": F.col("end") - F.col("value_chars"),
    }
    with_offsets = (
        matches.repartition("doc_id").withColumn("end", end).withColumns(start_cols)
    )

    is_known = F.col("kind") != GENERIC_TOKEN_PATTERN.kind
    known_until = F.max(F.when(is_known, F.col("end")).otherwise(0)).over(
        Window.partitionBy("doc_id").orderBy("start")
    )
    return (
        with_offsets.filter("qualifies")
        .withColumn("known_until", known_until)
        .filter(is_known | (F.col("end") > F.col("known_until")))
        .select("doc_id", "owner", "repository", *_FINDING_COLUMNS, "is_placeholder")
    )


def _extract_matches(shape: SecretPattern) -> Column:
    """Return an array with one struct per match of ``shape`` in the text, including non-qualifying matches."""

    def to_struct(pair: Column, idx: Column) -> Column:
        value = F.regexp_extract(pair["match"], shape.pattern, shape.group)
        qualifies = (
            _looks_random(value)
            if shape == GENERIC_TOKEN_PATTERN
            else F.length(value) >= shape.min_chars
        )
        return F.struct(
            F.lit(shape.kind).alias("kind"),
            idx.alias("number"),
            (F.length(pair["before"]) + F.length(pair["match"])).alias("advance"),
            F.length(pair["match"]).alias("chars"),
            F.length(value).alias("value_chars"),
            qualifies.alias("qualifies"),
            F.sha2(value, 256).alias("secret_sha256"),
            value.rlike(_PLACEHOLDER).alias("is_placeholder"),
        )

    def build_match_structs(matches: Column) -> Column:
        gaps = F.when(
            F.size(matches) > 0,
            F.slice(F.split("text", shape.pattern), 1, F.size(matches)),
        )
        return F.transform(
            F.arrays_zip(
                matches.alias("match"), gaps.otherwise(matches).alias("before")
            ),
            to_struct,
        )

    return bind(
        F.regexp_extract_all("text", F.lit(shape.pattern), 0), build_match_structs
    )


def _looks_random(token: Column) -> Column:
    """Check whether a token has a digit and switches between digits, lowercase and uppercase more than words do."""
    return token.rlike("[0-9]") & (
        3 * F.regexp_count(token, F.lit("[0-9][0-9+/_-]*|[a-z]+|[A-Z]+"))
        >= F.length(token)
    )
