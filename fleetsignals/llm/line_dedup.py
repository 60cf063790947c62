"""Remove exact and near-duplicate lines across a corpus.

Near duplicates are found with a partition-based similarity join (Li, Deng, Wang and Feng, "Pass-Join", 2011). Each line
is split into ``max_edits + 1`` segments, so any near duplicate contains one of them unchanged at a nearby position.
Segments are indexed by segment number and line length. Each line probes the index with the few substrings that could
match a segment, and candidates are verified with a banded bit-parallel edit distance.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetsignals.llm.batches import as_strings
from fleetsignals.llm.documents import (
    deduplicate_by_doc_id,
    materialize_lookup,
    text_or_empty,
    remove_lines,
    explode_nonblank_lines,
)
from fleetsignals.llm.edit_distance import MAX_EDITS, EditDistances
from fleetsignals.llm.linking import (
    BLOCK_BYTES,
    PairwiseMatcher,
    PairPredicate,
    group_by_pivot,
    prefilter_members,
)
from fleetsignals.sources.workspace import materialize

_CHAR_BYTES = 4
_MAX_LINE_CHARS = 2**29 - 64
_UNIQUE_GRAM_CHARS, _VOTING_GRAM_CHARS = 8, 4


def encode_utf32(line: Column | str) -> Column:
    """Encode a line as fixed-width UTF-32. With UTF-8, every substring lookup would scan from the start of the line."""
    return F.encode(line, "UTF-32")


@dataclass(frozen=True)
class LineMatch:
    """Line matching criteria: equal, or both at least ``min_chars`` long and within ``max_edits`` edits.

    The minimum length prevents all short lines from matching each other.
    """

    max_edits: int = 3
    min_chars: int = 20

    def __post_init__(self) -> None:
        if not 0 <= self.max_edits <= MAX_EDITS or self.min_chars < self._band_width:
            raise ValueError(
                f"allow 0 to {MAX_EDITS} edits, and lines with two characters for each segment at least"
            )

    @property
    def _band_width(self) -> int:
        """Width of a length band. Lines in a band share an index and segment boundaries, which halves the probes."""
        return 2 * (self.max_edits + 1)

    def segments(self, lines: DataFrame) -> DataFrame:
        """Return a ``node`` and index ``key`` per segment. Expects ``encode_utf32`` text in the ``wide`` column."""
        return self._keys(
            lines,
            [(segment_no, 0, 0, None) for segment_no in range(self.max_edits + 1)],
        )

    def probes(self, lines: DataFrame) -> DataFrame:
        """Return probe keys that hit at least one segment of every matching line of equal or shorter length.

        Some segment ``i`` is unchanged, with at most ``i`` edits before it and ``max_edits - i`` after it. The first
        bound limits its shift, and the second limits how far that shift can deviate from the length difference.
        """
        lookups = []
        for segment_no in range(self.max_edits + 1):
            edits_after = self.max_edits - segment_no
            for shift in range(-min(segment_no, edits_after), segment_no + 1):
                min_length_diff = max(0, shift - edits_after)
                max_length_diff = shift + edits_after
                lookups.append((segment_no, shift, min_length_diff, None))
                if max_length_diff > min_length_diff:
                    lookups.append(
                        (segment_no, shift, max_length_diff, min_length_diff)
                    )
        return self._keys(lines, lookups)

    def pair_test(self, lines: pa.Array) -> PairPredicate:
        """Return a predicate that checks whether pairs of ``lines`` are within ``max_edits`` edits."""
        return EditDistances(as_strings(lines), self.max_edits).are_close

    def _keys(
        self, lines: DataFrame, lookups: Sequence[tuple[int, int, int, int | None]]
    ) -> DataFrame:
        """Build a join key for each line and ``(segment_no, shift, length_diff, prev_length_diff)`` lookup.

        A lookup targets segment ``segment_no``, offset by ``shift``, of a line ``length_diff`` characters shorter. It
        is skipped if ``prev_length_diff`` gives the same length band. Lookups are exploded into rows because one
        expression per lookup would generate a method too large for the JVM to compile.
        """

        def get_length_band(length_diff: Column) -> Column:
            length = F.greatest(
                F.length("wide") / _CHAR_BYTES - length_diff, F.lit(self.min_chars)
            )
            return (length / self._band_width).cast("int")

        segment_no, shift, length_diff, prev_length_diff = (
            F.col("lookup")[field] for field in range(4)
        )
        band = get_length_band(length_diff)
        key = F.xxhash64(
            band,
            segment_no,
            _utf32_substring(F.col("wide"), 2 * segment_no * band + shift, 2 * band),
        )
        return (
            lines.withColumn("lookup", F.explode(F.lit(list(map(list, lookups)))))
            .filter(
                prev_length_diff.isNull() | (band != get_length_band(prev_length_diff))
            )
            .select("node", key.alias("key"))
        )


def classify_lines(
    documents: DataFrame, match: LineMatch = LineMatch(), block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Assign each non-blank line to a duplicate class, i.e. a connected component of matching lines.

    Returns ``doc_id``, ``line_no`` (zero-based) and ``class_id``. ``first_doc_id`` and ``first_line_no`` identify the
    first line in the class, ordered by id and then line number, and ``kept`` flags that line. Lines are split on
    ``\\n``, compared in full, and identified by a 64-bit hash. Null texts produce no rows. Null and duplicate ids are
    handled by ``deduplicate_by_doc_id``.
    """
    return _assign_line_classes(
        deduplicate_by_doc_id(documents.select("doc_id", "text")), match, block_bytes
    )


def drop_repeated_lines(
    documents: DataFrame, match: LineMatch = LineMatch()
) -> DataFrame:
    """Deduplicate lines across the corpus, keeping only the first line of each duplicate class.

    Returns ``doc_id``, ``text``, ``n_removed`` and ``removed`` per document. ``removed`` lists each removed ``line_no``
    with the ``first_doc_id`` and ``first_line_no`` of the retained line, which may be in the same document. Blank lines
    are always kept, and null text becomes an empty string. Null and duplicate ids are handled by
    ``deduplicate_by_doc_id``. Extra columns are ignored, and empty input produces an empty result.
    """
    texts = deduplicate_by_doc_id(documents.select("doc_id", "text"))
    duplicates = _assign_line_classes(texts, match, BLOCK_BYTES).filter(~F.col("kept"))
    line_refs = F.sort_array(
        F.collect_list(F.struct("line_no", "first_doc_id", "first_line_no"))
    )
    removals = materialize_lookup(
        duplicates.groupBy("doc_id").agg(line_refs.alias("removed")),
        40 * F.size("removed"),
    )
    removed = F.coalesce("removed", F.array())
    return texts.join(removals, "doc_id", "left").select(
        "doc_id",
        remove_lines(text_or_empty(), F.col("removed.line_no")).alias("text"),
        F.size(removed).cast("bigint").alias("n_removed"),
        removed.alias("removed"),
    )


def _assign_line_classes(
    texts: DataFrame, match: LineMatch, block_bytes: int
) -> DataFrame:
    lines = explode_nonblank_lines(texts).withColumn("node", F.xxhash64("line"))
    classes = _cluster_near_duplicates(lines, match, block_bytes)
    occurrences = lines.join(classes, "node", "left").select(
        "doc_id", "line_no", F.coalesce("class_id", "node").alias("class_id")
    )
    occurrences = materialize(occurrences)

    position = F.struct("doc_id", "line_no")
    class_stats = occurrences.groupBy("class_id").agg(
        F.min(position).alias("first"), F.count("*").alias("lines")
    )
    first_position = F.coalesce("first", position)
    return occurrences.join(
        materialize(class_stats.filter(F.col("lines") > 1)), "class_id", "left"
    ).select(
        *occurrences.columns,
        first_position["doc_id"].alias("first_doc_id"),
        first_position["line_no"].alias("first_line_no"),
        (first_position == position).alias("kept"),
    )


def _cluster_near_duplicates(
    lines: DataFrame, match: LineMatch, block_bytes: int
) -> DataFrame:
    """Return the ``class_id`` of each ``node`` that shares an index key with another node."""
    line = F.col("line")
    eligible_lines = lines.filter(F.substring(line, match.min_chars, 1) != "").select(
        "node", encode_utf32(line).alias("wide")
    )
    groups = _build_candidate_groups(
        match.segments(eligible_lines), match.probes(eligible_lines)
    )

    candidates = lines.join(
        materialize_lookup(groups.select("node").distinct()), "node", "left_semi"
    )
    payloads = candidates.select(
        "node", line.alias("payload"), F.octet_length(line).alias("bytes")
    ).distinct()
    return PairwiseMatcher(
        materialize(payloads),
        match.pair_test,
        block_bytes,
        partial(_split_oversized_groups, match),
    ).classes(groups)


def _build_candidate_groups(segments: DataFrame, probes: DataFrame) -> DataFrame:
    """Group lines that share a join key. Lines also probe their own segments, so the index needs one node per key."""
    index = materialize(segments.groupBy("key").agg(F.min("node").alias("group")))
    return materialize(group_by_pivot(probes.join(index, "key")))


def _split_oversized_groups(
    match: LineMatch, crowds: DataFrame, payloads: DataFrame
) -> DataFrame:
    """Split the oversized groups in ``crowds`` by re-segmenting their lines where they vary.

    Templated lines otherwise share entire segments. Each distinct n-gram in a group votes for one of its positions, and
    the quantiles of the votes become the segment boundaries. Lines with more unique n-grams than ``max_edits`` edits
    could change are filtered out first.
    """
    utf32_line = F.col("wide")
    lines = payloads.select("node", encode_utf32("payload").alias("wide"))
    features = lines.select(
        "node",
        F.explode(_ngram_hashes(utf32_line, _UNIQUE_GRAM_CHARS)).alias("feature"),
    )
    members = prefilter_members(
        crowds, features, F.col("unique") <= _UNIQUE_GRAM_CHARS * match.max_edits
    ).join(lines, "node")

    ngrams = members.select(
        "group",
        "node",
        F.posexplode(_ngram_hashes(utf32_line, _VOTING_GRAM_CHARS)).alias(
            "place", "gram"
        ),
    )
    vote = F.min_by(
        F.col("place") + _VOTING_GRAM_CHARS // 2, F.xxhash64("node", "place")
    )
    quantiles = [i / (match.max_edits + 1) for i in range(match.max_edits + 1)]
    votes = ngrams.groupBy("group", "gram").agg(vote.alias("vote"))
    split_points = materialize(
        votes.groupBy("group").agg(F.percentile_approx("vote", quantiles).alias("cuts"))
    )

    bounds = [
        F.lit(0),
        *[F.col("cuts")[i] for i in range(1, len(quantiles))],
        F.lit(_MAX_LINE_CHARS),
    ]

    def build_key(segment_no: int, shift: int) -> Column:
        segment = _utf32_substring(
            utf32_line,
            bounds[segment_no] + shift,
            bounds[segment_no + 1] - bounds[segment_no],
        )
        return F.xxhash64("group", F.lit(segment_no), segment)

    segments = [build_key(i, 0) for i in range(len(quantiles))]
    probes = [
        build_key(i, shift) for i in range(len(quantiles)) for shift in range(-i, i + 1)
    ]
    with_splits = members.join(split_points, "group")
    return _build_candidate_groups(
        *[
            with_splits.select("node", F.explode(F.array(*keys)).alias("key"))
            for keys in (segments, probes)
        ]
    )


def _ngram_hashes(line: Column, ngram_size: int) -> Column:
    """Return the hashes of all character n-grams in a UTF-32 line."""
    starts = F.sequence(
        F.lit(0),
        F.greatest(F.length(line) / _CHAR_BYTES - ngram_size, F.lit(0)).cast("int"),
    )
    return F.transform(
        starts,
        lambda start: F.xxhash64(_utf32_substring(line, start, F.lit(ngram_size))),
    )


def _utf32_substring(line: Column, start: Column, n_chars: Column) -> Column:
    return F.substring(line, _CHAR_BYTES * start + 1, _CHAR_BYTES * n_chars)
