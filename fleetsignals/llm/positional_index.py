"""Build a positional inverted index of a corpus and run phrase queries against it.

The index is partitioned by document: each row is a self-contained *segment* with the postings for a few megabytes of
text. Building and searching segments therefore needs no shuffle, and even the most frequent terms cause no skew. The
index is an ordinary DataFrame that can be persisted once and reused for each new benchmark.

Words are runs of letters, digits and non-ASCII characters, with A to Z lowercased. Terms are their 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetsignals.llm import stream_vbyte
from fleetsignals.llm.batches import (
    as_bytes,
    split_batches,
    map_batches,
    lengths_to_offsets,
    concat_ranges,
    slices_by_weight,
)
from fleetsignals.llm.documents import deduplicate_by_doc_id, text_or_empty
from fleetsignals.llm.words import ASCII_NON_ALPHANUMERIC, Words

SEGMENT_BYTES = 4 * 2**20
QUERY_BLOCK_BYTES = 16 * 2**20

_SEGMENT_SCHEMA = "doc_ids array<long>, n_words array<long>, terms binary, control binary, data binary"
_MATCH_SCHEMA = (
    "doc_id long, item_id string, item_start long, start long, end long, gap long"
)
_CANDIDATE_BATCH_SIZE = 2**18

# Each posting is packed as term_id * _TERM_STRIDE + position, so postings sort by term and then by position.
_TERM_STRIDE = 2**32


def build_index(documents: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """Index every word of every document. Each segment stores its ``doc_ids``, their ``n_words`` and the postings.

    Null texts have no words. Null and duplicate ids are handled by ``deduplicate_by_doc_id``.
    """

    def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for chunk in split_batches(batches, "text", segment_bytes):
            words = Words.of(as_bytes(chunk["text"]), ASCII_NON_ALPHANUMERIC)
            yield [
                [field]
                for field in _Segment.of(chunk["doc_id"].to_numpy(), words).to_row()
            ]

    texts = deduplicate_by_doc_id(
        documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    )
    return map_batches(texts, build_segments, _SEGMENT_SCHEMA)


def indexed_documents(index: DataFrame) -> DataFrame:
    """Return the ``doc_id`` and ``n_words`` of each document in the index."""
    return index.select(F.inline(F.arrays_zip("doc_ids", "n_words"))).toDF(
        "doc_id", "n_words"
    )


def find_phrases(
    index: DataFrame,
    items: DataFrame,
    window: int,
    slop: int = 0,
    block_bytes: int = QUERY_BLOCK_BYTES,
) -> DataFrame:
    """Find where any ``window`` consecutive words of an item (``item_id``, ``text``) occur in a document.

    A shorter item with at least one word is treated as a single window. A match is a minimal span of the document that
    contains the window's words in order, with at most ``slop`` intervening words. Returns one row per match:
    ``doc_id``, ``item_id`` as a string, ``item_start`` (the window's first occurrence in the item), ``start`` and
    ``end`` (exclusive) as word offsets in the document, and ``gap`` (the intervening word count, 0 for an exact match).

    Items are broadcast in blocks of about ``block_bytes``, and the index is scanned once per block.
    """
    if window < 1 or slop < 0:
        raise ValueError("a window needs a word, and the slop cannot be negative")
    items = items.select(
        F.col("item_id").cast("string"), text_or_empty().alias("text")
    ).distinct()
    total_bytes = (
        items.agg(
            F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")) + 8)
        ).first()[0]
        or 1
    )
    n_blocks = math.ceil(total_bytes / block_bytes)
    item_block = F.pmod(F.xxhash64("item_id", "text"), n_blocks)
    matches = (
        _search(index, items.filter(item_block == block).toArrow(), window, slop)
        for block in range(n_blocks)
    )
    return reduce(DataFrame.union, matches)


def _search(index: DataFrame, items: pa.Table, window: int, slop: int) -> DataFrame:
    broadcast_items = index.sparkSession.sparkContext.broadcast(items)

    def search_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        phrases = _Phrases.of(broadcast_items.value["text"], window)
        item_ids = broadcast_items.value["item_id"].combine_chunks()
        for segment in (
            _Segment.from_row(batch, row)
            for batch in batches
            for row in range(batch.num_rows)
        ):
            word_offsets = lengths_to_offsets(segment.n_words)
            for matches in segment.find(phrases, slop):
                doc_indices = np.searchsorted(word_offsets, matches[1:], "right") - 1
                in_same_doc = doc_indices[0] == doc_indices[1]
                (phrase, first, last), doc_idx = (
                    matches[:, in_same_doc],
                    doc_indices[0, in_same_doc],
                )
                start = first - word_offsets[doc_idx]
                end = last + 1 - word_offsets[doc_idx]
                item_id = item_ids.take(phrases.items[phrase])
                item_start = phrases.item_starts[phrase]
                yield segment.doc_ids[
                    doc_idx
                ], item_id, item_start, start, end, end - start - phrases.lengths[
                    phrase
                ]

    return map_batches(
        index.select("doc_ids", "n_words", "terms", "control", "data"),
        search_segments,
        _MATCH_SCHEMA,
    )


@dataclass(frozen=True)
class _Phrases:
    """The distinct windows of each item. Phrase ``i`` is ``words[firsts[i]:firsts[i] + lengths[i]]``."""

    words: np.ndarray
    firsts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, window: int) -> _Phrases:
        words = Words.of(as_bytes(texts), ASCII_NON_ALPHANUMERIC)
        windows = words.windows(window)
        items = np.repeat(np.arange(len(texts)), np.diff(windows.offsets))
        _, unique_idx = np.unique(windows.hashes + items, return_index=True)
        starts = windows.first_words[unique_idx]
        items = items[unique_idx]
        return cls(
            words.hashes,
            starts,
            np.minimum(words.counts[items], window),
            items,
            starts - words.offsets[items],
        )


@dataclass(frozen=True)
class _Segment:
    """Sorted postings for a batch of documents. Positions are word offsets into the concatenated documents."""

    doc_ids: np.ndarray
    n_words: np.ndarray
    terms: np.ndarray
    list_lengths: np.ndarray
    postings: np.ndarray

    @classmethod
    def of(cls, doc_ids: np.ndarray, words: Words) -> _Segment:
        encoded = pa.array(words.hashes).dictionary_encode()
        term_ids = encoded.indices.to_numpy().astype(np.int64)
        postings = np.sort(term_ids * _TERM_STRIDE + np.arange(len(term_ids)))
        return cls(
            doc_ids,
            words.counts,
            encoded.dictionary.to_numpy(),
            np.bincount(term_ids),
            postings,
        )

    def to_row(self) -> tuple:
        """Serialize the segment, packing the posting list lengths and then the position deltas with Stream VByte."""
        deltas = np.diff(self.postings, prepend=0)
        list_starts = lengths_to_offsets(self.list_lengths)[:-1]
        deltas[list_starts] = self.postings[list_starts] % _TERM_STRIDE
        encoded = stream_vbyte.encode(np.concatenate([self.list_lengths, deltas]))
        return self.doc_ids, self.n_words, self.terms.astype("<i8").tobytes(), *encoded

    @classmethod
    def from_row(cls, batch: pa.RecordBatch, row: int) -> _Segment:
        doc_ids, n_words = (
            batch[name][row].values.to_numpy() for name in ("doc_ids", "n_words")
        )
        terms = np.frombuffer(batch["terms"][row].as_py(), "<i8")
        decoded = stream_vbyte.decode(
            batch["control"][row].as_py(), batch["data"][row].as_py()
        )
        lengths = decoded[: len(terms)].astype(np.int64)
        prefix_sums = lengths_to_offsets(
            decoded[len(terms) : len(terms) + n_words.sum()]
        )
        base_offsets = (
            np.arange(len(terms)) * _TERM_STRIDE
            - prefix_sums[lengths_to_offsets(lengths)[:-1]]
        )
        return cls(
            doc_ids,
            n_words,
            terms,
            lengths,
            prefix_sums[1:] + np.repeat(base_offsets, lengths),
        )

    def find(self, phrases: _Phrases, slop: int) -> Iterator[np.ndarray]:
        """Yield batches of matches as arrays with three rows: phrase index, first position and last position."""
        term_ids = (
            pc.index_in(phrases.words, pa.array(self.terms))
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        cum_missing = lengths_to_offsets(term_ids < 0)
        candidates = np.flatnonzero(
            cum_missing[phrases.firsts] == cum_missing[phrases.firsts + phrases.lengths]
        )
        for length in np.unique(phrases.lengths[candidates]):
            phrase_ids = candidates[phrases.lengths[candidates] == length]
            terms = term_ids[phrases.firsts[phrase_ids, None] + np.arange(length)]
            for batch_slice in slices_by_weight(
                self.list_lengths[terms].min(axis=1), _CANDIDATE_BATCH_SIZE
            ):
                row, anchor, position = self._intersect(terms[batch_slice], slop)
                first, last = self._tightest(terms[batch_slice][row], anchor, position)
                is_match = (first >= 0) & (last - first < length + slop)
                if is_match.any():
                    yield np.unique(
                        np.stack([phrase_ids[batch_slice][row], first, last])[
                            :, is_match
                        ],
                        axis=1,
                    )

    def _intersect(
        self, terms: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Intersect the posting lists of each phrase's terms, rarest first.

        A candidate position is kept if every other term occurs within ``slop`` of its expected position.
        Returns the row index into ``terms``, the rarest term's offset in the phrase and its position in the segment.
        """
        rarest_first = np.argsort(self.list_lengths[terms], axis=1)
        rarest_terms = np.take_along_axis(terms, rarest_first[:, :1], axis=1).ravel()
        row = np.repeat(np.arange(len(terms)), self.list_lengths[rarest_terms])
        list_starts = np.searchsorted(self.postings, rarest_terms * _TERM_STRIDE)
        position = (
            self.postings[concat_ranges(list_starts, self.list_lengths[rarest_terms])]
            % _TERM_STRIDE
        )
        for term_offsets in rarest_first.T[1:]:
            expected = position + term_offsets[row] - rarest_first[row, 0]
            next_position = self._next(
                terms[row, term_offsets[row]], expected - slop - 1, 1
            )
            within_slop = (next_position >= 0) & (next_position <= expected + slop)
            row = row[within_slop]
            position = position[within_slop]
        return row, rarest_first[row, 0], position

    def _tightest(
        self, terms: np.ndarray, anchor: np.ndarray, position: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the bounds of the minimal span near each anchor that contains its terms in order, or -1 if none."""
        term_offsets = range(terms.shape[1])
        for i in reversed(term_offsets):
            position = np.where(
                (i < anchor) & (position >= 0),
                self._next(terms[:, i], position, -1),
                position,
            )
        for i in term_offsets[1:]:
            position = np.where(position >= 0, self._next(terms[:, i], position, 1), -1)
        last = position
        for i in reversed(term_offsets[:-1]):
            position = self._next(terms[:, i], position, -1)
        return position, last

    def _next(
        self, terms: np.ndarray, positions: np.ndarray, direction: int
    ) -> np.ndarray:
        """Return each term's nearest occurrence after (``direction`` 1) or before (-1) its position, or -1 if none."""
        idx = np.searchsorted(
            self.postings, terms * _TERM_STRIDE + positions + (direction > 0)
        ) - (direction < 0)
        term, position = np.divmod(self.postings.take(idx, mode="clip"), _TERM_STRIDE)
        return np.where(
            (term == terms) & (idx >= 0) & (idx < len(self.postings)), position, -1
        )
