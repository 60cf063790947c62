"""Vectorized word splitting and 64-bit hashing that avoids allocating a Python object per word."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from fleetsignals.llm.batches import lengths_to_offsets, concat_ranges

WHITE_SPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)

# The increment and the two multipliers of the SplitMix64 generator.
_GAMMA = 0x9E3779B97F4A7C15
_FIRST_FACTOR = 0xBF58476D1CE4E5B9
_SECOND_FACTOR = 0x94D049BB133111EB


@dataclass(frozen=True)
class Windows:
    """Word n-grams for a batch of texts. The n-grams of text ``i`` are at ``offsets[i]:offsets[i + 1]``."""

    hashes: np.ndarray
    first_words: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class Words:
    """Word hashes for a batch of texts. The words of text ``i`` are ``hashes[offsets[i]:offsets[i + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes], separators: bytes) -> Words:
        """Lowercase ASCII letters, split on the ASCII ``separators`` and hash each non-empty word."""
        data = separators[:1].join([b"", *texts, b""]).lower()
        in_word = np.frombuffer(
            data.translate(bytes(code not in separators for code in range(256))), bool
        )
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts, ends = boundaries[::2], boundaries[1::2]
        text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
        return cls(hash_spans(data, starts, ends), np.searchsorted(starts, text_starts))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def windows(self, ngram_size: int) -> Windows:
        """Return all n-grams of ``ngram_size`` words. A shorter text with at least one word yields one n-gram."""
        word_counts = self.counts
        ngram_counts = np.maximum(
            word_counts - ngram_size + 1, np.minimum(word_counts, 1)
        )
        padded = np.insert(
            self.hashes.view(np.uint64), np.repeat(self.offsets[1:], ngram_size - 1), 0
        )
        rolling_hashes = padded.copy()
        for shift in range(1, ngram_size):
            rolling_hashes *= _GAMMA
            rolling_hashes[:-shift] += padded[shift:]
        padded_starts = self.offsets[:-1] + (ngram_size - 1) * np.arange(
            len(word_counts)
        )
        hashes = _mix64(
            rolling_hashes[concat_ranges(padded_starts, ngram_counts)]
        ).view(np.int64)
        return Windows(
            hashes,
            concat_ranges(self.offsets[:-1], ngram_counts),
            lengths_to_offsets(ngram_counts),
        )


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span ``data[start:end]``, reading eight bytes at a time."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    lengths = ends - starts
    hashes = _mix64(
        uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)

    long_spans = np.flatnonzero(lengths > 8)
    n_tail_blocks = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, n_tail_blocks)
    offsets = 8 * concat_ranges(np.ones_like(long_spans), n_tail_blocks)
    tail_blocks = (
        uint64_view[starts[span_ids] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
    )
    np.add.at(hashes, span_ids, _mix64(_mix64(tail_blocks) + offsets.view(np.uint64)))
    return _mix64(hashes).view(np.int64)


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    values = values + _GAMMA
    values ^= values >> 30
    values *= _FIRST_FACTOR
    values ^= values >> 27
    values *= _SECOND_FACTOR
    values ^= values >> 31
    return values
