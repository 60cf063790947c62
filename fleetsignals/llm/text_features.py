"""Language-agnostic text features for a document quality model."""

from __future__ import annotations

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa

from fleetsignals.llm.batches import as_bytes, run_start_mask
from fleetsignals.llm.words import WHITE_SPACE, Words

# Byte classes to count. Each punctuation mark has its own class, and unlisted bytes share a catch-all class.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    *(mark.encode() for mark in " \t\n" + string.punctuation),
)
_CLASS_OF_BYTE = np.array(
    [
        next(
            (n for n, members in enumerate(_BYTE_CLASSES) if code in members),
            len(_BYTE_CLASSES),
        )
        for code in range(256)
    ]
)
_NGRAM_SIZES = (1, 2, 4, 8)

FEATURE_COUNT = len(_BYTE_CLASSES) + 1 + 2 * len(_NGRAM_SIZES) + 7


def text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of ``FEATURE_COUNT`` finite features per text, covering byte classes, repetition and length."""
    encoded = as_bytes(texts)
    words = Words.of(encoded, WHITE_SPACE)
    repetition = [_ngram_repetition(words, ngram_size) for ngram_size in _NGRAM_SIZES]
    return np.column_stack(
        [
            [_byte_class_features(text) for text in encoded],
            *repetition,
            _layout_features(encoded, words.counts),
        ]
    )


def _byte_class_features(text: bytes) -> np.ndarray:
    """Return the square root of each byte class's relative frequency, which gives rare classes more weight."""
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    return np.sqrt(np.bincount(_CLASS_OF_BYTE, counts) / max(len(text), 1))


def _ngram_repetition(words: Words, ngram_size: int) -> np.ndarray:
    """Return the fraction of n-grams that duplicate an earlier one, and the fraction that duplicate the top n-gram."""
    ngrams = words.windows(ngram_size)
    hashes = ngrams.hashes
    totals = np.diff(ngrams.offsets)
    for start, end in pairwise(ngrams.offsets.tolist()):
        hashes[start:end].sort()
    text_indices = np.repeat(np.arange(len(totals)), totals)
    run_starts = np.flatnonzero(run_start_mask(hashes) | run_start_mask(text_indices))
    max_repeats = np.zeros(len(totals), np.int64)
    np.maximum.at(
        max_repeats,
        text_indices[run_starts],
        np.diff(run_starts, append=len(hashes)) - 1,
    )
    repeats = totals - np.bincount(text_indices[run_starts], minlength=len(totals))
    return np.column_stack([repeats, max_repeats]) / np.maximum(totals, 1)[:, None]


def _layout_features(texts: list[bytes], n_words: np.ndarray) -> np.ndarray:
    """Return features for text length, mean word and line length, and line duplication."""
    counts = []
    for text in texts:
        lines = [line for line in text.split(b"\n") if line]
        distinct = set(lines)
        counts.append(
            (len(lines), len(distinct), sum(map(len, lines)), sum(map(len, distinct)))
        )
    lines, distinct_lines, size, distinct_size = np.maximum(counts, 1).T
    words = np.maximum(n_words, 1)
    log_lengths = np.log([words, size / words, size / lines])
    return np.column_stack(
        [
            *log_lengths,
            words**-0.5,
            1 / words,
            distinct_lines / lines,
            distinct_size / size,
        ]
    )
