"""Batch tokenization with a word-level cache to avoid re-encoding repeated words."""

from __future__ import annotations

from array import array
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from fleetsignals.llm.batches import lengths_to_offsets, concat_ranges, slices_by_weight
from fleetsignals.llm.words import hash_spans

MAX_CACHED_IDS = 2**23

_BYTES_PER_CALL = 2048
# Cache lookups use dozens of times the input size in memory, so they run in chunks, even within one long text.
_BYTES_PER_STEP = 2**19

# Text is split between two bytes that share a bit flag: after a visible character and before a space or newline (1),
# or after a letter and before a period or comma (2). A two-byte UTF-8 letter is detected by its leading byte.
_FLAGS_BEFORE = bytes(
    (0x20 < code < 0x7F) + 2 * bytes([code]).isalpha() for code in range(256)
)
_FLAGS_TWO_BEFORE = bytes(0xC3 <= code <= 0xDF for code in range(256))
_FLAGS_AFTER = bytes((code in b" \n") + 2 * (code in b".,") for code in range(256))

_PROBE_TEXT = "It's 3.5, they'd say...  Café über,\nand so.\n\nEnd , a.b (x). \t12 000!\n".encode()


class WordCachingEncoder:
    """Caching encoder that returns the same ids as tokenizing each full text without adding special tokens.

    Most tokenizers never merge across the start of a word or its trailing punctuation. Texts are split at these
    boundaries, and each span's token ids are cached by its 64-bit hash. If splitting changes the encoding of a probe
    text, the encoder falls back to tokenizing full texts.
    """

    def __init__(
        self, tokenizer_json: str, max_cached_ids: int = MAX_CACHED_IDS
    ) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        if hasattr(self._tokenizer.model, "_resize_cache"):
            # The built-in word cache outlives the model, so a reused worker would leak memory with every task.
            self._tokenizer.model._resize_cache(0)
        self._max_cached_ids = max_cached_ids
        self._forget()
        self._cuts_words = True
        expected_ids = self._tokenizer.encode(
            _PROBE_TEXT.decode(), add_special_tokens=False
        ).ids
        self._cuts_words = self.encode([_PROBE_TEXT])[0].tolist() == expected_ids

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        data = b"".join(texts)
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        span_offsets = self._cuts(data, text_offsets)
        ids = [np.zeros(0, np.uint32)]
        counts = np.zeros(len(span_offsets) - 1, np.int32)
        for chunk in slices_by_weight(np.diff(span_offsets), _BYTES_PER_STEP):
            offsets = span_offsets[chunk.start : chunk.stop + 1]
            chunk_ids, counts[chunk] = self._look_up(
                data[offsets[0] : offsets[-1]], offsets - offsets[0]
            )
            ids.append(chunk_ids)
        return (
            np.concatenate(ids),
            lengths_to_offsets(counts)[np.searchsorted(span_offsets, text_offsets)],
        )

    def _look_up(
        self, data: bytes, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the spans delimited by ``offsets`` and each span's token count."""
        if len(self._ids) + len(self._hashes) > self._max_cached_ids:
            self._forget()
        dict_encoded = pa.array(
            hash_spans(data, offsets[:-1], offsets[1:])
        ).dictionary_encode()
        codes = dict_encoded.indices.to_numpy().astype(np.intp)
        hashes = dict_encoded.dictionary.to_numpy()
        code_to_span = np.empty(len(hashes), np.int64)
        code_to_span[codes] = np.arange(len(codes))

        sort_order = np.argsort(hashes)
        misses = sort_order[
            self._hashes[np.searchsorted(self._hashes, hashes[sort_order])]
            != hashes[sort_order]
        ]
        self._learn(
            hashes[misses],
            data,
            offsets[code_to_span[misses]],
            offsets[code_to_span[misses] + 1],
        )
        slots = np.empty_like(sort_order)
        slots[sort_order] = np.searchsorted(self._hashes, hashes[sort_order])

        counts = self._counts[slots][codes]
        return (
            np.frombuffer(self._ids, np.uint32)[
                concat_ranges(self._starts[slots][codes], counts)
            ],
            counts,
        )

    def _cuts(self, data: bytes, text_offsets: np.ndarray) -> np.ndarray:
        flags = np.zeros(len(data) + 1, np.uint8)
        if self._cuts_words:
            flags[1:] = np.frombuffer(data.translate(_FLAGS_BEFORE), np.uint8)
            flags[2:] |= np.frombuffer(data.translate(_FLAGS_TWO_BEFORE), np.uint8)[:-1]
            flags[:-1] &= np.frombuffer(data.translate(_FLAGS_AFTER), np.uint8)
        flags[text_offsets] = 1
        return np.flatnonzero(flags > 0)

    def _learn(
        self, hashes: np.ndarray, data: bytes, starts: np.ndarray, ends: np.ndarray
    ) -> None:
        """Tokenize the spans ``data[start:end]`` and cache them by ``hashes``, which must be in ascending order."""
        spans = [
            data[start:end].decode(errors="replace")
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        base_offset = len(self._ids)
        counts = np.zeros(len(spans), np.int32)
        for chunk in slices_by_weight(ends - starts, _BYTES_PER_CALL):
            encoded = self._tokenizer.encode(
                spans[chunk], is_pretokenized=True, add_special_tokens=False
            )
            self._ids.fromlist(encoded.ids)
            counts[chunk] = np.bincount(
                np.array(encoded.word_ids, np.intp), minlength=chunk.stop - chunk.start
            )
        insert_indices = np.searchsorted(self._hashes, hashes)
        self._hashes = np.insert(self._hashes, insert_indices, hashes)
        self._starts = np.insert(
            self._starts, insert_indices, base_offset + lengths_to_offsets(counts)[:-1]
        )
        self._counts = np.insert(self._counts, insert_indices, counts)

    def _forget(self) -> None:
        """Reset the cache to a single sentinel entry, which keeps binary search results in bounds."""
        self._hashes = np.array([np.iinfo(np.int64).max])
        self._starts, self._counts = np.zeros(1, np.int32), np.zeros(1, np.int32)
        self._ids = array("I")
