"""Banded bit-parallel edit distance, vectorized over pairs of lines."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from fleetsignals.llm.batches import lengths_to_offsets

# The band of 2 * max_edits + 1 diagonals must fit in one machine word.
MAX_EDITS = 31

_CHARACTER_CLASSES = 32
_CHARACTERS_PER_BATCH = 2**16


class EditDistances:
    """Compute Levenshtein distances between ``lines`` in code points, exact up to ``max_edits``."""

    def __init__(self, lines: Sequence[str], max_edits: int) -> None:
        self._max_edits = max_edits
        self._lengths = np.array([len(line) for line in lines], np.int64)
        self._starts = lengths_to_offsets(self._lengths)[:-1]
        self._chars = np.frombuffer("".join(lines).encode("utf-32-le"), "<u4")
        bins = (
            np.repeat(np.arange(len(lines)) * _CHARACTER_CLASSES, self._lengths)
            + self._chars % _CHARACTER_CLASSES
        )
        counts = np.bincount(bins, minlength=len(lines) * _CHARACTER_CLASSES)
        self._histograms = counts.astype(np.int32).reshape(-1, _CHARACTER_CLASSES)

    def are_close(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the line index pairs whose edit distance is at most ``max_edits``."""
        return self.between(left, right) <= self._max_edits

    def between(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the edit distance for each pair of line indices, capped at ``max_edits + 1``."""
        distances = np.full(len(left), self._max_edits + 1)
        # Prune by histogram: each edit changes at most two character counts, or one count and the length.
        histogram_diff = np.abs(self._histograms[left] - self._histograms[right]).sum(
            axis=1
        )
        is_candidate = (
            histogram_diff + np.abs(self._lengths[left] - self._lengths[right])
            <= 2 * self._max_edits
        )
        left = left[is_candidate]
        right = right[is_candidate]

        pos_a = self._starts[left]
        pos_b = self._starts[right]
        len_a = self._lengths[left]
        len_b = self._lengths[right]
        prefix = self._agreement(pos_a, pos_b, np.minimum(len_a, len_b), 1)
        suffix = self._agreement(
            pos_a + len_a - 1, pos_b + len_b - 1, np.minimum(len_a, len_b) - prefix, -1
        )
        distances[is_candidate] = self._banded(
            pos_a + prefix,
            len_a - prefix - suffix,
            pos_b + prefix,
            len_b - prefix - suffix,
        )
        return distances

    def _agreement(
        self, pos_a: np.ndarray, pos_b: np.ndarray, limit: np.ndarray, direction: int
    ) -> np.ndarray:
        """Count consecutive matching characters from each pair of positions in ``direction``, up to ``limit``."""
        match_lengths = np.zeros_like(limit)
        active = np.flatnonzero(limit > 0)
        while len(active):
            stride = min(
                max(8, _CHARACTERS_PER_BATCH // len(active)), limit[active].max()
            )
            offsets = direction * (match_lengths[active, None] + np.arange(stride))
            mismatches = self._at(pos_a[active, None] + offsets) != self._at(
                pos_b[active, None] + offsets
            )
            has_mismatch = mismatches.any(axis=1)
            match_lengths[active] += np.where(
                has_mismatch, mismatches.argmax(axis=1), stride
            )
            active = active[~has_mismatch & (match_lengths[active] < limit[active])]
        return np.minimum(match_lengths, limit)

    def _banded(
        self, pos_a: np.ndarray, len_a: np.ndarray, pos_b: np.ndarray, len_b: np.ndarray
    ) -> np.ndarray:
        """Compute banded edit distances, advancing every pair's distance matrix by one column per iteration.

        Bit ``i`` represents row ``col - max_edits + i``. The vertical delta vectors ``vp`` and ``vn`` mark cells that
        are one more or one less than the cell above (Hyyrö, "A bit-vector algorithm for computing Levenshtein and
        Damerau edit distances", 2003). The distance is accumulated along the diagonal that ends in the last cell, and
        a pair terminates early once it exceeds ``max_edits``.
        """
        radius = self._max_edits
        band = np.arange(-radius, radius + 1)
        bit_values = np.uint64(1) << np.arange(len(band), dtype=np.uint64)
        distances = np.minimum(np.abs(len_a - len_b), radius + 1)
        active = np.flatnonzero((distances <= radius) & (len_b > 0))
        last_diagonal = bit_values[radius + len_a[active] - len_b[active]]
        vn = np.full(len(active), 2**radius - 1, np.uint64)
        vp = ~vn
        col = 0
        while len(active):
            in_bounds = slice(max(0, radius - col), None)
            is_equal = self._at(
                pos_a[active, None] + (col + band[in_bounds])
            ) == self._at(pos_b[active, None] + col)
            match_bits = is_equal @ bit_values[in_bounds]
            d0 = (((match_bits & vp) + vp) ^ vp) | match_bits | vn
            hp, hn = vn | ~(d0 | vp), d0 & vp
            vp, vn = hn | ~((d0 >> 1) | hp), (d0 >> 1) & hp
            distances[active] += (d0 & last_diagonal) == 0
            col += 1
            still_active = (distances[active] <= radius) & (len_b[active] > col)
            if not still_active.all():
                active, vp, vn, last_diagonal = (
                    array[still_active] for array in (active, vp, vn, last_diagonal)
                )
        return distances

    def _at(self, positions: np.ndarray) -> np.ndarray:
        return self._chars.take(positions, mode="clip")
