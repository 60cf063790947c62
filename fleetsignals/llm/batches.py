"""Utilities for processing a partition in bounded-size batches using flat NumPy arrays."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetsignals.session import register_pickle_by_value

CHUNK_BYTES = 2 * 2**20


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    ddl: str,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``. It must yield each batch as a sequence of columns in ``ddl`` order."""
    register_pickle_by_value()
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        # Python workers are reused across tasks and would otherwise stay at their peak memory usage.
        release_freed_memory()

    return df.mapInArrow(process_partition, schema)


def release_freed_memory() -> None:
    """Release unused memory to the OS from Arrow's pool and glibc malloc (used by NumPy and most other libraries)."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(ctypes.c_size_t(0))


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about ``size`` bytes in ``column``."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for row_slice in slices_by_weight(lengths, size):
            yield batch[row_slice]


def slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split ``weights`` into consecutive slices whose sums exceed ``limit`` by at most their last element."""
    starts = np.flatnonzero(run_start_mask(lengths_to_offsets(weights)[:-1] // limit))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(weights)])
    )


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Convert an Arrow array to a list of UTF-8 bytes, mapping nulls to empty bytes."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def as_strings(texts: pa.Array) -> list[str]:
    """Convert an Arrow array to a list of strings, mapping nulls to empty strings and invalid UTF-8 to U+FFFD."""
    return [text.decode(errors="replace") for text in as_bytes(texts)]


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start
