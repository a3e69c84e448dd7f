"""Utilities for processing a task's texts as flat NumPy arrays in chunks of bounded size.

Texts are concatenated into one array. ``bounds`` holds the start offset of each, followed by the total length.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fundflow.session import add_package_to_pythonpath

# Hashing uses tens of bytes of memory per byte of text.
CHUNK_BYTES = 2**19

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 2**64)


def map_chunks(
    df: DataFrame, transform: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Apply ``transform``, which returns a dict of columns, to chunks of rows with about ``CHUNK_BYTES`` of text."""

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
            for start, end in chunk_spans(sizes, CHUNK_BYTES):
                yield pa.record_batch(transform(batch.slice(start, end - start)))

    add_package_to_pythonpath(df.sparkSession)
    return df.mapInArrow(transform_batches, schema)


def chunk_spans(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into ``(start, end)`` chunks whose total size, excluding the last item, is below ``limit``."""
    return pairwise(find_run_offsets(offsets(sizes)[:-1] // limit).tolist())


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and offsets of ``texts``, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def from_utf8_buffer(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of :func:`to_utf8_buffer`."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per pair of consecutive offsets."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def find_word_spans(
    data: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's start and end byte offsets, and the text boundaries as word offsets."""
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[bounds] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    return (
        starts,
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
        np.searchsorted(starts, bounds),
    )


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the total length."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return is_boundary.nonzero()[0]


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    shifts = (starts + lengths - lengths.cumsum()).repeat(lengths)
    return shifts + np.arange(len(shifts))


def find_incomplete_window_starts(bounds: np.ndarray, window_size: int) -> np.ndarray:
    """Return the start positions of windows that would extend past the end of their text."""
    tail_lengths = np.minimum(np.diff(bounds), window_size - 1)
    return concat_ranges(bounds[1:] - tail_lengths, tail_lengths)


def sliding_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``window_size`` values."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to unsigned 64-bit values, using the SplitMix64 finalizer constants."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


class SpanHasher:
    """64-bit polynomial rolling hash over spans of a sequence. Hashes depend on content, not position."""

    def __init__(self, symbols: np.ndarray):
        terms = np.full(len(symbols) + 1, _BASE, np.uint64).cumprod()
        terms[1:] *= np.add(symbols, 1, dtype=np.uint64)
        self._sums = terms.cumsum(out=terms)
        self._shifts = np.full(len(terms), _INVERSE_BASE, np.uint64).cumprod()

    def between(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        """Return the hash of each span ``[start, end)``."""
        return mix64((self._sums[ends] - self._sums[starts]) * self._shifts[starts])

    def sliding(self, window_size: int) -> np.ndarray:
        """Return the hash of each sliding window of ``window_size`` symbols."""
        return self.between(slice(None, -window_size), slice(window_size, None))
