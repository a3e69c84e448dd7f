"""Similarity sketches of word shingles: Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching" (2017).

As with MinHash, two sketches match in a coordinate with probability equal to the sets' Jaccard
similarity, and the number of matching coordinates obeys Chernoff bounds. Unlike MinHash, a large set
is hashed roughly once in total rather than once per coordinate.
"""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fundflow.llm import arrays

_ROUND_BITS = 12
_EMPTY = np.iinfo(np.uint64).max


def required_band_count(similarity: float, rows_per_band: int, miss_rate: float) -> int:
    """Return the number of LSH bands needed for a false negative rate of at most ``miss_rate`` at this similarity."""
    return (
        math.ceil(math.log(miss_rate) / math.log1p(-(similarity**rows_per_band)))
        if similarity < 1
        else 1
    )


def shingles(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the set of ``width``-word shingles in the ASCII-lowercased text.

    A text with fewer than ``width`` words yields one shingle, or an empty set if it has no words.
    """
    words = text.lower().split()
    return set(zip(*(words[shift:] for shift in range(min(width, len(words))))))


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the :func:`shingles` of each text as a flat array of 64-bit hashes, with per-text offsets."""
    data, offsets = arrays.to_utf8_buffer(pc.ascii_lower(texts))
    word_starts, word_ends, offsets = arrays.find_word_spans(data, offsets)
    hasher = arrays.SpanHasher(arrays.SpanHasher(data).between(word_starts, word_ends))
    widths = np.minimum(np.diff(offsets), width)
    counts = np.diff(offsets) - widths + (widths > 0)
    starts = arrays.concat_ranges(offsets[:-1], counts)
    offsets = arrays.offsets(counts)
    hashes = hasher.between(starts, starts + widths.repeat(counts))
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first = np.zeros(len(hashes) + 1, bool)
    is_first[arrays.find_run_offsets(hashes)] = is_first[offsets] = True
    return hashes[is_first[:-1]], arrays.offsets(is_first)[offsets]


def compute_sketches(
    elements: np.ndarray, offsets: np.ndarray, n_bins: int
) -> np.ndarray:
    """Compute a sketch for each set of hashes, returning one row of ``n_bins`` coordinates per set.

    Each round hashes every element to a random bin and value. A bin keeps the minimum value from the
    first round that fills it, and a set is finished once all its bins are filled. After ``n_bins`` rounds,
    each further round assigns all elements to a single bin, so a non-empty set never has empty bins.
    """
    if 2 * n_bins >= 2**_ROUND_BITS:
        raise ValueError(f"A sketch must have fewer than {2 ** (_ROUND_BITS - 1)} bins")
    sizes = np.diff(offsets)
    bins = np.full((len(sizes), n_bins), _EMPTY)
    active_sets = np.flatnonzero(sizes)
    row_offsets = (active_sets * n_bins).repeat(sizes[active_sets])
    for round_idx, seed in enumerate(
        arrays.mix64(np.arange(1, 2 * n_bins + 1, dtype=np.uint64))
    ):
        hashes = arrays.mix64(elements + seed)
        bin_indices = (
            hashes.astype(np.uint32) % n_bins
            if round_idx < n_bins
            else round_idx - n_bins
        )
        np.minimum.at(
            bins.ravel(),
            row_offsets + bin_indices,
            round_idx << 64 - _ROUND_BITS | hashes >> _ROUND_BITS,
        )
        has_empty_bins = bins[active_sets].max(axis=1) == _EMPTY
        if not has_empty_bins.any():
            break
        is_active = has_empty_bins.repeat(sizes[active_sets])
        active_sets = active_sets[has_empty_bins]
        elements = elements[is_active]
        row_offsets = row_offsets[is_active]
    return bins


def compute_band_keys(sketches: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Return an LSH bucket key for each band of each sketch. Different bands share a key only on a hash collision."""
    keys = np.arange(sketches.shape[1] // rows_per_band, dtype=np.uint64)
    for row in range(rows_per_band):
        keys = arrays.mix64(keys + sketches[:, row::rows_per_band])
    return keys.view(np.int64)
