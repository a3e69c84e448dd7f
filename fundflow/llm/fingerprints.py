"""Document fingerprinting with closed syncmers: Edgar, "Syncmers are more sensitive than minimizers" (2021).

A k-mer (a substring of ``k`` characters) is an anchor if its first or last s-mer has the minimum hash
of all its s-mers. Selection depends only on the k-mer, so shared text has the same anchors regardless
of context, and consecutive anchors are at most ``k - s`` characters apart.
"""

from base64 import b64decode, b64encode
from bisect import bisect_left
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundflow.llm import arrays
from fundflow.llm.documents import or_empty
from fundflow.session import add_package_to_pythonpath

# A fingerprint is a Base64-encoded array of anchors. Each stores its hash and its offset from the previous anchor.
_ANCHOR_DTYPE = np.dtype([("hash", "<u4"), ("step", "u1")])

_SPAN_FIELDS = ("start", "other_start", "length")

# Process text in small chunks so the hashes fit in the CPU cache.
_CHUNK_BYTES = 2**16


@dataclass(frozen=True)
class SyncmerConfig:
    """The k-mer and s-mer lengths. Fingerprints are only comparable if built with the same config."""

    k: int = 24
    s: int = 5

    def __post_init__(self):
        if not 0 < self.s < self.k <= self.s + 255:
            raise ValueError("k must exceed s by 1 to 255, and s must be positive")

    def fingerprint(self, text: Column | str) -> Column:
        """Compute the fingerprint of the full text.

        Null or empty text yields an empty string. Text shorter than ``k`` gets a single anchor at its start.
        """
        add_package_to_pythonpath(SparkSession.active())

        @F.arrow_udf("string")
        def fingerprint(texts: pa.Array) -> pa.Array:
            return self._fingerprint_all(texts)

        return fingerprint(or_empty(text))

    def compare(self, text: Column | str, *others: Column | str) -> Column:
        """Return an array with each input's ``fingerprint`` and its similarity (``likeness``) to the first input.

        Both are computed in one UDF call to avoid a second round trip between the JVM and Python.
        """
        add_package_to_pythonpath(SparkSession.active())

        @F.arrow_udf("array<struct<fingerprint: string, likeness: double>>")
        def compare(rows: pa.Array) -> pa.Array:
            fingerprints = self._fingerprint_all(rows.flatten())
            width = 1 + len(others)
            references = fingerprints.take(
                np.arange(len(fingerprints)) // width * width
            )
            results = pa.StructArray.from_arrays(
                [fingerprints, _compute_similarities(references, fingerprints)],
                ["fingerprint", "likeness"],
            )
            return arrays.to_list_array(results, np.arange(len(rows) + 1) * width)

        return compare(F.array(*map(or_empty, (text, *others))))

    def shared_spans(self, fingerprint: Column | str, other: Column | str) -> Column:
        """Return the matching spans of two fingerprints as ``start``, ``other_start`` and ``length`` in characters.

        A span is a run of matching anchors at a constant offset, so it may miss up to ``k - s`` characters at each end.
        """
        add_package_to_pythonpath(SparkSession.active())

        @F.arrow_udf(
            f"array<struct<{', '.join(f'{name}: long' for name in _SPAN_FIELDS)}>>"
        )
        def shared_spans(ones: pa.Array, others: pa.Array) -> pa.Array:
            spans = [
                self._spans(_decode_anchors(left), _decode_anchors(right))
                for left, right in zip(ones, others)
            ]
            return pa.array(
                spans, pa.list_(pa.struct(dict.fromkeys(_SPAN_FIELDS, pa.int64())))
            )

        return shared_spans(or_empty(fingerprint), or_empty(other))

    def _fingerprint_all(self, texts: pa.Array) -> pa.Array:
        spans = arrays.chunk_spans(pc.binary_length(texts).to_numpy(), _CHUNK_BYTES)
        return pa.concat_arrays(
            [self._fingerprints(texts[start:end].to_pylist()) for start, end in spans]
        )

    def _fingerprints(self, texts: list[str]) -> pa.Array:
        bounds = arrays.offsets([len(text) for text in texts])
        hasher = arrays.SpanHasher(
            np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        )
        smer_hashes = hasher.sliding(self.s).astype(np.uint32)
        minima = arrays.sliding_min(smer_hashes, self.k - self.s + 1)
        is_anchor = np.zeros(bounds[-1], bool)
        is_anchor[: len(minima)] = (minima == smer_hashes[: len(minima)]) | (
            minima == smer_hashes[self.k - self.s :]
        )
        is_anchor[arrays.find_incomplete_window_starts(bounds, self.k)] = False
        nonempty_starts = bounds[:-1][np.diff(bounds) > 0]
        is_anchor[nonempty_starts] |= ~np.logical_or.reduceat(
            is_anchor, nonempty_starts
        )

        starts = np.flatnonzero(is_anchor)
        anchor_bounds = np.searchsorted(starts, bounds)
        text_starts = bounds[:-1].repeat(np.diff(anchor_bounds))
        text_ends = bounds[1:].repeat(np.diff(anchor_bounds))
        anchors = np.empty(len(starts), _ANCHOR_DTYPE)
        anchors["hash"] = hasher.between(starts, np.minimum(starts + self.k, text_ends))
        anchors["step"] = np.minimum(np.diff(starts, prepend=0), starts - text_starts)
        return pa.array(
            [
                b64encode(anchors[low:high].tobytes())
                for low, high in pairwise(anchor_bounds)
            ],
            pa.string(),
        )

    def _spans(
        self, anchors: np.ndarray, other: np.ndarray
    ) -> list[tuple[int, int, int]]:
        indices, other_indices = _match_anchors(anchors, other)
        spans = []
        for pos, other_pos in zip(
            anchors["step"].cumsum()[indices].tolist(),
            other["step"].cumsum()[other_indices].tolist(),
        ):
            start, other_start, length = spans[-1] if spans else (0, 0, -1)
            if pos - start == other_pos - other_start <= length:
                spans[-1] = (start, other_start, pos - start + self.k)
            else:
                spans.append((pos, other_pos, self.k))
        return spans


def fingerprint_documents(
    docs: DataFrame, config: SyncmerConfig = SyncmerConfig()
) -> DataFrame:
    """Add or replace the ``fingerprint`` column. Identical texts get identical fingerprints.

    No shuffle is needed. Null ids and duplicate rows pass through, and empty input returns no rows.
    """
    return docs.withColumn("fingerprint", config.fingerprint("text"))


def likeness(fingerprint: Column | str, other: Column | str) -> Column:
    """Return the similarity of two fingerprints: the fraction of anchors that match in order, from 0 to 1.

    Identical fingerprints score 1, even if empty. A null fingerprint is treated as empty.
    """
    add_package_to_pythonpath(SparkSession.active())
    return F.arrow_udf(_compute_similarities, "double")(
        or_empty(fingerprint), or_empty(other)
    )


def _compute_similarities(ones: pa.Array, others: pa.Array) -> pa.Array:
    scores = [
        (
            1.0
            if left == right
            else _dice_similarity(_decode_anchors(left), _decode_anchors(right))
        )
        for left, right in zip(ones, others)
    ]
    return pa.array(scores, pa.float64())


def _decode_anchors(fingerprint: pa.Scalar) -> np.ndarray:
    return np.frombuffer(b64decode(fingerprint.as_py()), _ANCHOR_DTYPE)


def _dice_similarity(anchors: np.ndarray, other: np.ndarray) -> float:
    """Compute the Dice coefficient from the longest increasing subsequence of matched anchor indices."""
    tails: list[int] = []
    for index in _match_anchors(anchors, other)[1].tolist():
        if not tails or index > tails[-1]:
            tails.append(index)
        else:
            tails[bisect_left(tails, index)] = index
    return 2 * len(tails) / (len(anchors) + len(other))


def _match_anchors(
    anchors: np.ndarray, other: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of matching anchors on each side. Duplicate hashes are paired one-to-one, in order."""
    order = anchors["hash"].argsort(kind="stable")
    other_order = other["hash"].argsort(kind="stable")
    hashes = anchors["hash"][order]
    other_hashes = other["hash"][other_order]
    positions = (
        other_hashes.searchsorted(hashes)
        + np.arange(len(hashes))
        - hashes.searchsorted(hashes)
    )
    is_matched = positions < other_hashes.searchsorted(hashes, "right")
    other_indices = np.full(len(anchors), -1)
    other_indices[order[is_matched]] = other_order[positions[is_matched]]
    matched_indices = (other_indices >= 0).nonzero()[0]
    return matched_indices, other_indices[matched_indices]
