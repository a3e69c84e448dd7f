"""Deduplicate word sequences using relative Lempel-Ziv parsing.

All earlier text is partitioned into indexed reference blocks, one per anchor (see ``passages``). Each passage
of a document is factored greedily against the only block that can contain its windows. This finds the same
long matches as factoring the document against every block, without scanning them all.
"""

from collections import defaultdict
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundflow.llm.passages import (
    MAX_SHARD_PASSAGES,
    RepeatRule,
    Shards,
    remove_repeated_spans,
)


def remove_repeated_words(
    docs: DataFrame, window: int = 20, max_shard_passages: int = MAX_SHARD_PASSAGES
) -> DataFrame:
    """Remove every sequence of ``window`` words that also starts earlier in the corpus.

    The corpus is ordered by ``doc_id``, then by position within the document. Returns one row per
    input row: ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` as word positions
    ``[start, end)``, and the remaining ``text`` with its original whitespace.

    Null text is treated as empty, and text shorter than the window is unchanged. Null ids sort last. Rows
    with the same id are ordered by text, so a duplicate row has its words removed. Other
    columns are ignored, and empty input returns no rows.
    """
    rule = RepeatRule(
        window,
        anchor=max(1, window * 2 // 5),
        by_words=True,
        within_documents=True,
        matcher=_parse_shards,
        max_shard_passages=max_shard_passages,
    )
    return remove_repeated_spans(docs, rule).select(
        "doc_id",
        F.col("n_units").alias("n_words"),
        "n_removed",
        "spans",
        F.col("kept").cast("string").alias("text"),
    )


class ReferenceBlock:
    """An inverted index of earlier passages that stores each word's positions as an integer bitmask."""

    def __init__(self):
        self._positions: dict[bytes, int] = defaultdict(int)
        self._last_bit = 1

    def add(self, words: Sequence[bytes]) -> None:
        """Index a passage, leaving a gap after it so matches cannot cross passage boundaries."""
        bit = self._last_bit
        for word in words:
            bit <<= 1
            self._positions[word] |= bit
        self._last_bit = bit << 1

    def match_end(self, words: Sequence[bytes], start: int) -> int:
        """Return the exclusive end index of the longest prefix of ``words[start:]`` found in the block."""
        matches = -1
        for end in range(start, len(words)):
            matches = matches << 1 & self._positions.get(words[end], 0)
            if not matches:
                return end
        return len(words)

    def factor(self, words: Sequence[bytes]) -> list[int]:
        """Return the greedy factor boundaries. Each successive factor is the longest match or one unseen word."""
        bounds = [0]
        while (start := bounds[-1]) < len(words):
            bounds.append(max(self.match_end(words, start), start + 1))
        return bounds

    def held_windows(self, words: Sequence[bytes], window: int) -> list[bool]:
        """Return whether each sliding window occurs in the block. ``window`` must be at least 2.

        Windows inside a factor always match. A matching window can also cross a factor boundary, but it
        must then end within the next factor, so only windows that cross exactly one boundary need a lookup.
        """
        n_windows = len(words) - window + 1
        is_duplicate = []
        bounds = self.factor(words)
        for start, end, next_end in zip(bounds, bounds[1:], [*bounds[2:], len(words)]):
            for window_start in range(start, min(end, n_windows)):
                window_end = window_start + window
                is_duplicate.append(
                    window_end <= end
                    or (
                        window_end <= next_end
                        and window_end <= self.match_end(words, window_start)
                    )
                )
        return is_duplicate


def _parse_shards(shards: Shards, window: int) -> np.ndarray:
    is_duplicate = []
    for start, end in pairwise(shards.bounds.tolist()):
        reference = ReferenceBlock()
        for text in shards.texts[start:end]:
            words = text.split()
            window_matches = reference.held_windows(words, window)
            is_duplicate += window_matches
            if not all(window_matches):
                reference.add(words)
    return np.array(is_duplicate, bool)
