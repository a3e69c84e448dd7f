"""Exact substring deduplication across documents using suffix arrays.

Each corpus shard (see ``passages``) gets its own suffix array, in which equal substrings are adjacent.
The arrays are built with the non-recursive grouping algorithm from Baier, "Linear-time Suffix Sorting -
A New Approach for Suffix Array Construction" (2016).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from fundflow.llm import arrays
from fundflow.llm.passages import (
    MAX_SHARD_PASSAGES,
    RepeatRule,
    Shards,
    remove_repeated_spans,
)

# Sorting needs about 100 bytes of memory per byte of text.
_SORT_BATCH_BYTES = 2**20


def remove_repeated_bytes(
    docs: DataFrame, window: int = 50, max_shard_passages: int = MAX_SHARD_PASSAGES
) -> DataFrame:
    """Remove every sequence of ``window`` UTF-8 bytes that also occurs in a document with a smaller id.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_removed``, the removed ``spans`` as byte
    offsets ``[start, end)``, and the ``kept`` bytes. A span boundary may split a multi-byte character.

    Null text is treated as empty, and text shorter than the window is unchanged. Null ids sort last. Rows
    with the same id, including duplicate rows, are not deduplicated against each other. Other columns are
    ignored, and empty input returns no rows.
    """
    rule = RepeatRule(
        window,
        anchor=max(1, window // 2 - 1),
        by_words=False,
        within_documents=False,
        matcher=_scan_shards,
        max_shard_passages=max_shard_passages,
    )
    return remove_repeated_spans(docs, rule).withColumnRenamed("n_units", "n_bytes")


def build_suffix_arrays(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build a suffix array per byte string and return them concatenated, as positions in ``data``.

    Suffixes are first grouped by their longest Lyndon prefix. Each suffix consists of repeats of that prefix
    followed by a suffix from a lower group, so the groups can be sorted one by one in ascending order.
    """
    # Prepend a sentinel smaller than any byte to each string. It also terminates the previous string.
    symbols = np.insert(data.astype(np.int64) + 1, offsets[:-1], 0)
    ranks = np.full(len(symbols) + 1, -1)
    suffixes = np.full(len(symbols), -1)
    for group in reversed(list(_LyndonGrouping(symbols).descend())):
        members = group.members[
            np.lexsort((ranks[group.rests], group.n_repeats, group.floors))
        ]
        ranks[members], suffixes[group.slots] = group.slots, members
    suffixes = suffixes[suffixes >= 0]
    return suffixes - np.cumsum(symbols == 0)[suffixes]


class _SuffixGroups(NamedTuple):
    """One finalized group per string. Each member's prefix repeats ``n_repeats`` times, ending at ``rests``."""

    slots: np.ndarray
    floors: np.ndarray
    members: np.ndarray
    n_repeats: np.ndarray
    rests: np.ndarray


class _LyndonGrouping:
    """Ordered suffix groups, initially keyed by first symbol. A group is a slot range identified by its start (floor).

    Unprocessed suffixes form a linked list. A suffix's grouping prefix extends to its successor in the
    list. By the time a suffix is processed, its predecessor is its previous smaller suffix.
    """

    def __init__(self, symbols: np.ndarray):
        positions = np.arange(len(symbols) + 1)
        self._before = positions - 1
        self._after = positions + 1
        self._sentinels = np.flatnonzero(symbols == 0)
        keys = np.cumsum(symbols == 0) << 9 | symbols
        self._occupant = np.argsort(keys)
        self._slot, self._floor, self._ceiling = (np.empty_like(keys) for _ in range(3))
        self._slot[self._occupant] = positions[:-1]
        self._open_groups(self._occupant, positions[:-1], keys[self._occupant])

    def descend(self) -> Iterator[_SuffixGroups]:
        """Finalize and yield groups in descending order, processing one group from every string per iteration."""
        lower_bounds = self._sentinels + 1
        upper_bounds = np.append(self._sentinels, len(self._slot))[1:]
        while (is_active := upper_bounds > lower_bounds).any():
            lower_bounds = lower_bounds[is_active]
            upper_bounds = upper_bounds[is_active]
            group_starts = self._floor[self._occupant[upper_bounds - 1]]
            slots = arrays.concat_ranges(group_starts, upper_bounds - group_starts)
            members = np.sort(self._occupant[slots])
            prefix_ends = self._after[members]

            # Consecutive members repeat the same prefix and share their previous smaller suffix.
            is_run_boundary = np.ones(len(members) + 1, bool)
            is_run_boundary[1:-1] = prefix_ends[:-1] != members[1:]
            run_offsets = is_run_boundary.nonzero()[0]
            last_indices = run_offsets[1:] - 1
            n_children = run_offsets[1:] - run_offsets[:-1]
            parents = self._before[members[run_offsets[:-1]]]
            run_ends = prefix_ends[last_indices]
            n_repeats = last_indices.repeat(n_children) - np.arange(len(members))
            yield _SuffixGroups(
                slots,
                self._floor[members],
                members,
                n_repeats,
                run_ends.repeat(n_children),
            )

            self._after[parents], self._before[run_ends] = run_ends, parents
            self._promote(parents, n_children)
            upper_bounds = group_starts

    def _promote(self, parents: np.ndarray, n_children: np.ndarray) -> None:
        """Move suffixes with newly extended prefixes to new groups at the end of their old ones, longest last."""
        keys = self._floor[parents] << 32 | n_children
        order = keys.argsort()
        parents, keys = parents[order], keys[order]
        run_offsets = arrays.find_run_offsets(keys >> 32)
        group_starts = keys[run_offsets[:-1]] >> 32
        n_moved = run_offsets[1:] - run_offsets[:-1]
        group_ends = self._ceiling[group_starts] = self._ceiling[group_starts] - n_moved
        old_slots = self._slot[parents]
        new_slots = arrays.concat_ranges(group_ends, n_moved)

        self._occupant[old_slots] = -1
        displaced = self._occupant[new_slots]
        displaced = displaced[displaced >= 0]
        free_slots = old_slots[old_slots < group_ends.repeat(n_moved)]
        self._occupant[free_slots], self._slot[displaced] = displaced, free_slots
        self._occupant[new_slots], self._slot[parents] = parents, new_slots
        self._open_groups(parents, new_slots, keys)

    def _open_groups(
        self, suffixes: np.ndarray, slots: np.ndarray, keys: np.ndarray
    ) -> None:
        run_offsets = arrays.find_run_offsets(keys)
        group_starts = slots[run_offsets[:-1]]
        sizes = run_offsets[1:] - run_offsets[:-1]
        self._floor[suffixes], self._ceiling[group_starts] = (
            group_starts.repeat(sizes),
            group_starts + sizes,
        )


def _scan_shards(shards: Shards, window: int) -> np.ndarray:
    lengths = np.fromiter(map(len, shards.texts), np.int64, len(shards.texts))
    data = np.frombuffer(b"".join(shards.texts), np.uint8)
    text_offsets = arrays.offsets(lengths)
    is_window_start = np.ones(len(data), bool)
    is_duplicate = np.zeros(len(data), bool)
    is_window_start[arrays.find_incomplete_window_starts(text_offsets, window)] = False
    shard_offsets = text_offsets[shards.bounds]
    for start_shard, end_shard in arrays.chunk_spans(
        np.diff(shard_offsets), _SORT_BATCH_BYTES
    ):
        low = shard_offsets[start_shard]
        high = shard_offsets[end_shard]
        starts = (
            build_suffix_arrays(
                data[low:high], shard_offsets[start_shard : end_shard + 1] - low
            )
            + low
        )
        starts = starts[is_window_start[starts]]
        run_offsets = arrays.find_run_offsets(
            sliding_window_view(data, window)[starts].view(f"V{window}").ravel()
        )
        doc_ids = shards.doc_ids[np.searchsorted(text_offsets, starts, "right") - 1]
        is_duplicate[starts] = doc_ids > np.minimum.reduceat(
            doc_ids, run_offsets[:-1]
        ).repeat(np.diff(run_offsets))
    return is_duplicate[is_window_start]
