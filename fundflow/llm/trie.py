"""A double-array trie of byte strings: Aoe, "An Efficient Digital Search Algorithm" (1989)."""

from collections.abc import Mapping
from itertools import groupby

import numpy as np

_N_BYTES = 256


class DoubleArrayTrie:
    """A trie where byte ``b`` transitions from ``node`` to ``slot = base[node] + b`` if ``check[slot] == node``."""

    def __init__(self, values: Mapping[bytes, int]):
        # The root is slot 0. The next 255 slots are reserved so that leaves, whose base is 0, have no transitions.
        is_occupied = bytearray([1]) * _N_BYTES
        bases, parents, terminal_values = {}, {}, {}
        stack = [(0, 0, sorted(values))]
        while stack:
            node, depth, keys = stack.pop()
            if keys and len(keys[0]) == depth:
                terminal_values[node] = values[keys.pop(0)]
            if children := {
                byte: list(child_keys)
                for byte, child_keys in groupby(keys, lambda key: key[depth])
            }:
                bases[node] = base = _allocate_slots(is_occupied, list(children))
                for byte, child_keys in children.items():
                    parents[base + byte] = node
                    stack.append((base + byte, depth + 1, child_keys))
        n_slots = len(is_occupied) + _N_BYTES
        self._base = _to_dense_array(bases, n_slots, 0)
        self._check = _to_dense_array(parents, n_slots, -1)
        self._value = _to_dense_array(terminal_values, n_slots, -1)

    def find_all(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Find all key matches within each text in ``data`` and return three rows: starts, ends and values.

        Traversal is vectorized over all start positions and advances one byte per iteration.
        """
        text_ends = np.repeat(offsets[1:], np.diff(offsets))
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int32)
        length = 0
        matches = [np.empty((3, 0), np.int64)]
        while len(starts):
            slots = self._base[nodes] + data[starts + length]
            has_transition = self._check[slots] == nodes
            starts = starts[has_transition]
            nodes = slots[has_transition]
            length = length + 1
            is_terminal = self._value[nodes] >= 0
            matches.append(
                [
                    starts[is_terminal],
                    starts[is_terminal] + length,
                    self._value[nodes[is_terminal]],
                ]
            )
            in_bounds = starts + length < text_ends[starts]
            starts = starts[in_bounds]
            nodes = nodes[in_bounds]
        return np.hstack(matches)


def _allocate_slots(is_occupied: bytearray, labels: list[int]) -> int:
    """Allocate slots for the ascending ``labels`` at the first base where all are free, and return that base."""
    if any(is_occupied[-_N_BYTES:]):
        is_occupied.extend(bytes(_N_BYTES))
    base = is_occupied.find(0) - labels[0]
    while any(is_occupied[base + label] for label in labels):
        base = is_occupied.find(0, base + labels[0] + 1) - labels[0]
    for label in labels:
        is_occupied[base + label] = 1
    return base


def _to_dense_array(
    entries: Mapping[int, int], n_slots: int, default: int
) -> np.ndarray:
    array = np.full(n_slots, default, np.int32)
    array[list(entries)] = list(entries.values())
    return array
