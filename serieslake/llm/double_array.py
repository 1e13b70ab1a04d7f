"""A double-array trie (Aoe, 1989) with vectorized matching from multiple start positions."""

from collections.abc import Iterator, Mapping
from itertools import groupby

import numpy as np

_FREE_SLOT = -1


class DoubleArrayTrie:
    """A trie where byte ``c`` moves state ``s`` to ``t = base[s] + c`` if ``check[t] == s``."""

    def __init__(self, entries: Mapping[bytes, int]):
        """Build the trie. Keys must be non-empty and values must be non-negative."""
        base, check, value = {}, {}, {}
        occupied = bytearray(b"\1") + bytes(512)
        min_base = 1
        stack = [(0, 0, sorted(entries))]
        while stack:
            state, depth, keys = stack.pop()
            if keys and len(keys[0]) == depth:
                value[state], keys = entries[keys[0]], keys[1:]
            branches = {
                byte: list(group)
                for byte, group in groupby(keys, lambda key: key[depth])
            }
            if not branches:
                continue
            # A single child takes the first free slot. Multiple children rarely fit before the
            # previous sibling group, so resume the search from there.
            base[state] = _find_free_base(
                occupied, list(branches), min_base if len(branches) > 1 else 1
            )
            if len(branches) > 1:
                min_base = base[state]
            for byte, child_keys in branches.items():
                child = base[state] + byte
                occupied[child], check[child] = 1, state
                stack.append((child, depth + 1, child_keys))
        self.base = _to_dense_array(base, len(occupied), 0)
        self.check = _to_dense_array(check, len(occupied), _FREE_SLOT)
        self.value = _to_dense_array(value, len(occupied), _FREE_SLOT)

    def matches(
        self, octets: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (starts, ends, values) for keys that begin at ``starts`` and end within ``limits``.

        Matches are grouped by key length, shortest first.
        """
        states = np.zeros(len(starts), np.int64)
        length = 0
        while len(starts):
            next_states = self.base[states] + octets[starts + length]
            length += 1
            has_transition = self.check[next_states] == states
            values = self.value[next_states]
            matched = np.flatnonzero(has_transition & (values != _FREE_SLOT))
            yield starts[matched], starts[matched] + length, values[matched]
            active = np.flatnonzero(has_transition & (starts + length < limits))
            starts = starts[active]
            limits = limits[active]
            states = next_states[active]


def _find_free_base(occupied: bytearray, labels: list[int], min_base: int) -> int:
    """Return the smallest base >= ``min_base`` at which the slots for all ``labels`` are free."""
    base = min_base - 1
    while True:
        base = occupied.index(0, base + labels[0] + 1) - labels[0]
        if len(occupied) < base + 768:
            occupied.extend(bytes(768))
        if not any(occupied[base + label] for label in labels):
            return base


def _to_dense_array(
    values_by_index: Mapping[int, int], size: int, default: int
) -> np.ndarray:
    array = np.full(size, default, np.int64)
    array[list(values_by_index)] = list(values_by_index.values())
    return array
