"""A double-array trie (Aoe, "An efficient digital search algorithm by using a double-array structure", 1989).

State s transitions on byte b to ``t = base[s] + b``, provided that ``check[t] == s``. Each transition takes two array
lookups, which NumPy can vectorize across all positions of a text.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import groupby
from typing import Self

import numpy as np

_ALPHABET = 256
# How far back from the end of the arrays to search for free slots when a state has multiple children.
_SEARCH_LOOKBACK = 2 * _ALPHABET


@dataclass(frozen=True)
class DoubleArrayTrie:
    base: np.ndarray
    check: np.ndarray
    value: np.ndarray
    """Value of the key that ends at each state, or -1 for non-terminal states."""

    @classmethod
    def of(cls, mapping: Mapping[bytes, int]) -> Self:
        """Build a trie from a mapping of non-empty keys to non-negative values."""
        base, check, value = {}, {}, {}
        occupied = bytearray([1] * _ALPHABET)
        stack = [(0, 0, sorted(mapping))]
        while stack:
            state, depth, keys = stack.pop()
            if keys and len(keys[0]) == depth:
                value[state] = mapping[keys.pop(0)]
            children = {
                byte: list(group)
                for byte, group in groupby(keys, lambda key, index=depth: key[index])
            }
            if children:
                base[state] = _allocate_slots(occupied, list(children))
                check.update((base[state] + byte, state) for byte in children)
                stack.extend(
                    (base[state] + byte, depth + 1, group)
                    for byte, group in children.items()
                )

        def to_array(entries: dict[int, int], fill_value: int) -> np.ndarray:
            array = np.full(len(occupied) + _ALPHABET, fill_value, np.int32)
            array[list(entries)] = list(entries.values())
            return array

        return cls(to_array(base, 0), to_array(check, -1), to_array(value, -1))

    def matches(
        self, data: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Find all keys that begin at one of ``starts`` and end at or before the corresponding limit.

        Return an array with one column per match and three rows: start, end and value.
        """
        results, depth = [np.zeros((3, 0), np.int64)], 0
        states = np.zeros(len(starts), np.int32)
        while len(starts):
            next_states = self.base[states] + data.take(starts + depth, mode="clip")
            active = np.flatnonzero(
                (self.check[next_states] == states) & (starts + depth < limits)
            )
            starts = starts[active]
            limits = limits[active]
            states = next_states[active]
            depth = depth + 1
            values = self.value[states]
            terminal = np.flatnonzero(values >= 0)
            results.append(
                np.stack([starts[terminal], starts[terminal] + depth, values[terminal]])
            )
        return np.hstack(results)


def _allocate_slots(occupied: bytearray, labels: list[int]) -> int:
    """Reserve a free slot for each of ``labels`` (sorted ascending) and return their common base offset."""
    original_size = len(occupied)
    occupied.extend(bytes(_ALPHABET))
    slot = occupied.find(
        0, 0 if len(labels) == 1 else max(0, original_size - _SEARCH_LOOKBACK)
    )
    while any(occupied[slot + label - labels[0]] for label in labels):
        slot = occupied.find(0, slot + 1)
    base = slot - labels[0]
    for label in labels:
        occupied[base + label] = 1
    del occupied[max(original_size, base + labels[-1] + 1) :]
    return base
