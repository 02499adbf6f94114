"""Vectorized, memory-efficient sorting and lookup for integer arrays."""

from __future__ import annotations

import numpy as np
import pandas as pd

_MAX_SLOT_BITS = 21


def sort_with_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort signed 64-bit values in ascending order and return them with their original indices."""
    index_bits = len(values).bit_length()
    if (
        max(int(values.max(initial=0)), -int(values.min(initial=0))).bit_length()
        + index_bits
        > 63
    ):
        order = np.argsort(values)
        return values[order], order
    # A plain sort with the indices packed into the spare bits is several times faster than ``argsort``.
    packed = values << index_bits
    packed |= np.arange(len(values))
    packed.sort()
    order = packed & (1 << index_bits) - 1
    packed >>= index_bits
    return packed, order


def find_sorted_indices(sorted_values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in an ascending array of distinct values, or -1 if it is missing."""
    indices = np.full(len(keys), -1)
    if len(sorted_values):
        keys, order = sort_with_indices(keys)
        candidates = np.searchsorted(sorted_values, keys)
        indices[order] = np.where(
            sorted_values.take(candidates, mode="clip") == keys, candidates, -1
        )
    return indices


class HashIndex:
    """Index of distinct 64-bit hashes, addressed by their low bits. Only collisions fall back to a hash table."""

    def __init__(self, hashes: np.ndarray) -> None:
        self._all = pd.Index(hashes)
        self._hashes = np.append(hashes, np.uint64(0))
        self._places = np.full(
            1 << min(len(hashes).bit_length() + 4, _MAX_SLOT_BITS), -1, np.int32
        )
        slots, indices, counts = np.unique(
            self._slots(hashes), return_index=True, return_counts=True
        )
        self._places[slots] = np.where(counts > 1, len(hashes), indices)

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & len(self._places) - 1

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of each hash in ``keys``, or -1 if it is missing."""
        candidates = self._places.take(self._slots(keys)).astype(np.int64)
        indices = (candidates + 1) * (self._hashes.take(candidates) == keys) - 1
        if len(collisions := np.flatnonzero(candidates == len(self._all))):
            indices[collisions] = self._all.get_indexer(keys[collisions])
        return indices
