"""Compact document fingerprints for estimating the Jaccard similarity of two texts' shingle sets.

One-permutation MinHash (Li, Owen and Zhang, 2012) hashes each shingle once and keeps the minimum hash per bin. Empty
bins are filled by optimal densification (Shrivastava, 2017). Only a few low-order bits of each bin are stored, and the
estimate is corrected for random collisions (Li and König, 2010).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, octet_length, when

from pennyloom.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    unpack_binary_array,
    mix64,
    sizes_to_row_indices,
)
from pennyloom.llm.tasks import map_values, encode_utf8
from pennyloom.llm.words import LOWER_WHITESPACE_TO_SPACE, Words

_EMPTY = np.iinfo(np.uint64).max
_PROBE_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class MinHash:
    """MinHash configuration: ``bins`` bins of ``bits`` bits each, over shingles of ``shingle_words`` words.

    The defaults produce 256-byte fingerprints whose estimates have a standard error of at most 0.024.
    """

    bins: int = 512
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if (
            not 1 <= self.bits <= 8
            or self.bins < 8
            or self.bins % 8
            or self.shingle_words < 1
        ):
            raise ValueError(
                "a fingerprint needs 1 to 8 bits, a multiple of 8 bins and a word to a shingle"
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Compute the packed fingerprint of each full text, splitting on ASCII whitespace and lowercasing A-Z.

        A text with fewer than ``shingle_words`` words is a single shingle. Nulls and texts without words share one
        fingerprint. The result depends only on the text, so identical texts always match and no shuffle is needed.
        """
        return map_values(encode_utf8(text), self._fingerprints, "binary")

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate Jaccard similarity, from 0 to 1. Return null unless both fingerprints have the expected size."""
        num_bytes = self.bins * self.bits // 8
        both_valid = (octet_length(left) == num_bytes) & (
            octet_length(right) == num_bytes
        )
        pairs = when(both_valid, concat(left, right)).otherwise(
            lit(bytes(2 * num_bytes))
        )
        return when(both_valid, map_values(pairs, self._likenesses, "double"))

    def _bin_of(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> 32) * self.bins >> 32).view(np.int64)

    def _fingerprints(self, texts: pa.Array) -> pa.Array:
        words = Words.of(texts, LOWER_WHITESPACE_TO_SPACE)
        starts, ends, shingle_counts = words.shingles(self.shingle_words)
        hashes = words.phrase_hashes(starts, ends)
        min_hashes = np.full((len(texts), self.bins), _EMPTY, np.uint64)
        min_hashes[shingle_counts == 0] = 0
        np.minimum.at(
            min_hashes.ravel(),
            sizes_to_row_indices(shingle_counts) * self.bins + self._bin_of(hashes),
            hashes >> 1,
        )
        self._densify(min_hashes)
        # Rehash with the bin index so that bins densified from the same value do not have correlated collisions.
        low_bytes = mix64(
            min_hashes + GOLDEN_GAMMA * np.arange(self.bins, dtype=np.uint64)
        ).astype(np.uint8)
        bit_planes = np.stack(
            [np.packbits(low_bytes & 1 << bit, axis=1) for bit in range(self.bits)],
            axis=1,
        )
        return to_binary_array(
            bit_planes.ravel(), np.arange(len(texts) + 1) * bit_planes[0].size
        )

    def _densify(self, min_hashes: np.ndarray) -> None:
        """Fill each empty bin from the first non-empty bin in its own random probe sequence, shared by all texts."""
        is_filled = min_hashes != _EMPTY
        rows, bins = np.nonzero(~is_filled)
        num_attempts = 0
        while len(bins):
            attempts = np.arange(
                num_attempts,
                num_attempts + np.clip(_PROBE_BATCH_SIZE // len(bins), 1, 128),
            )
            probes = self._bin_of(
                mix64((attempts + 1) << 32 | np.arange(self.bins)[:, None])
            )[bins]
            source_bins = probes[
                np.arange(len(bins)), is_filled[rows[:, None], probes].argmax(axis=1)
            ]
            found = is_filled[rows, source_bins]
            min_hashes[rows[found], bins[found]] = min_hashes[
                rows[found], source_bins[found]
            ]
            rows = rows[~found]
            bins = bins[~found]
            num_attempts = num_attempts + len(attempts)

    def _likenesses(self, pairs: pa.Array) -> pa.Array:
        bit_planes = unpack_binary_array(pairs)[0].reshape(len(pairs), 2, self.bits, -1)
        mismatches = np.bitwise_count(
            np.bitwise_or.reduce(bit_planes[:, 0] ^ bit_planes[:, 1], axis=1)
        ).sum(axis=1)
        collision_prob = 0.5**self.bits
        return pa.array(
            np.maximum(
                (1 - mismatches / self.bins - collision_prob) / (1 - collision_prob), 0
            )
        )
