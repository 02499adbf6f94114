"""Binary vector quantisation with a random rotation: RaBitQ (Gao and Long, 2024).

Each unit vector is split into its cell's centroid and a residual, and encoded as the sign bits of the randomly rotated
residual. Two factors are stored per code: one makes inner product estimates unbiased, the other gives their standard error.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

MIN_CODE_BITS = 256

_LLOYD_ITERATIONS = 4
_DOT_PRODUCTS_PER_BATCH = 1 << 22


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero rows, rescaling them first to avoid overflow and underflow."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _find_nearest_directions(
    unit_vectors: np.ndarray, directions: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each vector's ``k`` nearest directions, nearest first."""
    k, results = min(k, len(directions)), []
    for batch in np.array_split(
        unit_vectors.astype(np.float32),
        len(unit_vectors) * len(directions) // _DOT_PRODUCTS_PER_BATCH + 1,
    ):
        distances = -batch @ directions.T
        top_k = np.argpartition(distances, k - 1, axis=1)[:, :k]
        results.append(
            np.take_along_axis(
                top_k, np.argsort(np.take_along_axis(distances, top_k, 1), axis=1), 1
            )
        )
    return np.concatenate(results)


def _deduplicate_directions(directions: np.ndarray, max_cosine: float) -> np.ndarray:
    keep_mask = np.ones(len(directions), bool)
    for i, direction in enumerate(directions):
        if keep_mask[i]:
            keep_mask[i + 1 :] &= directions[i + 1 :] @ direction < max_cosine
    return directions[keep_mask]


@dataclass(frozen=True, eq=False)
class Quantiser:
    """RaBitQ quantiser with unit-length cell ``centroids`` and a ``rotation`` (orthonormal rows) into code space."""

    centroids: np.ndarray
    rotation: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, max_cells: int, max_cosine: float, seed: int
    ) -> Quantiser:
        """Fit up to ``max_cells`` centroids with spherical k-means on a shuffled sample of unit vectors.

        Centroids whose cosine similarity reaches ``max_cosine`` are deduplicated. Otherwise, a large group of
        near-duplicates could be split across more cells than its members probe.
        """
        centroids = _deduplicate_directions(
            sample[:max_cells].astype(np.float32), max_cosine
        )
        for _ in range(_LLOYD_ITERATIONS):
            sums = centroids * 1e-3
            np.add.at(
                sums, _find_nearest_directions(sample, centroids, 1)[:, 0], sample
            )
            centroids = _deduplicate_directions(normalize_rows(sums), max_cosine)
        dimensions = sample.shape[1]
        num_bits = max(MIN_CODE_BITS, -(-dimensions // 8) * 8)
        q, r = np.linalg.qr(
            np.random.default_rng(seed).normal(size=(num_bits, dimensions))
        )
        return cls(centroids, (q * np.sign(np.diag(r))).T.astype(np.float32))

    def cells(self, unit_vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Return each vector's ``num_probes`` nearest cells. The first is its assigned (home) cell."""
        return _find_nearest_directions(unit_vectors, self.centroids, num_probes)

    def encode(
        self, unit_vectors: np.ndarray, home_cells: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the packed codes, their bias correction factors and upper bounds on their standard errors."""
        rotated = (unit_vectors - self.centroids[home_cells]) @ self.rotation
        num_bits = rotated.shape[1]
        squared_norms = (rotated**2).sum(axis=1)
        corrections = squared_norms / np.maximum(
            np.abs(rotated).sum(axis=1), np.finfo(float).tiny
        )
        errors = np.sqrt(
            np.maximum(num_bits * corrections**2 - squared_norms, 0) / (num_bits - 1)
        )
        return (
            np.packbits(rotated > 0, axis=1),
            corrections.astype(np.float32),
            errors.astype(np.float32),
        )

    def estimates(
        self,
        codes: np.ndarray,
        corrections: np.ndarray,
        home_cells: np.ndarray,
        unit_vectors: np.ndarray,
    ) -> np.ndarray:
        """Estimate the inner product of each encoded vector with each of ``unit_vectors``."""
        signs = np.unpackbits(codes, axis=1).astype(np.float32) * 2 - 1
        return (
            self.centroids[home_cells]
            + corrections[:, None] * (signs @ self.rotation.T)
        ) @ unit_vectors.astype(np.float32).T
