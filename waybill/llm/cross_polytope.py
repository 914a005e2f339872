"""Multiprobe cross-polytope LSH for angular distance (Andoni et al., 2015).

Each vector is pseudo-randomly rotated by three rounds of random sign flips and a fast Hadamard
transform, then assigned to the nearest signed axis. A table's bucket ID combines several such
axes. The next nearest axes identify the other buckets most likely to contain neighbours.
"""

from dataclasses import dataclass

import numpy as np

_PASSES = 3


def hadamard_transform(matrix: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column of power-of-two length."""
    n_rows = len(matrix)
    result = np.array(matrix, order="C")
    for level in range(n_rows.bit_length() - 1):
        pairs = result.reshape(2**level, 2, -1)
        difference = pairs[:, 0] - pairs[:, 1]
        pairs[:, 0] += pairs[:, 1]
        pairs[:, 1] = difference
    result /= n_rows**0.5
    return result


@dataclass(frozen=True)
class CrossPolytopeHash:
    """`tables` independent hashes into `2**bits` buckets; `dimensions` must be a power of two."""

    dimensions: int
    tables: int
    bits: int
    seed: int = 0

    def probes(self, vectors: np.ndarray, k: int) -> np.ndarray:
        """Return the top `k` buckets for each vector and table, with the vector's own bucket first.

        Bucket IDs are unique across tables.
        """
        normalized = (
            vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        ).T.astype(np.float32)
        return np.stack(
            [self._probe(normalized, table, k) for table in range(self.tables)], axis=1
        )

    def _probe(self, unit_vectors: np.ndarray, table: int, k: int) -> np.ndarray:
        n_vectors = unit_vectors.shape[1]
        axis_bits = self.dimensions.bit_length()
        buckets = np.full((n_vectors, 1), table)
        scores = np.zeros((n_vectors, 1), np.float32)
        for bit_offset in range(0, self.bits, axis_bits):
            # The last polytope may use fewer axes, to give exactly the requested bucket count.
            n_vertices = 2 ** min(axis_bits, self.bits - bit_offset)
            coords = self._rotate(unit_vectors, table, bit_offset)[: n_vertices // 2].T
            sums = (scores[:, :, None] + np.hstack([coords, -coords])[:, None]).reshape(
                n_vectors, -1
            )
            top_k = sums.argmax(axis=1)[:, None] if k == 1 else _top_k_indices(sums, k)
            buckets = (
                np.take_along_axis(buckets, top_k // n_vertices, 1) * n_vertices
                + top_k % n_vertices
            )
            scores = np.take_along_axis(sums, top_k, 1)
        return buckets

    def _rotate(
        self, unit_vectors: np.ndarray, table: int, bit_offset: int
    ) -> np.ndarray:
        rng = np.random.default_rng([self.seed, table, bit_offset])
        for signs in rng.choice(np.float32([-1, 1]), (_PASSES, self.dimensions, 1)):
            unit_vectors = hadamard_transform(unit_vectors * signs)
        return unit_vectors


def _top_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    return np.argsort(-values, axis=1, kind="stable")[:, :k]
