"""b-bit MinHash signatures (Li and König, 2010) and their multi-index keys (Norouzi et al., 2012).

The Hamming distance of two signatures is the number of symbols in which they differ. If it is less
than `chunks * (chunk_errors + 1)`, then by the pigeonhole principle some chunk differs in at most
`chunk_errors` symbols. Keys are built by omitting every combination of that many symbols from each
chunk, so two signatures within the radius are guaranteed to share a key.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from waybill.llm.arrays import GOLDEN_GAMMA, mix64

_MAX_CHUNK_BITS = 16


@dataclass(frozen=True)
class HammingIndex:
    chunks: int
    chunk_symbols: int
    chunk_errors: int = 1
    bits: int = 8

    def __post_init__(self):
        if not (self.chunks > 0 and 0 <= self.chunk_errors < self.chunk_symbols):
            raise ValueError(f"Invalid chunks: {self}")
        if not 1 <= self.bits <= 8:
            raise ValueError("A symbol has 1 to 8 bits")

    @classmethod
    def for_similarity(
        cls, threshold: float, miss_rate: float = 1e-5, max_symbols: int = 200
    ) -> "HammingIndex":
        """Return the index with the longest (most selective) chunks that satisfies `miss_rate`.

        A pair whose Jaccard similarity is exactly `threshold` falls outside the radius with at most
        that probability. The probability drops steeply for more similar pairs.
        """
        for chunk_symbols in range(_MAX_CHUNK_BITS, 1, -1):
            for num_chunks in range(1, max_symbols // chunk_symbols + 1):
                if (index := cls(num_chunks, chunk_symbols)).miss_rate(
                    threshold
                ) <= miss_rate:
                    return index
        raise ValueError(
            f"{max_symbols} symbols are too few for a similarity of {threshold}"
        )

    @property
    def symbols(self) -> int:
        return self.chunks * self.chunk_symbols

    @property
    def radius(self) -> int:
        return self.chunks * (self.chunk_errors + 1) - 1

    @property
    def keys_per_signature(self) -> int:
        return self.chunks * math.comb(self.chunk_symbols, self.chunk_errors)

    def miss_rate(self, similarity: float) -> float:
        """Return the probability that two sets with this similarity fall outside the radius."""
        n = self.symbols
        p = (1 - similarity) * (1 - 2**-self.bits)
        distances = range(self.radius + 1, n + 1)
        return sum(math.comb(n, d) * p**d * (1 - p) ** (n - d) for d in distances)

    def signatures(self, hash_sets: Sequence[np.ndarray]) -> np.ndarray:
        """Compute one signature row per set of 64-bit hashes. An empty set's row is meaningless."""
        hash_sets = [
            hash_set if len(hash_set) else np.zeros(1, np.uint64)
            for hash_set in hash_sets
        ]
        sizes = np.array([len(hash_set) for hash_set in hash_sets])
        hashes = np.concatenate(hash_sets).astype(np.uint32) | 1
        starts = np.cumsum(sizes) - sizes
        multipliers = self._random(self.symbols).astype(np.uint32) | 1
        min_hashes = [
            np.minimum.reduceat(hashes * factor, starts) for factor in multipliers
        ]
        return (
            mix64(np.stack(min_hashes, axis=1).astype(np.uint64)) >> 64 - self.bits
        ).astype(np.uint8)

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Compute one row of 64-bit index keys per signature."""
        codes = self._random(256 * self.symbols).take(
            256 * np.arange(self.symbols) + signatures
        )
        codes = codes.reshape(len(signatures), self.chunks, self.chunk_symbols)
        chunk_hashes = codes.sum(axis=2)
        omissions = combinations(range(self.chunk_symbols), self.chunk_errors)
        return np.hstack(
            [
                chunk_hashes - codes[:, :, list(omitted)].sum(axis=2)
                for omitted in omissions
            ]
        )

    def within_radius(
        self, signatures: np.ndarray, row: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Return the candidate rows whose signatures are within the Hamming radius of `row`."""
        distances = (signatures[candidates] != signatures[row]).sum(
            axis=1, dtype=np.uint16
        )
        return candidates[distances <= self.radius]

    @staticmethod
    def _random(count: int) -> np.ndarray:
        return mix64(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_GAMMA)
