"""MinHash signatures and LSH banding tuned for a target recall."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from logloom.llm import arrays

_PERMUTATIONS, _BAND_FACTORS = 3, 4


@dataclass(frozen=True)
class Banding:
    """LSH banding of a signature of ``bands * rows`` MinHash values. Two sets collide if any band matches in full."""

    bands: int
    rows: int

    def collision_chance(self, similarity: float) -> float:
        """Return the collision probability of two sets with the given Jaccard similarity."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def keys(self, ngram_hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one row of band keys for each list of hashes. Every list must be non-empty."""
        num_hashes = self.bands * self.rows
        hashes32 = ngram_hashes.astype(np.uint32)
        permuted = np.empty(len(ngram_hashes), np.uint32)
        signatures = np.empty((len(offsets) - 1, num_hashes), np.int64)
        for column, multiplier in enumerate(
            arrays.hash_multipliers(num_hashes, _PERMUTATIONS).astype(np.uint32)
        ):
            signatures[:, column] = np.minimum.reduceat(
                np.multiply(hashes32, multiplier, out=permuted), offsets[:-1]
            )
        signatures *= arrays.hash_multipliers(num_hashes, _BAND_FACTORS)
        return signatures.reshape(-1, self.bands, self.rows).sum(axis=2)


def tune_banding(threshold: float, recall: float, max_hashes: int = 48) -> Banding:
    """Return the most selective banding whose collision probability at ``threshold`` is at least ``recall``."""
    for rows in range(max_hashes, 0, -1):
        for bands in range(1, max_hashes // rows + 1):
            if Banding(bands, rows).collision_chance(threshold) >= recall:
                return Banding(bands, rows)
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {threshold}"
    )
