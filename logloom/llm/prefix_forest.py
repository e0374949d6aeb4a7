"""An LSH forest over one shard of vectors (Bawa, Condie and Ganesan, 2005).

Each tree hashes a vector to a bit string, with one bit per random hyperplane through the shard's centroid. A tree is
stored as a sorted array of these hashes, so the vectors that share a prefix with a query form a contiguous range.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from logloom.llm import arrays

DEPTH = 32


@dataclass(frozen=True)
class PrefixForest:
    """An LSH forest with all trees stored in one sorted array.

    Each entry of ``keys`` is a tree index followed by the hash bits, and ``members`` holds the matching vector index.
    """

    ids: np.ndarray
    vectors: np.ndarray
    centre: np.ndarray
    planes: np.ndarray
    keys: np.ndarray
    members: np.ndarray

    @staticmethod
    def grow(
        ids: np.ndarray, vectors: np.ndarray, num_trees: int, seed: int
    ) -> PrefixForest:
        """Build an index over the vectors. The result does not depend on input order."""
        order = np.argsort(ids, kind="stable")
        ids, vectors = ids[order], vectors[order]
        centroid = vectors.mean(axis=0)
        planes = np.random.default_rng(seed).standard_normal(
            (num_trees, vectors.shape[1], DEPTH), np.float32
        )
        keys = _compute_hash_keys(vectors - centroid, planes).ravel()
        order = np.argsort(keys, kind="stable")
        return PrefixForest(
            ids,
            vectors,
            centroid,
            planes,
            keys[order],
            (order % len(ids)).astype(np.int32),
        )

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, recall: float
    ) -> list[np.ndarray]:
        """Return query id, vector id and distance columns with up to ``k`` nearest neighbours per query."""
        norms = np.linalg.norm(self.vectors - self.centre, axis=1)
        norm_range = (norms.min(), norms.max())
        keys = _compute_hash_keys(queries - self.centre, self.planes).T
        results = [
            self._nearest(*query, k, recall, norm_range)
            for query in zip(query_ids, queries, keys)
        ]
        members, distances = (np.concatenate(column) for column in zip(*results))
        return [
            np.repeat(query_ids, [len(neighbours) for neighbours, _ in results]),
            self.ids[members],
            distances,
        ]

    def _nearest(
        self,
        query_id: int,
        query: np.ndarray,
        keys: np.ndarray,
        k: int,
        recall: float,
        norm_range: tuple[float, float],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find a query's neighbours, starting at the longest matching prefix and shortening it bit by bit in all trees.

        The search stops once any vector closer than the current k-th neighbour would have been found with probability
        ``recall`` (Aumüller et al., "PUFFINN", 2019). It therefore adapts to the data, and in the worst case reaches
        the root and scans every vector.
        """
        shifts = np.arange(DEPTH + 1)[:, None]
        starts = np.searchsorted(self.keys, keys >> shifts << shifts)
        ends = np.searchsorted(self.keys, (keys >> shifts) + 1 << shifts)
        visited = self.ids == query_id
        scanned_ranges = (starts[0], starts[0])
        neighbours = np.zeros(0, np.int64)
        distances = np.zeros(0)
        for level in np.flatnonzero(np.diff((ends - starts).sum(axis=1), prepend=0)):
            range_starts = np.append(starts[level], scanned_ranges[1])
            range_ends = np.append(scanned_ranges[0], ends[level])
            scanned_ranges = (starts[level], ends[level])
            is_candidate = np.zeros(len(visited), bool)
            is_candidate[
                self.members[
                    arrays.concat_ranges(range_starts, range_ends - range_starts)
                ]
            ] = True
            new_candidates = np.flatnonzero(is_candidate & ~visited)
            visited |= is_candidate
            diffs = self.vectors[new_candidates] - query
            neighbours = np.append(neighbours, new_candidates)
            distances = np.append(distances, np.sqrt(np.square(diffs).sum(axis=1)))
            if len(neighbours) > k:
                in_top_k = distances <= np.partition(distances, k - 1)[k - 1]
                neighbours = neighbours[in_top_k]
                distances = distances[in_top_k]
            order = np.lexsort((neighbours, distances))[:k]
            neighbours = neighbours[order]
            distances = distances[order]
            if len(neighbours) == k and recall < 1:
                collision_prob = _min_collision_probability(
                    np.linalg.norm(query - self.centre), distances[-1], norm_range
                )
                if (1 - collision_prob ** (DEPTH - level)) ** len(keys) <= 1 - recall:
                    break
        return neighbours, distances


def _compute_hash_keys(centred_vectors: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Return the hash key of each vector, with one row per tree."""
    hashes = [
        np.packbits(centred_vectors @ tree_planes > 0, axis=1).view(">u4").ravel()
        for tree_planes in planes
    ]
    return np.array(hashes, np.int64) + (np.arange(len(planes)) << DEPTH)[:, None]


def _min_collision_probability(
    query_norm: float, radius: float, norm_range: tuple[float, float]
) -> float:
    """Return the minimum probability that a vector within ``radius`` of a query is on its side of a random hyperplane.

    ``query_norm`` is the query's distance from the centroid, and ``norm_range`` bounds that distance for all vectors.
    """
    worst_case_norm = np.clip(np.sqrt(max(query_norm**2 - radius**2, 0.0)), *norm_range)
    if not query_norm * worst_case_norm > 0:
        return 0.0
    cosine = (query_norm**2 + worst_case_norm**2 - radius**2) / (
        2 * query_norm * worst_case_norm
    )
    return 1 - np.arccos(np.clip(cosine, -1, 1)) / np.pi
