"""Exact top-k sparse dot product search using a block-max inverted index and MaxScore (Chakrabarti et al., 2011).

Examples are partitioned into blocks, and each long posting list stores its maximum weight per block. A query traverses
its posting lists in descending order of priority. The block maxima of the remaining lists give an upper bound on the
score each block can still gain, which progressively prunes candidates. Once few candidates remain, their scores are
completed from a forward index, so the longest posting lists are never read. Weights must be non-negative.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa

from logloom.llm import arrays

BLOCK_EXAMPLES = 128

# A posting list is long if it covers more than 1/N of the examples. Short lists are always traversed, so they need no
# block maxima.
_LONG_LIST_RATIO = 64

# A query's initial budget for long lists is one posting per N examples. Each retry multiplies the budget by N.
_BUDGET_GROWTH_FACTOR = 8

# Queries are searched in batches. The batch size shrinks as the per-query budget grows.
_QUERIES_AT_ONCE, _ENTRIES_AT_ONCE = 16, 1 << 21

# Equal scores can differ by floating-point summation error, so they are rounded to this many decimal places before
# comparison. Upper bounds have lower precision and need a wider margin.
_DIGITS = 12
_SLACK, _ROUNDING_MARGIN = 10.0**-_DIGITS, 1.001


@dataclass(frozen=True)
class SparseVectors:
    """Sparse vectors stored as ragged lists of term IDs (``terms``) and their ``weights``."""

    terms: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def only(self, mask: np.ndarray) -> SparseVectors:
        """Return the vectors with only the entries selected by ``mask``."""
        indices = np.flatnonzero(mask)
        return SparseVectors(
            self.terms[indices],
            self.weights[indices],
            np.searchsorted(indices, self.offsets),
        )


@dataclass(frozen=True)
class Shard:
    """An inverted index over a subset of the examples.

    ``examples`` is the example count, and ``sizes`` holds the posting list length for each of the ``terms``.
    Postings are stored in ``seats`` (the example's position within the shard) and ``weights``.
    """

    examples: int
    terms: np.ndarray
    sizes: np.ndarray
    seats: np.ndarray
    weights: np.ndarray

    @classmethod
    def invert(cls, vectors: SparseVectors) -> Shard:
        """Build a shard from example vectors."""
        order = np.argsort(vectors.terms, kind="stable")
        positions = arrays.parent_indices(vectors.offsets)
        terms, sizes = np.unique(vectors.terms, return_counts=True)
        return cls(
            len(vectors.offsets) - 1,
            terms,
            sizes,
            positions[order],
            vectors.weights[order],
        )


def _allocate_entries(count: int, num_keys: int) -> np.ndarray:
    return np.empty(
        count, [("key", np.min_scalar_type(num_keys)), ("weight", np.float32)]
    )


class _RaggedLists:
    """Ragged lists of entries, backed by an Arrow binary array so that any subset can be gathered at memcpy speed."""

    def __init__(self, entries: np.ndarray, sizes: np.ndarray) -> None:
        self._type = entries.dtype
        self._starts = arrays.lengths_to_offsets(sizes)
        self._starts *= entries.itemsize
        buffers = [
            None,
            pa.py_buffer(self._starts),
            pa.py_buffer(entries.view(np.uint8)),
        ]
        self._values = pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers)

    def sizes(self, indices: np.ndarray) -> np.ndarray:
        """Return the sizes of the lists at ``indices``."""
        return (
            self._starts[1:].take(indices) - self._starts.take(indices)
        ) // self._type.itemsize

    def read(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated entries and the sizes of the lists at ``indices``."""
        sizes = self.sizes(indices)
        return (
            np.frombuffer(
                self._values.take(indices).buffers()[2] or b"", self._type, sizes.sum()
            ),
            sizes,
        )


class BlockMaxIndex:
    """A block-max inverted index built from shards.

    ``example_ids`` lists the examples in shard order, and ``doc_freqs`` holds the number of examples containing each
    term. Shards are read one at a time. Upper bounds are tighter when neighbouring examples have similar weights.
    """

    def __init__(
        self,
        shards: Iterable[Shard],
        example_ids: np.ndarray,
        doc_freqs: np.ndarray,
        block_size: int = BLOCK_EXAMPLES,
    ) -> None:
        self._numbers = example_ids
        self._shape = (len(example_ids) // block_size + 1, block_size)
        long_terms = np.flatnonzero(doc_freqs > len(example_ids) // _LONG_LIST_RATIO)
        self._rows = np.full(len(doc_freqs), -1, np.int32)
        self._rows[long_terms] = np.arange(len(long_terms))
        self._maxima = np.zeros((len(long_terms), self._shape[0]), np.float32)
        postings = _allocate_entries(doc_freqs.sum(), len(example_ids))
        forward_index = _allocate_entries(doc_freqs[long_terms].sum(), len(long_terms))
        write_offsets = np.cumsum(doc_freqs, dtype=doc_freqs.dtype) - doc_freqs
        long_term_counts = np.zeros(np.prod(self._shape), np.int64)
        shard_offset = 0
        for shard in shards:
            write_indices = arrays.concat_ranges(
                write_offsets[shard.terms], shard.sizes
            )
            positions = shard.seats.astype(np.int32) + shard_offset
            postings["key"][write_indices], postings["weight"][write_indices] = (
                positions,
                shard.weights,
            )
            write_offsets[shard.terms] += shard.sizes
            rows = self._rows[shard.terms].repeat(shard.sizes)
            long_indices = np.flatnonzero(rows >= 0)
            long_indices = long_indices[
                np.argsort(shard.seats[long_indices], kind="stable")
            ]
            entries = forward_index[long_term_counts.sum() :][: len(long_indices)]
            entries["key"], entries["weight"] = (
                rows[long_indices],
                shard.weights[long_indices],
            )
            flat_indices = (
                rows[long_indices].astype(np.int64) * self._shape[0]
                + positions[long_indices] // block_size
            )
            np.maximum.at(self._maxima.ravel(), flat_indices, entries["weight"])
            long_term_counts += np.bincount(
                positions[long_indices], minlength=len(long_term_counts)
            )
            shard_offset += shard.examples
        self._postings = _RaggedLists(postings, doc_freqs)
        self._long_terms = _RaggedLists(forward_index, long_term_counts)
        self._rewards = np.append(
            self._maxima.sum(axis=1) / doc_freqs[long_terms], np.inf
        )

    def search(self, queries: SparseVectors, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs and scores of the top ``k`` examples for each query, breaking ties by lowest ID.

        If fewer than ``k`` examples share a term with the query, the remaining scores are 0.
        """
        rows = self._rows[queries.terms]
        term_query_ids = arrays.parent_indices(queries.offsets)
        priorities = (queries.weights * self._rewards[rows]).astype(np.float32)
        # Positive floats sort like their bit patterns, so one integer key sorts by query, then by descending priority.
        order = np.argsort(
            (term_query_ids << 32) - priorities.view(np.int32), kind="stable"
        )
        terms = queries.terms[order]
        weights = queries.weights[order]
        cumulative_cost = arrays.lengths_to_offsets(
            self._postings.sizes(terms) * (rows[order] >= 0)
        )
        cumulative_cost = (
            cumulative_cost[1:] - cumulative_cost[queries.offsets[term_query_ids]]
        )

        sizes = np.diff(queries.offsets)
        budget = len(self._numbers) // _BUDGET_GROWTH_FACTOR + 1
        is_pending, (top_ids, top_scores) = sizes > 0, (
            np.zeros((len(sizes), k), dtype) for dtype in (np.int64, float)
        )
        while len(pending_ids := np.flatnonzero(is_pending)):
            batch_size = np.clip(
                _ENTRIES_AT_ONCE // (budget * _BUDGET_GROWTH_FACTOR),
                1,
                _QUERIES_AT_ONCE,
            )
            for batch_ids in np.split(
                pending_ids, range(batch_size, len(pending_ids), batch_size)
            ):
                term_indices = arrays.concat_ranges(
                    queries.offsets[batch_ids], sizes[batch_ids]
                )
                batch = SparseVectors(
                    terms[term_indices],
                    weights[term_indices],
                    arrays.lengths_to_offsets(sizes[batch_ids]),
                )
                is_pending[batch_ids], query_indices, positions, scores = (
                    self._contenders(
                        batch, cumulative_cost[term_indices] <= budget, budget, k
                    )
                )
                example_ids = self._numbers[positions]
                scores = scores.round(_DIGITS)
                ranked = np.lexsort((example_ids, -scores, query_indices))
                ranks = np.arange(len(ranked)) - np.searchsorted(
                    query_indices, query_indices
                )
                ranked = ranked[ranks < k]
                output_indices = (batch_ids[query_indices[ranks < k]], ranks[ranks < k])
                top_ids[output_indices], top_scores[output_indices] = (
                    example_ids[ranked],
                    scores[ranked],
                )
            budget *= _BUDGET_GROWTH_FACTOR
        return top_ids, top_scores

    def walk(self, queries: SparseVectors) -> np.ndarray:
        """Traverse each query's posting lists and return scores indexed by query, block and position in the block."""
        postings, sizes = self._postings.read(queries.terms)
        products = queries.weights.repeat(sizes)
        scores = np.zeros((len(queries.offsets) - 1, *self._shape))
        products *= postings["weight"]
        for query_scores, (start, end) in zip(
            scores, pairwise(arrays.lengths_to_offsets(sizes)[queries.offsets])
        ):
            np.add.at(
                query_scores.ravel(),
                postings["key"][start:end].astype(np.intp),
                products[start:end],
            )
        return scores

    def _contenders(
        self, queries: SparseVectors, traverse_mask: np.ndarray, budget: int, k: int
    ) -> tuple[np.ndarray, ...]:
        """Find and score the top-k candidates for each query.

        Returns a mask of the queries to retry with a larger budget and, for the other queries, the query index,
        example position and score of each candidate. The candidates are a superset of the top ``k``.
        """
        scores = self.walk(queries.only(traverse_mask))
        remaining = queries.only(~traverse_mask)
        rows = self._rows[remaining.terms]
        block_max_scores = scores.max(axis=2)
        query_slices = starmap(slice, pairwise(remaining.offsets))
        upper_bounds = np.array(
            [
                remaining.weights[span].astype(np.float32) @ self._maxima[rows[span]]
                for span in query_slices
            ]
        )
        thresholds = (
            np.sort(block_max_scores)[:, -k]
            if self._shape[0] >= k
            else np.zeros(len(block_max_scores))
        )
        min_scores = (
            np.maximum(thresholds - _SLACK, _SLACK)[:, None]
            - upper_bounds * _ROUNDING_MARGIN
        )
        query_indices, blocks = np.nonzero(block_max_scores >= min_scores)
        candidates = np.flatnonzero(
            scores[query_indices, blocks] >= min_scores[query_indices, blocks, None]
        )
        pair_indices, positions = np.divmod(candidates, self._shape[1])
        query_indices = query_indices[pair_indices]
        positions = positions + blocks[pair_indices] * self._shape[1]

        has_remaining = np.diff(remaining.offsets) > 0
        needs_retry = has_remaining & (
            np.bincount(
                query_indices, self._long_terms.sizes(positions), len(block_max_scores)
            )
            > budget * _BUDGET_GROWTH_FACTOR
        )
        query_indices, positions = (
            query_indices[~needs_retry[query_indices]],
            positions[~needs_retry[query_indices]],
        )
        totals = scores.reshape(len(block_max_scores), -1)[query_indices, positions]
        incomplete = np.flatnonzero(has_remaining[query_indices])
        dense_weights = np.zeros((len(block_max_scores), len(self._maxima)))
        dense_weights[arrays.parent_indices(remaining.offsets), rows] = (
            remaining.weights
        )
        entries, sizes = self._long_terms.read(positions[incomplete])
        products = (
            dense_weights.take(
                (query_indices[incomplete] * dense_weights.shape[1]).repeat(sizes)
                + entries["key"]
            )
            * entries["weight"]
        )
        totals[incomplete] += arrays.sum_per_list(
            products, arrays.lengths_to_offsets(sizes)
        )
        return (
            needs_retry,
            query_indices[totals > 0],
            positions[totals > 0],
            totals[totals > 0],
        )
