"""Exact Jaccard comparison of sets that share a key, robust to heavily skewed keys.

Sets are grouped by their most frequent key into *blocks* of bounded size. A *tile* is a pair of blocks that share a
key, or a block paired with itself. Tasks compare tiles by matrix multiplication and emit a spanning forest and a count
per set. Pairs are never materialized as rows, task size is independent of group size, and each pair is compared once.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm import arrays, components, corpus
from logloom.llm.batches import map_batches
from logloom.operators.skew import lookup_join
from logloom.storage import ScratchDirectory

BLOCK_SETS = 512
_GRAMS_PER_SET = 512
_GRAMS_PER_STRIP = 4096


def threshold_to_fraction(threshold: float) -> Fraction:
    """Convert a threshold to the exact fraction of its decimal form, so that pairs exactly at the threshold match."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(10_000)


def is_similar(overlap, total_size, threshold: Fraction):
    """Check whether sets with this overlap and sum of sizes meet the Jaccard threshold. Accepts columns or arrays."""
    return (
        overlap * (threshold.numerator + threshold.denominator)
        >= total_size * threshold.numerator
    )


def assign_blocks(
    items: DataFrame, scratch: ScratchDirectory, sets_per_block: int = BLOCK_SETS
) -> DataFrame:
    """Return the ``block`` and shared ``keys`` of each ``item`` that has a key in common with another item.

    ``size`` is the size of the item's set; large sets take up several slots in a block. Duplicate rows are allowed.
    """
    item_keys = items.select("item", "size", F.explode("keys").alias("key"))
    key_stats = item_keys.groupBy("key").agg(
        F.count("*").alias("crowd"), (F.min("item") < F.max("item")).alias("shared")
    )
    shared_keys = item_keys.join(
        corpus.prepare_join_side(key_stats.filter("shared").drop("shared"), store=True),
        "key",
    )
    assignments = shared_keys.groupBy("item").agg(
        F.max(F.struct("crowd", "key"))["key"].alias("home"),
        F.collect_set("key").alias("keys"),
        F.greatest(F.max("size") / _GRAMS_PER_SET, F.lit(1.0)).alias("room"),
    )
    assignments = scratch.keep(assignments)
    salt_counts = (
        assignments.groupBy("home")
        .agg(F.ceil(F.sum("room") / sets_per_block).alias("parts"))
        .filter("parts > 1")
    )
    block_id = F.xxhash64("home", F.pmod(F.xxhash64("item"), F.col("parts")))
    return lookup_join(assignments, salt_counts, "home").select(
        "item", "keys", block_id.alias("block")
    )


def compare_blocks(
    assignments: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Compare all tiles and return each matched ``item``, a ``neighbour`` in its component and a partial ``links`` sum.

    ``sets`` has each item's distinct ``grams``, its ``size`` (including n-grams pruned because they match nothing)
    and its ``weight``. Summed over an item's rows, ``links`` is the total weight of all other items that it matches.
    """
    block_keys = assignments.select(F.explode("keys").alias("key"), "block").distinct()
    block_pairs = (
        block_keys.toDF("key", "left")
        .join(block_keys.toDF("key", "right"), "key")
        .filter("left < right")
    )
    tiles = (
        block_pairs.select("left", "right")
        .union(assignments.select("block", "block"))
        .distinct()
    )
    members = F.collect_list(F.struct("item", "size", "weight", "grams"))
    blocks = (
        sets.join(assignments.select("item", "block"), "item")
        .groupBy("block")
        .agg(members)
    )
    with_left = lookup_join(tiles, blocks.toDF("left", "left_sets"), "left", "inner")
    with_both = lookup_join(
        with_left, blocks.toDF("right", "right_sets"), "right", "inner"
    )
    compare_batch = partial(_compare_tiles, threshold=threshold)
    return map_batches(
        with_both.select("left_sets", "right_sets"),
        compare_batch,
        "item bigint, neighbour bigint, links bigint",
    )


class _Blocks:
    """An Arrow column of blocks, flattened into NumPy arrays."""

    def __init__(self, column: pa.ListArray) -> None:
        *scalar_fields, grams = column.flatten().flatten()
        self.items, self.sizes, self.weights = (
            field.to_numpy().astype(np.int64) for field in scalar_fields
        )
        self.bounds = arrays.lengths_to_offsets(column.value_lengths().to_numpy())
        self._grams, self._offsets = arrays.from_list_array(grams)
        self._owners = arrays.parent_indices(self._offsets)

    def postings(self, block_index: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a block's n-grams, the block-local index of the set containing each one, and the set sizes."""
        start, end = self.bounds[block_index : block_index + 2]
        span = slice(self._offsets[start], self._offsets[end])
        return self._grams[span], self._owners[span] - start, self.sizes[start:end]


def _build_incidence_matrix(
    gram_chunk: np.ndarray,
    grams: np.ndarray,
    set_indices: np.ndarray,
    sizes: np.ndarray,
) -> np.ndarray:
    matrix = np.zeros((len(sizes), len(gram_chunk)), np.float32)
    found, columns = arrays.find(gram_chunk, grams)
    matrix[set_indices[found], columns] = 1
    return matrix


def _find_similar_pairs(left: tuple, right: tuple, threshold: Fraction) -> np.ndarray:
    """Return a mask of the similar pairs between two blocks. Overlaps are summed over chunks of the shared n-grams."""
    shared_grams = np.intersect1d(left[0], right[0])
    overlaps = np.zeros((len(left[2]), len(right[2])), np.int64)
    for start in range(0, len(shared_grams), _GRAMS_PER_STRIP):
        chunk = shared_grams[start : start + _GRAMS_PER_STRIP]
        overlaps += (
            _build_incidence_matrix(chunk, *left)
            @ _build_incidence_matrix(chunk, *right).T
        ).astype(np.int64)
    return is_similar(overlaps, left[2][:, None] + right[2], threshold)


def _compare_tiles(batch: pa.RecordBatch, threshold: Fraction) -> list:
    left = _Blocks(batch["left_sets"])
    right = _Blocks(batch["right_sets"])
    pairs = []
    for tile in range(len(batch)):
        similar = _find_similar_pairs(
            left.postings(tile), right.postings(tile), threshold
        )
        tile_offsets = left.bounds[tile], right.bounds[tile]
        is_diagonal = left.items[tile_offsets[0]] == right.items[tile_offsets[1]]
        pairs.append(
            np.argwhere(np.triu(similar, 1) if is_diagonal else similar) + tile_offsets
        )
    left_indices, right_indices = np.concatenate(pairs).T
    items, component_ids = components.contract_edges(
        left.items[left_indices], right.items[right_indices]
    )
    link_weights = np.zeros(len(items), np.int64)
    np.add.at(
        link_weights,
        np.searchsorted(items, left.items[left_indices]),
        right.weights[right_indices],
    )
    np.add.at(
        link_weights,
        np.searchsorted(items, right.items[right_indices]),
        left.weights[left_indices],
    )
    return [items, component_ids, link_weights]
