"""Tests for nearest-neighbour search with the hash-prefix forest, checked against brute-force k-NN."""

from __future__ import annotations

import math

import numpy as np
import pytest

from logloom.llm import neighbours
from tests.llm.support import make_corpus
from tests.support import assert_same_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_knn(vectors, query_id, k=10):
    distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
    ranked_ids = [
        vec_id
        for vec_id in np.argsort(distances, kind="stable").tolist()
        if vec_id != query_id
    ]
    return [
        (query_id, rank, vec_id, float(distances[vec_id]))
        for rank, vec_id in enumerate(ranked_ids[:k], 1)
    ]


@pytest.mark.parametrize("spread", ["no structure", "clusters far from the origin"])
def test_recall_across_multiple_shards(spark, spread):
    rng = np.random.default_rng(9)
    vectors = rng.standard_normal((3000, 24))
    if spread != "no structure":
        vectors = (
            100
            + rng.standard_normal((30, 24)).repeat(100, axis=0) * 5
            + vectors * rng.random((3000, 1))
        )
    vectors[::3] = vectors[0]
    vectors_df = make_corpus(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    index = neighbours.build_index(vectors_df, shard_bytes=1 << 20)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    assert index.shards > 1
    expected = [
        row
        for query_id in range(0, 3000, 20)
        for row in brute_force_knn(vectors, query_id)
    ]
    actual_pairs = {
        (row.query_id, row.vec_id)
        for row in neighbours.search(index, queries_df, block_queries=60).collect()
    }
    assert len(actual_pairs) == len(expected)
    assert (
        np.mean(
            [
                (query_id, vec_id) in actual_pairs
                for query_id, _, vec_id, _ in expected
                if query_id % 3
            ]
        )
        >= 0.95
    )
    assert_same_rows(neighbours.search(index, queries_df, recall=1), expected)


def test_handles_invalid_vectors_ties_and_duplicates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (3, [1.0, 1.0]),
        (3, [1.0, 1.0]),
        (2, [1.0, -1.0]),
        (4, [1.0, 0.0, 0.0]),
    ]
    vectors_df = make_corpus(
        spark,
        [*enumerate(invalid_vectors, 10), *valid_rows, (None, [1.0, 0.0])],
        VECTORS_SCHEMA,
    )
    neighbours_df = neighbours.search(
        neighbours.build_index(vectors_df), vectors_df.filter("vec_id != 2")
    )
    assert_same_rows(
        neighbours_df, [(1, 1, 2, 1.0), (1, 2, 3, 1.0), (3, 1, 1, 1.0), (3, 2, 2, 2.0)]
    )
    assert (
        neighbours.search(
            neighbours.build_index(make_corpus(spark, [], VECTORS_SCHEMA)), vectors_df
        ).collect()
        == []
    )
