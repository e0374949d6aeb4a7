"""Tests for the Jaccard similarity join, checked against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import permutations

import pytest

from logloom.llm import components, jaccard_join
from logloom.storage import ScratchDirectory
from tests.llm.support import (
    BLANK_TEXTS,
    make_corpus,
    apply_random_edits,
    reference_connected_components,
    random_words,
    shingle_set,
)
from tests.support import assert_same_rows


def make_edge_case_rows():
    """Build a large near-duplicate cluster, templated pages, an edit chain, pairs at the threshold and edge-case texts."""
    rng = random.Random(1)
    base = random_words(rng, 90)
    template = random_words(rng, 80)
    long_doc = random_words(rng, 20_000)
    chain = [random_words(rng, 120)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    unique_words = [f"w{i}" for i in range(14)]
    texts = [
        apply_random_edits(rng, base, rng.randint(0, 3)) for _ in range(150)
    ] + chain
    texts += [
        template + [f"own{n}-{k}" for k in range(n % 4 * 4 + 1)] for n in range(60)
    ]
    texts += [
        long_doc,
        apply_random_edits(rng, long_doc, 50),
        unique_words,
        unique_words[:12],
        unique_words[:11],
        unique_words[:10],
    ]
    texts += [random_words(rng, rng.randint(1, 60)) for _ in range(40)]
    texts = [
        *map(" ".join, texts),
        *BLANK_TEXTS * 2,
        "A b",
        "a\vB ",
        "a b a",
        "É x",
        "é x",
        "a\xa0b",
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts, -20))
    return [*rows, (2**63 - 1, " ".join(base)), (None, " ".join(base)), *rows[:3]]


def brute_force_jaccard_join(rows, width, threshold):
    shingles = [shingle_set(text, width) for _, text in rows]
    valid_indices = [
        i for i, (doc_id, _) in enumerate(rows) if doc_id is not None and shingles[i]
    ]
    overlaps = (
        (a, b, len(shingles[a] & shingles[b]))
        for a, b in permutations(valid_indices, 2)
    )
    edges = [
        (a, b)
        for a, b, overlap in overlaps
        if overlap
        and overlap >= threshold * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]
    component_ids = reference_connected_components(
        dict(rows), [(rows[a][0], rows[b][0]) for a, b in edges]
    )
    return [
        (doc_id, len(shingles[i]), component_ids[doc_id], sum(a == i for a, _ in edges))
        for i, (doc_id, _) in enumerate(rows)
    ]


@pytest.mark.parametrize(
    ("width", "threshold", "division"),
    [
        (3, "0.9", {}),
        (5, "0.8", {"pivots": (2, 4), "block_sets": 7}),
        (1, "0.5", {"pivots": (1000,)}),
    ],
)
def test_groups_and_edge_counts_match_brute_force(spark, width, threshold, division):
    rows = make_edge_case_rows()
    groups_df = jaccard_join.find_jaccard_groups(
        make_corpus(spark, rows), width, float(threshold), **division
    )
    assert_same_rows(
        groups_df, brute_force_jaccard_join(rows, width, Fraction(threshold))
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(
    spark, no_broadcast
):
    words = random_words(random.Random(2), 100)
    text = " ".join(words)
    near_duplicate = " ".join(words[1:])
    documents_df = make_corpus(
        spark,
        [
            (2, text),
            (1, near_duplicate),
            (1, near_duplicate),
            (3, None),
            (4, ""),
            (None, text),
            (5, "other"),
        ],
    )
    deduplicated_df = jaccard_join.drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [(1, near_duplicate), (3, None), (4, ""), (None, text), (5, "other")],
    )


def test_handles_empty_corpus_and_rejects_zero_threshold(spark):
    assert jaccard_join.find_jaccard_groups(make_corpus(spark, [])).collect() == []
    with pytest.raises(ValueError, match="threshold"):
        jaccard_join.find_jaccard_groups(make_corpus(spark, []), threshold=0)


def test_connected_components_are_independent_of_edge_partitioning(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(-40, 40), rng.randrange(-40, 40)) for _ in range(50)] + [
        (99, n) for n in range(60, 90)
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    edges_df = make_corpus(spark, edges, "a bigint, b bigint").select("a", "b")
    for edges_per_partition in (30, 1000):
        components_df = components.connected_components(
            edges_df, ScratchDirectory(spark), edges_per_partition
        )
        assert_same_rows(
            components_df,
            [
                (node, component_id)
                for node, component_id in expected.items()
                if node != component_id
            ],
        )
