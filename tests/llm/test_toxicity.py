"""Tests for k-NN toxicity scoring: index search against brute force, and scores of unseen texts. The insults are made up."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from logloom.llm import tfidf, toxicity
from logloom.llm.block_max import BlockMaxIndex, Shard, SparseVectors
from tests.llm.support import BLANK_TEXTS, make_corpus, random_words
from tests.support import assert_same_rows

LABELS_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["zork", "grue", "snark", "gnöll"]


def to_sparse_vectors(matrix):
    rows, terms = np.nonzero(matrix)
    return SparseVectors(
        terms, matrix[rows, terms], np.searchsorted(rows, np.arange(len(matrix) + 1))
    )


def build_block_max_index(examples, order, block_examples):
    shards = [
        Shard.invert(to_sparse_vectors(examples[shard_rows]))
        for shard_rows in np.array_split(order, 7)
    ]
    return BlockMaxIndex(
        shards, order, np.count_nonzero(examples, axis=0), block_examples
    )


@pytest.mark.parametrize(
    "shares",
    [np.full(40, 0.06), np.geomspace(0.9, 0.002, 60)],
    ids=["even", "common and rare"],
)
@pytest.mark.parametrize("block_examples", [1, 16, 1000])
def test_index_returns_exact_top_k_with_ties_broken_by_earlier_example(
    shares, block_examples
):
    rng = np.random.default_rng(10)
    num_terms = len(shares)
    scales = 2 ** np.log2(1 / shares).round() / 256
    examples, queries = (
        rng.integers(1, 4, (n, num_terms)) * (rng.random((n, num_terms)) < shares)
        for n in (500, 700)
    )
    nearest, scores = build_block_max_index(
        examples * scales, rng.permutation(500), block_examples
    ).search(to_sparse_vectors(queries / 4), 5)
    dot_products = queries / 4 @ (examples * scales).T
    expected = np.argsort(-dot_products, axis=1, kind="stable")[:, :5]
    assert np.array_equal(scores, np.take_along_axis(dot_products, expected, 1))
    assert np.array_equal(nearest[scores > 0], expected[scores > 0])


def test_non_essential_posting_list_is_skipped_but_contributes_to_scores(monkeypatch):
    examples = np.column_stack([np.full(800, 0.25), np.tile(np.eye(100), (8, 1))])
    index = build_block_max_index(examples, np.arange(800), 16)
    traversed_terms = []
    original_walk = index.walk
    monkeypatch.setattr(
        index,
        "walk",
        lambda queries: traversed_terms.extend(queries.terms) or original_walk(queries),
    )
    nearest, scores = index.search(to_sparse_vectors(examples[[30]]), 5)
    assert (
        nearest.tolist() == [[30, 130, 230, 330, 430]]
        and (scores == 1.0625).all()
        and traversed_terms == [31]
    )


def assert_evidence_matches_top_cosines(model, rows, example_ids, scored_by_id):
    """Assert that each text's evidence matches its top examples by brute-force cosine similarity over all terms."""
    term_counts = [Counter((text or "").lower().split()) for _, text in rows]
    doc_freqs = Counter(word for counts in term_counts for word in counts)
    term_boosts = dict(
        zip(model.jury.value.stressed.tolist(), model.jury.value.emphases[:, -1])
    )
    vocabulary = {
        word: (column, term)
        for column, (word, term) in enumerate(
            zip(doc_freqs, tfidf.count_terms([*doc_freqs])[0])
        )
    }
    vectors = np.zeros((len(rows), len(doc_freqs)))
    for vector, counts in zip(vectors, term_counts):
        for word, count in counts.items():
            (column, term), idf = vocabulary[word], 1 + math.log(
                (1 + len(rows)) / (1 + doc_freqs[word])
            )
            vector[column] = (1 + math.log(count)) * idf * term_boosts.get(term, 1)
        vector /= np.linalg.norm(vector) or 1
    for (doc_id, _), cosines in zip(rows, vectors @ vectors[example_ids].T):
        top_indices = [
            i for i in np.argsort(-cosines.round(12), kind="stable")[:15] if cosines[i]
        ]
        expected = [(example_ids[i], pytest.approx(cosines[i])) for i in top_indices]
        assert [
            (vote.example_id, vote.similarity) for vote in scored_by_id[doc_id].evidence
        ] == expected


@pytest.mark.parametrize("max_listed", [500_000, 20])
def test_unseen_texts_are_scored_by_nearest_examples(spark, max_listed):
    rng = random.Random(11)
    texts = [
        " ".join(random_words(rng, 40) + rng.choices(INSULTS, k=3 * (n % 5 == 0)))
        for n in range(400)
    ]
    texts += [*BLANK_TEXTS, "ba ke " * 200_000 + "ZORK GRUE SNARK"]
    rows = [*enumerate(texts), (None, texts[395]), (395, texts[395])]
    labels = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (0, 1),
        (301, None),
        (None, 1),
        (9999, 1),
        (400, 0),
    ]
    documents_df = make_corpus(spark, rows)
    model = toxicity.train(
        documents_df,
        make_corpus(spark, labels, LABELS_SCHEMA),
        toxicity.ToxicityConfig(max_listed=max_listed),
    )
    assert (model.rare_terms is None) == (max_listed > 20)
    scored = toxicity.score(documents_df, model).collect()
    by_id = {row.doc_id: row for row in scored}
    assert len(scored) == len(rows) and by_id[None][1:] == by_id[395][1:]
    assert all(
        by_id[n].score > 0.5 if n % 5 == 0 else by_id[n].score < 0.05
        for n in range(300, 400)
    )
    assert (
        all(
            0 < by_id[n].score < 0.05 and not by_id[n].evidence for n in (400, 401, 402)
        )
        and by_id[403].score > 0.5
    )
    assert all(vote.toxic for vote in by_id[395].evidence)
    assert_evidence_matches_top_cosines(model, rows, range(300), by_id)


@pytest.mark.parametrize("max_listed", [500_000, 20])
def test_duplicate_of_example_gets_its_label_without_discriminative_terms(
    spark, max_listed
):
    rng = random.Random(13)
    texts = [
        " ".join(random_words(rng, 40) + INSULTS * (n % 5 == 0) + ["wumpus"] * (n == 1))
        for n in range(120)
    ]
    texts[98:100] = texts[2], texts[2] + " ba"
    rows = list(enumerate([*texts, texts[1], " ".join(texts[0].split()[:40])]))
    labels_df = make_corpus(
        spark, [(n, int(n % 5 == 0 or n == 1)) for n in range(100)], LABELS_SCHEMA
    )
    model = toxicity.train(
        make_corpus(spark, rows),
        labels_df,
        toxicity.ToxicityConfig(max_listed=max_listed),
    )
    by_id = {
        row.doc_id: row
        for row in toxicity.score(make_corpus(spark, rows), model).collect()
    }
    assert by_id[1].score > 0.5 and by_id[120].score > 0.5 > by_id[121].score
    assert [vote.example_id for vote in by_id[98].evidence[:3]] == [2, 98, 99]
    discriminative_terms = model.jury.value.stressed[
        model.jury.value.emphases[:, -1] > 1
    ]
    assert (
        set(tfidf.count_terms(INSULTS)[0]) <= set(discriminative_terms)
        and model.jury.value.emphases.min() > 0
    )
    assert_evidence_matches_top_cosines(model, rows, range(100), by_id)


@pytest.mark.parametrize(
    ("bounds", "examples"), [({"max_examples": 7}, 7), ({"max_postings": 38}, 12)]
)
def test_training_samples_whole_rows_within_example_and_posting_limits(
    spark, bounds, examples
):
    documents_df = make_corpus(spark, [(n, f"ba ke own{n}") for n in range(40)] * 2)
    labels_df = make_corpus(spark, [(n, n % 2) for n in range(40)], LABELS_SCHEMA)
    assert (
        len(
            toxicity.train(
                documents_df, labels_df, toxicity.ToxicityConfig(**bounds)
            ).jury.value.labels
        )
        == examples
    )


def test_terms_over_limit_stay_in_dataframe_unless_requested(spark):
    documents_df, (terms, *_) = make_corpus(
        spark, enumerate(["a b c d", "a b c", "a a", None])
    ), tfidf.count_terms(["c d"])
    frequencies, rare_terms_df = tfidf.count_document_frequencies(
        documents_df, 2, spark.createDataFrame(zip(terms.tolist()), "term bigint")
    )
    assert (
        frequencies.documents,
        sorted(frequencies.holders),
        rare_terms_df.count(),
    ) == (4, [1, 2, 3], 2)


def test_scores_are_zero_without_training_examples(spark):
    model = toxicity.train(
        make_corpus(spark, []), make_corpus(spark, [], LABELS_SCHEMA)
    )
    assert_same_rows(
        toxicity.score(make_corpus(spark, [(1, "zork"), (2, None)]), model),
        [(1, 0.0, []), (2, 0.0, [])],
    )
    assert toxicity.score(make_corpus(spark, []), model).collect() == []
