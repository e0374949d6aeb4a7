"""Tests for importance weights and sampling against a pure-Python reference that featurizes whole texts."""

from __future__ import annotations

import hashlib
import math
import random
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from logloom.llm import queries, resampling
from logloom.llm.resampling import HashedNgramFeatures
from logloom.storage import ScratchDirectory
from tests.llm.support import (
    BLANK_TEXTS,
    CONFLICTING_COLUMNS,
    ascii_words,
    make_corpus,
    random_words,
)
from tests.support import assert_same_rows, collect_sorted_rows


def hash_ngrams(text, features):
    words = ascii_words(text)
    ngram_sizes = range(1, features.max_words + 1)
    ngrams = [
        words[start : start + n]
        for n in ngram_sizes
        for start in range(len(words) - n + 1)
    ]
    return [zlib.crc32(" ".join(ngram).encode()) % features.buckets for ngram in ngrams]


def expected_rows(rows, target_texts, features, percent, seed, min_words=20):
    """Return the expected ID, feature count, weight, score and rank of each row."""
    doc_buckets = [hash_ngrams(text, features) for _, text in rows]
    source_counts = Counter(bucket for buckets in doc_buckets for bucket in buckets)
    target_counts = Counter(
        bucket for text in target_texts for bucket in hash_ngrams(text, features)
    )
    source_total = source_counts.total() + features.buckets
    target_total = target_counts.total() + features.buckets
    ratios = {
        bucket: (target_counts[bucket] + 1)
        * source_total
        / ((source_counts[bucket] + 1) * target_total)
        for bucket in source_counts
    }
    log_ratios = {
        bucket: math.floor(1000 * math.log(ratio)) for bucket, ratio in ratios.items()
    }
    result, eligible = [], []
    for (doc_id, text), buckets in zip(rows, doc_buckets):
        weight = sum(map(log_ratios.get, buckets)) // max(len(buckets), 1)
        id_hash = int(
            hashlib.sha256(
                f"{seed}:{'' if doc_id is None else doc_id}".encode()
            ).hexdigest()[:8],
            16,
        )
        score = weight + math.floor(
            -1000 * math.log(-math.log((id_hash + 0.5) / 2**32))
        )
        result.append([doc_id, len(buckets), weight, score, None])
        eligible += result[-1:] * (len(ascii_words(text)) >= min_words)
    eligible.sort(key=lambda row: (-row[3], -math.inf if row[0] is None else row[0]))
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], 1):
        row[4] = rank
    return result


@pytest.fixture(scope="module")
def odd_rows():
    rng = random.Random(5)
    lines = [
        " ".join(random_words(rng, size)) for size in (0, 1, 1, 2, 3, 4, 5, 9, 30)
    ] + ["--", "\xc9t\xe9 \u0130X\r"]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 12))) for _ in range(150)]
    rows = list(
        enumerate(
            [
                *texts,
                *BLANK_TEXTS,
                " ".join(random_words(rng, 60_000)) + "\nba" * 20_000,
            ],
            -5,
        )
    )
    return [*rows, *rows[:40], (None, texts[7]), (3, texts[9])]


@pytest.mark.parametrize("max_words", [1, 2, 4])
def test_weights_and_ranks_match_whole_text_reference(
    spark, odd_rows, no_broadcast, max_words
):
    target_texts = [odd_rows[0][1], odd_rows[1][1], odd_rows[1][1], None, "zz\nba"]
    features = HashedNgramFeatures(max_words, 500)
    weights_df = resampling.compute_importance_weights(
        make_corpus(spark, odd_rows),
        make_corpus(spark, zip(target_texts), "text string"),
        features,
    )
    sampled_df = resampling.sample_by_weight(
        weights_df, percent=70, seed=3, min_words=5
    )
    assert_same_rows(
        sampled_df.drop("n_words"),
        expected_rows(odd_rows, target_texts, features, 70, 3, min_words=5),
    )


def test_duplicate_lines_are_featurized_once(spark):
    documents_df = make_corpus(
        spark,
        [
            (doc_id, f"Home | About\nba {doc_id % 2}\nHome | About")
            for doc_id in range(50)
        ],
    )
    lines_df = resampling.SegmentedTexts.cut(
        documents_df, HashedNgramFeatures(), ScratchDirectory(spark)
    ).lines
    assert sorted(
        collect_sorted_rows(lines_df.selectExpr("occurrences", "size(buckets)"))
    ) == [(25, 3), (25, 3), (100, 3)]


def test_score_ties_are_broken_by_smaller_id(spark):
    def collect_sample(weight_rows):
        weights_df = spark.createDataFrame(
            weight_rows, "doc_id bigint, n_words bigint, weight bigint"
        )
        return sorted(
            resampling.sample_by_weight(weights_df, percent=29, seed=1).collect()
        )

    tied_rows = [
        (row.doc_id, 20, -row.score)
        for row in collect_sample([(doc_id, 20, 0) for doc_id in range(100)])
    ]
    assert [row.rank for row in collect_sample(tied_rows[::-1])] == [
        *range(1, 30),
        *[None] * 71,
    ]


def test_resample_favors_target_distribution_and_preserves_columns(spark):
    rng = random.Random(8)
    target_syllables = "zu xa qi wo".split()
    texts = [
        " ".join(
            random_words(rng, 80, target_syllables)
            if doc_id % 4 == 0
            else random_words(rng, 80)
        )
        for doc_id in range(200)
    ]
    target_df = make_corpus(
        spark, [(0, " ".join(random_words(rng, 30_000, target_syllables)))]
    )
    sampled_df = resampling.resample(
        make_corpus(spark, enumerate(texts)), target_df, 10, 1, HashedNgramFeatures(1)
    )
    ids = [row.doc_id for row in sampled_df.collect()]
    assert (
        sampled_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
        and len(ids) == 20
        and sum(doc_id % 4 == 0 for doc_id in ids) > 15
    )


def test_handles_empty_tables(spark):
    empty_df = make_corpus(spark, [])
    rows = [(1, "ba ke\nba")]
    assert (
        resampling.sample_by_weight(
            resampling.compute_importance_weights(empty_df, empty_df), 10, 1
        ).collect()
        == []
    )
    sampled_df = resampling.sample_by_weight(
        resampling.compute_importance_weights(make_corpus(spark, rows), empty_df), 10, 1
    )
    assert_same_rows(
        sampled_df.drop("n_words"),
        expected_rows(rows, [], HashedNgramFeatures(), 10, 1),
    )


def test_query_matches_reference_on_sample_tables(spark, data_root):
    data_dir = data_root / "sf0.01"
    source, target = (
        pq.read_table(data_dir / f"{name}.parquet").to_pydict()
        for name in ("documents", "benchmark")
    )
    expected = expected_rows(
        list(zip(source["doc_id"], source["text"])),
        target["text"],
        HashedNgramFeatures(1),
        10,
        2024,
    )
    result_df = queries.importance_sample(spark, str(data_dir))
    assert result_df.dtypes == [
        (name, "bigint") for name in ("doc_id", "n_features", "weight", "score", "rank")
    ]
    assert_same_rows(result_df, expected)
