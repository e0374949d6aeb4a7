"""Check the inverted index against a pure-Python BM25 reference implementation. All posts are synthetic."""

from __future__ import annotations

import math
import random

import pytest

from logloom import cli
from logloom.operators import search
from logloom.operators.search import BM25Params, InvertedIndex
from tests.support import assert_same_rows, collect_sorted_rows, write_files

WORDS = ["the"] * 8 + [
    "The",
    "pig",
    "PIG",
    "hive",
    "\xc9t\xe9",
    "été",
    "x2",
    "中文",
    "İz",
]


def tokenize(text):
    return [
        word.lower()
        for word in (text or "").replace("_", " ").replace("!", " ").split()
    ]


def reference_bm25_search(posts, queries, top_k, k1, b):
    docs = {doc_id: tokenize(text) for doc_id, text in posts if tokenize(text)}
    avg_doc_length = sum(map(len, docs.values())) / len(docs)

    def score_term(term, tokens):
        doc_freq = sum(term in doc for doc in docs.values())
        term_freq = tokens.count(term)
        idf = math.log(1 + (len(docs) - doc_freq + 0.5) / (doc_freq + 0.5))
        return (
            idf
            * (k1 + 1)
            * term_freq
            / (term_freq + k1 * (1 - b + b * len(tokens) / avg_doc_length))
        )

    for query in set(queries):
        terms = set(tokenize(query))
        scores = {
            doc_id: sum(score_term(term, tokens) for term in terms)
            for doc_id, tokens in docs.items()
            if terms & set(tokens)
        }
        top_doc_ids = sorted(
            scores, key=lambda doc_id: (-round(scores[doc_id], 9), doc_id)
        )[:top_k]
        yield from (
            (query, rank, doc_id, scores[doc_id], len(scores))
            for rank, doc_id in enumerate(top_doc_ids, 1)
        )


@pytest.mark.parametrize(
    ("pushed_words", "k1", "b"), [(search.MAX_PUSHED_WORDS, 1.2, 0.75), (2, 2.0, 0.0)]
)
def test_search_matches_reference_bm25(
    spark, tmp_path, monkeypatch, no_broadcast, pushed_words, k1, b
):
    monkeypatch.setattr(search, "MAX_PUSHED_WORDS", pushed_words)
    rng = random.Random(2)
    texts = [
        rng.choice(" _!").join(rng.choices(WORDS, k=rng.randrange(7)))
        for _ in range(200)
    ]
    posts = list(enumerate([*texts, None, "!", "pig " * 50_000], -3))
    queries = [*WORDS, "pig Pig hive!", "the unknown", "unknown", "", None]
    InvertedIndex.build(
        spark.createDataFrame(posts, "word long, length string"),
        "word",
        "length",
        str(tmp_path / "index"),
    )
    index = InvertedIndex.open(spark, str(tmp_path / "index"))
    queries_df = spark.createDataFrame(zip(queries), "search_text string")
    assert_same_rows(
        index.search(queries_df, 4, BM25Params(k1, b)),
        reference_bm25_search(posts, queries, 4, k1, b),
    )


def test_reindexing_overwrites_index_and_search_does_not_read_posts(spark, tmp_path):
    index_dir = str(tmp_path / "index")
    queries_dir = write_files(tmp_path / "searches", {"list": "pig\nhive\n"})
    assert (
        cli.main(["search-posts", index_dir, queries_dir, str(tmp_path / "early")]) == 2
    )
    for post_id, body in enumerate(["pig", "Hive", "gone"]):
        posts_dir = write_files(
            tmp_path / "posts", {"export": f'<row Id="{post_id}" Body="{body}" />'}
        )
        assert body == "gone" or cli.main(["index-posts", posts_dir, index_dir]) == 0
    assert (
        cli.main(
            [
                "search-posts",
                index_dir,
                queries_dir,
                str(tmp_path / "found"),
                "--results",
                "3",
            ]
        )
        == 0
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "found")).drop("relevance")
    ) == [("hive", 1, 1, 1)]
    assert cli.main(["index-posts", posts_dir, queries_dir]) == 2
