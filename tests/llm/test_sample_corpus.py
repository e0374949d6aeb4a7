"""Tests for the built-in corpus queries and the corpus pipeline on the sample tables."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from logloom.llm import queries
from logloom.llm.vocabulary import read_definition
from tests.llm.support import make_corpus, random_words
from tests.support import assert_same_rows

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, n_chars bigint"


@pytest.fixture(scope="module")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


def read_column_by_id(data_dir, table_name, column):
    return {
        row["doc_id"]: row[column]
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    }


def test_jaccard_components_match_reference_sql(spark, data_root):
    connection = duckdb.connect()
    data_dir = str(data_root / "sf0.001")
    connection.execute(
        f"CREATE VIEW documents AS SELECT * FROM '{data_dir}/documents.parquet'"
    )
    expected = connection.sql(queries.JACCARD_COMPONENTS_SQL).fetchall()
    assert_same_rows(queries.jaccard_components(spark, data_dir), expected)


def test_token_counts_and_packed_sequences_match_tokenizers_library(spark, sample_dir):
    texts = read_column_by_id(sample_dir, "documents", "text")
    tokenizer = Tokenizer.from_str(read_definition(queries.TOKENIZER_FILE))
    ids_by_doc = {
        doc_id: tokenizer.encode(text or "", add_special_tokens=False).ids
        for doc_id, text in texts.items()
    }
    expected_counts = [
        (
            doc_id,
            len((texts[doc_id] or "").encode()),
            len(token_ids),
            len(token_ids) > 2048,
        )
        for doc_id, token_ids in ids_by_doc.items()
    ]
    assert_same_rows(queries.document_token_counts(spark, sample_dir), expected_counts)

    sequences = sorted(queries.packed_sequences(spark, sample_dir).collect())
    packed_counts = defaultdict(int)
    for sequence in sequences:
        token_ids = np.array(
            [*ids_by_doc[sequence.doc_id], queries.END_OF_DOCUMENT_ID], "<u4"
        )
        assert (sequence.start, sequence.doc_tokens, sequence.offset) == (
            packed_counts[sequence.doc_id],
            len(token_ids),
            0,
        )
        assert (
            sequence.ids_crc32
            == zlib.crc32(token_ids[sequence.start :][: sequence.length])
            and 2048 % sequence.length == 0
        )
        packed_counts[sequence.doc_id] += sequence.length
    assert packed_counts == {
        doc_id: len(token_ids) + 1 for doc_id, token_ids in ids_by_doc.items()
    }
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)


def test_nearest_embeddings_meet_target_recall_with_exact_distances(spark, data_root):
    table = pq.read_table(data_root / "sf0.1" / "embeddings.parquet").sort_by("vec_id")
    ids, vectors, expected = (
        table["vec_id"].to_numpy(),
        np.array(table["embedding"].to_pylist(), float),
        {},
    )
    for query in np.flatnonzero(ids % 100 == 0):
        distances = np.linalg.norm(vectors - vectors[query], axis=1)
        nearest = [
            neighbor
            for neighbor in np.argsort(distances, kind="stable")
            if neighbor != query
        ][:10]
        expected |= {
            (ids[query], ids[neighbor]): distances[neighbor] for neighbor in nearest
        }
    rows = sorted(queries.nearest_embeddings(spark, str(data_root / "sf0.1")).collect())
    assert [row.rank for row in rows] == [*range(1, 11)] * (len(expected) // 10)
    assert (
        np.mean(
            [
                row.score == pytest.approx(expected.get((row.query_id, row.vec_id)))
                for row in rows
            ]
        )
        >= 0.95
    )


def word_ngrams(text, n):
    words = (text or "").lower().split()
    return {tuple(words[start : start + n]) for start in range(len(words) - n + 1)}


def test_removes_duplicate_fifty_word_passages_from_later_documents(spark, sample_dir):
    texts = read_column_by_id(sample_dir, "documents", "text")
    seen_ngrams = set()
    num_duplicate_docs = 0
    for row in sorted(queries.deduplicated_passages(spark, sample_dir).collect()):
        doc_ngrams = word_ngrams(texts.pop(row.doc_id), 50)
        num_duplicate_docs += bool(doc_ngrams & seen_ngrams)
        assert not word_ngrams(row.text, 50) & doc_ngrams & seen_ngrams and (
            row.repeated_chars or not doc_ngrams & seen_ngrams
        )
        seen_ngrams |= doc_ngrams
    assert num_duplicate_docs > 50 and not texts


def test_contaminated_documents_list_overlapping_benchmark_items(spark, sample_dir):
    items = {
        row["item_id"]: row["text"]
        for row in pq.read_table(f"{sample_dir}/benchmark.parquet").to_pylist()
    }
    item_ngrams = {item_id: word_ngrams(text, 13) for item_id, text in items.items()}
    texts = read_column_by_id(sample_dir, "documents", "text")
    rows = queries.benchmark_overlaps(spark, sample_dir).collect()
    assert (
        len(rows) == len(texts)
        and 0 < np.mean([row.contaminated for row in rows]) < 0.1
    )
    for row in rows:
        doc_ngrams = word_ngrams(texts[row.doc_id], 13)
        assert {
            item_id for item_id in items if item_ngrams[item_id] & doc_ngrams
        } <= set(row.item_ids)
        assert row.contaminated == bool(row.item_ids) == bool(row.spans)


def test_language_predictions_are_accurate_on_held_out_documents(spark, sample_dir):
    labels = read_column_by_id(sample_dir, "documents", "lang")
    rows = queries.document_languages(spark, sample_dir).collect()
    assert len(rows) == len(labels) and np.mean([row.rejected for row in rows]) < 0.01
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )


def test_held_out_toxicity_is_accurate_and_does_not_leak_into_evidence(
    spark, sample_dir
):
    labels = read_column_by_id(sample_dir, "labels", "toxic")
    rows = queries.toxicity_scores(spark, sample_dir).collect()
    held_out = {
        row.doc_id: row.predicted
        for row in rows
        if row.held_out and row.doc_id in labels
    }
    assert (
        np.mean([predicted == labels[doc_id] for doc_id, predicted in held_out.items()])
        > 0.95
    )
    assert not {vote.example_id for row in rows for vote in row.evidence} & set(
        held_out
    )


def test_toxic_documents_are_detected_in_every_language(spark, sample_dir):
    labels = read_column_by_id(sample_dir, "labels", "toxic")
    languages = read_column_by_id(sample_dir, "documents", "lang")
    toxic_rows = [
        row
        for row in queries.toxicity_scores(spark, sample_dir).collect()
        if labels.get(row.doc_id)
    ]
    assert all(row.evidence for row in toxic_rows)
    for language in {languages[row.doc_id] for row in toxic_rows}:
        assert (
            np.mean(
                [
                    row.predicted
                    for row in toxic_rows
                    if languages[row.doc_id] == language
                ]
            )
            > 0.5
        )


def write_tables(spark, data_dir, documents, benchmark_items):
    make_corpus(spark, documents, DOCUMENTS_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    make_corpus(
        spark, enumerate(benchmark_items), "item_id bigint, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(12)
    *clean, benchmark_item = (
        " ".join(random_words(rng, 150_000 if i == 50 else 120)) for i in range(101)
    )
    # The email address is synthetic.
    texts = [
        clean[0] + " ba@ke.example",
        *clean[1:],
        clean[1],
        clean[2] + " ba",
        f"ba ke {benchmark_item}",
        None,
        "12 34",
    ]
    rows = [
        *((doc_id, text, "ba", None) for doc_id, text in enumerate(texts)),
        (999, "zzyx qwfp " * 50, None, None),
    ]
    rows += [rows[0], rows[7], rows[7], rows[102]]
    sequences_df = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, rows, [benchmark_item])
    ).orderBy("doc_id", "start")
    tokenizer = Tokenizer.from_str(read_definition(queries.TOKENIZER_FILE))
    expected_encodings = tokenizer.encode_batch(
        [clean[0] + " <EMAIL>", *clean[1:]], add_special_tokens=False
    )
    packed_ids = np.frombuffer(
        b"".join(row.ids for row in sequences_df.collect()), "<u4"
    )
    assert packed_ids.tolist() == [
        token_id
        for encoding in expected_encodings
        for token_id in [*encoding.ids, queries.END_OF_DOCUMENT_ID]
    ]


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).collect()
        == []
    )
