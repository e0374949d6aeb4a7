"""Tests for the compiled tokenizer, token counts and sequence packing against the ``tokenizers`` library."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from logloom.llm import chunk_scan, packing, token_counts
from logloom.llm.queries import TOKENIZER_FILE
from logloom.llm.transducer import Transducer
from logloom.llm.vocabulary import read_definition
from tests.llm.support import BLANK_TEXTS, make_corpus
from tests.support import assert_same_rows, get_executed_plan

EDGE_CASE_FRAGMENTS = [
    "'",
    "'s",
    "'RE",
    "'l",
    "l",
    "<|endoftext|>",
    "<|",
    "́",
    "e",
    "İ",
    "Σ",
    "中",
    "🙂",
    "7",
    " ",
    "-",
    "ing",
]
TEXTS = [
    *BLANK_TEXTS,
    "It's we'Re ''ll x'lL 1's İstanbul ΣΑΣ é 한 ½ \x1c\x85\0",
    "a<|endoftext|>b <|startoftext|><|ENDOFTEXT|>",
    "x " + "a" * 30_001,
    "abc" * 3000 + "-" * 999,
    "word " * 2047,
    "many more words, " * 70_000,
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_str(read_definition(TOKENIZER_FILE))


@pytest.fixture(scope="module")
def machine():
    return Transducer(read_definition(TOKENIZER_FILE), max_table_bytes=1 << 20)


def encode_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=150, database=None)
@given(
    st.lists(
        st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=40).map("".join),
        min_size=1,
        max_size=4,
    ),
    st.sampled_from([1, 3, 16, 128]),
)
def test_transducer_matches_library_at_any_chunk_length(
    machine, library, texts, chunk_length
):
    expected = [encode_token_ids(library, text) for text in texts]
    assert chunk_scan.count(machine, texts, chunk_length).tolist() == [
        len(token_ids) for token_ids in expected
    ]
    ids, offsets = chunk_scan.encode(machine, texts, chunk_length)
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


def test_counts_tokens_for_every_row_without_shuffle(spark, library):
    rows = [*enumerate(TEXTS), (None, "no id"), (3, TEXTS[3])]
    counts_df = token_counts.count_tokens(make_corpus(spark, rows), TOKENIZER_FILE)
    assert "Exchange" not in get_executed_plan(counts_df)
    assert_same_rows(
        counts_df,
        [
            (doc_id, len((text or "").encode()), len(encode_token_ids(library, text)))
            for doc_id, text in rows
        ],
    )


def test_text_spanning_multiple_batches_matches_per_sentence_tokens(machine, library):
    sentence = "It's 1 more sentence, \u0301\xe9! "
    texts = ["", sentence * 200_000, sentence]
    ids = encode_token_ids(library, sentence)
    assert chunk_scan.count(machine, texts).tolist() == [
        0,
        len(ids) * 200_000,
        len(ids),
    ]
    encoded, offsets = chunk_scan.encode(machine, texts)
    assert encoded.tolist() == ids * 200_001 and np.diff(offsets).tolist() == [
        0,
        len(ids) * 200_000,
        len(ids),
    ]


def test_transducer_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="word ends"):
        Transducer(read_definition("byte_bpe_50k.json"))


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_sequences_have_power_of_two_lengths_and_reconstruct_each_document(
    spark, tmp_path, name
):
    tokenizer = Tokenizer.from_str(read_definition(name))
    rows = [*enumerate(TEXTS), (None, "no id")]
    sequences = (
        packing.pack(make_corpus(spark, rows), name, 1, path=str(tmp_path / "out"))
        .orderBy("start")
        .collect()
    )
    assert len({row.sequence_id for row in sequences}) == len(sequences)
    assert {f"length={row.length}" for row in sequences} <= set(
        os.listdir(tmp_path / "out")
    )
    sequences_by_doc = defaultdict(list)
    for row in sequences:
        sequences_by_doc[row.doc_id].append(row)
    for doc_id, text in rows:
        ids = [*encode_token_ids(tokenizer, text), 1]
        lengths = [2048] * (len(ids) // 2048) + [
            1 << bit for bit in range(10, -1, -1) if len(ids) >> bit & 1
        ]
        assert [(row.length, row.doc_tokens) for row in sequences_by_doc[doc_id]] == [
            (length, len(ids)) for length in lengths
        ]
        assert [row.start for row in sequences_by_doc[doc_id]] == np.cumsum(
            [0, *lengths[:-1]]
        ).tolist()
        assert (
            np.frombuffer(
                b"".join(row.ids for row in sequences_by_doc[doc_id]), "<u4"
            ).tolist()
            == ids
        )


def test_handles_duplicate_rows_empty_corpus_and_invalid_max_length(spark):
    packed_df = packing.pack(
        make_corpus(spark, [(1, "a b")] * 2), TOKENIZER_FILE, 1, max_length=2
    )
    assert_same_rows(packed_df.select("start", "length"), [(0, 2), (2, 1)] * 2)
    assert packing.pack(make_corpus(spark, []), TOKENIZER_FILE, 1).collect() == []
    assert (
        token_counts.count_tokens(make_corpus(spark, []), TOKENIZER_FILE).collect()
        == []
    )
    with pytest.raises(ValueError, match="power of two"):
        packing.pack(make_corpus(spark, []), TOKENIZER_FILE, 1, max_length=100)
