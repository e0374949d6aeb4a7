"""Tests for token alignment against a reference that encodes whole texts with both libraries and links tokens byte by byte."""

from __future__ import annotations

import base64
import hashlib
import random
import re
from collections import Counter
from functools import cache
from itertools import groupby

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from logloom.llm import queries, token_alignment
from logloom.llm.tokenizer_pair import TokenizerPair
from logloom.llm.vocabulary import resolve_tokenizer_path
from tests.llm.support import BLANK_TEXTS, make_corpus, random_words
from tests.support import assert_same_rows

TEXT_FRAGMENTS = [
    *(
        " ",
        " ",
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\xa0",
        "\u2003",
        "\u3000",
        "\x85",
        "\x1c",
        "\0",
        "\ufeff",
        "\u180e",
    ),
    *(
        "the",
        "Hello",
        "'s",
        "n't",
        "1234",
        "...",
        "\xe9",
        "e\u0301",
        "\u4e2d\u6587",
        "\U0001f642",
        "\ufffd",
    ),
    *("<s>", "</s>", "<unk>", "<0x41>", "<|endoftext|>"),
]


@cache
def libraries():
    a_path, b_path = (
        str(resolve_tokenizer_path(name)) for name in queries.ALIGNED_TOKENIZERS
    )
    a_tokenizer = Tokenizer.from_file(a_path)
    a_tokenizer.encode_special_tokens = True
    ranks = map(
        bytes.split,
        resolve_tokenizer_path("byte_bpe_50k.tiktoken").read_bytes().splitlines(),
    )
    return (
        a_tokenizer,
        {int(rank): base64.b64decode(token) for token, rank in ranks},
        SentencePieceProcessor(model_file=b_path),
    )


def reference_alignment(text):
    """Return the token IDs of A and B, and the links as (group, index in A, index in B, shared byte count)."""
    a_tokenizer, a_bytes_by_id, b_tokenizer = libraries()
    ids = a_tokenizer.encode(
        f" {text}", add_special_tokens=False
    ).ids, b_tokenizer.encode(text or "")
    pieces = [
        b_tokenizer.id_to_piece(token_id).replace("\u2581", " ") for token_id in ids[1]
    ]
    b_token_bytes = [
        bytes.fromhex(piece[3:5]) if re.fullmatch("<0x..>", piece) else piece.encode()
        for piece in pieces
    ]
    token_bytes = [a_bytes_by_id[token_id] for token_id in ids[0]], b_token_bytes
    if not text or any(b"".join(side) != f" {text}".encode() for side in token_bytes):
        return [], [], []
    byte_to_token = (
        [index for index, token in enumerate(side) for _ in token]
        for side in token_bytes
    )
    links = [(-1, -1, -1)]
    for (i, j), run in groupby(zip(*byte_to_token)):
        links.append(
            (
                links[-1][0] + (i != links[-1][1] and j != links[-1][2]),
                i,
                j,
                len(list(run)),
            )
        )
    return *ids, links[1:]


def reference_summaries(rows):
    alignments = [reference_alignment(text) for _, text in rows]
    result = []
    pair_counts = Counter(
        (a[i], b[j]) for a, b, links in alignments for _, i, j, _ in links
    )
    max_counts = {
        b_id: count for (_, b_id), count in reversed(pair_counts.most_common())
    }
    for (doc_id, _), (a, b, links) in zip(rows, alignments):
        links_by_group = [list(run) for _, run in groupby(links, lambda link: link[0])]
        groups = [
            (
                a[group_links[0][1] : group_links[-1][1] + 1],
                b[group_links[0][2] : group_links[-1][2] + 1],
            )
            for group_links in links_by_group
        ]
        serialized = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in groups
        )
        link_counts = [
            (pair_counts[a[i], b[j]], max_counts[b[j]]) for _, i, j, _ in links
        ]
        totals = sum(count == max_count for count, max_count in link_counts), sum(
            count for count, _ in link_counts
        )
        result.append(
            (doc_id, len(a), len(b), len(groups), len(links), *totals, serialized)
        )
    return result


def random_texts(count, fragments=TEXT_FRAGMENTS):
    rng = random.Random(count)
    return ["".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(count)]


@pytest.mark.parametrize(
    ("by_word", "more"), [(True, []), (True, ["\u2581"]), (False, ["\u2581"])]
)
def test_per_word_encoding_matches_whole_text_encoding(monkeypatch, by_word, more):
    monkeypatch.setattr("logloom.llm.tokenizer_pair._REMEMBERED_BYTES", 20_000)
    pair = TokenizerPair.read(*queries.ALIGNED_TOKENIZERS)
    texts = random_texts(4000, TEXT_FRAGMENTS + more)
    assert pair.by_word
    pair.by_word = by_word
    for batch in (texts, [""], [" "], ["a"], ["a ", "", "  "], texts[::-3]):
        for text, *packed_ids in zip(batch, *pair.encode(batch), strict=True):
            assert (
                tuple(memoryview(side).cast("H").tolist() for side in packed_ids)
                == reference_alignment(text)[:2]
            ), text


@pytest.fixture(scope="module")
def odd_rows():
    texts = [
        *random_texts(200),
        *BLANK_TEXTS,
        "a \u2581b",
        "a" * 5001,
        "\U0001f642" * 50,
    ]
    return [*enumerate(texts), (3, texts[3]), (3, texts[4]), (None, "no id")]


@pytest.fixture(scope="module")
def aligned(spark, odd_rows):
    return token_alignment.align(
        make_corpus(spark, odd_rows), *queries.ALIGNED_TOKENIZERS
    )


def test_links_connect_tokens_with_overlapping_bytes(aligned, odd_rows):
    alignments = [(doc_id, *reference_alignment(text)) for doc_id, text in odd_rows]
    expected = [
        (doc_id, group, i, j, a[i], b[j], num_bytes)
        for doc_id, a, b, links in alignments
        for group, i, j, num_bytes in links
    ]
    assert_same_rows(aligned.links(), expected)


@pytest.mark.parametrize("max_held_pairs", [0, 40, token_alignment.MAX_IN_MEMORY_PAIRS])
def test_summaries_are_independent_of_in_memory_pair_limit(
    aligned, odd_rows, max_held_pairs
):
    summaries_df = aligned.summarize(
        aligned.count_links(), max_held_pairs=max_held_pairs
    )
    assert_same_rows(summaries_df, reference_summaries(odd_rows))


@pytest.mark.parametrize(
    "rows",
    [[], [(1, None)], [(1, " ".join(random_words(random.Random(1), 150_000)))]],
    ids=len,
)
def test_handles_empty_corpus_null_text_and_very_long_text(spark, rows):
    aligned = token_alignment.align(
        make_corpus(spark, rows), *queries.ALIGNED_TOKENIZERS
    )
    assert_same_rows(
        aligned.summarize(aligned.count_links()), reference_summaries(rows)
    )


def test_query_matches_reference_on_sample_tables(spark, data_root):
    documents = pq.read_table(data_root / "sf0.001" / "documents.parquet").to_pydict()
    summaries = reference_summaries(list(zip(documents["doc_id"], documents["text"])))
    expected = [
        (*row, groups and hashlib.sha256(groups.encode()).hexdigest())
        for *row, groups in summaries
    ]
    result_df = queries.tokenizer_alignment(spark, str(data_root / "sf0.001"))
    assert (
        result_df.columns
        == "doc_id n_a n_b n_groups n_links n_best count_sum groups_sha256".split()
    )
    assert_same_rows(result_df, expected)
