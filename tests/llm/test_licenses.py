"""Tests for the suffix automaton against substring search, and for license detection on edited notices.

All copyright holders are fictional.
"""

from __future__ import annotations

import random
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logloom.llm import licenses, queries
from logloom.llm.license_texts import LICENSE_NAMES, LICENSE_NOTICES
from logloom.llm.match_chains import Match, find_chains
from logloom.llm.suffix_automaton import SuffixAutomaton
from tests.llm.support import (
    BLANK_TEXTS,
    ascii_words,
    make_corpus,
    apply_random_edits,
    random_words,
)
from tests.support import assert_same_rows

SHORT_TEXTS = st.lists(st.integers(0, 2), min_size=1, max_size=9)
BASE_LABELS = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(SHORT_TEXTS, min_size=1, max_size=4),
    st.lists(st.integers(0, 3), max_size=25),
)
def test_suffix_automaton_matches_substring_search(texts, stream):
    def find_occurrences(substring):
        candidates = [
            (text_id, end)
            for text_id, text in enumerate(texts)
            for end in range(len(substring), len(text) + 1)
        ]
        return [
            (text_id, end)
            for text_id, end in candidates
            if texts[text_id][end - len(substring) : end] == substring
        ]

    automaton = SuffixAutomaton(texts)
    for end, (state, length) in enumerate(automaton.matching_statistics(stream), 1):
        assert length == max(
            size
            for size in range(end + 1)
            if find_occurrences(stream[end - size : end])
        )
        full_match_ids = [
            text_id
            for text_id, text in enumerate(texts)
            if stream[:end][-len(text) :] == text
        ]
        assert sorted(automaton.whole_texts(state, length)) == full_match_ids
        for size in range(1, length + 1):
            assert sorted(automaton.places(state, size)) == find_occurrences(
                stream[end - size : end]
            )


def test_chains_are_collinear_and_non_overlapping():
    first = Match(0, 10, 0)
    overlapping = Match(12, 20, -4)
    out_of_order = Match(22, 28, -22)
    distant = Match(90, 95, -70)
    assert list(find_chains([distant, out_of_order, overlapping, first], 30)) == [
        [first, Match(14, 20, -4)],
        [out_of_order],
        [distant],
    ]
    assert len(list(find_chains([first, Match(11, 20, 30)], 30))) == 2


def scan_notices(text, scanner=licenses.LicenseScanner(LICENSE_NAMES, LICENSE_NOTICES)):
    return scanner.scan([text.encode()])[2][0]


@pytest.mark.parametrize("label", LICENSE_NOTICES)
def test_distinguishes_similar_notices_and_tolerates_edits(label):
    rng = random.Random(label)
    words = LICENSE_NOTICES[label][0].split()
    prefix = " ".join(["\xe9\u4e2d\U0001f642", *random_words(rng, 30)])
    suffix = " ".join(random_words(rng, 30))
    text = f"{prefix}\n# {' '.join(words).upper()}\n{suffix}"
    (exact_match,) = scan_notices(text)
    assert (
        exact_match["label"],
        exact_match["coverage"],
        exact_match["start_word"],
    ) == (label, 1.0, 31)
    assert text[exact_match["start"] : exact_match["end"]] == " ".join(
        words
    ).upper().rstrip("./")
    edited_text = " ".join(
        [
            prefix,
            *apply_random_edits(rng, words[:8], 1),
            "(c) 2001 Ba Kedi",
            *apply_random_edits(rng, words[8:], 2),
            suffix,
        ]
    )
    (fuzzy_match,) = scan_notices(edited_text)
    assert (
        fuzzy_match["label"] == label
        and 0.6 < fuzzy_match["coverage"] <= 1
        and len(fuzzy_match["template_spans"]) > 1
    )


def test_detects_adjacent_and_partial_notices_and_ignores_isolated_phrases():
    mit = LICENSE_NOTICES["mit"][0]
    apache = LICENSE_NOTICES["apache"][0]
    assert [match["label"] for match in scan_notices(f"{mit} {mit} {apache}")] == [
        "mit",
        "mit",
        "apache",
    ]
    (partial_match,) = scan_notices(" ".join(mit.split()[:50]))
    assert (
        partial_match["template_spans"] == [(0, 51)] and partial_match["coverage"] < 0.5
    )
    assert (
        scan_notices(
            "It comes without warranty of any kind, in the hope that it will be useful."
        )
        == []
    )


def test_scan_handles_custom_templates_and_edge_case_rows(spark):
    notice = "ba ke di mo lu ran tes pol"
    texts = [
        *BLANK_TEXTS,
        "Gur terms",
        "ba ke di mo lu ran, vin",
        "x " * 600_000 + notice,
        "gur",
        "terms",
    ]
    documents_df = make_corpus(
        spark, [*enumerate(texts), (3, texts[3]), (None, notice)]
    )
    result_df = licenses.scan(documents_df, {"own": ["gur terms"]}, {"house": [notice]})
    expected = [(3, 2, ["own"], 0.5)] * 2 + [
        (4, 7, ["house"], 0.75),
        (5, 600_008, ["house"], 1.0),
    ]
    expected += [
        (None, 8, ["house"], 1.0),
        *((doc_id, doc_id // 6, [], 0.0) for doc_id in (0, 1, 2, 6, 7)),
    ]
    assert_same_rows(result_df.select("doc_id", "n_words", "labels", "score"), expected)
    assert licenses.scan(make_corpus(spark, [])).collect() == []
    assert [
        row.score for row in licenses.scan(make_corpus(spark, [(1, None)])).collect()
    ] == [0.0]


@pytest.mark.parametrize(
    ("names", "notices"), [({}, {}), ({"a": ["..."]}, {}), ({}, {"a": ["too short"]})]
)
def test_rejects_invalid_templates(names, notices):
    with pytest.raises(ValueError):
        licenses.LicenseScanner(names, notices)


def test_query_matches_naive_search_for_base_license_names(spark, data_root, tmp_path):
    texts = pq.read_table(data_root / "sf0.01" / "documents.parquet")[
        "text"
    ].to_pylist()
    texts += [
        *BLANK_TEXTS,
        "MIT",
        "license",
        "mit_license mit\nLICENSE",
        "\xe9mit license",
        "M\u0130T License",
    ]
    texts += [
        LICENSE_NOTICES["lgpl"][0],
        "general general public license apache-license2 apache\x7flicense",
    ]
    make_corpus(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    rows = sorted(queries.document_licenses(spark, str(tmp_path)).collect())
    for row, text in zip(rows, texts, strict=True):
        words = ascii_words(text)
        ngrams = [
            (start, " ".join(words[start : start + n]))
            for n in (2, 3)
            for start in range(len(words) - n + 1)
        ]
        matches = {
            start: BASE_LABELS[ngram] for start, ngram in ngrams if ngram in BASE_LABELS
        }
        labels = ",".join(sorted(set(matches.values())))
        assert row[1:6] == (
            len(words),
            len(matches),
            min(matches, default=None),
            max(matches, default=None),
            labels,
        )
        assert set(matches.values()) <= set(row.labels.split(",")) and (
            0 < row.score <= 1
        ) == bool(row.labels)
        assert ("cc-by-nc" in row.labels) == bool(re.search("CC BY-NC", text or ""))
