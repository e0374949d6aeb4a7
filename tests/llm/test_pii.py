"""Tests for PII detection: rule-based matching against reference regexes, and pattern bootstrapping.

All addresses, numbers and names in this module are synthetic.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from logloom.llm import identifiers, pii, queries
from tests.llm.support import BLANK_TEXTS, make_corpus
from tests.support import assert_same_rows

TEXT_FRAGMENTS = [
    "a",
    "x.y",
    "@",
    "@b.c",
    ".",
    "-",
    "+",
    " ",
    "(",
    ")",
    "%",
    "é",
    "0",
    "1",
    "25",
    "256",
    "1.2.3",
    "4111 1111 ",
]


def extract_digits(text):
    return [int(character) for character in text if character.isdigit()]


def passes_luhn(digits):
    return (
        sum(digits[::-2])
        + sum(sum(extract_digits(str(2 * digit))) for digit in digits[-2::-2])
    ) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 16 <= len(extract_digits(text)) <= 19
        and passes_luhn(extract_digits(text)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_pii_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@settings(deadline=None, max_examples=600, database=None)
@given(
    st.lists(
        st.sampled_from([*TEXT_FRAGMENTS, "4111-1111-1111-1111", "+1 555 0100"]),
        max_size=25,
    ).map("".join)
)
def test_rules_match_reference_regexes(text):
    assert [
        (mention.kind, *mention[:2])
        for mention in identifiers.find_mentions(text)
        if mention.is_plain
    ] == reference_pii_spans(text)


def test_query_counts_and_hashes_rule_based_spans(spark, data_root):
    texts = {
        row["doc_id"]: row["text"]
        for row in pq.read_table(data_root / "sf0.01/documents.parquet").to_pylist()
    }
    rows = queries.personal_data(spark, str(data_root / "sf0.01")).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts) and any(
        row.spans for row in rows
    )
    for row in rows:
        spans = reference_pii_spans(texts[row.doc_id] or "")
        serialized = [":".join(map(str, span)) for span in spans]
        assert all(
            row[f"n_{kind}"] == [span[0] for span in spans].count(kind)
            for kind in REFERENCE_RULES
        )
        assert (
            row.base_sha256 == hashlib.sha256(",".join(serialized).encode()).hexdigest()
        )
        assert set(serialized) <= set(row.spans.split(","))


def test_adjacent_numbers_missed_by_rules_become_seeds():
    mentions = identifiers.find_mentions(
        "+1 (202) 555-0100 4111111111111111 and 192.0.2.17 4111111111111111"
    )
    assert [
        (mention.kind, mention.start, mention.is_plain) for mention in sorted(mentions)
    ] == [
        ("phone", 0, False),
        ("card", 18, False),
        ("ip", 39, True),
        ("card", 50, False),
    ]


def test_long_repetitive_input_is_scanned_in_linear_time():
    for fragment in ("a", "0", "1.", "a@", "+1 ", "9-"):
        assert (
            identifiers.find_mentions(fragment * 200_000 + "! kim@example.org")[
                0
            ].entity
            == "kim@example.org"
        )


def test_bootstrapping_finds_unseen_identifiers_from_seed_contexts(spark):
    texts = [f"please call me at +1 202 555 01{n:02}" for n in range(30)]
    texts += [f"call me at 555-01{n:02}" for n in range(6)] + [
        f"pager 555-01{n:02}" for n in (0, 1, 2, 3, 4, 5, 77)
    ]
    texts += [f"customer no. CU-0000{n}" for n in range(6)] + [
        f"we sold 100020{n} units" for n in range(9)
    ]
    rows = [
        *enumerate(texts + BLANK_TEXTS),
        (None, "é🙂 192.0.2.1 kim@example.org"),
        (None, "none"),
        (0, texts[0]),
    ]
    seeds_df = make_corpus(
        spark,
        [(f"CU-0000{n}", "customer") for n in range(5)],
        "entity string, kind string",
    )
    actual = pii.find_personal_data(make_corpus(spark, rows), seeds_df).collect()
    assert len(actual) == len(rows)
    spans_by_text = {
        texts[doc_id]: [
            (span.kind, texts[doc_id][span.start : span.end], span.learned)
            for span in spans
        ]
        for doc_id, spans in actual
        if spans and doc_id is not None
    }
    assert spans_by_text[texts[0]] == [("phone", "+1 202 555 0100", False)]
    assert spans_by_text["call me at 555-0103"] == [("phone", "555-0103", True)]
    assert spans_by_text["pager 555-0177"] == [
        ("phone", "555-0177", True)
    ], "a second round trusts a second pattern"
    assert spans_by_text["customer no. CU-00005"] == [("customer", "CU-00005", True)]
    assert len(spans_by_text) == len(texts) - 9
    null_id_spans = sorted(
        [span[:3] for span in spans] for doc_id, spans in actual if doc_id is None
    )
    assert null_id_spans == [[], [("email", 13, 28), ("ip", 3, 12)]]


def test_redaction_replaces_overlapping_spans_once_and_preserves_other_text(spark):
    clean_rows = [
        (1, "another text under the same id"),
        (2, None),
        (3, ""),
        (4, "in 2024"),
    ]
    documents_df = make_corpus(
        spark, [(1, "🙂 kim@192.0.2.1, card 4111 1111 1111 1111."), *clean_rows]
    )
    redacted_df = pii.redact(documents_df)
    assert redacted_df.columns == documents_df.columns
    expected = [(1, "🙂 <EMAIL>, card <CARD>."), *clean_rows]
    assert_same_rows(redacted_df.select("doc_id", "text"), expected)
    assert pii.find_personal_data(make_corpus(spark, [])).collect() == []
