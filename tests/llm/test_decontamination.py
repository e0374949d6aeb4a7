"""Tests for spaced-seed decontamination, checked against a brute-force comparison of all window pairs."""

from __future__ import annotations

import random
import re
from itertools import combinations, product

import numpy as np
import pytest

from logloom.llm import decontamination
from logloom.llm.corpus import merge_spans
from logloom.llm.decontamination import OverlapSettings
from tests.llm.support import BLANK_TEXTS, make_corpus, random_words
from tests.support import assert_same_rows

ITEMS_SCHEMA = "item_id bigint, text string"


@pytest.mark.parametrize(
    "overlap", [OverlapSettings(), OverlapSettings(20, 4), OverlapSettings(8, 0)]
)
def test_at_least_one_seed_matches_under_allowed_substitutions(overlap):
    for width in range(overlap.min_words, overlap.window + 1, 4):
        window = np.arange(1, width + 1)
        for edit_positions in combinations(range(width), overlap.allowed(width)):
            edited_window = np.where(
                np.isin(window - 1, edit_positions), -window, window
            )
            seed_matches = (
                overlap.seeds(window, width)[:, 0]
                == overlap.seeds(edited_window, width)[:, 0]
            )
            assert seed_matches.any()
            assert seed_matches.tolist() == [
                set(mask).isdisjoint(edit_positions) for mask in overlap.masks(width)
            ]


def brute_force_contamination(text, items):
    matched_ids = set()
    short_item_ids = set()
    spans = []
    words = list(re.finditer(r"[^\W_]+", (text or "").lower()))
    for item_id, item in items:
        width = min(len(item), 13)
        for text_start, item_start in product(
            range(len(words) - width + 1), range(len(item) - width + 1)
        ):
            window = words[text_start : text_start + width]
            if sum(a[0] != b for a, b in zip(window, item[item_start:])) > (
                2 * width // 13 if width >= 8 else 0
            ):
                continue
            if width < min(8, len(words)):
                short_item_ids.add(item_id)
            else:
                matched_ids.add(item_id)
                spans.append((window[0].start(), window[-1].end()))
    return (
        bool(spans),
        sorted(matched_ids - {None}),
        merge_spans(spans),
        sorted(short_item_ids),
    )


def test_overlaps_match_brute_force(spark):
    rng = random.Random(5)
    items = [
        (item_id, random_words(rng, length))
        for item_id, length in zip([1, 2, 3, 4, None], [30, 13, 9, 5, 15])
    ]
    items += [
        (5, items[0][1][:14]),
        (6, items[0][1][3:10]),
        (7, ["ba"]),
        (8, items[2][1]),
    ]
    halves = " ".join(items[1][1][:7]), " ".join(items[1][1][7:])
    texts = [*BLANK_TEXTS, *halves, "É, " + "!  ".join(items[0][1]).upper()]
    for _ in range(80):
        edited_words = [
            word if rng.random() < 0.8 else "other" for word in rng.choice(items)[1]
        ]
        texts.append(
            " ".join(
                random_words(rng, rng.randrange(9))
                + edited_words
                + random_words(rng, rng.randrange(9))
            )
        )
    rows = [
        *enumerate(texts),
        (None, texts[5]),
        (None, "clean"),
        (5, texts[5]),
        (5, "clean, with a used id"),
    ]
    benchmark_df = make_corpus(
        spark,
        [(item_id, " ".join(item)) for item_id, item in items * 2]
        + [(9, None), (10, "")],
        ITEMS_SCHEMA,
    )
    expected = [
        (doc_id, *brute_force_contamination(text, items)) for doc_id, text in rows
    ]
    assert 20 < sum(contaminated for _, contaminated, *_ in expected) < 70

    documents_df = make_corpus(spark, rows)
    assert_same_rows(
        decontamination.flag_overlaps(documents_df, benchmark_df), expected
    )
    clean_df = decontamination.drop_contaminated(documents_df, benchmark_df)
    assert clean_df.columns == documents_df.columns
    assert_same_rows(
        clean_df.select("doc_id", "text"),
        [row for row, expected_row in zip(rows, expected) if not expected_row[1]],
    )


def test_matches_unsegmented_text_and_reports_short_items_separately(spark):
    # Synthetic question, not taken from a real benchmark.
    question = "一列火车每小时行驶六十公里，三小时后走了多远"
    benchmark_df = make_corpus(
        spark,
        [(1, question), (2, "Name the zork."), (3, "name the zork"), (4, "")],
        ITEMS_SCHEMA,
    )
    texts = [
        f"请问{question.replace('六', '八')}呢",
        "NAME the zork?",
        "do name the zork",
        "一列火车",
        None,
    ]
    expected = [
        (0, True, [1], [(2, 24)], []),
        (1, True, [2, 3], [(0, 13)], []),
        (2, False, [], [], [2, 3]),
    ]
    expected += [(doc_id, False, [], [], []) for doc_id in (3, 4)]
    assert_same_rows(
        decontamination.flag_overlaps(
            make_corpus(spark, enumerate(texts)), benchmark_df
        ),
        expected,
    )


def test_finds_overlap_at_end_of_long_text_and_handles_empty_inputs(spark):
    item = " ".join(random_words(random.Random(6), 20))
    documents_df = make_corpus(spark, [(1, "filler " * 300_000 + item)])
    benchmark_df = make_corpus(spark, [(7, item)], ITEMS_SCHEMA)
    assert decontamination.flag_overlaps(
        documents_df, benchmark_df
    ).first().item_ids == [7]
    assert_same_rows(
        decontamination.flag_overlaps(
            documents_df, make_corpus(spark, [], ITEMS_SCHEMA)
        ),
        [(1, False, [], [], [])],
    )
    assert (
        decontamination.flag_overlaps(make_corpus(spark, []), benchmark_df).collect()
        == []
    )
