"""Tests for passage deduplication, using injected duplicates and a brute-force pairwise reference."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from logloom.llm import margins, minhash, paragraph_dedup
from tests.llm.support import (
    BLANK_TEXTS,
    make_corpus,
    apply_random_edits,
    reference_connected_components,
    random_words,
    shingle_set,
)


def test_tuned_banding_meets_target_recall_at_threshold():
    banding = minhash.tune_banding(0.8, 0.99)
    rng = np.random.default_rng(0)
    hashes = rng.integers(-(2**63), 2**63, (4000, 50))
    offsets = np.arange(4001) * 45
    left_keys, right_keys = (
        banding.keys(subset.ravel(), offsets)
        for subset in (hashes[:, :45], hashes[:, 5:])
    )
    assert (left_keys == right_keys).any(axis=1).mean() > 0.98
    assert (
        not (left_keys == np.roll(right_keys, 1, axis=0)).any()
        and banding.collision_chance(0.2) < 0.02
    )


def test_removes_duplicate_passages_and_preserves_other_text(spark):
    rng = random.Random(4)

    def random_text(num_words):
        return " ".join(random_words(rng, num_words))

    paragraph = random_words(rng, 150)
    passages = [random_text(50) for _ in range(30)]
    repeated_line = random_text(60)
    below_threshold = " ".join(
        word if i % 14 else "other" for i, word in enumerate(paragraph)
    )
    shingles = shingle_set(below_threshold, 5), shingle_set(" ".join(paragraph), 5)
    assert 0.4 < len(shingles[0] & shingles[1]) / len(shingles[0] | shingles[1]) < 0.8
    originals = [
        " ".join(paragraph),
        *(f"{random_text(40)} {passage} {random_text(9)}" for passage in passages),
    ]
    clean = [
        *BLANK_TEXTS,
        "short line",
        "short line\nand another",
        below_threshold,
        f"{repeated_line}\n{repeated_line}",
        random_text(200_000),
    ]
    contexts = [(f"é🙂 {random_text(30)}\n", f"\n{random_text(30)}") for _ in range(40)]
    near_duplicates = [
        before + " ".join(apply_random_edits(rng, paragraph, 2)).upper() + after
        for before, after in contexts
    ]
    inline_duplicates = [
        f"{random_text(70)} {passage} {random_text(70)}" for passage in passages
    ]
    rows = [
        *enumerate(
            [*originals, *clean, *near_duplicates, *inline_duplicates, originals[1]]
        ),
        (None, originals[0]),
        (0, originals[0]),
    ]

    settings = paragraph_dedup.Settings(block_sets=8)
    actual = paragraph_dedup.remove_repeats(
        make_corpus(spark, rows), settings
    ).collect()
    assert len(actual) == len(rows)
    by_id = {row.doc_id: row for row in actual}
    results = (by_id[doc_id] for doc_id in range(len(rows) - 2))
    for text, row in zip([*originals, *clean], results):
        assert (row.text, row.removed_spans, row.repeated_chars > 0) == (
            text,
            [],
            text in originals,
        )
    for (before, after), row in zip(contexts, results):
        assert row.text == before + after
    for text, passage, row in zip(inline_duplicates, passages, results):
        ((start, end),) = row.removed_spans
        assert (
            row.text == text[:start] + text[end:] and row.removed_chars == end - start
        )
        assert (
            passage in text[start:end]
            and " ".join(text[start:end].split()[1:-1]) in passage
        )
    assert next(results).text.strip() == "" and by_id[None].text == originals[0]


def test_removes_short_duplicates_and_near_duplicates_with_short_lines(spark):
    rng = random.Random(14)
    short_text = " ".join(random_words(rng, 25))
    lines = [" ".join(random_words(rng, 24)) for _ in range(2)]
    # With the lines swapped, the texts share no 26-word window but still share 40 of 48 shingles.
    originals = ["short line", short_text, "\n".join(lines)]
    duplicates = ["short line", short_text.upper(), "\n".join(reversed(lines))]
    actual = (
        paragraph_dedup.remove_repeats(
            make_corpus(spark, enumerate(originals + duplicates))
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in actual] == [*originals, "", "", ""]
    assert [row.repeated_chars for row in actual] == [
        len(text) for text in originals + duplicates
    ]


def test_removes_short_and_cjk_duplicates_between_long_paragraphs(spark):
    rng = random.Random(15)

    def random_text(num_words):
        return " ".join(random_words(rng, num_words))

    def random_cjk(num_chars):
        return "".join(chr(0x4E00 + rng.randrange(3000)) for _ in range(num_chars))

    short_line = random_text(20)
    heading = random_text(9)
    paragraph = random_cjk(600)
    passage = random_cjk(60)
    original = "\n".join(
        [
            random_text(40),
            short_line,
            random_text(40),
            heading,
            random_text(40),
            paragraph,
            random_cjk(90) + passage + random_cjk(90),
        ]
    )
    near_duplicate = paragraph[:300] + paragraph[303:]
    cases = [
        (f"{random_text(40)}\n", shared, f"\n{random_text(40)}")
        for shared in (short_line, paragraph, near_duplicate)
    ]
    cases += [
        (random_cjk(90), passage, random_cjk(90)),
        (f"{random_text(40)}\n{heading}\n", "", random_text(40)),
    ]
    texts = [original, *map("".join, cases)]
    first, *rest = (
        paragraph_dedup.remove_repeats(make_corpus(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in rest] == [
        before + after for before, _, after in cases
    ] and first.text == original
    assert (
        rest[0].repeated_chars,
        rest[0].boilerplate_chars,
        rest[1].boilerplate_chars,
    ) == (0, len(short_line), 0)


def test_removals_match_brute_force_pairwise_comparison(spark):
    """The short lines are too short to contain a window, and the lines between them are unique to each document."""
    rng = random.Random(16)
    sources = [random_words(rng, rng.randint(12, 22)) for _ in range(60)]
    short_lines = [
        " ".join(apply_random_edits(rng, rng.choice(sources), rng.choice([0, 1, 1, 2])))
        for _ in range(600)
    ]
    shingles = [shingle_set(line, 5) for line in short_lines]
    edges = [
        (a, b)
        for a, b in combinations(range(600), 2)
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])
    ]
    expected = {
        line_id
        for line_id, root_id in reference_connected_components(
            range(600), edges
        ).items()
        if root_id // 3 < line_id // 3
    }
    assert (
        len(
            {
                line_id
                for line_id in expected
                if short_lines[line_id] not in short_lines[:line_id]
            }
        )
        > 30
    )

    line_pairs = [
        [line, " ".join(f"own{line_id}.{n}" for n in range(26))]
        for line_id, line in enumerate(short_lines)
    ]
    texts = [
        "\n".join(sum(line_pairs[start : start + 3], [])) for start in range(0, 600, 3)
    ]
    actual = (
        paragraph_dedup.remove_repeats(make_corpus(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    output_lines = [line for row in actual for line in row.text.split("\n")]
    removed = {
        line_id
        for line_id, line in enumerate(output_lines[::2])
        if line != short_lines[line_id]
    }
    assert removed <= expected and len(removed) >= 0.99 * len(expected)
    assert output_lines[1::2] == [long_line for _, long_line in line_pairs] and not any(
        output_lines[2 * line_id] for line_id in removed
    )


@pytest.mark.parametrize(
    ("original", "copy", "agreeing"),
    [
        (" a b c", "  A\tb other", "  A\tb"),
        (" é b", " É b", ""),
        (" ab", " a", ""),
        ("", " a", ""),
        (" a\nthe cat", " a\nthe dog", " a"),
        ("\nshort line\r\nx", "\nshort line\r\ny", "\nshort line"),
        ("\na b c d", "\na b c other", "\na b c"),
    ],
)
def test_margin_matching_is_symmetric_forward_and_backward(original, copy, agreeing):
    after = margins.WordReader(f"end{original}").margin(3, True, 26)
    assert margins.WordReader(f"🙂{copy}").agreement(1, True, after, 3) == (
        1,
        1 + len(agreeing),
    )
    before = margins.WordReader(f"{original[::-1]}start").margin(
        len(original), False, 26
    )
    start, end = margins.WordReader(f"{copy[::-1]}🙂").agreement(
        len(copy), False, before, 3
    )
    assert (end - start, end) == (len(agreeing), len(copy))


def test_empty_corpus_returns_no_rows(spark):
    assert paragraph_dedup.remove_repeats(make_corpus(spark, [])).collect() == []
