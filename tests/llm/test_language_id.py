"""Tests for language identification: model scores against the Kneser-Ney formula, and predictions on unseen texts."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from logloom.llm import arrays, kneser_ney, language_id
from tests.llm.support import BLANK_TEXTS, SYLLABLES, make_corpus, random_words
from tests.support import assert_same_rows

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
LANGUAGES = {
    "ba": SYLLABLES,
    "ke": [*SYLLABLES[:6], "schö", "ung", "ei"],
    "ру": "да не ро ки ст ов 𐐨".split(),
}


def reference_cross_entropy(train_texts, text, order):
    def char_ngrams(string):
        padded = " " * (order - 1) + string + " "
        return [padded[start : start + order] for start in range(len(string) + 1)]

    counts = {
        order: Counter(
            ngram for train_text in train_texts for ngram in char_ngrams(train_text)
        )
    }
    for length in range(order - 1, 0, -1):
        counts[length] = Counter(ngram[1:] for ngram in counts[length + 1])

    def probability(ngram):
        if not ngram:
            return 2**-16
        ngram_counts = counts[len(ngram)]
        n1, n2 = (
            1 + list(ngram_counts.values()).count(frequency) for frequency in (1, 2)
        )
        discount = n1 / (n1 + 2 * n2)
        context_counts = [
            n for other, n in ngram_counts.items() if other[:-1] == ngram[:-1]
        ]
        if not context_counts:
            return probability(ngram[1:])
        return (
            max(ngram_counts[ngram] - discount, 0)
            + discount * len(context_counts) * probability(ngram[1:])
        ) / sum(context_counts)

    return -sum(math.log2(probability(ngram)) for ngram in char_ngrams(text)) / len(
        char_ngrams(text)
    )


@pytest.mark.parametrize("order", [2, 4])
def test_cross_entropy_matches_interpolated_kneser_ney(spark, order):
    rng = random.Random(7)
    train_texts = [
        " ".join(random_words(rng, 12, [*SYLLABLES, "語"])) for _ in range(20)
    ]
    train_df = make_corpus(
        spark, [(1, text, "x") for text in train_texts], LABELLED_SCHEMA
    )
    models = language_id.train(train_df, language_id.Settings(order=order)).models
    texts = [train_texts[0], "b", "bake ran語 zzz"]
    cross_entropies = kneser_ney.compute_cross_entropies(
        [models["x"]], *kneser_ney.extract_ngrams(texts, order)
    )
    assert cross_entropies[:, 0].tolist() == pytest.approx(
        [reference_cross_entropy(train_texts, text, order) for text in texts]
    )


@pytest.mark.parametrize("max_grams", [1_000_000, 1200])
def test_identifies_unseen_texts_and_rejects_unknown_languages(spark, max_grams):
    rng = random.Random(8)

    def make_labelled_texts(count):
        return [
            (" ".join(random_words(rng, rng.randint(15, 80), syllables)), lang)
            for lang, syllables in [*LANGUAGES.items()] * count
        ]

    train_rows = [
        (doc_id, *row)
        for doc_id, row in enumerate(
            [*make_labelled_texts(80), (None, "ba"), ("qqq", None), ("12", "ke")]
        )
    ]
    settings = language_id.Settings(max_grams=max_grams, prune=max_grams < 10_000)
    models = language_id.train(
        make_corpus(spark, train_rows, LABELLED_SCHEMA), settings
    )
    assert (
        sum(
            len(level.shares.hashes)
            for model in models.models.values()
            for level in model
        )
        <= max_grams
    )

    known_lang_rows = [
        *make_labelled_texts(20),
        (" ".join(random_words(rng, 200_000)).upper(), "ba"),
    ]
    unknown_lang_texts = [
        "the quick brown fox jumps over the lazy dog " * 5,
        "ζωή και φως " * 20,
    ]
    unseen_texts = (
        [text for text, _ in known_lang_rows]
        + unknown_lang_texts
        + [*BLANK_TEXTS, "12 ?!"]
    )
    documents_df = make_corpus(
        spark, [*enumerate(unseen_texts), (None, unseen_texts[0]), (0, unseen_texts[0])]
    )
    predictions_by_id = {
        row.doc_id: row
        for row in language_id.identify_languages(documents_df, models).collect()
    }
    predictions = [predictions_by_id[doc_id] for doc_id in range(len(unseen_texts))]
    assert [(row.language, row.rejected) for row in predictions[:-6]] == [
        (lang, False) for _, lang in known_lang_rows
    ]
    assert (
        all(0.5 < row.score <= 1 for row in predictions[:-6])
        and predictions_by_id[None][1:] == predictions_by_id[0][1:]
    )
    assert all(
        row.rejected and row.language in LANGUAGES and 0 <= row.score < 0.5
        for row in predictions[-6:-4]
    )
    assert {row[1:] for row in predictions[-4:]} == {("und", None, 0.0, True)}
    accepted_df = language_id.drop_rejected(documents_df, models)
    assert (
        accepted_df.columns == documents_df.columns
        and accepted_df.count() == len(known_lang_rows) + 2
    )


@pytest.mark.parametrize("rare_texts", [1, 8])
def test_rare_language_model_in_large_corpus_rejects_unknown_languages(
    spark, rare_texts
):
    rng = random.Random(9)
    labels = ["ba"] * 2000 + ["ру"] * rare_texts
    train_rows = [
        (doc_id, " ".join(random_words(rng, 60, LANGUAGES[lang])), lang)
        for doc_id, lang in enumerate(labels)
    ]
    models = language_id.train(
        make_corpus(spark, train_rows, LABELLED_SCHEMA),
        language_id.Settings(calibration_texts=20),
    )
    documents_df = make_corpus(
        spark, enumerate([train_rows[-1][1], "ζωή και φως да " * 20])
    )
    known, unknown = (
        language_id.identify_languages(documents_df, models).orderBy("doc_id").collect()
    )
    assert (known.language, known.rejected, unknown.language, unknown.rejected) == (
        "ру",
        False,
        "ру",
        True,
    )
    assert unknown.score < 0.5 and ("ру" in models.typical) == (rare_texts > 1)


def test_keeps_all_ngrams_when_total_is_within_limit(spark):
    rng = random.Random(10)
    train_rows = [
        (1, " ".join(random_words(rng, 500, syllables)), lang)
        for lang, syllables in LANGUAGES.items()
    ]
    num_ngrams = sum(
        len(set(kneser_ney.extract_ngrams([text], order)[0]))
        for _, text, _ in train_rows
        for order in range(1, 5)
    )
    models = language_id.train(
        make_corpus(spark, train_rows, LABELLED_SCHEMA),
        language_id.Settings(max_grams=num_ngrams),
    ).models
    assert (
        sum(len(level.shares.hashes) for model in models.values() for level in model)
        == num_ngrams
    )


@pytest.mark.parametrize("bound", [{"max_grams": 6000}, {"max_texts": 25}])
def test_size_limit_samples_whole_texts_and_keeps_all_rare_language_texts(spark, bound):
    rng = random.Random(11)
    texts = [
        "".join(chr(0x4E00 + rng.randrange(5000)) for _ in range(40))
        for _ in range(203)
    ]
    train_df = make_corpus(
        spark,
        [
            (doc_id, text, "ba" if doc_id < 200 else "ke")
            for doc_id, text in enumerate(texts)
        ],
        LABELLED_SCHEMA,
    )
    models = language_id.train(train_df, language_id.Settings(**bound)).models
    hashes = [
        arrays.mix64(kneser_ney.extract_ngrams([text], 4)[0][3:]) for text in texts
    ]
    coverage = [
        np.isin(
            doc_hashes, models["ba" if doc_id < 200 else "ke"][3].shares.hashes
        ).mean()
        for doc_id, doc_hashes in enumerate(hashes)
    ]
    assert (
        set(coverage) == {0, 1}
        and 10 < sum(coverage) < 45
        and coverage[200:] == [1, 1, 1]
    )


def test_breaks_ties_alphabetically_and_writes_prediction_to_label_column(spark):
    text = " ".join(random_words(random.Random(3), 200))
    documents_df = make_corpus(
        spark,
        [(1, text, "ke"), (2, text, "ba"), (3, text, None), (4, None, "ke")],
        LABELLED_SCHEMA,
    )
    accepted_df = language_id.drop_rejected(
        documents_df, language_id.train(documents_df), label="lang"
    )
    assert accepted_df.dtypes == documents_df.dtypes
    assert_same_rows(
        accepted_df.select("doc_id", "lang"), [(1, "ba"), (2, "ba"), (3, "ba")]
    )


def test_empty_training_set_predicts_undetermined_and_rejects_only_blank_texts(spark):
    models = language_id.train(make_corpus(spark, [], LABELLED_SCHEMA))
    predictions_df = language_id.identify_languages(
        make_corpus(spark, [(1, "text"), (2, None)]), models
    )
    assert_same_rows(
        predictions_df, [(1, "und", None, 0.0, False), (2, "und", None, 0.0, True)]
    )
    assert (
        language_id.identify_languages(make_corpus(spark, []), models).collect() == []
    )
