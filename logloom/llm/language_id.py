"""Language identification with character n-gram models and calibrated out-of-distribution rejection.

Each text is assigned the language whose Kneser-Ney model gives the lowest cross-entropy, in bits per character. The
text is rejected if that value is well above the language's typical one, as with junk, code and unseen languages.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from logloom.functions import with_column_evaluated_once
from logloom.llm import arrays, corpus, kneser_ney
from logloom.llm.batches import map_and_sum_batches, map_batches, map_texts

UNDETERMINED = "und"

_FINAL, _TRIAL = "final:", "trial:"
_MAX_HOLDOUT_FRACTION = 0.1
_TEMPERATURES = 2.0 ** np.arange(12)

# A text of this many characters may deviate twice as far from the typical cross-entropy as a very long one.
_NOISY_LENGTH = 100


@dataclass(frozen=True)
class Settings:
    """Training settings. ``order`` is the n-gram length, and ``max_grams`` caps the total size of all models.

    Each language is trained on a random sample of about ``max_texts`` full texts, or on all of them if it has fewer,
    and its model retains every n-gram in the sample. The sample size is halved until the models fit within the cap.
    Set ``prune`` to keep the sample size and drop the rarest n-grams instead.

    The rejection threshold is chosen so that at most a ``false_rejections`` fraction of unseen texts in the trained
    languages exceeds it, and is at least ``min_excess_bits`` per character. It is calibrated on up to about
    ``calibration_texts`` texts, with an equal quota for each language.
    """

    order: int = 4
    max_grams: int = 1_000_000
    max_texts: int = 1_000_000
    prune: bool = False
    false_rejections: float = 0.001
    min_excess_bits: float = 1.0
    calibration_texts: int = 20_000

    def __post_init__(self) -> None:
        if not 1 <= self.order <= kneser_ney.MAX_ORDER:
            raise ValueError(f"the order must be from 1 to {kneser_ney.MAX_ORDER}")


@dataclass(frozen=True)
class LanguageModels:
    """Per-language models, their ``typical`` bits per character, and the score calibration parameters."""

    order: int
    models: dict[str, kneser_ney.Model]
    typical: dict[str, float]
    max_excess: float
    temperature: float

    def judge(self, texts: list[str]) -> list:
        """Classify a batch of texts and return the columns of :func:`identify_languages`, excluding the id."""
        ngrams, offsets = kneser_ney.extract_ngrams(texts, self.order)
        lengths = np.diff(offsets)
        is_blank = lengths == 0
        if not self.models:
            return [
                [UNDETERMINED] * len(texts),
                [None] * len(texts),
                np.zeros(len(texts)),
                is_blank,
            ]
        bits = kneser_ney.compute_cross_entropies(
            list(self.models.values()), ngrams, offsets
        )
        best_idx = bits.argmin(axis=1)
        min_bits = bits.min(axis=1)
        fallback_bits = np.median(list(self.typical.values()) or np.inf)
        typical_bits = np.array(
            [self.typical.get(language, fallback_bits) for language in self.models]
        )
        excess_ratio = (
            np.maximum(
                _normalized_excess_bits(min_bits, typical_bits[best_idx], lengths), 0
            )
            / self.max_excess
        )
        scores = _compute_posteriors(bits, lengths, self.temperature).max(
            axis=1
        ) * 0.5 ** (excess_ratio**2)
        languages = np.where(
            is_blank, UNDETERMINED, np.array(list(self.models), object)[best_idx]
        )
        return [
            languages,
            pa.array(min_bits, mask=is_blank),
            np.where(is_blank, 0.0, scores),
            is_blank | (excess_ratio > 1),
        ]


def train(documents: DataFrame, settings: Settings = Settings()) -> LanguageModels:
    """Train on the full ``text`` of rows with a non-null ``lang``, within the limits in ``settings``.

    A single pass counts n-grams for two sets of models: the final models, and trial models that exclude a holdout
    sample of each language. Evaluating the trial models on the holdout calibrates the scores and the rejection
    threshold. Duplicate texts within a language always land in the same split. A language with too few texts to
    calibrate falls back to the median typical cross-entropy of the others. Rejection of texts that contain letters
    is disabled only if no language can be calibrated.
    """
    labelled_df = documents.select(
        F.col("lang").cast("string"), corpus.clean_text()
    ).dropna()
    text_hash = F.xxhash64("text")
    language_stats = (
        labelled_df.groupBy("lang")
        .agg(F.count("*").alias("texts"), F.min(text_hash), F.max(text_hash))
        .collect()
    )
    sample_size = min(
        settings.max_texts, max((row.texts for row in language_stats), default=1)
    )
    while (
        models := _estimate_models(
            sample_df := _sample_by_language(
                labelled_df, language_stats, sample_size, settings
            ),
            settings,
        )
    ) is None:
        if not (sample_size := sample_size // 2):
            raise ValueError(
                f"even one text of each language has more than {settings.max_grams} n-grams"
            )
    final_models, trial_models = (
        {
            name.removeprefix(prefix): model
            for name, model in models.items()
            if name.startswith(prefix)
        }
        for prefix in (_FINAL, _TRIAL)
    )
    return LanguageModels(
        settings.order,
        final_models,
        *_calibrate(sample_df.filter("withheld"), trial_models, settings),
    )


def _estimate_models(
    sample_df: DataFrame, settings: Settings
) -> dict[str, kneser_ney.Model] | None:
    """Estimate the final and trial models, or return ``None`` if they do not fit within ``max_grams``."""

    def count_ngrams(batch: pa.RecordBatch) -> list:
        chunks = []
        for language, is_holdout in set(
            zip(batch["lang"].to_pylist(), batch["withheld"].to_pylist())
        ):
            group_mask = pc.and_(
                pc.equal(batch["lang"], language),
                pc.equal(batch["withheld"], is_holdout),
            )
            texts = batch["text"].filter(group_mask)
            ngrams, counts = pc.value_counts(
                kneser_ney.extract_ngrams(texts.to_pylist(), settings.order)[0]
            ).flatten()
            chunks.append(
                [
                    pa.repeat(language, len(ngrams)),
                    pa.repeat(is_holdout, len(ngrams)),
                    ngrams,
                    counts,
                ]
            )
        return [pa.concat_arrays(column) for column in zip(*chunks)]

    counts_df = map_and_sum_batches(
        sample_df,
        count_ngrams,
        "lang string, withheld boolean, gram bigint, count bigint",
    )
    prefixes = F.when(F.col("withheld"), F.lit([_FINAL])).otherwise(
        F.lit([_FINAL, _TRIAL])
    )
    model_counts_df = counts_df.withColumn("use", F.explode(prefixes)).withColumn(
        "model", F.concat("use", "lang")
    )
    return kneser_ney.estimate_models(
        model_counts_df, settings.order, settings.max_grams, settings.prune
    )


def identify_languages(documents: DataFrame, models: LanguageModels) -> DataFrame:
    """Return each row's ``doc_id``, predicted ``language``, ``bits`` per character, ``score`` and ``rejected`` flag.

    The score, from 0 to 1, is the posterior probability of that language among the trained ones, penalized for a poor
    fit: it is halved at the rejection threshold. The prediction uses the full text and no other column. Ties go to
    the language that sorts first.

    A text that is null or has no letters is labelled ``und``, scores 0 and is rejected. If no language was trained,
    every text is ``und``, but only null texts and those without letters are rejected. Null ids and duplicate rows are
    classified like any other row.
    """
    return documents.select(
        corpus.doc_id(), _predict_language(documents, models).alias("verdict")
    ).select("doc_id", "verdict.*")


def drop_rejected(
    documents: DataFrame, models: LanguageModels, label: str | None = None
) -> DataFrame:
    """Filter out the documents that :func:`identify_languages` rejects, preserving all columns. Requires no shuffle.

    If ``label`` is given, the column of that name is set to the predicted language.
    """
    nested_df = documents.select(F.struct("*").alias("document"))
    accepted_df = with_column_evaluated_once(
        nested_df, "verdict", _predict_language(nested_df, models, "document.text")
    ).filter(~F.col("verdict.rejected"))
    if label:
        accepted_df = accepted_df.withColumn(
            "document", F.col("document").withField(label, F.col("verdict.language"))
        )
    return accepted_df.select("document.*")


def _sample_by_language(
    labelled_df: DataFrame,
    language_stats: list[Row],
    sample_size: int,
    settings: Settings,
) -> DataFrame:
    """Sample about ``sample_size`` texts per language, and at least one, given each language's count and hash range.

    A holdout fraction is flagged as ``withheld``. It includes at least one distinct text per language, unless that
    would leave none for training.
    """
    bounds = []
    for language, count, min_hash, max_hash in language_stats:
        sample_fraction = min(sample_size / count, 1)
        holdout_fraction = min(
            _MAX_HOLDOUT_FRACTION * sample_fraction,
            settings.calibration_texts / len(language_stats) / count,
        )
        sample_cutoff = min(
            max(int(sample_fraction * 2**64) - 2**63, min_hash), max_hash
        )
        holdout_cutoff = min(
            max(int(holdout_fraction * 2**64) - 2**63, min_hash + 1), sample_cutoff
        )
        bounds.append(
            {"lang": language, "first": holdout_cutoff, "last": sample_cutoff}
        )
    bounds_table = pa.Table.from_pylist(
        bounds,
        pa.schema({"lang": pa.string(), "first": pa.int64(), "last": pa.int64()}),
    )
    text_hash = F.xxhash64("text")
    joined_df = labelled_df.join(
        F.broadcast(labelled_df.sparkSession.createDataFrame(bounds_table)), "lang"
    )
    return joined_df.filter(text_hash <= F.col("last")).select(
        "lang", "text", (text_hash < F.col("first")).alias("withheld")
    )


def _predict_language(
    documents: DataFrame, models: LanguageModels, text_col: str = "text"
) -> Column:
    broadcast_models = documents.sparkSession.sparkContext.broadcast(models)
    schema = "language string, bits double, score double, rejected boolean"
    return map_texts(
        corpus.clean_text(text_col),
        lambda batch: broadcast_models.value.judge(batch["text"].to_pylist()),
        schema,
    )


def _normalized_excess_bits(
    bits: np.ndarray, typical_bits: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    return (bits - typical_bits) / (1 + np.sqrt(_NOISY_LENGTH / np.maximum(lengths, 1)))


def _compute_posteriors(
    bits: np.ndarray, lengths: np.ndarray, temperature: float
) -> np.ndarray:
    weights = np.exp2(
        (bits.min(axis=1, keepdims=True) - bits) * lengths[:, None] / temperature
    )
    return weights / weights.sum(axis=1, keepdims=True)


def _calibrate(
    holdout_df: DataFrame, trial_models: dict[str, kneser_ney.Model], settings: Settings
) -> tuple[dict[str, float], float, float]:
    """Return typical bits per character by language, the rejection threshold, and the best temperature by log loss."""
    languages = list(trial_models)
    broadcast_models = holdout_df.sparkSession.sparkContext.broadcast(
        list(trial_models.values())
    )

    def score_batch(batch: pa.RecordBatch) -> list:
        ngrams, offsets = kneser_ney.extract_ngrams(
            batch["text"].to_pylist(), settings.order
        )
        bits = arrays.rows_to_lists(
            kneser_ney.compute_cross_entropies(broadcast_models.value, ngrams, offsets)
        )
        return [
            batch["draw"],
            pc.index_in(batch["lang"], pa.array(languages, pa.string())),
            np.diff(offsets),
            bits,
        ]

    hashed_df = holdout_df.withColumn("draw", F.xxhash64("text", "lang"))
    scored_df = map_batches(
        hashed_df,
        score_batch,
        "draw bigint, label int, length bigint, bits array<double>",
    )
    valid_df = scored_df.filter("label IS NOT NULL AND length > 0").dropDuplicates(
        ["draw"]
    )
    sample = valid_df.toArrow().sort_by("draw")
    if not len(sample):
        return {}, settings.min_excess_bits, 1.0
    labels, lengths, bits = (
        np.array(sample[name].to_pylist()) for name in ("label", "length", "bits")
    )
    row_idx = np.arange(len(labels))
    losses = [
        -np.log(
            _compute_posteriors(bits, lengths, temperature)[row_idx, labels] + 1e-4
        ).mean()
        for temperature in _TEMPERATURES
    ]

    is_correct = bits.argmin(axis=1) == labels
    labels, lengths, label_bits = (
        labels[is_correct],
        lengths[is_correct],
        bits[row_idx, labels][is_correct],
    )
    typical_bits = {
        languages[label]: float(np.median(label_bits[labels == label]))
        for label in np.unique(labels)
    }
    excess_bits = _normalized_excess_bits(
        label_bits,
        np.array([typical_bits[languages[label]] for label in labels]),
        lengths,
    )
    threshold = np.quantile(
        np.append(excess_bits, 0.0), 1 - settings.false_rejections, method="higher"
    )
    return (
        typical_bits,
        max(float(threshold), settings.min_excess_bits),
        float(_TEMPERATURES[np.argmin(losses)]),
    )
