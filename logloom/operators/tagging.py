"""Multi-label naive Bayes classifier for tagging text.

All tags are trained in a single grouped count, and the model is a table of weights. Feature hashing keeps the model
small enough to broadcast regardless of vocabulary size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom import storage
from logloom.operators.skew import broadcast_if_small
from logloom.sinks import write_table

NUM_FEATURES = 1 << 20

# Additive smoothing: extra occurrences per word, split between the classes so that they are neutral for every tag.
_SMOOTHING_PSEUDOCOUNT = 10

# Weights are fixed-point integers (millionths), so that scores do not depend on summation order.
_WEIGHT_SCALE = 1_000_000

# A feature added to every document, so that the word count aggregation also yields document counts.
_BIAS_FEATURE = -1

_METADATA_FILE = "_model.json"


def _hash_features(text_col: str) -> Column:
    words = F.regexp_extract_all(
        F.lower(F.coalesce(text_col, F.lit(""))), F.lit(r"[\p{L}\p{M}\p{N}]++"), 0
    )
    return F.array_distinct(
        F.transform(words, lambda word: F.pmod(F.hash(word), F.lit(NUM_FEATURES)))
    )


def _log_likelihood_ratio(
    tagged_count: Column, total_count: Column, tagged_share: float
) -> Column:
    """Return the smoothed log-likelihood ratio of a word with and without a tag, as a fixed-point weight."""
    with_tag = tagged_count / tagged_share + _SMOOTHING_PSEUDOCOUNT
    without_tag = (total_count - tagged_count) / (
        1 - tagged_share
    ) + _SMOOTHING_PSEUDOCOUNT
    return F.round(F.log(with_tag / without_tag) * _WEIGHT_SCALE).cast("bigint")


def _posterior_probability(prior: float, weight_sum: Column) -> Column:
    if prior in (0, 1):
        return F.lit(float(prior))
    return 1 / (
        1
        + F.exp(
            -math.log(prior / (1 - prior))
            - F.coalesce(weight_sum, F.lit(0)) / _WEIGHT_SCALE
        )
    )


@dataclass(frozen=True)
class TagModel:
    """A trained model: ``priors`` (each tag's share of training documents) and ``weights`` per feature and tag."""

    priors: dict[str, float]
    weights: DataFrame

    @classmethod
    def train(
        cls,
        df: DataFrame,
        text_col: str,
        labels_col: str,
        tags: Sequence[str],
        path: str,
    ) -> TagModel:
        """Train on ``tags`` from the array column ``labels_col``, save the model to ``path`` and return it reloaded."""
        spark = df.sparkSession
        tag_flags = {
            f"tagged_{i}": F.array_contains(labels_col, tag)
            for i, tag in enumerate(tags)
        }
        counts = (
            df.withColumns(tag_flags)
            .select(
                *tag_flags,
                F.explode(
                    F.array_append(_hash_features(text_col), _BIAS_FEATURE)
                ).alias("feature"),
            )
            .groupBy("feature")
            .agg(
                F.count("*").alias("seen"),
                *[F.count_if(name).alias(name) for name in tag_flags],
            )
        )
        is_word = F.col("feature") != _BIAS_FEATURE
        count_cols = ["seen", *tag_flags]
        sums = {
            f"words_{name}": F.sum(F.when(is_word, F.col(name))) for name in count_cols
        }
        sums |= {
            f"texts_{name}": F.sum(F.when(~is_word, F.col(name))) for name in count_cols
        }
        with storage.ScratchDirectory(spark) as scratch:
            counts, totals = scratch.keep_measured(counts, **sums)
            shares = {
                name: (totals[f"words_{name}"] + 1) / (totals["words_seen"] + 2)
                for name in tag_flags
            }
            weights = F.array(
                *[
                    _log_likelihood_ratio(F.col(name), F.col("seen"), share)
                    for name, share in shares.items()
                ]
            )
            write_table(
                counts.filter(is_word).select("feature", weights.alias("weights")), path
            )
        priors = {
            tag: totals[f"texts_{name}"] / max(totals["texts_seen"], 1)
            for tag, name in zip(tags, tag_flags)
        }
        storage.write_settings(spark, f"{path}/{_METADATA_FILE}", priors)
        return cls.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TagModel:
        """Load the model saved at ``path``."""
        priors = storage.read_settings(spark, f"{path}/{_METADATA_FILE}")
        return cls(
            priors,
            spark.read.schema("feature int, weights array<bigint>").parquet(path),
        )

    def score(self, df: DataFrame, text_col: str) -> DataFrame:
        """Return one row per document and ``tag`` with its ``probability``.

        All columns other than ``text_col`` are passed through and together must uniquely identify a document.
        """
        id_cols = [name for name in df.columns if name != text_col]
        predictions = [
            F.struct(
                F.lit(tag).alias("tag"),
                _posterior_probability(prior, F.sum(F.col("weights")[i])).alias(
                    "probability"
                ),
            )
            for i, (tag, prior) in enumerate(self.priors.items())
        ]
        return (
            df.select(
                *id_cols, F.explode_outer(_hash_features(text_col)).alias("feature")
            )
            .join(broadcast_if_small(self.weights), "feature", "left")
            .groupBy(*id_cols)
            .agg(F.array(*predictions).alias("_answers"))
            .select(*id_cols, F.inline("_answers"))
        )
