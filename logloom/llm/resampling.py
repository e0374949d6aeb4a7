"""Importance resampling of a corpus towards a target distribution, using hashed n-gram features (Xie et al., 2023).

Web text contains many duplicate lines: menus, footers, notices and copied pages. Texts are therefore split on newlines,
and features are computed once per distinct line. A line's feature counts are multiplied by its number of occurrences,
and its total gain (log-likelihood ratio) is joined back to the documents on the line's digest. N-grams that span line
breaks are added from the words at the line boundaries.

Gains and scores are in thousandths of a nat, rounded down, so sums do not depend on row order. All steps use built-in
Spark functions. Map-side aggregation counts hot lines before the shuffle, even one shared by a third of the corpus.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions import with_column_evaluated_once
from logloom.llm import corpus
from logloom.operators.ordering import with_global_row_number
from logloom.operators.skew import lookup_join
from logloom.storage import ScratchDirectory

# Limits the size of the broadcast gains table, which has one row per bucket.
MAX_BUCKETS = 1 << 20

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]++"
_UNITS_PER_NAT = 1000


@dataclass(frozen=True)
class HashedNgramFeatures:
    """N-grams of 1 to ``max_words`` words, joined with spaces and hashed with CRC-32 into ``buckets`` buckets.

    A word is a sequence of ASCII letters, ASCII digits and non-ASCII characters. A to Z are lowercased.
    """

    max_words: int = 2
    buckets: int = 10_000

    def __post_init__(self) -> None:
        if self.max_words < 1 or not 1 <= self.buckets <= MAX_BUCKETS:
            raise ValueError(
                f"a feature needs at least one word, and there may be 1 to {MAX_BUCKETS} buckets"
            )

    def inside(self, words: Column) -> Column:
        """Return the bucket of each n-gram in an array of words."""
        multiword_buckets = self._of_runs(
            words, lambda ngram: self._bucket(F.array_join(ngram, " "))
        )
        return F.concat(F.transform(words, self._bucket), *multiword_buckets)

    def across(self, boundary_words: Column) -> Column:
        """Return the bucket of each n-gram that spans multiple lines, given an array of ``line_no`` and ``word``."""

        def hash_if_cross_line(ngram: Column) -> Column:
            is_cross_line = ngram[0]["line_no"] != F.element_at(ngram, -1)["line_no"]
            return F.when(is_cross_line, self._bucket(F.array_join(ngram["word"], " ")))

        return F.array_compact(
            F.concat(*self._of_runs(boundary_words, hash_if_cross_line))
        )

    def edges(self, words: Column) -> Column:
        """Return the leading and trailing words of a line that can be part of a cross-line n-gram."""
        context_size = self.max_words - 1
        boundary_words = F.concat(
            F.slice(words, 1, context_size),
            F.slice(words, F.size(words) - context_size + 1, context_size),
        )
        return F.when(F.size(words) > 2 * context_size, boundary_words).otherwise(words)

    def _bucket(self, feature: Column) -> Column:
        return (F.crc32(feature) % self.buckets).cast("int")

    def _of_runs(self, items: Column, func: Callable[[Column], Column]) -> list[Column]:
        def map_ngrams(width: int) -> Column:
            starts = F.when(
                F.size(items) >= width, F.sequence(F.lit(1), F.size(items) - width + 1)
            )
            return F.transform(
                F.coalesce(starts, F.array()),
                lambda start: func(F.slice(items, start, width)),
            )

        return [map_ngrams(width) for width in range(2, self.max_words + 1)]


@dataclass(frozen=True)
class SegmentedTexts:
    """A table of texts split into lines. All three DataFrames are materialized.

    ``rows`` has a unique ``row`` id, the ``doc_id`` and the line ``digests`` of each input row. ``lines`` has each
    distinct ``digest`` with its ``occurrences``, ``n_words``, ``buckets`` and ``edges``. ``crossings`` has the
    ``buckets`` of each row's cross-line n-grams, or is None when only unigrams are used.
    """

    rows: DataFrame
    lines: DataFrame
    crossings: DataFrame | None

    @classmethod
    def cut(
        cls, texts: DataFrame, features: HashedNgramFeatures, scratch: ScratchDirectory
    ) -> SegmentedTexts:
        """Split each row's ``text`` into lines and compute the features of each distinct line."""
        split_texts = texts.select(
            corpus.doc_id(),
            F.array_remove(F.split(corpus.clean_text(), "\n"), "").alias("lines"),
        )
        digests = F.transform("lines", _hash_line).alias("digests")
        rows = scratch.keep(
            split_texts.select(
                F.monotonically_increasing_id().alias("row"), "doc_id", digests
            )
        )
        line_counts = (
            split_texts.select(F.explode("lines").alias("line"))
            .groupBy("line")
            .agg(F.count("*").alias("occurrences"))
        )
        lowercased = F.translate("line", string.ascii_uppercase, string.ascii_lowercase)
        line_features = with_column_evaluated_once(
            line_counts,
            "words",
            F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0),
        ).select(
            _hash_line(F.col("line")).alias("digest"),
            "occurrences",
            F.size("words").alias("n_words"),
            features.inside(F.col("words")).alias("buckets"),
            features.edges(F.col("words")).alias("edges"),
        )
        lines = scratch.keep(line_features)
        return cls(
            rows,
            lines,
            (
                scratch.keep(_compute_cross_line_features(rows, lines, features))
                if features.max_words > 1
                else None
            ),
        )

    def bucket_counts(self) -> DataFrame:
        """Return the feature ``count`` of each non-empty ``bucket``."""
        bucket_arrays = self.lines.select("buckets", "occurrences")
        if self.crossings is not None:
            bucket_arrays = bucket_arrays.union(
                self.crossings.select("buckets", F.lit(1))
            )
        exploded = bucket_arrays.select(
            F.explode("buckets").alias("bucket"), "occurrences"
        )
        return exploded.groupBy("bucket").agg(F.sum("occurrences").alias("count"))

    def totals(self, gains: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_words``, ``n_features`` and total ``gain``."""

        def sum_gains(bucket_arrays: DataFrame, *group_cols: str) -> DataFrame:
            feature_gains = bucket_arrays.select(
                *group_cols, F.explode("buckets").alias("bucket")
            ).join(F.broadcast(gains), "bucket")
            return feature_gains.groupBy(*group_cols).agg(
                F.count("*").alias("n_features"), F.sum("gain").alias("gain")
            )

        occurrences = self.rows.select(
            "row", "doc_id", F.explode("digests").alias("digest")
        )
        subtotals = lookup_join(
            occurrences, sum_gains(self.lines, "digest", "n_words"), "digest", "inner"
        )
        subtotals = subtotals.unionByName(
            self.rows.select("row", "doc_id"), allowMissingColumns=True
        )
        if self.crossings is not None:
            subtotals = subtotals.unionByName(
                sum_gains(self.crossings, "row", "doc_id"), allowMissingColumns=True
            )
        sums = [
            F.coalesce(F.sum(name), F.lit(0)).alias(name)
            for name in ("n_words", "n_features", "gain")
        ]
        return subtotals.groupBy("row", "doc_id").agg(*sums).drop("row")


def _hash_line(line: Column) -> Column:
    return F.unhex(F.substring(F.sha2(line, 256), 1, 32))


def _compute_cross_line_features(
    rows: DataFrame, lines: DataFrame, features: HashedNgramFeatures
) -> DataFrame:
    occurrences = rows.select(
        "row", "doc_id", F.posexplode("digests").alias("line_no", "digest")
    )
    words_with_line_no = F.transform(
        "edges", lambda word: F.struct("line_no", word.alias("word"))
    ).alias("words")
    ordered_words = F.flatten(
        F.sort_array(F.collect_list(F.struct("line_no", words_with_line_no)))["words"]
    )
    line_boundaries = lookup_join(
        occurrences, lines.select("digest", "edges"), "digest", "inner"
    )
    by_row = with_column_evaluated_once(
        line_boundaries.groupBy("row", "doc_id").agg(ordered_words.alias("edges")),
        "edges",
        F.col("edges"),
    )
    return by_row.select(
        "row", "doc_id", features.across(F.col("edges")).alias("buckets")
    )


def compute_bucket_gains(
    source: SegmentedTexts,
    target: SegmentedTexts,
    num_buckets: int,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Return the ``gain`` of each ``bucket``: the log ratio of its add-one smoothed target and source probabilities."""
    count_dfs = source.bucket_counts().toDF(
        "bucket", "source"
    ), target.bucket_counts().toDF("bucket", "target")
    joined = count_dfs[0].join(count_dfs[1], "bucket", "full").fillna(0)
    counts, totals = scratch.keep_measured(
        joined, source=F.sum("source"), target=F.sum("target")
    )
    numerator = (F.col("target") + 1) * float(totals["source"] + num_buckets)
    denominator = (F.col("source") + 1) * float(totals["target"] + num_buckets)
    return counts.select(
        "bucket", F.floor(_UNITS_PER_NAT * F.log(numerator / denominator)).alias("gain")
    )


def compute_importance_weights(
    documents: DataFrame,
    target: DataFrame,
    features: HashedNgramFeatures = HashedNgramFeatures(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``n_features`` and ``weight`` (mean feature gain, rounded down).

    ``target`` needs only a ``text`` column. A null or empty text in either table has no features and a weight of 0.
    Very long texts are processed in full, but word arrays are built only one line at a time. Rows with null ids and
    duplicate rows are counted and weighted like any other, and extra columns are ignored. An empty corpus returns no
    rows, and an empty target is treated as a uniform distribution over the buckets.
    """
    scratch = ScratchDirectory(documents.sparkSession)
    source_texts = SegmentedTexts.cut(documents, features, scratch)
    target_texts = SegmentedTexts.cut(
        target.select(F.lit(None).alias("doc_id"), "text"), features, scratch
    )
    totals = source_texts.totals(
        compute_bucket_gains(source_texts, target_texts, features.buckets, scratch)
    )
    mean_gain = F.expr(
        "if(n_features = 0, 0, (gain - pmod(gain, n_features)) div n_features)"
    )
    return totals.select("doc_id", "n_words", "n_features", mean_gain.alias("weight"))


def sample_by_weight(
    weights: DataFrame, percent: float, seed: int, min_words: int = 20
) -> DataFrame:
    """Add a ``score`` and, for sampled rows, a 1-based ``rank`` to the output of :func:`compute_importance_weights`.

    The score is the weight plus Gumbel noise that depends only on the seed and the id, so taking the top scores
    samples without replacement. The sample size is ``percent`` of the rows with at least ``min_words`` words, rounded
    down. Ties go to the smaller id, and duplicate rows get consecutive ranks. A null id gets the same noise as an empty
    id and sorts first. Ranks come from a range-partitioned sort, so no single task processes all rows.
    """
    if not 0 <= percent <= 100:
        raise ValueError("the percentage must lie between 0 and 100")
    hash_prefix = F.substring(
        F.sha2(F.concat_ws("", F.lit(f"{seed}:"), "doc_id"), 256), 1, 8
    )
    uniform = (F.conv(hash_prefix, 16, 10).cast("double") + 0.5) / 2**32
    score = F.col("weight") + F.floor(-_UNITS_PER_NAT * F.log(-F.log(uniform)))
    is_eligible = F.col("n_words") >= min_words
    scratch = ScratchDirectory(weights.sparkSession)
    scored, counts = scratch.keep_measured(
        weights.withColumn("score", score), eligible=F.count_if(is_eligible)
    )
    sample_size = math.floor(Fraction(str(percent)) * counts["eligible"] / 100)
    eligible = scored.filter(is_eligible).withColumn("_lowness", -F.col("score"))
    ranked = with_global_row_number(eligible, ["_lowness", "doc_id"], "rank").drop(
        "_lowness"
    )
    ranked = ranked.withColumn(
        "rank", F.when(F.col("rank") <= sample_size, F.col("rank"))
    )
    return ranked.unionByName(scored.filter(~is_eligible), allowMissingColumns=True)


def resample(
    documents: DataFrame,
    target: DataFrame,
    percent: float,
    seed: int,
    features: HashedNgramFeatures = HashedNgramFeatures(),
) -> DataFrame:
    """Return the documents whose id :func:`sample_by_weight` selects, with all columns. Null ids are excluded."""
    sampled = sample_by_weight(
        compute_importance_weights(documents, target, features), percent, seed
    ).dropna(subset="rank")
    joined = corpus.join_findings(
        documents,
        sampled.groupBy(F.col("doc_id").alias("key")).count(),
        corpus.doc_id(),
    )
    return joined.dropna(subset="count").select("document.*")
