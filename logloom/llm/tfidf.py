"""L2-normalized TF-IDF vectors with exact document frequencies over the whole corpus.

Each task keeps the most frequent (*listed*) terms in memory and assumes a document frequency of 1 for all others.
For the listed weights this only affects the vector's norm, which is then corrected by a join with the rare terms.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm import arrays, corpus, words
from logloom.llm.batches import map_and_sum_batches
from logloom.llm.block_max import SparseVectors
from logloom.operators.skew import lookup_join
from logloom.storage import ScratchDirectory

# A vector's terms that were weighted with an assumed document frequency, each with its share of the squared norm.
UNLISTED_FIELD = "unlisted array<struct<term: bigint, share: double>>"


def count_terms(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct word hashes in ascending order, their counts, and the per-text offsets."""
    tokenized = words.split_words(texts, words.alphanumeric)
    return arrays.value_counts_per_list(tokenized.hashes, tokenized.offsets)


def sublinear_tf(counts: np.ndarray) -> np.ndarray:
    """Apply sublinear term frequency scaling: 1 + ln(tf)."""
    return 1 + np.log(counts, dtype=float)


@dataclass(frozen=True)
class DocumentFrequencies:
    """Document frequencies (``holders``) of the listed ``terms``. A term's position is its feature index."""

    documents: int
    terms: np.ndarray
    holders: np.ndarray

    def factors(self, boosted_terms: np.ndarray, boosts: np.ndarray) -> np.ndarray:
        """Return 1 + ln((1 + N) / (1 + df)) times any boost for each listed term, then the IDF of unlisted terms."""
        idf = 1 + np.log(
            (1 + self.documents)
            / (1 + np.concatenate([self.holders, [1]], dtype=np.float32))
        )
        idf[np.searchsorted(self.terms, boosted_terms)] *= boosts
        return idf

    def vectors(
        self,
        idf: np.ndarray,
        terms: np.ndarray,
        counts: np.ndarray,
        offsets: np.ndarray,
    ) -> tuple[SparseVectors, pa.ListArray]:
        """Convert :func:`count_terms` output to the listed part of each unit vector and its :data:`UNLISTED_FIELD`."""
        unique_terms, inverse = np.unique(terms, return_inverse=True)
        feature_indices = np.full(len(unique_terms), -1)
        is_listed, positions = arrays.find(self.terms, unique_terms)
        feature_indices[is_listed] = positions
        feature_indices = feature_indices[inverse]
        weights = sublinear_tf(counts) * idf[feature_indices]
        weights /= np.repeat(
            np.sqrt(arrays.sum_per_list(weights**2, offsets)), np.diff(offsets)
        )
        unlisted_indices = np.flatnonzero(feature_indices < 0)
        unlisted = pa.record_batch(
            {"term": terms[unlisted_indices], "share": weights[unlisted_indices] ** 2}
        ).to_struct_array()
        vectors = SparseVectors(feature_indices, weights, offsets).only(
            feature_indices >= 0
        )
        return vectors, arrays.to_list_array(
            unlisted, np.searchsorted(unlisted_indices, offsets)
        )


def count_document_frequencies(
    documents: DataFrame, max_listed: int, required_terms: DataFrame
) -> tuple[DocumentFrequencies, DataFrame | None]:
    """Compute document frequencies, collecting all ``required_terms`` and up to ``max_listed`` most frequent terms.

    The *rare* terms that exceed the limit are returned as a DataFrame for :func:`with_scale`, or None if there are
    none. Most terms occur in only one document and do not need to be in either result.
    """

    def count_batch(batch: pa.RecordBatch) -> list:
        return pc.value_counts(count_terms(batch["text"].to_pylist())[0]).flatten()

    spark = documents.sparkSession
    num_docs = documents.count()
    all_counts = map_and_sum_batches(
        documents.select(corpus.clean_text()),
        count_batch,
        "term bigint, holders bigint",
    )
    term_counts = ScratchDirectory(spark).keep(all_counts.filter("holders > 1"))
    histogram = (
        term_counts.groupBy("holders")
        .count()
        .toArrow()
        .sort_by([("holders", "descending")])
    )
    overflow_freqs = histogram["holders"].to_numpy()[
        np.cumsum(histogram["count"].to_numpy()) > max_listed
    ]
    is_rare = F.col("holders") <= int(overflow_freqs.max(initial=0))
    joined = term_counts.join(
        required_terms.withColumn("is_wanted", F.lit(True)), "term", "full"
    )
    listed = (
        joined.filter(F.col("is_wanted") | ~is_rare)
        .select("term", "holders")
        .fillna(1)
        .toArrow()
        .sort_by("term")
    )
    terms, doc_freqs = (column.to_numpy() for column in listed.columns)
    frequencies = DocumentFrequencies(
        num_docs, terms, doc_freqs.astype(np.min_scalar_type(num_docs))
    )
    actual_idf, assumed_idf = (
        1 + F.log((1 + num_docs) / (1 + doc_freq))
        for doc_freq in (F.col("holders"), F.lit(1))
    )
    rare_terms = term_counts.filter(is_rare).select(
        "term", (1 - (actual_idf / assumed_idf) ** 2).alias("excess")
    )
    return frequencies, rare_terms if len(overflow_freqs) else None


def with_scale(vectors: DataFrame, rare_terms: DataFrame | None) -> DataFrame:
    """Replace :data:`UNLISTED_FIELD` with the ``scale`` factor that makes each row's listed term weights exact."""
    if rare_terms is None:
        return vectors.drop("unlisted").withColumn("scale", F.lit(1.0))
    materialized = ScratchDirectory(vectors.sparkSession).keep(
        vectors.withColumn("row", F.monotonically_increasing_id())
    )
    corrections = lookup_join(
        materialized.select("row", F.inline("unlisted")), rare_terms, "term", "inner"
    )
    # Sum as decimals so that the result does not depend on row order.
    excess = F.sum((F.col("share") * F.col("excess")).cast("decimal(18, 17)")).cast(
        "double"
    )
    scales = corrections.groupBy("row").agg(((1 - excess) ** -0.5).alias("scale"))
    return (
        materialized.join(scales, "row", "left")
        .drop("row", "unlisted")
        .fillna({"scale": 1.0})
    )
