"""Labelled examples for toxicity classification: sampling, term weighting and inverted index shards."""

from __future__ import annotations

import io
import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.llm import arrays, corpus, tfidf, words
from logloom.llm.batches import Batches, map_and_sum_batches, map_batches, map_in_arrow
from logloom.llm.block_max import Shard, SparseVectors
from logloom.storage import ScratchDirectory

NUM_FOLDS = 5

_FAMILY_SHINGLE_WORDS = 5
_ONE_FAMILY = 1 << 20
_SHARD_EXAMPLES, _SHARDS_PER_TASK = 512, 8

# Longer toxic texts are more likely to contain any given word, so a lift below this is not informative.
_MIN_LIFT = 2


def sample(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int,
    max_postings: int,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Randomly sample whole labelled texts, up to ``max_rows`` rows and ``max_postings`` document-term pairs.

    Each row has ``doc_id``, ``toxic``, ``terms`` and their ``counts``, ``family`` and ``fold``. Texts with the same
    minimum shingle hash form a family, so near-duplicates usually share a fold, which limits leakage between folds.
    """

    def extract_features(batch: pa.RecordBatch) -> list:
        texts = batch["text"].to_pylist()
        terms, counts, offsets = tfidf.count_terms(texts)
        grams, gram_offsets = words.build_shingle_sets(texts, _FAMILY_SHINGLE_WORDS)
        families = np.where(
            np.diff(gram_offsets), np.append(grams, 0)[gram_offsets[:-1]], 0
        )
        list_columns = arrays.to_list_array(terms, offsets), arrays.to_list_array(
            counts, offsets
        )
        return [batch["doc_id"], batch["toxic"], families, *list_columns]

    sample_key = F.xxhash64("doc_id").alias("draw")
    num_terms = F.size("terms").alias("size")
    valid_labels = (
        labels.select(corpus.doc_id(), F.col("toxic").cast("boolean"))
        .dropna()
        .distinct()
    )
    valid_labels = valid_labels.join(
        documents.select(corpus.doc_id()), "doc_id", "left_semi"
    )
    sampled_labels = (
        valid_labels.filter(
            corpus.is_sampled(sample_key, 2 * max_rows / max(valid_labels.count(), 1))
        )
        .orderBy(sample_key, "toxic")
        .limit(max_rows)
    )
    labelled = documents.select(corpus.doc_id(), corpus.clean_text()).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    schema = "doc_id bigint, toxic boolean, family bigint, terms array<bigint>, counts array<int>"
    features = map_batches(
        labelled.groupBy("doc_id", "toxic").agg(F.min("text").alias("text")),
        extract_features,
        schema,
    )
    examples, metrics = scratch.keep_measured(
        features.withColumn("fold", F.pmod("family", NUM_FOLDS)), size=F.sum(num_terms)
    )
    if metrics["size"] <= max_postings:
        return examples
    sorted_keys, sizes = (
        examples.select(sample_key, num_terms).toArrow().sort_by("draw").columns
    )
    return examples.filter(
        sample_key
        < sorted_keys[np.searchsorted(np.cumsum(sizes), max_postings, "right")].as_py()
    )


def emphases(examples: DataFrame, boost: float, caution: float) -> DataFrame:
    """Compute each ``term``'s weight with each fold held out and, last, with all folds. Weights are never 0.

    The base weight is the standard error of the term's log-likelihood ratio between toxic and clean examples, capped
    at 1, so neutral terms are downweighted as evidence accumulates. Each nat by which that ratio exceeds
    ``log(_MIN_LIFT)`` plus ``caution`` standard errors adds ``boost``. Each family counts once, and a single family is
    not enough for a boost.
    """

    def explode_terms(batch: pa.RecordBatch) -> list:
        terms, offsets = arrays.from_list_array(batch["terms"])
        return [
            terms,
            *batch.drop_columns("terms").take(arrays.parent_indices(offsets)).columns,
        ]

    families = examples.groupBy("family", "toxic", "fold").agg(
        F.ceil(_ONE_FAMILY / F.count("*")).alias("share")
    )
    family_counts = families.groupBy("fold", "toxic").count().collect()

    def compute_weight(held_out_fold: int) -> Column:
        class_filters = [
            (F.col("fold") != held_out_fold) & (F.col("toxic") == label)
            for label in (True, False)
        ]
        toxic_freq, clean_freq = (
            F.sum(F.when(in_class, F.col("share")).otherwise(0)) / _ONE_FAMILY + 0.5
            for in_class in class_filters
        )
        num_toxic, num_clean = (
            sum(
                n
                for fold, is_toxic, n in family_counts
                if fold != held_out_fold and is_toxic == label
            )
            for label in (True, False)
        )
        std_error = F.sqrt(1 / toxic_freq + 1 / clean_freq)
        lower_bound = (
            F.log(
                toxic_freq / (num_toxic + 1) * (num_clean + 1) / clean_freq / _MIN_LIFT
            )
            - caution * std_error
        )
        boost_weight = F.when(
            (toxic_freq > 2) & (lower_bound > 0), boost * lower_bound
        ).otherwise(0.0)
        return (
            (F.least(std_error, F.lit(1.0)) + boost_weight)
            .cast("float")
            .alias(f"without_{held_out_fold}")
        )

    weighted_examples = examples.join(
        F.broadcast(families), ["family", "toxic", "fold"]
    ).select("terms", "fold", "toxic", "share")
    term_counts = map_and_sum_batches(
        weighted_examples,
        explode_terms,
        "term bigint, fold bigint, toxic boolean, share bigint",
    )
    return term_counts.groupBy("term").agg(*map(compute_weight, range(NUM_FOLDS + 1)))


def build_shards(
    examples: DataFrame, frequencies: Broadcast[tfidf.DocumentFrequencies]
) -> list[bytes]:
    """Build compressed inverted index shards of the term counts on the executors, at about two bytes per posting.

    Examples are sorted by size so that adjacent ones have similar weights. Postings store raw counts, so the same
    shards can be reused for any term weighting.
    """

    def serialize_batches(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            for rows in np.array_split(
                np.arange(len(batch)), math.ceil(len(batch) / _SHARD_EXAMPLES)
            ):
                yield pa.record_batch(
                    {"shard": [_serialize_shard(batch.take(rows), frequencies.value)]}
                )

    sort_keys = [F.size("terms"), F.col("doc_id")]
    num_partitions = 1 + examples.count() // (_SHARDS_PER_TASK * _SHARD_EXAMPLES)
    sorted_examples = (
        examples.filter(F.size("terms") > 0)
        .repartitionByRange(num_partitions, *sort_keys)
        .sortWithinPartitions(sort_keys)
    )
    return [
        bytes(shard)
        for (shard,) in map_in_arrow(
            sorted_examples, serialize_batches, "shard binary"
        ).collect()
    ]


def _serialize_shard(
    examples: pa.RecordBatch, frequencies: tfidf.DocumentFrequencies
) -> bytes:
    counts, offsets = arrays.from_list_array(examples["counts"])
    shard = Shard.invert(
        SparseVectors(examples["terms"].flatten().to_numpy(), counts, offsets)
    )
    buffer = io.BytesIO()
    term_deltas = np.diff(np.searchsorted(frequencies.terms, shard.terms), prepend=0)
    index_arrays = {
        "steps": term_deltas,
        "sizes": shard.sizes,
        "seats": shard.seats,
        "counts": shard.weights,
    }
    labels = np.column_stack(
        [np.asarray(examples[name]) for name in ("doc_id", "toxic", "fold")]
    )
    downcast_arrays = {
        name: values.astype(np.min_scalar_type(values.max()))
        for name, values in index_arrays.items()
    }
    np.savez_compressed(buffer, labels=labels, **downcast_arrays)
    return buffer.getvalue()


def labels_of(packed: bytes) -> np.ndarray:
    """Return the id, label (1 if toxic) and fold of each example in a serialized shard."""
    return np.load(io.BytesIO(packed))["labels"]


def unpack(packed: bytes) -> Shard:
    """Deserialize a shard, with raw term counts as its weights."""
    archive = np.load(io.BytesIO(packed))
    terms = np.cumsum(archive["steps"], dtype=np.int64)
    sizes = archive["sizes"].astype(np.int64)
    return Shard(
        len(archive["labels"]), terms, sizes, archive["seats"], archive["counts"]
    )


def load_weighted_shard(
    packed: bytes, term_weights: np.ndarray, held_out_fold: int
) -> Shard:
    """Load a shard with weighted, L2-normalized example vectors. Examples in the held-out fold are zeroed."""
    shard = unpack(packed)
    weights = tfidf.sublinear_tf(shard.weights) * term_weights[shard.terms].repeat(
        shard.sizes
    )
    scales = (labels_of(packed)[:, 2] != held_out_fold) / np.sqrt(
        np.bincount(shard.seats, weights**2)
    )
    return replace(shard, weights=weights * scales[shard.seats])
