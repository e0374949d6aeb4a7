"""Toxicity scoring with k-nearest neighbours (kNN), returning the nearest labelled examples as evidence.

Texts are TF-IDF vectors over all their terms. Plain TF-IDF would match neighbours by topic, since insults make up only
a small share of a text's words. Terms associated with toxic examples are therefore upweighted, and neutral terms
downweighted, before L2 normalization. Similarities are thus true cosine similarities, and a single block-max index
finds the exact nearest neighbours of every text. Each neighbour votes for its label with inverse squared distance
weighting, and Platt scaling converts the vote ratio to a probability. The calibration is fitted by cross-validation,
using term weights computed without the held-out fold.

Executors build the index and evaluate the folds. The driver only broadcasts the compressed shards and fits the
calibration.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.llm import arrays, corpus, labelled_examples, tfidf
from logloom.llm.batches import map_batches
from logloom.llm.block_max import BlockMaxIndex
from logloom.llm.labelled_examples import NUM_FOLDS
from logloom.storage import ScratchDirectory

_L2_PENALTY = 1e-3
_MAX_NEWTON_STEPS = 50
_EVIDENCE_SCHEMA = (
    "evidence array<struct<example_id: bigint, toxic: boolean, similarity: double>>"
)

# Prior vote weight of each class, and the vote weight of an exact duplicate.
_TOXIC_PRIOR = 0.1
_CLEAN_PRIOR = 1.0
_MAX_VOTE = 1000.0


@dataclass(frozen=True)
class ToxicityConfig:
    """Training settings. ``neighbours`` is k. For ``boost`` and ``caution``, see ``labelled_examples.emphases``.

    The model is fitted on a random sample of complete labelled rows, limited to ``max_examples`` rows and
    ``max_postings`` postings (distinct terms per row, summed over all rows). Every task holds the index of the sample,
    plus the document frequencies of its terms and of ``max_listed`` additional terms. ``max_listed`` does not affect
    the results, since frequencies that are not broadcast are looked up with a join.
    """

    neighbours: int = 15
    boost: float = 10.0
    caution: float = 2.0
    max_examples: int = 30_000
    max_postings: int = 10_000_000
    max_listed: int = 500_000


class KnnClassifier:
    """A kNN classifier over serialized example ``shards``.

    ``stressed`` holds the reweighted terms, and ``emphases`` holds their weights for each held-out fold.
    """

    def __init__(
        self, shards: list[bytes], term_weights: pa.Table, neighbours: int
    ) -> None:
        self.stressed, *weights_by_fold = (
            column.to_numpy() for column in term_weights.columns
        )
        self.shards = shards
        self.emphases = np.column_stack(weights_by_fold)
        self.neighbours = neighbours
        shard_labels = np.vstack(
            [np.zeros((0, 3), np.int64), *map(labelled_examples.labels_of, shards)]
        )
        self.labels, self._numbers = np.unique(
            shard_labels, axis=0, return_inverse=True
        )
        self._weighed: dict[int, tuple[np.ndarray, BlockMaxIndex]] = {}

    def hear(
        self,
        frequencies: tfidf.DocumentFrequencies,
        term_counts: tuple[np.ndarray, ...],
        held_out_fold: int = NUM_FOLDS,
    ) -> list:
        """Return each text's nearest examples and its terms missing from ``frequencies``.

        ``term_counts`` is the output of ``tfidf.count_terms``.
        """
        term_factors, index = self._index(frequencies, held_out_fold)
        vectors, unlisted_terms = frequencies.vectors(term_factors, *term_counts)
        neighbour_indices, similarities = index.search(vectors, self.neighbours)
        is_match = similarities > 0
        example_ids, toxic, _ = self.labels[neighbour_indices[is_match]].T
        evidence = pa.record_batch(
            {
                "example_id": example_ids,
                "toxic": toxic == 1,
                "similarity": similarities[is_match],
            }
        )
        return [
            arrays.to_list_array(
                evidence.to_struct_array(),
                arrays.lengths_to_offsets(is_match.sum(axis=1)),
            ),
            unlisted_terms,
        ]

    def _index(
        self, frequencies: tfidf.DocumentFrequencies, held_out_fold: int
    ) -> tuple[np.ndarray, BlockMaxIndex]:
        """Return the term scaling factors and the index. Each process caches only the most recently built index."""
        if held_out_fold not in self._weighed:
            self._weighed.clear()
            term_factors = frequencies.factors(
                self.stressed, self.emphases[:, held_out_fold]
            )
            posting_counts = np.zeros(len(frequencies.terms), np.int32)
            for shard in map(labelled_examples.unpack, self.shards):
                posting_counts[shard.terms] += shard.sizes
            weighted_shards = (
                labelled_examples.load_weighted_shard(
                    shard, term_factors, held_out_fold
                )
                for shard in self.shards
            )
            self._weighed[held_out_fold] = term_factors, BlockMaxIndex(
                weighted_shards, self._numbers.ravel(), posting_counts
            )
        return self._weighed[held_out_fold]


@dataclass(frozen=True)
class ToxicityModel:
    """A trained toxicity model.

    The classifier (``jury``) and ``frequencies`` are broadcast, while ``rare_terms`` stores the remaining document
    frequencies. ``curve`` holds the intercept and slope that map the log vote ratio to log odds.
    """

    jury: Broadcast[KnnClassifier]
    frequencies: Broadcast[tfidf.DocumentFrequencies]
    rare_terms: DataFrame | None
    curve: np.ndarray


def train(
    documents: DataFrame, labels: DataFrame, config: ToxicityConfig = ToxicityConfig()
) -> ToxicityModel:
    """Train a model on ``labels``, a DataFrame of ``doc_id`` and ``toxic`` (0 or 1).

    Document frequencies are computed over all documents. Labels that are null or match no document are ignored. Examples
    are deduplicated by id and label, keeping the first text in sort order. Identical texts with different ids remain
    separate examples.
    """
    sc = documents.sparkSession.sparkContext
    with ScratchDirectory(documents.sparkSession) as scratch:
        examples = labelled_examples.sample(
            documents, labels, config.max_examples, config.max_postings, scratch
        )
        term_weights = scratch.keep(
            labelled_examples.emphases(examples, config.boost, config.caution)
        )
        local_frequencies, rare_terms = tfidf.count_document_frequencies(
            documents, config.max_listed, term_weights.select("term")
        )
        frequencies = sc.broadcast(local_frequencies)
        reweighted_terms = term_weights.filter(
            F.exists(F.array(term_weights.columns[1:]), lambda weight: weight != 1)
        ).toArrow()
        shards = labelled_examples.build_shards(examples, frequencies)
        classifier = sc.broadcast(
            KnnClassifier(shards, reweighted_terms, config.neighbours)
        )
        return ToxicityModel(
            classifier,
            frequencies,
            rare_terms,
            _calibrate(examples, classifier, frequencies),
        )


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, a ``score`` from 0 to 1, and its nearest examples as ``evidence``.

    The score depends only on the text, which is never truncated or shuffled. Similarity ties are broken by example id.
    A text that shares no term with any example, such as a null or empty one, has no evidence and is scored from the
    priors alone. If there are no toxic examples, every score is 0. Null ids and duplicate rows are scored like any
    other row, extra columns are ignored, and an empty corpus returns no rows.
    """
    classifier, frequencies, (intercept, slope) = (
        model.jury,
        model.frequencies,
        model.curve.tolist(),
    )

    def find_neighbours(batch: pa.RecordBatch) -> list:
        return [
            batch["doc_id"],
            *classifier.value.hear(
                frequencies.value, tfidf.count_terms(batch["text"].to_pylist())
            ),
        ]

    texts_df = documents.select(corpus.doc_id(), corpus.clean_text())
    neighbours_df = map_batches(
        texts_df,
        find_neighbours,
        f"doc_id bigint, {_EVIDENCE_SCHEMA}, {tfidf.UNLISTED_FIELD}",
    )
    # Correcting a vector's norm scales all its similarities equally, so it cannot change the nearest neighbours.
    evidence = F.transform(
        "evidence",
        lambda neighbour: neighbour.withField(
            "similarity", F.least(neighbour["similarity"] * F.col("scale"), F.lit(1.0))
        ),
    )
    probability = 0.5 + 0.5 * F.tanh((intercept + slope * _log_vote_ratio()) / 2)
    scaled_df = tfidf.with_scale(neighbours_df, model.rare_terms).withColumn(
        "evidence", evidence
    )
    return scaled_df.select("doc_id", probability.alias("score"), "evidence")


def _log_vote_ratio() -> Column:
    """Return the log ratio of toxic to clean votes in a row's ``evidence``.

    The distance between unit vectors is sqrt(2 - 2 cos). A vote is proportional to the inverse squared distance, minus
    its value at zero similarity.
    """

    def sum_votes(label: bool, prior: float) -> Column:
        cosines = F.filter("evidence", lambda neighbour: neighbour["toxic"] == label)[
            "similarity"
        ]
        return F.aggregate(
            cosines,
            F.lit(prior),
            lambda acc, cosine: acc + cosine / (1 + 1 / _MAX_VOTE - cosine),
        )

    return F.log(sum_votes(True, _TOXIC_PRIOR) / sum_votes(False, _CLEAN_PRIOR))


def _calibrate(
    examples: DataFrame,
    classifier: Broadcast[KnnClassifier],
    frequencies: Broadcast[tfidf.DocumentFrequencies],
) -> np.ndarray:
    """Fit the calibration on out-of-fold votes. Only each example's log vote ratio and label are collected."""

    def find_out_of_fold_neighbours(batch: pa.RecordBatch) -> list:
        term_counts = batch["terms"].flatten().to_numpy(), *arrays.from_list_array(
            batch["counts"]
        )
        return [
            batch["toxic"],
            classifier.value.hear(
                frequencies.value, term_counts, batch["fold"][0].as_py()
            )[0],
        ]

    partitioned_df = examples.repartitionById(NUM_FOLDS, F.col("fold").cast("int"))
    neighbours_df = map_batches(
        partitioned_df,
        find_out_of_fold_neighbours,
        f"toxic boolean, {_EVIDENCE_SCHEMA}",
    )
    log_ratios, toxic = (
        neighbours_df.select(_log_vote_ratio().alias("votes"), "toxic")
        .toArrow()
        .sort_by("votes")
        .columns
    )
    return _fit_platt_scaling(
        np.column_stack([np.ones(len(log_ratios)), log_ratios.to_numpy()]),
        toxic.to_numpy(),
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _fit_platt_scaling(features: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Fit a logistic regression on smoothed labels (Platt scaling), using Newton's method with a line search."""
    if not toxic.any():
        return np.array([-np.inf, 0.0])
    targets = np.where(
        toxic, (toxic.sum() + 1) / (toxic.sum() + 2), 1 / ((~toxic).sum() + 2)
    )

    def loss(coefs: np.ndarray) -> float:
        return (
            np.logaddexp(0, features @ coefs) - targets * (features @ coefs)
        ).sum() + _L2_PENALTY * coefs @ coefs / 2

    coefs = np.zeros(features.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        probabilities = _sigmoid(features @ coefs)
        hessian = features.T * (
            probabilities * (1 - probabilities)
        ) @ features + _L2_PENALTY * np.eye(len(coefs))
        step = np.linalg.solve(
            hessian, features.T @ (targets - probabilities) - _L2_PENALTY * coefs
        )
        if np.abs(step).max() < 1e-6:
            break
        coefs = min((coefs + step / 4**exponent for exponent in range(6)), key=loss)
    return coefs
