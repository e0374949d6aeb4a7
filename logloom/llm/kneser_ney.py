"""Character-level interpolated Kneser-Ney language models, estimated with Spark and stored in sorted hash arrays.

The probability of a character given a context is its discounted relative frequency, plus the context's backoff
weight times its probability given the next shorter context. Lower orders use continuation counts: the number of
distinct characters that precede the n-gram (Chen and Goodman, 1998).
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.llm import arrays, words
from logloom.storage import ScratchDirectory

# An n-gram is packed into a 64-bit integer, 16 bits per character, with the last character in the lowest bits.
CHARACTER_BITS = 16
MAX_ORDER = 64 // CHARACTER_BITS

_ALPHABET_SIZE = 1 << CHARACTER_BITS
_SPACE = ord(" ")


def _encode_character(character: str) -> int:
    """Encode a letter in lowercase and anything else as a space. Letters beyond 16 bits share the surrogate range."""
    if not character.isalpha():
        return _SPACE
    code_point = ord(character.lower()[0])
    return code_point if code_point < _ALPHABET_SIZE else 0xD800 + code_point % 0x800


def extract_ngrams(texts: Sequence[str], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each character, and the text offsets. Texts are normalized to space-ended words."""
    code_points, offsets = words.to_code_points(texts)
    encoded = words.translate(code_points, _encode_character)
    is_letter = encoded != _SPACE
    indices = np.flatnonzero(is_letter | np.roll(is_letter, 1))
    stream = encoded.take(indices).astype(np.uint16)
    offsets = np.searchsorted(indices, offsets)
    characters = np.zeros((len(stream), MAX_ORDER), "<u2")
    for lag in range(order):
        characters[:, lag] = np.roll(stream, lag)
        characters[
            arrays.concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), lag)), lag
        ] = _SPACE
    return characters.view("<i8").ravel(), offsets


def _suffix_mask(order: int) -> int:
    return (1 << CHARACTER_BITS * order) - 1 if order < MAX_ORDER else -1


def _hash_contexts(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(arrays.mix64(grams >> CHARACTER_BITS), return_inverse=True)


@dataclass(frozen=True)
class SortedHashTable:
    """A lookup table keyed by hashes sorted in ascending order."""

    hashes: np.ndarray
    values: np.ndarray

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        """Return the value for each hash in ``keys``, or ``default`` if it is missing."""
        found, indices = arrays.find(self.hashes, keys)
        values = np.full(len(keys), default)
        values[found] = self.values[indices]
        return values


@dataclass(frozen=True)
class NgramLevel:
    """One order of a model: discounted n-gram probabilities (``shares``) and backoff weights (``leftovers``)."""

    shares: SortedHashTable
    leftovers: SortedHashTable

    @staticmethod
    def from_shares(grams: np.ndarray, discounted_probs: np.ndarray) -> NgramLevel:
        """Build a level using each context's remaining mass as its backoff weight, so pruned models still sum to 1."""
        hashes, (contexts, context_indices) = arrays.mix64(grams), _hash_contexts(grams)
        sort_order = np.argsort(hashes)
        return NgramLevel(
            SortedHashTable(hashes[sort_order], discounted_probs[sort_order]),
            SortedHashTable(
                contexts, 1 - np.bincount(context_indices, discounted_probs)
            ),
        )


Model = Sequence[NgramLevel]


def estimate_models(
    counts: DataFrame, order: int, max_grams: int, prune: bool
) -> dict[str, Model] | None:
    """Estimate one model per ``model`` name from ``gram`` and ``count`` rows, which may repeat a model and n-gram.

    All counts contribute to the estimates. Models with the same name prefix (up to the first colon) share a budget of
    ``max_grams`` n-grams, which bounds driver memory. Returns ``None`` if the budget is exceeded, unless ``prune`` is
    set, in which case the rarest n-grams are dropped from the levels with the most n-grams.
    """

    def suffix(length: int) -> Column:
        return F.col("gram").bitwiseAND(_suffix_mask(length))

    levels = [
        F.struct(
            F.lit(length).alias("order"),
            suffix(length).alias("gram"),
            suffix(length + 1).alias("longer"),
        )
        for length in range(1, order + 1)
    ]
    grouped_by_extension = counts.select(
        "model", "count", F.inline(F.array(*levels))
    ).groupBy("model", "order", "gram", "longer")
    extension_counts = grouped_by_extension.agg(
        F.when(F.col("order") == order, F.sum("count")).otherwise(1).alias("count")
    )
    context_window = Window.partitionBy(
        "model", "order", F.shiftright("gram", CHARACTER_BITS)
    )
    gram_counts = extension_counts.groupBy("model", "order", "gram").agg(
        F.sum("count").alias("count")
    )
    with ScratchDirectory(counts.sparkSession) as scratch:
        context_total = F.sum("count").over(context_window)
        log2_count = F.ceil(F.log2("count"))
        gram_counts = scratch.keep(
            gram_counts.withColumns({"total": context_total, "band": log2_count})
        )
        histograms: dict[tuple[str, int], dict[int, int]] = defaultdict(dict)
        for name, length, band, num_grams in (
            gram_counts.groupBy("model", "order", "band").count().collect()
        ):
            histograms[name, length][band] = num_grams
        if not histograms:
            return {}
        cutoffs = _select_band_cutoffs(histograms, max_grams)
        if any(band for *_, band in cutoffs):
            if not prune:
                return None
            cutoffs_df = counts.sparkSession.createDataFrame(
                cutoffs, "model string, order int, lowest int"
            )
            gram_counts = gram_counts.join(
                F.broadcast(cutoffs_df), ["model", "order"]
            ).where("band >= lowest")
        counts_pdf = (
            gram_counts.select("model", "order", "gram", "count", "total")
            .toArrow()
            .to_pandas()
        )

    empty_level = NgramLevel.from_shares(np.zeros(0, np.int64), np.zeros(0))
    models = {name: [empty_level] * order for name, _ in sorted(histograms)}
    for (name, length), level_pdf in counts_pdf.sort_values("gram").groupby(
        ["model", "order"]
    ):
        discounted_probs = (
            level_pdf["count"] - _estimate_discount(histograms[name, length])
        ) / level_pdf["total"]
        models[name][length - 1] = NgramLevel.from_shares(
            level_pdf["gram"].to_numpy(), discounted_probs.to_numpy()
        )
    return models


def _select_band_cutoffs(
    histograms: dict[tuple[str, int], dict[int, int]], max_grams: int
) -> list[tuple[str, int, int]]:
    """Return the lowest count band to keep per model and order. Smaller levels pass unused budget to larger ones."""
    remaining_levels = Counter(name.partition(":")[0] for name, _ in histograms)
    used_budget = Counter()
    cutoffs = []
    for (name, length), histogram in sorted(
        histograms.items(), key=lambda level: (sum(level[1].values()), level[0])
    ):
        prefix = name.partition(":")[0]
        cutoff = _find_band_cutoff(
            histogram, (max_grams - used_budget[prefix]) // remaining_levels[prefix]
        )
        used_budget[prefix] += sum(
            size for band, size in histogram.items() if band >= cutoff
        )
        remaining_levels[prefix] -= 1
        cutoffs.append((name, length, cutoff))
    return cutoffs


def _find_band_cutoff(histogram: dict[int, int], budget: int) -> int:
    """Return the lowest log2 count band such that the n-grams in or above it fit the budget."""
    return next(
        cutoff
        for cutoff in range(65)
        if sum(size for band, size in histogram.items() if band >= cutoff) <= budget
    )


def _estimate_discount(histogram: dict[int, int]) -> float:
    """Estimate Ney's discount from the n-grams seen once and twice, with add-one smoothing to keep it in (0, 1)."""
    n1 = histogram.get(0, 0) + 1
    n2 = histogram.get(1, 0) + 1
    return n1 / (n1 + 2 * n2)


def compute_cross_entropies(
    models: Sequence[Model], grams: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the bits per character of each text under each model. Each distinct n-gram is looked up only once."""
    grams, gram_indices = arrays.factorize(grams)
    lookups = []
    for length in range(len(models[0]) if models else 0, 0, -1):
        grams = grams & _suffix_mask(length)
        hashes, first_indices, suffix_indices = np.unique(
            arrays.mix64(grams), return_index=True, return_inverse=True
        )
        grams = grams[first_indices]
        lookups.append((hashes, *_hash_contexts(grams), suffix_indices))
    total_bits = np.zeros((len(offsets) - 1, len(models)))
    for model_index, model in enumerate(models):
        probs = 1 / _ALPHABET_SIZE
        for level, (hashes, contexts, context_indices, suffix_indices) in zip(
            model, reversed(lookups)
        ):
            backoff_weights = level.leftovers.get(contexts, 1.0)[context_indices]
            probs = (level.shares.get(hashes, 0.0) + backoff_weights * probs)[
                suffix_indices
            ]
        total_bits[:, model_index] = -arrays.sum_per_list(
            np.log2(probs).take(gram_indices), offsets
        )
    return total_bits / np.maximum(np.diff(offsets), 1)[:, None]
