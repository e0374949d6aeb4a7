"""Detect benchmark text in a training corpus using spaced seeds, tolerating word substitutions.

A *window* is a sequence of consecutive words. Each of a few fixed masks selects a subset of its positions, and the
hash of the selected words is a *seed*. For any substitutions within the allowed limit, at least one mask skips all
of them. Joining corpus seeds to benchmark seeds therefore has no false negatives, and comparing the two windows of
each candidate match removes the false positives.

A size-bounded Bloom filter of the benchmark seeds discards most corpus seeds before the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm import arrays, corpus, words
from logloom.llm.batches import map_batches
from logloom.operators.skew import lookup_join
from logloom.storage import ScratchDirectory

_NUM_SEED_MULTIPLIERS = 16
_FILTER_BITS_PER_SEED, _MAX_FILTER_BITS = 256, 28
_BLOOM_MULTIPLIERS = (0x2545F4914F6CDD1D, 0x5851F42D4C957F2D)
_SPANS_TYPE = "array<struct<start: int, end: int>>"
_ITEM_ID_COLUMNS = ("item_ids", "quoted_item_ids")


@dataclass(frozen=True)
class OverlapSettings:
    """Overlap criteria: ``window`` consecutive words, of which at most ``substitutions`` differ.

    A shorter benchmark item must appear in full, with proportionally fewer substitutions. Items with fewer than
    ``min_words`` words must match exactly. Since they may be common phrases, they only contaminate a document that
    they match in full, and are reported separately when quoted in a longer one. In scripts without spaces, each
    character counts as a word.
    """

    window: int = 13
    substitutions: int = 2
    min_words: int = 8

    def __post_init__(self) -> None:
        if not (
            2 <= self.min_words <= self.window
            and 0 <= 2 * self.substitutions < self.window
        ):
            raise ValueError(
                "a window needs at least min_words, two or more, and most of its words must match"
            )

    def allowed(self, width: int) -> int:
        """Return the number of substitutions allowed in a window of the given width."""
        return (
            self.substitutions * width // self.window if width >= self.min_words else 0
        )

    def masks(self, width: int) -> list[list[int]]:
        """Return the positions selected by each mask.

        Positions are assigned round-robin to ``allowed(width) + 2`` groups, and each mask combines two groups. For 13
        words and 2 substitutions, the six masks are 1100110011001, 1010101010101, 1001100110011 and so on.
        """
        return [
            sorted([*first, *second])
            for first, second in combinations(self._combs(width), 2)
        ]

    def seeds(self, hashes: np.ndarray, width: int) -> np.ndarray:
        """Compute the seed of the window starting at each word, for each of the :meth:`masks`."""
        padded = np.append(hashes, np.zeros(width, np.int64))
        multipliers = arrays.hash_multipliers(width, _NUM_SEED_MULTIPLIERS + width)
        group_hashes = [
            sum(padded[pos : pos + len(hashes)] * multipliers[pos] for pos in group)
            for group in self._combs(width)
        ]
        return np.array(
            [first + second for first, second in combinations(group_hashes, 2)]
        )

    def _combs(self, width: int) -> list[range]:
        step = self.allowed(width) + 2
        return [range(start, width, step) for start in range(step)]


def flag_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapSettings = OverlapSettings(),
) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag, and the matching ``item_ids`` and ``spans``.

    The benchmark must have ``item_id`` and ``text`` columns. ``item_ids`` lists every item with a matching window, and
    ``quoted_item_ids`` lists the short items that appear within a longer text. Case and punctuation are ignored.
    Spans are end-exclusive code point offsets.

    Null and empty texts in either table never match. Very long texts are searched in full, using memory linear in
    their length. Items with a null id still match but are not listed. Rows with a null or duplicate id are checked like
    any other. If the benchmark is empty, every document is clean.
    """
    overlaps = _find_overlaps(documents, benchmark, overlap, with_quotes=True)
    joined = corpus.join_findings(
        documents.select("doc_id", "text"), overlaps, corpus.row_key()
    )
    spans = F.coalesce("spans", F.array().cast(_SPANS_TYPE))
    item_ids, quoted_item_ids = (
        F.coalesce(name, F.array().cast("array<bigint>")).alias(name)
        for name in _ITEM_ID_COLUMNS
    )
    doc_id = F.col("document.doc_id").cast("bigint").alias("doc_id")
    return joined.select(
        doc_id,
        (F.size(spans) > 0).alias("contaminated"),
        item_ids,
        spans.alias("spans"),
        quoted_item_ids,
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapSettings = OverlapSettings(),
) -> DataFrame:
    """Drop the documents that :func:`flag_overlaps` marks as contaminated, preserving all columns."""
    overlaps = _find_overlaps(documents, benchmark, overlap, with_quotes=False).select(
        "key", F.lit(True).alias("is_hit")
    )
    return (
        corpus.join_findings(documents, overlaps, corpus.row_key())
        .filter("is_hit IS NULL")
        .select("document.*")
    )


def _find_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapSettings,
    with_quotes: bool,
) -> DataFrame:
    """Return the item ids and merged spans of each matching document. Matches carry ``holders``, a hash of the ids."""
    scratch = ScratchDirectory(documents.sparkSession)
    width = F.size("wanted")
    windows, metrics = scratch.keep_measured(
        _build_benchmark_windows(benchmark, overlap),
        seeds=F.sum(F.size("seeds")),
        widths=F.collect_set(width),
    )
    benchmark_seeds = windows.select(
        F.explode("seeds").alias("seed"), "wanted", "holders"
    )
    widths = sorted(metrics["widths"] or [overlap.window])
    candidates = _find_candidate_windows(
        documents,
        overlap,
        widths,
        _SeedBloomFilter(benchmark_seeds, metrics["seeds"]),
        with_quotes,
    )
    num_mismatches = F.size(
        F.filter(
            F.zip_with("words", "wanted", lambda a, b: ~a.eqNullSafe(b)),
            lambda differs: differs,
        )
    )
    tolerance = F.when(
        width >= overlap.min_words, width * overlap.substitutions
    ).otherwise(0)
    verified = (
        candidates.select(
            "key", "start", "end", "is_quote", "words", F.explode("seeds").alias("seed")
        )
        .join(corpus.prepare_join_side(benchmark_seeds), "seed")
        .filter(num_mismatches * overlap.window <= tolerance)
    )
    matches_by_doc = verified.groupBy("key").agg(
        F.collect_set(F.struct("holders", "is_quote")).alias("met"),
        F.collect_set(F.when(~F.col("is_quote"), F.array("start", "end"))).alias(
            "spans"
        ),
    )

    def merge_batch_spans(batch: pa.RecordBatch) -> list:
        return [
            batch["key"],
            batch["met"],
            [corpus.merge_spans(spans) for spans in batch["spans"].to_pylist()],
        ]

    def collect_item_ids(is_quote: bool) -> Column:
        id_lists = F.collect_list(
            F.when(F.col("is_quote") == is_quote, F.col("item_ids"))
        )
        return F.sort_array(F.array_distinct(F.flatten(id_lists))).alias(
            _ITEM_ID_COLUMNS[is_quote]
        )

    schema = f"key string, met array<struct<holders: bigint, is_quote: boolean>>, spans {_SPANS_TYPE}"
    merged = scratch.keep(map_batches(matches_by_doc, merge_batch_spans, schema))
    item_id_lookup = windows.select("holders", "item_ids").distinct()
    matched_items = lookup_join(
        merged.select("key", F.inline("met")), item_id_lookup, "holders", "inner"
    )
    return merged.drop("met").join(
        matched_items.groupBy("key").agg(
            collect_item_ids(False), collect_item_ids(True)
        ),
        "key",
        "left",
    )


def _build_benchmark_windows(
    benchmark: DataFrame, overlap: OverlapSettings
) -> DataFrame:
    """Return each distinct benchmark window (``wanted``) with its ``seeds``, ``item_ids`` and a hash of those ids."""

    def extract_windows(batch: pa.RecordBatch) -> list:
        tokens = words.split_words(
            batch["text"].to_pylist(), words.alphanumeric_or_single
        )
        lengths, chunks = np.diff(tokens.offsets), []
        for width in range(1, overlap.window + 1):
            rows = np.flatnonzero(np.minimum(lengths, overlap.window) == width)
            window_counts = lengths[rows] - width + 1
            starts = arrays.concat_ranges(tokens.offsets[rows], window_counts)
            columns = [
                tokens.hashes[starts[:, None] + np.arange(width)],
                overlap.seeds(tokens.hashes, width).T[starts],
            ]
            chunks.append(
                [
                    batch["item_id"].take(np.repeat(rows, window_counts)),
                    *map(arrays.rows_to_lists, columns),
                ]
            )
        return [pa.concat_arrays(column) for column in zip(*chunks)]

    items = benchmark.select(F.col("item_id").cast("bigint"), corpus.clean_text())
    windows = map_batches(
        items,
        extract_windows,
        "item_id bigint, wanted array<bigint>, seeds array<bigint>",
    )
    distinct_windows = windows.groupBy("wanted", "seeds").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    return distinct_windows.withColumn("holders", F.xxhash64("item_ids"))


class _SeedBloomFilter:
    """A Bloom filter capped at 32 MB. False positives rise beyond about ten million seeds; no seed is ever missed."""

    def __init__(self, seeds: DataFrame, num_seeds: int) -> None:
        self._bits = min(
            max((num_seeds * _FILTER_BITS_PER_SEED).bit_length(), 16), _MAX_FILTER_BITS
        )
        self._bytes = np.zeros(1 << self._bits - 3, np.uint8)
        index_bits = self._bits

        def hash_seeds(batch: pa.RecordBatch) -> list:
            return [
                np.concatenate(
                    [
                        _bit_positions(batch["seed"].to_numpy(), multiplier, index_bits)
                        for multiplier in _BLOOM_MULTIPLIERS
                    ]
                )
            ]

        positions = map_batches(seeds.select("seed"), hash_seeds, "slot bigint").select(
            (F.col("slot") + 1).alias("slot")
        )
        buckets = positions.groupBy(F.bitmap_bucket_number("slot") - 1)
        for bucket, bitmap in buckets.agg(
            F.bitmap_construct_agg(F.bitmap_bit_position("slot"))
        ).collect():
            self._bytes[bucket * len(bitmap) : (bucket + 1) * len(bitmap)] = (
                np.frombuffer(bitmap, np.uint8)
            )

    def passing(self, seeds: np.ndarray) -> np.ndarray:
        """Return the indices of the seeds that may be in the filter."""
        indices = np.flatnonzero(self._is_set(seeds, _BLOOM_MULTIPLIERS[0]))
        return indices[self._is_set(seeds[indices], _BLOOM_MULTIPLIERS[1])]

    def _is_set(self, seeds: np.ndarray, multiplier: int) -> np.ndarray:
        positions = _bit_positions(seeds, multiplier, self._bits)
        return (
            self._bytes.take(positions >> 3) >> (positions.astype(np.uint8) & 7) & 1
        ).view(bool)


def _bit_positions(seeds: np.ndarray, multiplier: int, index_bits: int) -> np.ndarray:
    return ((seeds * multiplier).view(np.uint64) >> np.uint64(64 - index_bits)).view(
        np.int64
    )


def _find_candidate_windows(
    documents: DataFrame,
    overlap: OverlapSettings,
    widths: list[int],
    seed_filter: _SeedBloomFilter,
    with_quotes: bool,
) -> DataFrame:
    """Return the ``words`` and offsets of each corpus window with ``seeds`` that pass the Bloom filter."""
    broadcast_filter = documents.sparkSession.sparkContext.broadcast(seed_filter)

    def probe_filter(batch: pa.RecordBatch) -> list:
        tokens = words.split_words(
            batch["text"].to_pylist(), words.alphanumeric_or_single
        )
        chunks = []
        for width in widths:
            seeds = overlap.seeds(tokens.hashes, width)
            passed = np.zeros(seeds.shape, bool)
            for mask_seeds, mask_passed in zip(seeds, passed):
                mask_passed[broadcast_filter.value.passing(mask_seeds)] = True
            starts = np.flatnonzero(passed.any(axis=0))
            rows = np.searchsorted(tokens.offsets, starts, "right") - 1
            is_quote = (width < overlap.min_words) & (
                np.diff(tokens.offsets)[rows] > width
            )
            is_valid = (starts + width <= tokens.offsets[rows + 1]) & (
                with_quotes | ~is_quote
            )
            starts, passed = starts[is_valid], passed.T[starts[is_valid]]
            location_columns = [
                batch["key"].take(rows[is_valid]),
                tokens.starts[starts],
                tokens.ends[starts + width - 1],
            ]
            window_words = arrays.rows_to_lists(
                tokens.hashes[starts[:, None] + np.arange(width)]
            )
            window_seeds = arrays.to_list_array(
                seeds.T[starts][passed], arrays.lengths_to_offsets(passed.sum(axis=1))
            )
            chunks.append(
                [
                    *map(pa.array, location_columns),
                    pa.array(is_quote[is_valid]),
                    window_words,
                    window_seeds,
                ]
            )
        return [pa.concat_arrays(column) for column in zip(*chunks)]

    texts = documents.select(corpus.row_key(), corpus.clean_text())
    schema = "key string, start int, end int, is_quote boolean, words array<bigint>, seeds array<bigint>"
    return map_batches(texts, probe_filter, schema)
