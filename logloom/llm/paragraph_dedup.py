"""Deduplicate passages across documents using MinHash LSH on paragraphs.

Identical paragraphs are grouped by hash. The rest are joined on their band keys, candidate pairs are verified by exact
Jaccard similarity, and the verified edges are clustered into connected components. Each cluster is retained in the
document with the lowest id and removed from all others.

Paragraph similarity misses a passage pasted into the middle of a longer paragraph. Each text is therefore also split
into overlapping *windows* with content-defined start positions that do not depend on the surrounding text (winnowing,
Schleimer et al., 2003). Identical windows are clustered and removed in the same way as identical paragraphs. Finally,
each removed span is extended for as long as the text matches the document that retains the passage.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm import arrays, components, corpus, margins, minhash, tiles, words
from logloom.llm.batches import map_batches
from logloom.operators.skew import lookup_join
from logloom.storage import ScratchDirectory

_WORD_SPLITTER = words.between_spaces_or_single
_UNITS_SCHEMA = "doc_id bigint, start int, end int, is_brief boolean, item bigint, size bigint, keys array<bigint>"
_SPANS_TYPE = "array<struct<start: int, end: int>>"
_COUNT_COLUMNS = ["repeated_chars", "boilerplate_chars"]
_OUTPUT_SCHEMA = (
    "doc_id bigint, text string, repeated_chars bigint, boilerplate_chars bigint, removed_chars bigint, "
    f"removed_spans {_SPANS_TYPE}"
)
_MERGED_SCHEMA = (
    f"doc_id bigint, repeated_chars bigint, boilerplate_chars bigint, removed_spans {_SPANS_TYPE}, "
    "ends array<struct<component: bigint, forward: boolean, place: int>>, "
    "originals array<struct<component: bigint, start: int, end: int>>"
)


@dataclass(frozen=True)
class Settings:
    """Thresholds for duplicate detection.

    A paragraph is a line of at least ``min_words`` words, a run of shorter lines that together reach that length, or
    an entire text with fewer words. Two paragraphs are near-duplicates if their sets of ``shingle_words``-word shingles
    have a Jaccard similarity of at least ``threshold``; LSH banding finds such a pair with probability at least
    ``recall``. A window has ``min_words`` words. A verbatim passage of ``2 * min_words - 2`` words is always detected,
    regardless of its position.

    A shorter line with at least ``min_line_words`` words is also a paragraph on its own, flagged ``is_brief``. Lines
    below that length are headings, list items and brackets, where repetition does not indicate copying.
    """

    min_words: int = 26
    min_line_words: int = 10
    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.99
    block_sets: int = tiles.BLOCK_SETS

    def __post_init__(self) -> None:
        if not 1 <= self.shingle_words <= self.min_line_words < self.min_words:
            raise ValueError(
                "a shingle needs a word, a brief paragraph a shingle, and a window more than that"
            )


def remove_repeats(documents: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Return each row's ``doc_id`` and ``text``, removing passages that also occur in a document with a lower id.

    ``removed_chars`` is the number of code points removed, and ``removed_spans`` gives their positions. A passage is
    removed from its first word to its last. ``repeated_chars`` is a lower bound on the code points shared with other
    documents, including those with higher ids, and ``boilerplate_chars`` counts the additional ones shared only in
    brief paragraphs. Words are split on ASCII whitespace, with A to Z lowercased; in scripts without spaces, each
    character is a word.

    Null and blank texts are returned unchanged, as are passages that repeat only within one document. Very long texts
    are processed in full, using memory linear in their length. Rows with a null id are excluded from matching.
    Duplicate rows count as one document and are returned once per input row. An empty corpus returns no rows.
    """
    joined = lookup_join(
        documents.select(corpus.doc_id(), "text"),
        find_repeats(documents, settings),
        "doc_id",
    )
    text = F.when(F.size("removed_spans") > 0, corpus.clean_text()).otherwise(
        F.col("text").cast("string")
    )
    counts = [F.coalesce(name, F.lit(0)).alias(name) for name in _COUNT_COLUMNS]
    annotated = joined.select(
        "doc_id", text.alias("text"), *counts, "removed_spans", "margins"
    )
    return map_batches(
        annotated,
        lambda batch: _remove_spans(batch, settings.shingle_words),
        _OUTPUT_SCHEMA,
    )


def _remove_spans(batch: pa.RecordBatch, min_run: int) -> list:
    """Extend spans over the text that matches their margins, then remove them. Texts without spans are not decoded."""
    has_spans = batch["removed_spans"].value_lengths().fill_null(0).to_numpy() > 0
    texts, removed_spans = [], [[] for _ in has_spans]
    for row_idx, row in zip(
        np.flatnonzero(has_spans), batch.filter(has_spans).to_pylist()
    ):
        reader = margins.WordReader(row["text"])
        extensions = [
            reader.agreement(**margin, min_run=min_run)
            for margin in row["margins"] or ()
        ]
        removed_spans[row_idx] = corpus.merge_spans(
            extensions + [(span["start"], span["end"]) for span in row["removed_spans"]]
        )
        bounds = [0, *chain.from_iterable(removed_spans[row_idx]), None]
        texts.append(
            "".join(
                row["text"][start:end] for start, end in zip(bounds[::2], bounds[1::2])
            )
        )
    text = pc.replace_with_mask(
        batch["text"], has_spans, pa.array(texts, batch["text"].type)
    )
    removed_chars = [
        sum(end - start for start, end in spans) for spans in removed_spans
    ]
    return [
        batch["doc_id"],
        text,
        *batch.select(_COUNT_COLUMNS).columns,
        removed_chars,
        removed_spans,
    ]


def find_repeats(documents: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Return ``doc_id``, character counts, ``removed_spans`` and ``margins`` for each document that shares a passage.

    Duplicates make up a constant fraction of any web corpus, so neither this result nor the table of duplicate
    passages should be broadcast.
    """
    scratch = ScratchDirectory(documents.sparkSession)
    banding = minhash.tune_banding(settings.threshold, settings.recall)
    texts = documents.select(corpus.doc_id(), corpus.clean_text()).dropna(
        subset="doc_id"
    )
    units = scratch.keep(
        map_batches(
            texts, lambda batch: _extract_units(batch, settings, banding), _UNITS_SCHEMA
        )
    )

    candidates = tiles.assign_blocks(units, scratch, settings.block_sets)
    shingle_sets = _build_shingle_sets(
        texts,
        units.join(corpus.prepare_join_side(candidates.select("item")), "item"),
        settings.shingle_words,
    )
    edges = scratch.keep(
        tiles.compare_blocks(
            candidates, shingle_sets, tiles.threshold_to_fraction(settings.threshold)
        )
    )
    clusters = components.connected_components(
        edges.select("item", "neighbour"), scratch
    )

    clustered = components.with_component(
        units, corpus.prepare_join_side(clusters), "item"
    )
    doc_id_ranges = clustered.groupBy("component").agg(
        F.min("doc_id").alias("keeper"), F.max("doc_id").alias("last")
    )
    duplicates = lookup_join(
        clustered,
        scratch.keep(doc_id_ranges.filter("keeper < last").drop("last")),
        "component",
        "inner",
    )
    span = F.struct(
        "component",
        "start",
        "end",
        "is_brief",
        (F.col("doc_id") > F.col("keeper")).alias("removed"),
    )
    spans_by_doc = duplicates.groupBy("doc_id").agg(F.collect_set(span).alias("places"))
    merged = scratch.keep(
        map_batches(spans_by_doc, _merge_repeat_spans, _MERGED_SCHEMA)
    )
    scratch.retain(merged)

    ends, originals = (
        merged.select("doc_id", F.inline(name)) for name in ("ends", "originals")
    )
    repeats = merged.join(
        margins.look_up_margins(ends, originals, texts, settings.min_words),
        "doc_id",
        "left",
    )
    repeats = scratch.keep(repeats.drop("ends", "originals"))
    scratch.retain(repeats)
    return repeats


def _extract_units(
    batch: pa.RecordBatch, settings: Settings, banding: minhash.Banding
) -> list:
    """Return the batch's paragraphs with their band keys, followed by its windows, which have no band keys."""
    texts = batch["text"].to_pylist()
    word_batch = words.split_words(texts, _WORD_SPLITTER)
    shingles, shingle_offsets = words.hash_shingles(
        word_batch.hashes, word_batch.offsets, settings.shingle_words
    )
    paragraph_starts, paragraph_lengths = _split_paragraphs(texts, word_batch, settings)
    window_starts, window_digests = _select_windows(word_batch, settings.min_words)

    starts = np.concatenate([paragraph_starts, window_starts])
    lengths = np.concatenate(
        [paragraph_lengths, np.full(len(window_starts), settings.min_words)]
    )
    rows = np.searchsorted(word_batch.offsets, starts, "right") - 1
    sizes = np.maximum(lengths - settings.shingle_words + 1, 1)
    paragraph_slice = slice(len(paragraph_starts))
    paragraph_shingles = shingles[
        arrays.concat_ranges(
            paragraph_starts
            + (shingle_offsets - word_batch.offsets)[rows[paragraph_slice]],
            sizes[paragraph_slice],
        )
    ]
    paragraph_offsets = arrays.lengths_to_offsets(sizes[paragraph_slice])
    digests = np.concatenate(
        [arrays.sum_per_list(paragraph_shingles, paragraph_offsets), window_digests]
    )
    key_offsets = (
        np.minimum(np.arange(len(starts) + 1), len(paragraph_starts)) * banding.bands
    )
    band_keys = arrays.to_list_array(
        banding.keys(paragraph_shingles, paragraph_offsets).ravel(), key_offsets
    )
    char_bounds = word_batch.starts[starts], word_batch.ends[starts + lengths - 1]
    is_brief = lengths < np.minimum(
        np.diff(word_batch.offsets)[rows], settings.min_words
    )
    return [
        batch["doc_id"].take(rows),
        *char_bounds,
        is_brief,
        digests,
        sizes,
        band_keys,
    ]


def _split_paragraphs(
    texts: Sequence[str], word_batch: words.WordBatch, settings: Settings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first word index and word count of each paragraph, including merged runs of adjacent short lines."""
    code_points, offsets = words.to_code_points(texts)
    word_starts = word_batch.starts + np.repeat(
        offsets[:-1], np.diff(word_batch.offsets)
    )
    line_bounds = np.union1d(
        word_batch.offsets,
        np.searchsorted(word_starts, np.flatnonzero(code_points == ord("\n"))),
    )
    is_long = np.diff(line_bounds) >= settings.min_words
    is_standalone = np.diff(line_bounds) >= settings.min_line_words
    run_bounds = np.union1d(
        word_batch.offsets,
        np.append(line_bounds[:-1][is_long], line_bounds[1:][is_long]),
    )
    is_doc_boundary = np.isin(run_bounds, word_batch.offsets)
    first_lines = np.searchsorted(line_bounds, run_bounds)
    is_standalone_line = (np.diff(first_lines) == 1) & is_standalone[first_lines[:-1]]
    run_mask = (
        (np.diff(run_bounds) >= settings.min_words)
        | (is_doc_boundary[:-1] & is_doc_boundary[1:])
    ) & ~is_standalone_line
    return np.append(
        line_bounds[:-1][is_standalone], run_bounds[:-1][run_mask]
    ), np.append(np.diff(line_bounds)[is_standalone], np.diff(run_bounds)[run_mask])


def _select_windows(
    word_batch: words.WordBatch, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select windows by winnowing, and return the first word index and digest of each.

    The window with the lowest digest is selected from every ``width - 1`` consecutive windows, so the selection leaves
    no gaps. The first and last windows of each text are always selected.
    """
    digests, offsets = words.hash_shingles(word_batch.hashes, word_batch.offsets, width)
    rows = arrays.parent_indices(offsets)
    padded = np.append(digests, np.full(width, np.iinfo(np.int64).max))
    starts = np.flatnonzero(np.arange(len(digests)) + width - 1 <= offsets[rows + 1])
    is_selected = np.zeros(len(digests) + 1, bool)
    is_selected[
        starts + sliding_window_view(padded, width - 1).argmin(axis=1)[starts]
    ] = True
    is_selected[offsets] = is_selected[offsets - 1] = True
    indices = np.flatnonzero(
        is_selected[:-1] & (np.diff(word_batch.offsets) >= width)[rows]
    )
    return indices + (word_batch.offsets - offsets)[rows[indices]], digests[indices]


def _build_shingle_sets(
    texts: DataFrame, paragraphs: DataFrame, width: int
) -> DataFrame:
    """Re-read one occurrence of each given paragraph and build its shingle set for ``tiles.compare_blocks``."""

    def shingle_batch(batch: pa.RecordBatch) -> list:
        texts_with_spans = zip(batch["text"].to_pylist(), batch["places"].to_pylist())
        paragraph_texts = [
            text[span["start"] : span["end"]]
            for text, spans in texts_with_spans
            for span in spans
        ]
        shingles, offsets = words.build_shingle_sets(
            paragraph_texts, width, _WORD_SPLITTER
        )
        sizes = np.diff(offsets)
        return [
            batch["places"].flatten().field("item"),
            sizes,
            np.ones_like(sizes),
            arrays.to_list_array(shingles, offsets),
        ]

    first_occurrence = F.min(F.struct("doc_id", "start", "end")).alias("first")
    representatives = (
        paragraphs.groupBy("item").agg(first_occurrence).select("item", "first.*")
    )
    spans_by_doc = representatives.groupBy("doc_id").agg(
        F.collect_list(F.struct("item", "start", "end")).alias("places")
    )
    source_docs = texts.join(
        corpus.prepare_join_side(spans_by_doc, store=True), "doc_id"
    )
    shingle_sets = map_batches(
        source_docs,
        shingle_batch,
        "item bigint, size bigint, weight bigint, grams array<bigint>",
    )
    return shingle_sets.dropDuplicates(["item"])


def _merge_repeat_spans(batch: pa.RecordBatch) -> list:
    """Merge each document's overlapping or adjacent spans, and record the component at each end of a removed span.

    A brief paragraph is a whole line, so only the ends of longer passages need to be extended.
    """
    component, start, end, is_brief, is_removed = (
        np.asarray(field) for field in batch["places"].flatten().flatten()
    )
    rows = batch["places"].value_parent_indices().to_numpy()

    def find_merged_bounds(indices: np.ndarray) -> list[np.ndarray]:
        indices = indices[np.argsort(component[indices])]
        return [
            indices[bound]
            for bound in arrays.find_merged_span_bounds(
                rows[indices], start[indices], end[indices]
            )
        ]

    def get_row_offsets(indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(rows[indices], np.arange(len(batch) + 1))

    def to_struct_lists(indices: np.ndarray, **fields: np.ndarray) -> pa.ListArray:
        return arrays.to_list_array(
            pa.record_batch(fields).to_struct_array(), get_row_offsets(indices)
        )

    def count_covered_chars(indices: np.ndarray) -> np.ndarray:
        first, last = find_merged_bounds(indices)
        return arrays.sum_per_list(end[last] - start[first], get_row_offsets(first))

    repeated_chars = count_covered_chars(np.flatnonzero(~is_brief))
    (first_idx, last_idx), retained_idx = find_merged_bounds(
        np.flatnonzero(is_removed)
    ), np.flatnonzero(~is_removed)
    boundary_idx = np.column_stack(
        find_merged_bounds(np.flatnonzero(is_removed & ~is_brief))
    ).ravel()
    is_forward = np.arange(len(boundary_idx)) % 2 == 1
    return [
        batch["doc_id"],
        repeated_chars,
        count_covered_chars(np.arange(len(rows))) - repeated_chars,
        to_struct_lists(first_idx, start=start[first_idx], end=end[last_idx]),
        to_struct_lists(
            boundary_idx,
            component=component[boundary_idx],
            forward=is_forward,
            place=np.where(is_forward, end[boundary_idx], start[boundary_idx]),
        ),
        to_struct_lists(
            retained_idx,
            component=component[retained_idx],
            start=start[retained_idx],
            end=end[retained_idx],
        ),
    ]
