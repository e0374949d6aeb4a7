"""An exact n-gram Jaccard self-join using vertical partitioning (based on Rong et al., "FS-Join", 2017).

N-grams are ordered globally, rarest first, and the ordering is partitioned into fragments, which splits each document
into segments. The overlap of two documents is computed per fragment and summed per pair.

1. A prefilter scans the low end of the hash range for n-grams unique to one document. Most documents have too many
   to match any other, so they are pruned at a fraction of the cost of the full join.
2. The remaining shingle sets are deduplicated, and each distinct set is split into segments.
3. Prefix filtering: two sets can match only if their prefixes share an n-gram. If that n-gram is rare, the pair
   becomes a candidate, and its partial overlaps are computed by joining segments.
4. The last fragment contains the frequent n-grams. Sets that could match on it alone, such as a large cluster of
   near-duplicates, are compared in tiles, so their pairs are never materialized as rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.llm import arrays, components, corpus, tiles, words
from logloom.llm.batches import map_batches
from logloom.operators.skew import lookup_join
from logloom.storage import ScratchDirectory

# Maximum n-gram frequency, in distinct sets, of each fragment. The last pivot bounds the candidates per n-gram.
PIVOTS = (2, 8, 32)

# The prefilter scans 1 - threshold of the hash range (the fraction a matching document may lack), plus this margin.
_PREFILTER_MARGIN = Fraction(1, 8)


def find_jaccard_groups(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    pivots: Sequence[int] = PIVOTS,
    block_sets: int = tiles.BLOCK_SETS,
) -> DataFrame:
    """Group documents whose word shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns each row's ``doc_id``, ``n_shingles``, ``component_id`` (the lowest id in its connected component) and
    ``n_links`` (the number of other rows it matches directly). The result is exact; ``pivots`` and ``block_sets``
    only control how the work is partitioned.

    Text is split on ASCII whitespace, with A to Z lowercased. A text with fewer than ``shingle_words`` words forms one
    shingle. A null or blank text has no shingles and never matches. The threshold is inclusive. Duplicate rows match
    each other. Rows with a null id are excluded from matching and have no component. An empty corpus returns no rows.
    Very long texts are compared in full, using memory linear in their length.
    """
    if shingle_words < 1 or not pivots:
        raise ValueError(
            "a shingle needs at least one word, and the order at least one pivot"
        )
    min_similarity = tiles.threshold_to_fraction(threshold)
    scratch = ScratchDirectory(documents.sparkSession)
    texts = documents.select(corpus.doc_id(), corpus.clean_text())
    shingle_sets = scratch.keep(
        _build_shingle_sets(
            texts,
            _find_candidate_ids(texts, shingle_words, min_similarity),
            shingle_words,
        )
    )
    distinct_sets = shingle_sets.dropna(subset="fingerprint").groupBy(
        "fingerprint", "size"
    )
    distinct_sets = distinct_sets.agg(
        F.min("doc_id").alias("item"),
        F.count("*").alias("weight"),
        F.first("grams").alias("grams"),
    )
    segments = scratch.keep(_build_segments(distinct_sets, min_similarity, pivots))

    last_fragment_edges = _find_last_fragment_edges(
        segments.filter(F.col("fragment") == len(pivots)),
        min_similarity,
        block_sets,
        scratch,
    )
    edges = scratch.keep(
        _find_candidate_edges(segments, min_similarity, len(pivots)).union(
            last_fragment_edges
        )
    )
    scratch.retain(shingle_sets, edges)
    groups = components.connected_components(edges.select("item", "neighbour"), scratch)
    link_counts = edges.groupBy("item").agg(F.sum("links").alias("links"))
    set_components = components.with_component(
        distinct_sets.drop("grams", "size"), groups, "item"
    ).join(link_counts, "item", "left")
    columns = ["doc_id", F.col("size").alias("n_shingles"), "component_id", "n_links"]
    candidate_docs = lookup_join(
        shingle_sets, set_components, "fingerprint", "inner"
    ).withColumns(
        {
            "component_id": F.col("component"),
            "n_links": F.col("weight") - 1 + F.coalesce("links", F.lit(0)),
        }
    )
    pruned_docs = shingle_sets.filter("fingerprint IS NULL").withColumns(
        {"component_id": F.col("doc_id"), "n_links": F.lit(0)}
    )
    return candidate_docs.select(columns).union(pruned_docs.select(columns))


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the lowest id in each group from :func:`find_jaccard_groups`, preserving all columns.

    Duplicate rows are reduced to one. All rows with a null id are kept, as are distinct documents with no words.
    """
    groups = find_jaccard_groups(documents, shingle_words, threshold).dropna(
        subset="doc_id"
    )
    grouped_by_id = groups.groupBy(
        F.col("doc_id").alias("key"),
        (F.col("component_id") == F.col("doc_id")).alias("first"),
    )
    duplicates = ScratchDirectory(documents.sparkSession).keep(
        grouped_by_id.count().filter("count > 1 OR NOT first").drop("count")
    )
    flagged = corpus.join_findings(documents, duplicates, corpus.doc_id())
    deduplicated = flagged.filter("first IS NULL")
    if not duplicates.filter("first").isEmpty():
        deduplicated = deduplicated.union(
            flagged.filter("first").dropDuplicates(["key"])
        )
    return deduplicated.select("document.*")


def _fingerprint() -> Column:
    """Return a 128-bit hash of the ``size`` and ``grams`` columns."""
    return F.struct(
        F.xxhash64("size", "grams").alias("high"),
        F.xxhash64("grams", "size").alias("low"),
    )


def _min_overlap(min_similarity: Fraction) -> Column:
    """Return the minimum number of n-grams that a set of this ``size`` must share with any match."""
    return F.expr(
        f"(size * {min_similarity.numerator} + {min_similarity.denominator - 1}) DIV {min_similarity.denominator}"
    )


def _find_candidate_ids(
    texts: DataFrame, shingle_words: int, min_similarity: Fraction
) -> DataFrame:
    """Return the ids of documents not ruled out by their unique n-grams at the low end of the hash range."""
    max_hash = int(min(1 - min_similarity + _PREFILTER_MARGIN, 1) * (2**64 - 1)) - 2**63

    def sample_shingles(batch: pa.RecordBatch) -> list:
        grams, offsets = words.build_shingle_sets(
            batch["text"].to_pylist(), shingle_words
        )
        indices = np.flatnonzero(grams <= max_hash)
        return [
            batch["doc_id"],
            np.diff(offsets),
            arrays.to_list_array(grams[indices], np.searchsorted(indices, offsets)),
        ]

    texts = texts.dropna(subset="doc_id")
    sampled_sets = map_batches(
        texts, sample_shingles, "doc_id bigint, size bigint, grams array<bigint>"
    )
    grouped_by_gram = sampled_sets.select(
        "doc_id", "size", F.explode("grams").alias("gram")
    ).groupBy("gram")
    gram_stats = grouped_by_gram.agg(
        F.count("*").alias("holders"),
        F.max("doc_id").alias("doc_id"),
        F.max("size").alias("size"),
    )
    unique_gram_counts = (
        gram_stats.filter("holders = 1").groupBy("doc_id", "size").count()
    )
    pruned_docs = unique_gram_counts.filter(
        F.col("size") - F.col("count") < _min_overlap(min_similarity)
    )
    return texts.select("doc_id").subtract(pruned_docs.select("doc_id"))


def _build_shingle_sets(
    texts: DataFrame, candidate_ids: DataFrame, shingle_words: int
) -> DataFrame:
    """Return each row's shingle count as ``size``, plus ``grams`` and a ``fingerprint`` for non-empty candidates."""

    def shingle_batch(batch: pa.RecordBatch) -> list:
        grams, offsets = words.build_shingle_sets(
            batch["text"].to_pylist(), shingle_words
        )
        lengths = np.diff(offsets) * batch["suspect"].fill_null(0).to_numpy()
        candidate_grams = arrays.to_list_array(
            grams[arrays.concat_ranges(offsets[:-1], lengths)],
            arrays.lengths_to_offsets(lengths),
        )
        return [batch["doc_id"], np.diff(offsets), candidate_grams]

    flagged = texts.join(
        corpus.prepare_join_side(
            candidate_ids.withColumn("suspect", F.lit(1)), store=True
        ),
        "doc_id",
        "left",
    )
    shingle_sets = map_batches(
        flagged, shingle_batch, "doc_id bigint, size bigint, grams array<bigint>"
    )
    return shingle_sets.withColumn(
        "fingerprint", F.when(F.size("grams") > 0, _fingerprint())
    )


def _build_segments(
    distinct_sets: DataFrame, min_similarity: Fraction, pivots: Sequence[int]
) -> DataFrame:
    """Return each set's sorted ``grams`` per ``fragment``, excluding n-grams unique to that set.

    ``rest`` counts the set's n-grams from the start of the segment onward. The segment's first ``prefix`` n-grams are
    those that could be the first one shared with a matching set. Sets that share too few n-grams to match are dropped.
    """
    postings = distinct_sets.select(
        "item", "size", "weight", F.explode("grams").alias("gram")
    )
    shared_grams = (
        postings.groupBy("gram")
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    fragment = sum((F.col("holders") > pivot).cast("int") for pivot in pivots).alias(
        "fragment"
    )
    shared_postings = lookup_join(postings, shared_grams, "gram", "inner").repartition(
        "item"
    )
    sorted_grams = F.sort_array(F.collect_list(F.struct("holders", "gram")))["gram"]
    segments = shared_postings.groupBy("item", "size", "weight", fragment).agg(
        sorted_grams.alias("grams")
    )
    length = F.size("grams")
    set_window = Window.partitionBy("item")
    min_overlap = _min_overlap(min_similarity)
    return (
        segments.withColumn(
            "rest", F.sum(length).over(set_window.orderBy(F.desc("fragment")))
        )
        .withColumn("shared", F.sum(length).over(set_window))
        .filter(F.col("shared") >= min_overlap)
        .withColumn(
            "prefix", F.greatest(F.col("rest") - min_overlap + 1, F.lit(0)).cast("int")
        )
        .drop("shared")
    )


def _prefix_columns(df: DataFrame, side: str) -> DataFrame:
    return df.withColumnsRenamed(
        {name: f"{side}_{name}" for name in ("item", "size", "weight", "rest", "grams")}
    )


def _find_candidate_edges(
    segments: DataFrame, min_similarity: Fraction, last_fragment: int
) -> DataFrame:
    """Return edges that need more than the last fragment, in both directions: ``item``, ``neighbour``, its weight."""
    is_last = F.col("fragment") == last_fragment
    size_sum = F.col("left_size") + F.col("right_size")
    prefixes = (
        segments.filter(~is_last & (F.col("prefix") > 0))
        .select(
            "item",
            "size",
            "rest",
            F.posexplode(F.slice("grams", 1, F.col("prefix"))).alias("place", "gram"),
        )
        .select("gram", "item", "size", (F.col("rest") - F.col("place")).alias("rest"))
    )
    candidates = (
        _prefix_columns(prefixes, "left")
        .join(_prefix_columns(prefixes, "right"), "gram")
        .filter("left_item < right_item")
        .filter(
            tiles.is_similar(
                F.least("left_rest", "right_rest"), size_sum, min_similarity
            )
        )
        .select("left_item", "right_item")
        .distinct()
    )
    segment_grams = segments.select("item", "size", "weight", "fragment", "grams")
    partial_overlaps = (
        candidates.join(_prefix_columns(segment_grams, "left"), "left_item")
        .join(_prefix_columns(segment_grams, "right"), ["right_item", "fragment"])
        .withColumn("overlap", F.size(F.array_intersect("left_grams", "right_grams")))
    )
    pairs = partial_overlaps.groupBy(
        "left_item",
        "right_item",
        "left_weight",
        "right_weight",
        size_sum.alias("sizes"),
    ).agg(
        F.sum("overlap").alias("overlap"),
        F.sum(F.when(is_last, F.col("overlap")).otherwise(0)).alias("in_last"),
    )
    is_match = tiles.is_similar(F.col("overlap"), F.col("sizes"), min_similarity)
    is_last_fragment_match = tiles.is_similar(
        F.col("in_last"), F.col("sizes"), min_similarity
    )
    both_directions = "stack(2, left_item, right_item, right_weight, right_item, left_item, left_weight)"
    return pairs.filter(is_match & ~is_last_fragment_match).selectExpr(
        f"{both_directions} AS (item, neighbour, links)"
    )


def _find_last_fragment_edges(
    last_segments: DataFrame,
    min_similarity: Fraction,
    block_sets: int,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Return edges from the last fragment alone: an ``item``, a ``neighbour`` in its component, and a ``links`` count.

    Sets with the same size and last segment, such as pages generated from one template, have the same matches. They
    are grouped under one ``shape`` fingerprint, and only one representative per shape is compared.
    """
    members = last_segments.filter("prefix > 0").withColumn("shape", _fingerprint())
    shapes = members.groupBy("shape", "size", "rest", "prefix").agg(
        F.min("item").alias("item"),
        F.sum("weight").alias("weight"),
        F.first("grams").alias("grams"),
    )
    shapes = scratch.keep(
        shapes.withColumn("keys", F.slice("grams", 1, F.col("prefix")))
    )
    shape_edges = scratch.keep(
        tiles.compare_blocks(
            tiles.assign_blocks(shapes, scratch, block_sets), shapes, min_similarity
        )
    )

    shapes_with_links = shapes.join(
        shape_edges.groupBy("item").agg(F.sum("links").alias("outward")), "item", "left"
    )
    shape_stats = shapes_with_links.select(
        "shape",
        F.col("item").alias("neighbour"),
        F.col("weight").alias("together"),
        "outward",
    )
    matches_within_shape = tiles.is_similar(
        F.col("rest"), 2 * F.col("size"), min_similarity
    )
    intra_shape_links = F.when(
        matches_within_shape, F.col("together") - F.col("weight")
    ).otherwise(0)
    link_count = (intra_shape_links + F.coalesce("outward", F.lit(0))).alias("links")
    member_edges = lookup_join(members, shape_stats, "shape", "inner").select(
        "item", "neighbour", link_count
    )
    return member_edges.filter("links > 0").union(
        shape_edges.filter("item != neighbour").withColumn("links", F.lit(0))
    )
