"""Detect PII by bootstrapping from context patterns (based on Agichtein and Gravano, "Snowball", 2000).

Rules with validation detect the *seeds*: email and IP addresses, card numbers and international phone numbers. The
words around each mention form *patterns*, and patterns and entities form a bipartite graph. A pattern is trusted if
most of the entities it matches are known to be of one kind. Other entities matched by trusted patterns then become
known, which may make more patterns trusted. For example, the pattern "call me at" is learned from +1 555 010 0199 and
then detects the local number 555-0142.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.llm import corpus, identifiers
from logloom.llm.batches import map_batches
from logloom.operators.skew import lookup_join
from logloom.storage import ScratchDirectory

_LOG = logging.getLogger(__name__)

BASE_KINDS = tuple(identifiers.RULES)

_MENTION_TYPE = "struct<start: int, end: int, entity: string, kind: string, is_plain: boolean, patterns: array<string>>"
_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, learned: boolean, confidence: double>>"


@dataclass(frozen=True)
class Settings:
    """Thresholds for bootstrapping.

    A pattern is trusted if it matches at least ``min_support`` known entities and they make up at least
    ``min_confidence`` of all the entities it matches.

    An entity is learned only if at least ``min_trusted_share`` of its patterns are trusted. This filters out dates or
    round numbers that happened to appear once in a phone number context. Learning stops after ``rounds`` iterations,
    or earlier if no new entities are found.
    """

    rounds: int = 3
    min_support: float = 3.0
    min_confidence: float = 0.6
    min_trusted_share: float = 0.1


def find_personal_data(
    documents: DataFrame,
    seeds: DataFrame | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans`` (``kind``, ``start``, ``end``, ``learned``, ``confidence``).

    Offsets are in code points, with an exclusive end. Rule-based spans come first, ordered by ``BASE_KINDS`` and then
    by start, and are never removed by learning. ``seeds`` may supply additional known identifiers as ``entity`` and
    ``kind``, such as a few customer numbers, to bootstrap from. Ties between kinds go to the name that sorts last.

    Null or empty texts have no spans. Rows with a null or duplicate id are scanned like any other; duplicates add no
    evidence because graph edges are deduplicated. An empty corpus returns no rows. Very long texts are scanned in full.
    """
    joined = corpus.join_findings(
        documents.select("doc_id", "text"),
        _find_pii_spans(documents, seeds, settings),
        corpus.row_key(),
    )
    spans = F.coalesce("spans", F.array().cast(_SPANS_TYPE)).alias("spans")
    return joined.select(F.col("document.doc_id").cast("bigint").alias("doc_id"), spans)


def redact(
    documents: DataFrame,
    seeds: DataFrame | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Replace each span detected by :func:`find_personal_data` with a placeholder for its kind, such as ``<EMAIL>``."""

    def add_replacement(span: Column) -> Column:
        return span.withField(
            "replacement", F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))
        )

    joined = corpus.join_findings(
        documents, _find_pii_spans(documents, seeds, settings), corpus.row_key()
    )
    redacted_text = corpus.replace_spans(
        "document.text", F.transform("spans", add_replacement)
    )
    return joined.select(
        F.col("document").withField("text", redacted_text).alias("document")
    ).select("document.*")


def _find_pii_spans(
    documents: DataFrame, seeds: DataFrame | None, settings: Settings
) -> DataFrame:
    """Return the ``spans`` of each ``key`` that has any. Scratch tables with raw PII are deleted before returning."""

    def extract_mentions(batch: pa.RecordBatch) -> list:
        return [
            batch["key"],
            [identifiers.find_mentions(text) for text in batch["text"].to_pylist()],
        ]

    texts = documents.select(corpus.row_key(), corpus.clean_text())
    mentions_by_key = map_batches(
        texts, extract_mentions, f"key string, mentions array<{_MENTION_TYPE}>"
    )
    with ScratchDirectory(documents.sparkSession) as pii_scratch:
        mentions = pii_scratch.keep(mentions_by_key.select("key", F.inline("mentions")))
        rule_seeds = mentions.select("entity", "kind")
        all_seeds = (
            rule_seeds
            if seeds is None
            else rule_seeds.union(seeds.select("entity", "kind"))
        )
        known_entities = bootstrap_entities(mentions, all_seeds, settings, pii_scratch)
        rule_matches = mentions.filter("is_plain").withColumns(
            {"learned": F.lit(False), "confidence": F.lit(1.0)}
        )
        learned_matches = lookup_join(
            mentions.filter("NOT is_plain").drop("kind"),
            known_entities,
            "entity",
            "inner",
        )
        span = F.struct("kind", "start", "end", "learned", "confidence").alias("span")
        sortable_span = F.struct(
            "learned", F.array_position(F.lit(list(BASE_KINDS)), F.col("kind")), span
        )
        all_matches = rule_matches.unionByName(
            learned_matches.withColumn("learned", F.lit(True))
        )
        spans = all_matches.groupBy("key").agg(
            F.sort_array(F.collect_set(sortable_span))["span"].alias("spans")
        )
        return ScratchDirectory(documents.sparkSession).keep(spans)


def bootstrap_entities(
    mentions: DataFrame, seeds: DataFrame, settings: Settings, scratch: ScratchDirectory
) -> DataFrame:
    """Return the ``entity``, ``kind`` and ``confidence`` of the seeds and the entities learned from their patterns."""
    graph = scratch.keep(
        mentions.select("entity", F.explode("patterns").alias("pattern")).distinct()
    )
    seed_entities = seeds.dropna().withColumn("confidence", F.lit(1.0))
    known_entities, previous_metrics = scratch.keep_measured(
        _select_best_kind(seed_entities), rows=F.count("*")
    )
    for _ in range(settings.rounds):
        matched_entities = _find_matching_entities(
            find_trusted_patterns(graph, known_entities, settings), graph, settings
        )
        known_entities, metrics = scratch.keep_measured(
            _select_best_kind(known_entities.unionByName(matched_entities)),
            rows=F.count("*"),
        )
        if metrics == previous_metrics:
            break
        previous_metrics = metrics
    else:
        _LOG.warning(
            "stopped after %d rounds while still learning identifiers; allow more to go on",
            settings.rounds,
        )
    return known_entities


def find_trusted_patterns(
    graph: DataFrame, known_entities: DataFrame, settings: Settings
) -> DataFrame:
    """Return each trusted ``pattern`` with its ``kind`` and ``confidence``. Entities are weighted by confidence."""
    votes = lookup_join(graph, known_entities, "entity").groupBy("pattern", "kind")
    votes = votes.agg(
        F.sum(_to_decimal("confidence")).cast("double").alias("support"),
        F.count("*").alias("entities"),
    )
    best_kind = F.max(F.struct("support", "kind")).alias("best")
    pattern_stats = votes.groupBy("pattern").agg(
        best_kind, F.sum("entities").alias("all")
    )
    scored = pattern_stats.select(
        "pattern",
        "best.*",
        (F.col("best.support") / (F.col("all") + 1)).alias("confidence"),
    )
    is_trusted = (F.col("support") >= settings.min_support) & (
        F.col("confidence") >= settings.min_confidence
    )
    return scored.filter(is_trusted).drop("support")


def _to_decimal(column: str) -> Column:
    """Cast a fraction to decimal so that its sums do not depend on row order."""
    return F.col(column).cast("decimal(7, 6)")


def _find_matching_entities(
    patterns: DataFrame, graph: DataFrame, settings: Settings
) -> DataFrame:
    """Return the entities matched by trusted patterns, each with the kind and confidence of its best pattern."""
    best_match = F.max(F.struct("confidence", "kind")).alias("best")
    trusted_share = (F.count("kind") / F.count("*")).alias("share")
    entity_stats = (
        lookup_join(graph, patterns, "pattern")
        .groupBy("entity")
        .agg(best_match, trusted_share)
    )
    return (
        entity_stats.filter(F.col("share") >= settings.min_trusted_share)
        .select("entity", "best.*")
        .dropna()
    )


def _select_best_kind(candidates: DataFrame) -> DataFrame:
    return (
        candidates.groupBy("entity")
        .agg(F.max(F.struct("confidence", "kind")).alias("best"))
        .select("entity", "best.*")
    )
