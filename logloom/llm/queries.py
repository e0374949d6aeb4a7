"""Queries that run the corpus operators with production settings on a directory of tables.

The directory contains ``documents`` (doc_id, text, lang), ``benchmark`` (item_id, text), ``labels`` (doc_id, toxic) and
``embeddings`` (vec_id, embedding), each stored as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm import (
    corpus,
    decontamination,
    jaccard_join,
    language_id,
    licenses,
    neighbours,
    packing,
    paragraph_dedup,
    pii,
    resampling,
    token_alignment,
    token_counts,
    toxicity,
)

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
CONTEXT_TOKENS = 2048
ALIGNED_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")
BASE_LICENSE_NAMES = ("mit license", "apache license", "general public license")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into training sequences and return the layout, with a checksum of each chunk's token ids."""
    sequences = packing.pack(
        read_table(spark, data_dir, "documents"),
        TOKENIZER_FILE,
        END_OF_DOCUMENT_ID,
        CONTEXT_TOKENS,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    offset = F.lit(0).cast("bigint").alias("offset")
    return sequences.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", offset
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document, and flag documents that exceed the context length."""
    counts = token_counts.count_tokens(
        read_table(spark, data_dir, "documents"), TOKENIZER_FILE
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the paragraphs and passages of each document that also occur in a document with a lower id."""
    return paragraph_dedup.remove_repeats(read_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours, among all vectors, of each vector whose id is a multiple of 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    nearest = neighbours.search(
        neighbours.build_index(embeddings),
        embeddings.filter(F.col("vec_id") % 100 == 0),
        k=10,
    )
    return nearest.withColumnRenamed("distance", "score")


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where each document contains benchmark text."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_overlaps(documents, benchmark)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using models trained without the 20% holdout set."""
    documents = read_table(spark, data_dir, "documents")
    predictions = language_id.identify_languages(
        documents, language_id.train(documents.filter(~corpus.held_out()))
    )
    return predictions.select(
        "doc_id",
        corpus.held_out(),
        F.col("language").alias("lang_pred"),
        "score",
        "rejected",
        "bits",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's PII: counts and a digest of the rule-based matches, plus all spans.

    Spans are formatted as ``kind:start:end``, with ``_like`` appended to the kind of a learned span.
    """

    def format_span(span: Column) -> Column:
        kind = F.concat(span["kind"], F.when(span["learned"], "_like").otherwise(""))
        return F.concat_ws(":", kind, span["start"], span["end"])

    def count_rule_matches(kind: str) -> Column:
        return (
            F.size(F.filter("by_rule", lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    pii_spans = pii.find_personal_data(read_table(spark, data_dir, "documents"))
    return pii_spans.withColumn(
        "by_rule", F.filter("spans", lambda span: ~span["learned"])
    ).select(
        "doc_id",
        *map(count_rule_matches, pii.BASE_KINDS),
        F.sha2(F.array_join(F.transform("by_rule", format_span), ","), 256).alias(
            "base_sha256"
        ),
        F.array_join(F.transform("spans", format_span), ",").alias("spans"),
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents whose 3-word shingle sets have a Jaccard similarity of at least 0.9."""
    return jaccard_join.find_jaccard_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    )


JACCARD_COMPONENTS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[i:i + 2], ' ') FOR i IN generate_series(1, greatest(len(words) - 2, least(len(words), 1)))
    ]) AS shingles
    FROM worded
), postings AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc_id AS here, b.doc_id AS there
    FROM postings a JOIN postings b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT doc_id, there FROM reached JOIN links ON other = here
)
SELECT doc_id, len(shingles) AS n_shingles,
    (SELECT min(other) FROM reached WHERE reached.doc_id = sets.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE here = sets.doc_id) AS n_links
FROM sets
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and supporting examples. Training excludes the 20% holdout set."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored = toxicity.score(
        documents, toxicity.train(documents, labels.filter(~corpus.held_out()))
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", corpus.held_out(), "score", predicted, "evidence")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses each document names or quotes, and locate mentions of the three most common names."""
    scan_results = licenses.scan(read_table(spark, data_dir, "documents"))
    base_mentions = F.filter(
        "mentions", lambda mention: mention["name"].isin(*BASE_LICENSE_NAMES)
    )
    return scan_results.withColumn("base", base_mentions).select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.start_word").alias("first_word"),
        F.array_max("base.start_word").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("base.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's alignment between two tokenizers, with link frequencies and a digest of its groups."""

    def hash_groups(groups: Column) -> Column:
        return F.when(groups != "", F.sha2(groups, 256)).otherwise("")

    aligned = token_alignment.align(
        read_table(spark, data_dir, "documents"), *ALIGNED_TOKENIZERS
    )
    return aligned.summarize(aligned.count_links(), hash_groups).withColumnRenamed(
        "groups", "groups_sha256"
    )


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's unigram importance weight against the benchmark and its rank in a weighted 10% sample."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    weights = resampling.compute_importance_weights(
        documents, benchmark, resampling.HashedNgramFeatures(max_words=1)
    )
    return resampling.sample_by_weight(weights, percent=10, seed=2024).select(
        "doc_id", "n_features", "weight", "score", "rank"
    )
