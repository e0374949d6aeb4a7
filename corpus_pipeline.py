"""Build training sequences from raw documents: filter by language, deduplicate, decontaminate, redact and pack.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py TABLES OUTPUT

``TABLES`` contains ``documents.parquet`` and ``benchmark.parquet``. Each stage's output is written as Parquet and read
back by the next, so losing an executor recomputes at most part of one stage. Every stage accepts an empty table,
and all but the last pass extra columns through, regardless of their names.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm import (
    decontamination,
    jaccard_join,
    language_id,
    packing,
    pii,
    queries,
)
from logloom.session import build_session, configured
from logloom.storage import ScratchDirectory, scratch_scope

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _with_small_arrow_batches(stage: Stage) -> Stage:
    """Limit the Arrow batch size: no stage needs large batches, and a task holds several copies of each."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        with configured(
            spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}
        ):
            return stage(spark, docs, sf_dir)

    return run_stage


@_with_small_arrow_batches
def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train on the documents' language labels, drop texts in no known language, and set ``lang`` to the prediction.

    Null texts and texts without letters are dropped. Rows with a null label are excluded from training but still get
    a prediction. Long texts are not truncated, ties go to the language that sorts first, and duplicate rows are
    either all kept or all dropped.
    """
    return language_id.drop_rejected(docs, language_id.train(docs), label="lang")


@_with_small_arrow_batches
def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (Jaccard similarity of 0.8 on five-word shingles), keeping the lowest id in each group.

    Long texts are not truncated. Null and blank texts never match, and duplicate rows are reduced to one.
    """
    return jaccard_join.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


@_with_small_arrow_batches
def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain benchmark text at any position.

    Null and empty texts are kept, and an empty benchmark drops nothing. Duplicate rows are all kept or all dropped.
    """
    return decontamination.drop_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


@_with_small_arrow_batches
def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` if that column exists.

    All rows are kept, including duplicates. Null and empty texts are unchanged, and long texts are redacted in full.
    """
    redacted_df = pii.redact(docs)
    return (
        redacted_df.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else redacted_df
    )


@_with_small_arrow_batches
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and split them into sequences whose lengths are powers of two.

    A null or empty text yields only the end-of-document token, a long text spans multiple sequences, and duplicate
    rows are each packed.
    """
    return packing.pack(
        docs, queries.TOKENIZER_FILE, queries.END_OF_DOCUMENT_ID, queries.CONTEXT_TOKENS
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Only the latest stage's output is kept in scratch space."""
    scratch_dir = ScratchDirectory(spark)
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with scratch_scope():
            docs = scratch_dir.keep(stage(spark, docs, sf_dir))
        scratch_dir.retain(docs)
    return docs


def main() -> None:
    """Run the pipeline and write the sequences partitioned by length."""
    parser = argparse.ArgumentParser(
        description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter
    )
    parser.add_argument("tables")
    parser.add_argument("output")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.tables).write.partitionBy(
        "length"
    ).parquet(args.output)


if __name__ == "__main__":
    main()
