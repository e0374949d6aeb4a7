"""Generate random comments for load tests."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions.draws import random_below
from logloom.functions.text import full_match
from logloom.operators.ordering import with_global_row_number
from logloom.operators.skew import broadcast_if_small

# Each field is sampled from the half-open range [0, upper bound).
FIELD_UPPER_BOUNDS = {
    "comment_id": 1_000_000_000,
    "post_id": 100_000_000,
    "score": 15_000,
    "user_id": 1_000_000,
}
MAX_WORDS_PER_COMMENT = 30

MAX_INLINE_BYTES = 1 << 20
ROWS_PER_PARTITION = 500_000


def _build_text_from_literal(comments: DataFrame, words: DataFrame) -> DataFrame:
    """Convert word indices to text using a small vocabulary that is sent to every task as a literal."""
    vocabulary = F.split(
        F.lit(" ".join(sorted(word for (word,) in words.collect()))), " "
    )
    comment_words = F.transform(
        "comment_text", lambda index: F.get(vocabulary, index.cast("int"))
    )
    return comments.withColumn("comment_text", F.array_join(comment_words, " "))


def _build_text_with_join(comments: DataFrame, words: DataFrame) -> DataFrame:
    """Convert word indices to text by joining them to an indexed vocabulary of any size."""
    group_cols = comments.drop("comment_text").columns
    vocabulary_df = with_global_row_number(words, ["word"], "number").withColumn(
        "number", F.col("number") - 1
    )
    exploded_df = comments.select(
        *group_cols, F.posexplode("comment_text").alias("place", "number")
    )
    text = F.array_join(
        F.sort_array(F.collect_list(F.struct("place", "word")))["word"], " "
    ).alias("comment_text")
    return (
        exploded_df.join(broadcast_if_small(vocabulary_df), "number")
        .groupBy(*group_cols)
        .agg(text)
        .select(*comments.columns)
    )


def _year_start_millis(year: int) -> int:
    return int(datetime(year, 1, 1, tzinfo=timezone.utc).timestamp()) * 1000


def generate_comments(
    words: DataFrame,
    num_tasks: int,
    rows_per_task: int,
    seed: int,
    year: int = 2024,
    max_inline: int = MAX_INLINE_BYTES,
) -> DataFrame:
    """Generate ``num_tasks * rows_per_task`` comments dated in ``year`` from the whitespace-free entries of ``words``.

    A row depends only on the seed, the words, its ``task_no`` and its ``row_no``, so the output is reproducible on
    any cluster. A word list of up to ``max_inline`` bytes is inlined to avoid a shuffle.
    """
    if num_tasks < 1 or rows_per_task < 0:
        raise ValueError("at least one task and no negative number of rows are needed")
    total_rows = num_tasks * rows_per_task
    valid_words_df = words.filter(full_match("word", r"\S+")).select("word")
    word_count, vocabulary_bytes = valid_words_df.agg(
        F.count("*"), F.sum(F.octet_length("word") + 1)
    ).first()
    if total_rows and not word_count:
        raise ValueError("the word list has no usable word")

    def random_int(upper_bound: int, salt: str, *extra_keys: Column) -> Column:
        return random_below(
            upper_bound, seed, F.lit(salt), "task_no", "row_no", *extra_keys
        )

    word_positions = F.sequence(F.lit(0), random_int(MAX_WORDS_PER_COMMENT, "length"))
    start_ms = _year_start_millis(year)
    end_ms = _year_start_millis(year + 1)
    ids_df = words.sparkSession.range(
        total_rows, numPartitions=max(num_tasks, total_rows // ROWS_PER_PARTITION)
    )
    task_no = F.call_function("div", F.col("id"), F.lit(rows_per_task)).cast("int")
    comments_df = ids_df.select(
        task_no.alias("task_no"), (F.col("id") % rows_per_task).alias("row_no")
    ).select(
        "*",
        random_int(FIELD_UPPER_BOUNDS["comment_id"], "comment_id").alias("comment_id"),
        random_int(FIELD_UPPER_BOUNDS["post_id"], "post_id").alias("post_id"),
        random_int(FIELD_UPPER_BOUNDS["score"], "score").cast("int").alias("score"),
        F.transform(
            word_positions, lambda position: random_int(word_count, "word", position)
        ).alias("comment_text"),
        F.timestamp_millis(
            random_int(end_ms - start_ms, "created_at") + start_ms
        ).alias("created_at"),
        random_int(FIELD_UPPER_BOUNDS["user_id"], "user_id").alias("user_id"),
    )
    return (
        _build_text_from_literal
        if (vocabulary_bytes or 0) <= max_inline
        else _build_text_with_join
    )(comments_df, valid_words_df)
