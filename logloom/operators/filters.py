"""Row filters based on regex, field value, size, random sampling or word matches."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions import ColumnOrName, as_column, with_column_evaluated_once
from logloom.functions.csv import get_csv_field, may_contain_field
from logloom.functions.draws import random_fraction
from logloom.functions.text import full_match, words
from logloom.operators.bloom import BloomFilter
from logloom.operators.skew import broadcast_if_small

_SHORT_LIST, _SHORT_WORD = 5000, 200


def grep(rows: DataFrame, text: ColumnOrName, pattern: str) -> DataFrame:
    """Return the rows whose entire text matches ``pattern``, including duplicates."""
    return rows.filter(full_match(text, pattern))


def lookup(rows: DataFrame, key: ColumnOrName, value: object) -> DataFrame:
    """Return the distinct rows where ``key`` equals ``value``."""
    return rows.filter(as_column(key) == value).distinct()


def lookup_lines(lines: DataFrame, field_index: int, value: str) -> DataFrame:
    """Return the distinct raw CSV lines whose field at the zero-based index equals ``value`` after unquoting."""
    candidates = lines.select("line").filter(may_contain_field("line", value))
    return lookup(candidates, get_csv_field("line", field_index), value)


def line_size(text: ColumnOrName) -> Column:
    """Return the size of a line in bytes, including its terminator."""
    return F.octet_length(text) + 1


def split_oversized(
    rows: DataFrame, text: ColumnOrName, max_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose :func:`line_size` is below ``max_bytes`` and those at or above it."""
    is_under_limit = line_size(text) < max_bytes
    return rows.filter(is_under_limit), rows.filter(~is_under_limit)


def sample_percent(
    rows: DataFrame, percent: float, seed: int, id_cols: Sequence[str] = ()
) -> DataFrame:
    """Take a Bernoulli sample at a rate given in percent, so 0.5 keeps about one row in 200.

    If ``id_cols`` is given and uniquely identifies each row, the sample is independent of partitioning.
    """
    if not 0 <= percent <= 100:
        raise ValueError("the percentage must lie from 0 to 100")
    if not id_cols:
        return rows.sample(percent / 100, seed)
    return rows.filter(random_fraction(seed, *id_cols) < percent / 100)


def filter_by_word_list(
    rows: DataFrame, text: ColumnOrName, word_list: DataFrame, output_col: str
) -> DataFrame:
    """Keep rows whose text contains a ``word`` from ``word_list``, adding the sorted matches as ``output_col``.

    A short list is inlined as an ``IN`` predicate to avoid a shuffle. A longer one is semi-joined to the exploded words.
    """
    entries = word_list.select(F.col("word").alias("_word")).dropna()
    head_rows = (
        entries.select(F.substring("_word", 1, _SHORT_WORD + 1))
        .limit(_SHORT_LIST + 1)
        .collect()
    )
    if 0 < len(head_rows) <= _SHORT_LIST and all(
        len(word) <= _SHORT_WORD for (word,) in head_rows
    ):
        literals = ", ".join(
            f"string(X'{word.encode().hex()}')" for (word,) in head_rows
        )
        matches = F.sort_array(
            F.array_distinct(F.expr(f"filter(_words, word -> word IN ({literals}))"))
        )
        return (
            with_column_evaluated_once(
                rows.withColumn("_words", words(text)), output_col, matches
            )
            .filter(F.size(output_col) > 0)
            .drop("_words")
        )
    lookup_df = broadcast_if_small(entries.distinct())
    return _filter_by_word_matches(
        rows,
        text,
        output_col,
        lambda candidates: candidates.join(lookup_df, "_word", "left_semi"),
    )


def filter_by_bloom_words(
    rows: DataFrame, text: ColumnOrName, word_filter: BloomFilter, output_col: str
) -> DataFrame:
    """Like :func:`filter_by_word_list`, but match words against a Bloom filter."""
    return _filter_by_word_matches(
        rows,
        text,
        output_col,
        lambda candidates: word_filter.accepted(candidates, "_word"),
    )


def _filter_by_word_matches(
    rows: DataFrame,
    text: ColumnOrName,
    output_col: str,
    filter_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Explode text into words and regroup only the matches. Duplicate rows are grouped and restored per partition."""
    candidates = rows.withColumn("_partition", F.spark_partition_id()).withColumn(
        "_word", F.explode(F.array_distinct(words(text)))
    )
    grouped = (
        filter_fn(candidates)
        .groupBy("_partition", *rows.columns)
        .agg(
            F.sort_array(F.collect_set("_word")).alias(output_col),
            F.count("*").alias("_hits"),
        )
    )
    num_copies = (F.col("_hits") / F.size(output_col)).cast("int")
    return grouped.withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), num_copies))
    ).select(*rows.columns, output_col)
