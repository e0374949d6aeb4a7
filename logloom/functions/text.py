"""Matching, splitting and casting plain text."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StringType

from logloom.functions import ColumnOrName, as_column

BYTE_ORDER_MARK = "\ufeff"


def full_match(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire text matches a Java regular expression in DOTALL mode."""
    return as_column(text).rlike(rf"(?s)\A(?:{pattern})\z")


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace the empty string with null."""
    return F.nullif(as_column(text), F.lit(""))


def integer(text: ColumnOrName, kind: DataType | str = "bigint") -> Column:
    """Parse an optional sign followed by ASCII digits as an integer. Return null for other text or on overflow."""
    return F.when(full_match(text, "[+-]?[0-9]++"), as_column(text).try_cast(kind))


def try_cast_field(text: Column, kind: DataType) -> Column:
    """Cast a raw field to its declared type. Return null if the cast fails."""
    if isinstance(kind, StringType):
        return text
    return (
        integer(text, kind) if isinstance(kind, IntegralType) else text.try_cast(kind)
    )


def split_literal(text: ColumnOrName, separator: str, limit: int = -1) -> Column:
    """Split text on a literal separator, keeping empty tokens."""
    return F.split(text, re.escape(separator), limit)


def separated_tokens(text: ColumnOrName, separator: str = ",") -> Column:
    """Split text on a single-character separator, dropping trailing empty tokens.

    Empty text yields one empty token, while text consisting only of separators yields none.
    """
    if len(separator) != 1:
        raise ValueError("the separator must be a single character")
    trimmed = F.rtrim(text, F.lit(separator))
    return F.when((trimmed == "") & (as_column(text) != ""), F.array()).otherwise(
        split_literal(trimmed, separator)
    )


def words(text: ColumnOrName) -> Column:
    """Split text into non-empty words on space, tab, line feed, carriage return and form feed."""
    return F.regexp_extract_all(text, F.lit(r"[^ \t\n\r\f]++"), 0)


def find_first_keyword(text: ColumnOrName, keywords: Sequence[str]) -> Column:
    """Uppercase the text and return its first whitespace-separated word that is in ``keywords``, or null."""
    matches = F.filter(F.split(F.upper(text), r"\s"), lambda word: word.isin(*keywords))
    return F.get(matches, 0)


def parse_tags(raw_tags: ColumnOrName) -> Column:
    """Parse ``<a><b>`` into distinct, lowercase, non-empty tags. Null yields an empty array."""
    tokens = F.split(F.coalesce(as_column(raw_tags), F.lit("")), "><")
    tags = F.transform(tokens, lambda token: F.lower(F.translate(token, "<>", "")))
    return F.array_distinct(F.array_remove(tags, ""))


def folder_name(value: ColumnOrName) -> Column:
    """Map a value to a unique directory name that is safe on any file system.

    Short lowercase names are used unchanged. Any other value becomes a readable slug plus a hash, so values that
    differ only in case, contain slashes or are thousands of characters long still get their own directory.
    Null and the empty string map to the same name.
    """
    text = F.coalesce(as_column(value).cast("string"), F.lit(""))
    slug = F.regexp_replace(F.lower(F.substring(text, 1, 40)), "[^a-z0-9]+", "-")
    hashed_name = F.concat(slug, F.lit("~"), F.substring(F.sha2(text, 256), 1, 32))
    return F.when(full_match(text, "[a-z0-9][a-z0-9._-]{0,99}"), text).otherwise(
        hashed_name
    )
