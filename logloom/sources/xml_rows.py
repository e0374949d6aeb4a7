"""Parsers for XML exports with one ``<row Name="value" />`` element per line."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logloom import schemas
from logloom.functions import with_column_evaluated_once
from logloom.functions.text import try_cast_field
from logloom.functions.xml import element_attributes


def with_attributes(lines_df: DataFrame, tag: str = "row") -> DataFrame:
    """Add ``attributes``, a map of the XML attributes in each ``line``, or null if it is not a well-formed row."""
    return with_column_evaluated_once(
        lines_df, "attributes", element_attributes("line", tag)
    )


def parse_xml_rows(
    lines_df: DataFrame,
    schema: StructType,
    attribute_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add the columns of ``schema`` and ``is_row``, which is false for declarations, root tags and malformed lines.

    Each column is read from the attribute of the same name unless ``attribute_names`` maps it to another. Attributes
    that are missing or cannot be cast to the column's type become null.
    """
    name_mapping = attribute_names or {}
    attributes = F.col("attributes")
    parsed_columns = [
        try_cast_field(
            attributes[name_mapping.get(field.name, field.name)], field.dataType
        ).alias(field.name)
        for field in schema
    ]
    return with_attributes(lines_df).select(
        *lines_df.columns, *parsed_columns, attributes.isNotNull().alias("is_row")
    )


def parse_forum_feed(lines_df: DataFrame, feed: str) -> DataFrame:
    """Parse a ``users``, ``posts`` or ``comments`` export with :func:`parse_xml_rows`."""
    if feed not in schemas.FORUM_FEEDS:
        raise ValueError(
            f"unknown feed {feed!r}; choose from {', '.join(schemas.FORUM_FEEDS)}"
        )
    return parse_xml_rows(
        lines_df, schemas.FORUM_FEEDS[feed], schemas.FORUM_ATTRIBUTES[feed]
    )
