"""Strict parsing of a single delimited line.

Spark's CSV parser silently repairs stray quotes. Log loaders must reject such lines instead, so the grammar is
defined here: a field is either unquoted, with no separator or quote, or fully quoted, with ``""`` escaping a quote.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from logloom.functions import ColumnOrName, as_column
from logloom.functions.text import full_match, split_literal


def parse_csv_fields(line: ColumnOrName, separator: str = ",") -> Column:
    """Split a line into unquoted, untrimmed fields. Return null if its quoting is malformed."""
    if len(separator) != 1 or separator in '"\n':
        raise ValueError(
            "the separator must be one character other than a quote or a line feed"
        )
    line = as_column(line)
    sep_pattern = re.escape(separator)
    field_pattern = rf'(?:"((?:[^"]++|"")*+)"|([^"{sep_pattern}]*+))'
    # A line never contains a line feed, so it is a safe delimiter once the enclosing quotes are stripped.
    newline_delimited = F.regexp_replace(
        F.concat(F.lit(separator), line), sep_pattern + field_pattern, "\n$1$2"
    )
    unquoted = F.replace(F.substr(newline_delimited, F.lit(2)), F.lit('""'), F.lit('"'))
    well_formed = full_match(line, f"{field_pattern}(?:{sep_pattern}{field_pattern})*+")
    return F.when(~line.contains('"'), split_literal(line, separator)).when(
        well_formed, split_literal(unquoted, "\n")
    )


def get_csv_field(line: ColumnOrName, index: int, separator: str = ",") -> Column:
    """Return the field at a zero-based index, or null if the line has too few fields or malformed quoting."""
    if index < 0:
        raise ValueError("fields are counted from 0")
    return F.get(parse_csv_fields(line, separator), index)


def may_contain_field(line: ColumnOrName, value: str) -> Column:
    """Cheaply prefilter lines before parsing. Every line with a field equal to ``value`` passes, but others may too."""
    return as_column(line).contains(value.replace('"', '""'))
