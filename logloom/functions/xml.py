"""Parsing and serializing XML that has one element per line and stores its data in attributes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType

from logloom.functions import ColumnOrName, as_column
from logloom.functions.text import full_match

# The predefined entities and the character classes of XML 1.0.
ENTITIES = {"amp": "&", "lt": "<", "gt": ">", "quot": '"', "apos": "'"}
_ALLOWED_CODE_POINTS = (
    (0x9, 0xA),
    (0xD, 0xD),
    (0x20, 0xD7FF),
    (0xE000, 0xFFFD),
    (0x10000, 0x10FFFF),
)
_NAME_START = (
    r":A-Z_a-z\xC0-\xD6\xD8-\xF6\xF8-\x{2FF}\x{370}-\x{37D}\x{37F}-\x{1FFF}\x{200C}\x{200D}\x{2070}-\x{218F}"
    r"\x{2C00}-\x{2FEF}\x{3001}-\x{D7FF}\x{F900}-\x{FDCF}\x{FDF0}-\x{FFFD}\x{10000}-\x{EFFFF}"
)
_NAME_REST = r"\-.0-9\xB7\x{300}-\x{36F}\x{203F}\x{2040}"
_NAME = f"(?>[A-Za-z]++(?==)|[{_NAME_START}][{_NAME_START}{_NAME_REST}]*+)"
_WHITESPACE = r"[ \t\r\n]"

# Characters that XML forbids. Java regex checks enumerated control characters in one lookup, but ranges one by one.
_FORBIDDEN_CHARS = (
    "".join(rf"\x{code:02X}" for code in range(0x20) if chr(code) not in "\t\n\r")
    + r"\x{FFFE}-\x{FFFF}"
)

_ENTITY_REFERENCE = rf"&(?:{'|'.join(ENTITIES)}|#[0-9]++|#x[0-9a-fA-F]++);"
_ATTRIBUTE_VALUE = "|".join(
    f"{quote}(?:[^{quote}<&{_FORBIDDEN_CHARS}]++|{_ENTITY_REFERENCE})*+{quote}"
    for quote in "\"'"
)
_STRICT_ATTRIBUTE = (
    f"{_WHITESPACE}++{_NAME}{_WHITESPACE}*+={_WHITESPACE}*+(?:{_ATTRIBUTE_VALUE})"
)
_ATTRIBUTE = r"""\s([^\s=]++)\s*+=\s*+("[^"]*+"|'[^']*+')"""

# Tabs and line breaks are escaped too, because XML parsers normalize the literal characters to spaces.
_CHAR_ESCAPES = {
    "&": "&amp;",
    "<": "&lt;",
    ">": "&gt;",
    '"': "&quot;",
    "\t": "&#x9;",
    "\n": "&#xA;",
    "\r": "&#xD;",
}


def _parse_code_point(digits: Column) -> Column:
    """Parse the digits of a character reference, such as ``223`` or ``xDF``. Return null on overflow."""
    hex_value = F.conv(F.regexp_extract(digits, r"\Ax0*(\p{XDigit}{1,6})\z", 1), 16, 10)
    return F.when(digits.startswith("x"), hex_value).otherwise(digits).try_cast("int")


def _is_allowed_code_point(digits: Column) -> Column:
    ranges = F.lit([list(bounds) for bounds in _ALLOWED_CODE_POINTS])
    code_point = F.coalesce(_parse_code_point(digits), F.lit(0))
    return F.exists(ranges, lambda bounds: code_point.between(bounds[0], bounds[1]))


def _decode_entity_fragment(piece: Column, position: Column) -> Column:
    """Decode the fragment after an ampersand: an entity name or character code, a semicolon and plain text."""
    name = F.substring_index(piece, ";", 1)
    entity_map = F.create_map(
        *[F.lit(text) for pair in ENTITIES.items() for text in pair]
    )
    utf32 = F.concat(
        F.lit("0000FEFF"),
        F.lpad(F.hex(_parse_code_point(F.substr(name, F.lit(2)))), 8, "0"),
    )
    character = F.coalesce(
        F.try_element_at(entity_map, name), F.decode(F.unhex(utf32), "UTF-32")
    )
    return F.when(position == 0, piece).otherwise(
        F.concat(character, F.substr(piece, F.length(name) + 2))
    )


def _decode_attribute_value(quoted: Column) -> Column:
    text = F.replace(
        F.substr(quoted, F.lit(2), F.length(quoted) - 2), F.lit("\t"), F.lit(" ")
    )
    decoded = F.array_join(F.transform(F.split(text, "&"), _decode_entity_fragment), "")
    return F.when(quoted.contains("&"), decoded).otherwise(text)


def element_attributes(line: ColumnOrName, tag: str = "row") -> Column:
    """Parse one well-formed, self-closing element into a map of decoded attributes. Return null for other lines."""
    line = as_column(line)
    names = F.regexp_extract_all(line, F.lit(_ATTRIBUTE), 1)
    values = F.regexp_extract_all(line, F.lit(_ATTRIBUTE), 2)
    well_formed = full_match(
        line, rf"\s*+<\Q{tag}\E(?:{_STRICT_ATTRIBUTE})*+{_WHITESPACE}*+/>\s*+"
    )
    well_formed &= ~line.contains("&#") | F.forall(
        F.regexp_extract_all(line, F.lit(r"&#(\w++);"), 1), _is_allowed_code_point
    )

    def build_attribute_map(keys: Column) -> Column:
        has_unique_keys = F.size(F.array_distinct(keys)) == F.size(keys)
        return F.when(
            has_unique_keys,
            F.map_from_arrays(keys, F.transform(values, _decode_attribute_value)),
        )

    # Wrap the names in a single-element array so they are extracted once rather than for each of their three uses.
    return F.when(well_formed, F.transform(F.array(names), build_attribute_map)[0])


def has_invalid_xml_chars(text: ColumnOrName) -> Column:
    """Check whether the text contains a character that XML forbids."""
    return as_column(text).rlike(f"[{_FORBIDDEN_CHARS}]")


def encode_attribute_value(value: ColumnOrName, data_type: DataType) -> Column:
    """Escape an attribute value so it round-trips through any XML parser. Forbidden characters become U+FFFD."""
    raw_text = as_column(value).cast("string")
    if isinstance(data_type, NumericType):
        return raw_text
    text = F.regexp_replace(
        raw_text, f"[{_FORBIDDEN_CHARS}]", "\N{REPLACEMENT CHARACTER}"
    )
    for character, escaped in _CHAR_ESCAPES.items():
        text = F.replace(text, F.lit(character), F.lit(escaped))
    return F.when(
        raw_text.rlike(f"[{''.join(_CHAR_ESCAPES)}{_FORBIDDEN_CHARS}]"), text
    ).otherwise(raw_text)


def _build_tag(
    name: Column | str, attributes: Mapping[str, Column], suffix: str
) -> Column:
    quote = F.lit('"')
    pairs = [
        F.concat(F.lit(f' {attribute}="'), text, quote)
        for attribute, text in attributes.items()
    ]
    return F.concat_ws("", F.lit("<"), F.lit(name), *pairs, F.lit(suffix))


def empty_element(name: Column | str, attributes: Mapping[str, Column]) -> Column:
    """Build a self-closing element from attributes escaped by :func:`encode_attribute_value`, omitting nulls."""
    return _build_tag(name, attributes, " />")


def opening_tag(name: Column | str, attributes: Mapping[str, Column]) -> Column:
    """Build the opening tag of an element with children. Attributes are handled as in :func:`empty_element`."""
    return _build_tag(name, attributes, ">")


def closing_tag(name: str) -> Column:
    """Build the closing tag of an element."""
    return F.lit(f"</{name}>")
