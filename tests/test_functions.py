"""Test column functions against Python's standard library parsers. All malformed lines are synthetic."""

from __future__ import annotations

import csv
import itertools
import random
import re
from datetime import datetime
from xml.parsers import expat

import pytest
from pyspark.sql import functions as F

from logloom.functions import text, times, xml
from logloom.functions.csv import parse_csv_fields
from logloom.schemas import TEXT
from logloom.session import configured


def evaluate(spark, column_fn, values):
    df = spark.createDataFrame([(value,) for value in values], "value string").coalesce(
        1
    )
    return [result for (result,) in df.select(column_fn(F.col("value"))).collect()]


def parse_strict_csv(line, separator):
    """Parse a CSV line, returning None if it is malformed.

    Python's reader accepts quotes inside unquoted fields, so the fields must also round-trip to the original line.
    """
    try:
        fields = next(csv.reader([line], delimiter=separator, strict=True)) or [""]
    except csv.Error:
        return None
    serializations = [
        ['"' + field.replace('"', '""') + '"'] + ([] if '"' in field else [field])
        for field in fields
    ]
    return (
        fields
        if line in map(separator.join, itertools.product(*serializations))
        else None
    )


@pytest.mark.parametrize("separator", [",", "|"])
def test_csv_parsing_matches_strict_parser_on_all_short_lines(spark, separator):
    lines = [
        "".join(chars)
        for length in range(7)
        for chars in itertools.product(['"', separator, "$"], repeat=length)
    ]
    actual = evaluate(spark, lambda line: parse_csv_fields(line, separator), lines)
    assert actual == [parse_strict_csv(line, separator) for line in lines]


def read_with_expat(line):
    elements = []
    parser = expat.ParserCreate()
    parser.StartElementHandler = lambda tag, attributes: elements.append(
        (tag, attributes)
    )
    try:
        parser.Parse(line, True)
    except expat.ExpatError:
        return None
    return (
        elements[0][1]
        if elements[0][0] == "row" and line.rstrip().endswith("/>")
        else None
    )


def test_xml_row_parsing_matches_expat(spark):
    tokens = [
        "a",
        " ",
        "\t",
        "'",
        '"',
        "<",
        ">",
        "&",
        ";",
        "=",
        "/",
        "\x01",
        "\xe9",
        "\U0001f642",
        "&amp;",
        "&lt;",
    ]
    tokens += [
        "&quot;",
        "&apos;",
        "&#38;",
        "&#x26;",
        "&#X26;",
        "&#9;",
        "&#0;",
        "&#xD800;",
        "&#x1F642;",
        "&#xFEFF;",
    ]
    tokens += [
        "&#x110000;",
        "&#99999999999999999999;",
        "&#x00000000000000000041;",
        "&#xFFFFFFFFFFFFFFFFF;",
        "amp;",
    ]
    rng = random.Random(1)

    def generate_attribute():
        quote = rng.choice("\"'")
        name = rng.choice(["A", "a", "B", "C", "D", "b:c", "\xe9-1", "_x", "1a"])
        value = "".join(rng.choices(tokens, k=rng.randrange(3)))
        return (
            rng.choice([" ", " ", " ", "\t ", ""])
            + name
            + rng.choice(["=", " = "])
            + quote
            + value
            + quote
        )

    def generate_row():
        suffix = rng.choice(["/>", " />", "/> ", " />", ">", "/ >", "/>x"])
        return (
            " <row"
            + "".join(generate_attribute() for _ in range(rng.randrange(4)))
            + suffix
        )

    lines = [generate_row() for _ in range(4000)]
    expected = [read_with_expat(line) for line in lines]
    assert sum(bool(attributes) for attributes in expected) > 300
    assert evaluate(spark, xml.element_attributes, lines) == expected


def test_serialized_xml_round_trips_through_expat(spark):
    values = [
        None,
        "",
        " a\tb\r\n ",
        '<a href="x">&amp;\'',
        "\U0001f642\x85",
        "\x00\x1f",
    ]
    lines = evaluate(
        spark,
        lambda value: xml.empty_element(
            "row", {"Text": xml.encode_attribute_value(value, TEXT)}
        ),
        values,
    )
    replacement_chars = "\N{REPLACEMENT CHARACTER}" * 2
    assert [read_with_expat(line).get("Text") for line in lines] == [
        *values[:-1],
        replacement_chars,
    ]
    assert not any(re.search("[\r\n]", line) for line in lines)


def test_timestamp_parsing_is_strict_and_ignores_session_time_zone(spark):
    valid = [
        "20240310023000",
        "20241103013000",
        "19691231235959",
        "15821010000000",
        "99991230235959",
    ]
    invalid = [
        "20230229000000",
        "20240101240000",
        "20240101235960",
        "00000101000000",
        "2024010100000",
        "",
        None,
    ]
    with configured(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        parsed = evaluate(spark, times.access_time, valid + invalid)
        formatted = evaluate(
            spark,
            lambda value: times.format_access_time(times.access_time(value)),
            valid + invalid,
        )
        forum_times = ["1969-12-31T23:59:59.001", "2024-03-10T02:30:00.999"]
        assert (
            evaluate(
                spark,
                lambda value: times.format_forum_time(times.parse_forum_time(value)),
                forum_times,
            )
            == forum_times
        )
    assert parsed == [datetime.strptime(value, "%Y%m%d%H%M%S") for value in valid] + [
        None
    ] * len(invalid)
    assert formatted == valid + [None] * len(invalid)


@pytest.mark.parametrize(
    "start", ["2024", "20240230000000", "20240101240000", "20250101000000"]
)
def test_rejects_invalid_time_ranges(start):
    with pytest.raises(ValueError):
        times.parse_epoch_range(start, "20240601000000")


def test_integer_parsing_accepts_only_sign_and_ascii_digits(spark):
    cases = {
        "007": 7,
        "+1": 1,
        "-0": 0,
        str(-(2**63)): -(2**63),
        str(2**63): None,
        " 1": None,
        "1\n": None,
    }
    cases |= {
        "1.0": None,
        "1e3": None,
        "\N{ARABIC-INDIC DIGIT ONE}": None,
        "": None,
        "-": None,
    }
    assert evaluate(spark, text.integer, cases) == list(cases.values())


def test_only_trailing_empty_tokens_are_dropped(spark):
    cases = {
        "a,,b,,": ["a", "", "b"],
        "a, b": ["a", " b"],
        "": [""],
        ",,": [],
        ",a": ["", "a"],
        ", ": ["", " "],
    }
    assert evaluate(spark, text.separated_tokens, cases) == list(cases.values())


def test_folder_names_are_path_safe_and_unique(spark):
    values = [
        "plain.name-1",
        "Plain.name-1",
        "a/b",
        "a b",
        "..",
        "_x",
        ".x",
        "x" * 2000,
        "x" * 2001,
        "\xe9",
        "",
    ]
    names = evaluate(spark, text.folder_name, [*values, None])
    assert names[0] == values[0] and names[-1] == names[-2]
    assert len({name.lower() for name in names}) == len(values)
    assert all(re.fullmatch(r"[a-z0-9~-][a-z0-9._~-]{0,99}", name) for name in names)
