"""Tests for ARC to WARC conversion on handwritten files. All captures and corrupt records are synthetic."""

from __future__ import annotations

import gzip
import hashlib
import uuid

import pytest
from pyspark.sql import functions as F

from logloom.llm import arc, arc_conversion, warc
from logloom.llm.__main__ import main
from tests.llm.support import make_corpus
from tests.support import assert_same_rows, write_files

FILES_SCHEMA = "path string, content binary"
HTTP_HEADER = b"HTTP/1.0 200 OK\r\nServer: old\r\n\r\n"

# A payload containing fake ARC and WARC record headers, followed by every byte value.
FAKE_HEADER_PAYLOAD = (
    b"\nhttp://trap.example/ 192.0.2.9 19990101000000 text/html 3\nabc\r\n\r\nWARC/1.1\r\n"
    + bytes(range(256))
)


def record(url, date, block, version=1, length=None):
    v2_fields = " 200 - - 0 some.arc" if version == 2 else ""
    return (
        f"{url} 192.0.2.1 {date} text/html{v2_fields} {length or len(block)}\n".encode()
        + block
        + b"\n"
    )


def make_filedesc_record(version):
    return record(
        "filedesc://some.arc",
        "19960923142103",
        b"%d 0 Example\nURL IP-address\n" % version,
        version,
    )


def test_converts_arc_v1_and_v2_to_equivalent_warc_records(spark, tmp_path):
    large_payload = b"x" * (17 << 20)
    plain_records = [
        make_filedesc_record(1),
        record(
            "http://a.example/with space",
            "19990101000000",
            HTTP_HEADER + FAKE_HEADER_PAYLOAD,
        ),
        record("http://a.example/empty", "199901010001", HTTP_HEADER),
        record("http://a.example/also-empty", "19990101000200", HTTP_HEADER),
        record("ftp://a.example/huge", "19990101000300", large_payload),
        make_filedesc_record(2),
        record(
            "http://b.example/",
            "19980101000000",
            b"HTTP/1.0 404 Gone\n\n" + FAKE_HEADER_PAYLOAD,
            2,
        ),
    ]
    gzip_records = [
        make_filedesc_record(2),
        record(
            "http://c.example/", "20000101000000", HTTP_HEADER + FAKE_HEADER_PAYLOAD, 2
        ),
    ]
    files = [
        ("a.arc", b"".join(plain_records)),
        (None, b"".join(map(gzip.compress, gzip_records))),
        ("null", None),
        ("empty", b""),
    ]
    assert (
        arc_conversion.convert_to_warc(
            make_corpus(spark, files, FILES_SCHEMA), str(tmp_path / "out")
        ).collect()
        == []
    )

    rows = warc.read(spark, str(tmp_path / "out")).collect()
    assert [row.record_type for row in rows if row.url is None] == ["warcinfo"] * 3
    assert all(
        row.block_digest
        == f"sha256:{hashlib.sha256(row.http_head + row.payload).hexdigest()}"
        for row in rows
    )
    uuid_name = f"a.arc {sum(map(len, plain_records[:-1]))} http://b.example/ 1998-01-01T00:00:00Z"
    original_id = f"<{uuid.uuid5(uuid.NAMESPACE_URL, uuid_name).urn}>"
    assert {
        row.url: (row.record_type, row.captured, row.refers_to, row.payload)
        for row in rows
        if row.url
    } == {
        "http://a.example/with%20space": (
            "revisit",
            "1999-01-01T00:00:00Z",
            original_id,
            b"",
        ),
        "http://a.example/empty": ("response", "1999-01-01T00:01:00Z", None, b""),
        "http://a.example/also-empty": ("response", "1999-01-01T00:02:00Z", None, b""),
        "ftp://a.example/huge": (
            "resource",
            "1999-01-01T00:03:00Z",
            None,
            large_payload,
        ),
        "http://b.example/": (
            "response",
            "1998-01-01T00:00:00Z",
            None,
            FAKE_HEADER_PAYLOAD,
        ),
        "http://c.example/": ("revisit", "2000-01-01T00:00:00Z", original_id, b""),
    }
    payload_digests = {
        row.payload_digest
        for row in rows
        if original_id in (row.record_id, row.refers_to)
    }
    assert payload_digests == {
        f"sha256:{hashlib.sha256(FAKE_HEADER_PAYLOAD).hexdigest()}"
    }
    warc_bytes = b"".join(
        gzip.decompress(file.read_bytes())
        for file in (tmp_path / "out").glob("part-*.warc.gz")
    )
    assert warc_bytes.count(b"WARC/1.1\r\nWARC-Type: ") == len(
        rows
    ) and warc_bytes.endswith(b"\r\n\r\n")


def test_reports_corrupt_records_and_continues_reading(spark):
    valid_record = record(
        "http://good.example/", "19990101000000", HTTP_HEADER + b"body"
    )
    files = {
        "junk": make_filedesc_record(1) + b"two lines\nof junk\n" + valid_record,
        "short": make_filedesc_record(1)
        + record("http://x/", "19990101000000", b"more than declared\nmore", length=4)
        + valid_record,
        "date": make_filedesc_record(1)
        + record("http://x/", "19990230000000", b"")
        + valid_record,
        "cut": make_filedesc_record(1)
        + valid_record
        + record("http://x/", "19990101000000", b"the end", length=10**11),
        "gzip": gzip.compress(make_filedesc_record(1) + valid_record)
        + gzip.compress(valid_record)[:12],
        "bare": valid_record,
        "tight": make_filedesc_record(1)[:-1] + valid_record,
    }
    records_df = arc.read_records(make_corpus(spark, files.items(), FILES_SCHEMA))
    assert_same_rows(
        records_df.filter("url LIKE '%good%'").select("archive", "payload"),
        [(name, b"body") for name in files],
    )
    expected_errors = [
        "not a header line",
        "wrong length",
        "impossible date",
        "wrong length",
        "broken gzip data",
    ]
    assert_same_rows(
        records_df.select("archive", "problem").dropna(), zip(files, expected_errors)
    )


def test_handles_empty_input_and_truncated_warc_file(spark, tmp_path):
    assert (
        arc_conversion.convert_to_warc(
            make_corpus(spark, [], FILES_SCHEMA), str(tmp_path / "none")
        ).collect()
        == []
    )
    assert warc.read(spark, str(tmp_path / "none")).collect() == []
    valid_record = (
        b"WARC/1.0\r\nwarc-type:\r\n resource\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    )
    records_df = warc.read(
        spark,
        write_files(tmp_path / "cut", {"a.warc": valid_record + valid_record[:-3]}),
    )
    expected = [("resource", b"hi", None), (None, None, "wrong length")]
    assert_same_rows(records_df.select("record_type", "payload", "problem"), expected)


def test_capture_deduplication_matches_grouping_by_payload(spark, tmp_path):
    payloads = [
        b"",
        b"x" * 99,
        b"x" * 100,
        FAKE_HEADER_PAYLOAD,
        b"y" * 3_000_000,
    ] * 3 + [b"z" * 100]
    captures = [
        record(f"http://a/{n:02}", f"199901010000{n:02}", HTTP_HEADER + payload)
        for n, payload in enumerate(payloads)
    ]
    files = [
        (f"{n}.arc", make_filedesc_record(1) + b"".join(captures[n::4][::-1]))
        for n in range(4)
    ]
    arc_conversion.convert_to_warc(
        make_corpus(spark, [*files, files[3], ("null", None)], FILES_SCHEMA),
        str(tmp_path / "out"),
    )
    expected = []
    for i, payload in enumerate(payloads):
        first_index = payloads.index(payload)
        digest = hashlib.sha256(payload).hexdigest()
        stored_as = (
            ("revisit", f"http://a/{first_index:02}")
            if first_index < i and len(payload) >= 100
            else ("response", None)
        )
        expected += [(f"http://a/{i:02}", len(payload), digest, *stored_as)] * (
            2 if i % 4 == 3 else 1
        )
    records_df = warc.read(spark, str(tmp_path / "out"))
    assert_same_rows(warc.describe_captures(records_df, F.col("url")), expected)
    assert warc.describe_captures(records_df.limit(0), F.col("url")).collect() == []
    with pytest.raises(Exception, match="no original is stored for <urn:uuid:"):
        warc.describe_captures(
            records_df.filter("url != 'http://a/02'"), F.col("url")
        ).collect()
    with pytest.raises(Exception, match="a.warc is damaged: not the start of a record"):
        warc.describe_captures(
            warc.read(spark, write_files(tmp_path / "bad", {"a.warc": "junk"})),
            F.col("url"),
        )


def test_cli_converts_directory(spark, tmp_path, capsys):
    content = (
        make_filedesc_record(1)
        + b"junk\n"
        + record("http://a.example/", "19990101000000", HTTP_HEADER + b"body")
    )
    main(
        [
            "convert-arc",
            write_files(tmp_path / "in", {"old/a.arc.gz": gzip.compress(content)}),
            str(tmp_path / "out"),
        ]
    )
    assert capsys.readouterr().out.endswith(
        f"a.arc.gz\t{len(make_filedesc_record(1))}\tnot a header line\n"
    )
    assert (
        warc.read(spark, str(tmp_path / "out"))
        .filter("record_type = 'response'")
        .first()
        .payload
        == b"body"
    )
