"""Edge-case rows to append to the sample tables.

All rows are synthetic, and much of their text is intentionally malformed.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from logloom import schemas

GATEWAY_IP = "198.51.100.7"
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
LINE_SEPARATOR = "\N{LINE SEPARATOR}"
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " padded\t",
    'a,"b"',
    "two\nlines\r\n",
    "back\\slash",
    "<&>'",
    "\x01\x00",
    "NA",
    "\U0001f642",
]
ACCESS_TIMES = [
    "00010101000000",
    "99991231235959",
    "00000101000000",
    "20240229235960",
    "20240301240000",
]
ACCESS_TIMES += [
    "15821010120000",
    "20240310023000",
    "20230229000000",
    "20240301000000\n",
    "+2024030100000",
    None,
]
FORUM_TIMES = [
    "0001-01-02T00:00:00.000",
    "2024-03-10T02:30:00.001",
    "1969-12-31T23:59:59.999",
    None,
]
FORUM_TIMES += [
    "2024-02-30T00:00:00.000",
    "2024-01-01T24:00:00.000",
    "2024-01-01T00:00:00.0000",
    "2024-01-01\x02",
]
EDGE_CASE_UNITS = [
    "__HIVE_DEFAULT_PARTITION__",
    "Unit",
    "unit",
    "u" * 1500,
    "../up",
    "_hidden",
    "a%2Fb",
    "007",
    "7",
    " ",
]


def _make_access_row(
    stop="20240301000100",
    start="20240301000000",
    ip=GATEWAY_IP,
    unit="u",
    host="h",
    subscriber=-7,
    id="X",
):
    return stop, start, ip, unit, host, 2**40, -1, subscriber, id, "20240301"


def _make_event_row(
    seq, status, session_id, epoch, duration=None, hours=0.0, ip=GATEWAY_IP
):
    received_at = datetime(2024, 3, 9, 12) + timedelta(hours=hours)
    return (
        -seq,
        received_at,
        status,
        epoch,
        duration,
        f"h{seq}",
        "999000000000",
        "u",
        ip,
        seq,
        None,
        session_id,
    )


def _make_line_rows(file_id, *lines):
    return [(file_id, i * 30_000 - 40_000, line) for i, line in enumerate(lines)]


def _make_accounting_record(status, session_id, epoch, *extra_lines):
    header = "Wed, 03 Jul 2024 10:00:00" + LINE_SEPARATOR
    return (
        header,
        f"Acct-Status-Type={status}",
        f"\tAcct-Session-Id = {session_id}",
        f" Event-Timestamp = {epoch}",
        *extra_lines,
    )


MARCH_EPOCH = 1_709_251_200
JULY_EPOCH = 1_720_000_000
ACCESS_CSV_TEMPLATE = "20240710120000,20240710110000,{},u,h,1,2,{},{},20240710"

EDGE_CASE_ROWS = {
    "access_records": [
        *[_make_access_row(stop=time) for time in ACCESS_TIMES[1:]],
        *[_make_access_row(start=time) for time in ACCESS_TIMES],
        *[_make_access_row(unit=unit) for unit in EDGE_CASE_UNITS],
        *[_make_access_row(host=text, id=text) for text in EDGE_CASE_TEXTS],
        *[
            _make_access_row(
                ip="chain" + str(n // 2), subscriber=-100 - (n + 1) // 2 * 7 % 13
            )
            for n in range(24)
        ],
        *[
            _make_access_row(ip=f"busy{size}", subscriber=size * 100 + n)
            for size in (20, 21)
            for n in range(size)
        ],
        *[
            _make_access_row(
                start=f"202403{day:02}000000", stop=f"202403{day + 3:02}000000"
            )
            for day in range(1, 9)
        ],
        *[_make_access_row(subscriber=None)] * 2,
        *[_make_access_row(subscriber=1)] * 40,
        (*[None] * 9, ""),
    ],
    "subscribers": [
        *[(-n, 1, text, "1970-13-45") for n, text in enumerate(EDGE_CASE_TEXTS, 2)],
        (-1, 1, None, "0979-"),
        (-20, -7, "negative", "1979-12-31"),
        (-21, None, "no id", "1950-01-01"),
        (-22, 2001, "too young", "1980-01-01"),
        (-23, 2002, "five digits", "19700-01-01"),
    ],
    "accounting_events": [
        _make_event_row(1, "Start", "tie", MARCH_EPOCH - 50),
        _make_event_row(2, "sTOP", "tie", MARCH_EPOCH + 10, 5, hours=24),
        _make_event_row(3, "Stop", "tie", MARCH_EPOCH + 10, 6, hours=30),
        _make_event_row(
            4, "Stop", "same start", MARCH_EPOCH + 5 * 86_400, 5 * 86_400 + 50
        ),
        _make_event_row(5, "Stop", "long", MARCH_EPOCH + 6 * 86_400, 4 * 86_400),
        _make_event_row(6, "Start", "late stop", MARCH_EPOCH + 86_399, hours=1),
        _make_event_row(7, "Stop", "late stop", 0, 2, hours=25.000001),
        _make_event_row(8, "Stop", "undone", MARCH_EPOCH, 9, hours=-1500),
        _make_event_row(9, "Stop", "undone", MARCH_EPOCH + 1, 0, hours=2400),
        _make_event_row(10, "Stop", "stop first", None, None, hours=-1500),
        _make_event_row(11, "Start", "stop first", MARCH_EPOCH, hours=2400),
        _make_event_row(12, "Start", "twice", MARCH_EPOCH, hours=-1500),
        _make_event_row(13, "Start", "twice", MARCH_EPOCH, hours=-1500),
        _make_event_row(14, "Start", "twice", MARCH_EPOCH, hours=2400),
        _make_event_row(15, "Stop", "before 1970", 10, 20, ip=None),
        _make_event_row(16, "Stop", "backwards", MARCH_EPOCH, -30),
        _make_event_row(17, "Stop", "over a year", MARCH_EPOCH, 366 * 86_400 + 1),
        _make_event_row(18, " stop", "padded", MARCH_EPOCH, 5),
        _make_event_row(19, "Start", "na", MARCH_EPOCH, hours=5000),
        _make_event_row(20, "Start", "not yet due", MARCH_EPOCH, hours=5001),
        _make_event_row(21, None, None, None, hours=5025),
    ],
    "forum_users": [
        *[
            (-10 - n, 2**31 - 1, EDGE_CASE_TEXTS[n], time)
            for n, time in enumerate(FORUM_TIMES)
        ],
        (-30, -5, "CA, dc SF sd\vny", None),
        (-31, 5000, "lives\N{NO-BREAK SPACE}in", None),
    ],
    "forum_posts": [
        *[
            (-10 - n, 1, -11, -31, text, "<HIVE><hive><><p<ig>")
            for n, text in enumerate(EDGE_CASE_TEXTS)
        ],
        *[
            (
                -100 - n,
                None if n == 3 else 2,
                -101 - n if n < 40 else -10,
                -30,
                "xHaDoopx",
                "pig",
            )
            for n in range(41)
        ],
        (-1, 2, -1, None, None, None),
        *[
            (-2, 2, -3, -10, "", ""),
            (-3, 2, -4, -10, "", ""),
            (-4, 2, -2, -10, "", ""),
            (-5, 7, -4, -99, "", ""),
        ],
    ],
    "forum_comments": [
        *[
            (-10 - n, -10, None, text, FORUM_TIMES[n % 3], -30)
            for n, text in enumerate(EDGE_CASE_TEXTS)
        ],
        *[
            (-30 - n, -140, -1, "dated", time, -10)
            for n, time in enumerate(FORUM_TIMES)
        ],
        *[
            (
                -50,
                -2,
                0,
                "watched\fwatched, Zebra\vwatched two words",
                FORUM_TIMES[1],
                -31,
            )
        ]
        * 30,
        (-51, None, None, "watched", None, None),
    ],
    "watch_words": [
        ("watched",),
        ("watched",),
        ("two words",),
        ("Zebra\vwatched",),
        (None,),
        ("",),
    ],
    "log_files": [
        (
            -1,
            "access/south/a+b %20[x]{y}=z.csv.bz2",
            "access",
            datetime(2024, 7, 24, 23, 59, 59, 999_999),
        ),
        (2**62, "access/south/z.csv.gz", "access", datetime(2024, 7, 26)),
        (-2, "access/south/.b/_late.csv", "access", datetime(2024, 7, 30)),
        (-10, "access/south/10:00.csv", "access", datetime(2024, 7, 2)),
        (-3, "more/calls.gz", "cdr", datetime(2024, 7, 5)),
        (-4, "more/sms.bz2", "sms", datetime(2024, 7, 20)),
        *[
            (-5 - n, f"more/{feed}", feed, datetime(2024, 7, 1))
            for n, feed in enumerate(schemas.FORUM_FEEDS)
        ],
    ],
    "access_lines": [
        *_make_line_rows(
            -1,
            "",
            " ",
            ACCESS_CSV_TEMPLATE.format(GATEWAY_IP, 5000000000, "X"),
            ACCESS_CSV_TEMPLATE.format('"203.0.113.77"', "+07", "new"),
            "",
        ),
        *_make_line_rows(
            2**62,
            BOM + "marked",
            ACCESS_CSV_TEMPLATE.format(GATEWAY_IP, '"5000000000"', "new")
            + LINE_SEPARATOR,
            ",,,",
            "a\tb,,c,,",
        ),
        *_make_line_rows(
            -2,
            '"',
            'a,b,"c"d',
            'a,b,"c""d",""',
            'a,b,c"d',
            ACCESS_CSV_TEMPLATE.format(GATEWAY_IP, 2**63, '""'),
            "," * 10,
        ),
        *_make_line_rows(-9, "", ""),
        *_make_line_rows(
            -10,
            "x" * 1022,
            "x" * 1021 + "\xe9",
            'a,b,"' + '"",' * 20_000 + '"',
            "a,b,203.0.113.77",
        ),
    ],
    "accounting_lines": [
        *_make_line_rows(
            -1,
            "",
            "Acct-Session-Id=before",
            *_make_accounting_record("Stop", "s 1", JULY_EPOCH, "NAS-Identifier=first"),
            "",
            "",
            "",
        ),
        *_make_line_rows(
            -2,
            *_make_accounting_record("START", "s1", JULY_EPOCH + 9),
            *_make_accounting_record("stop", "s1", JULY_EPOCH, 'NAS-Identifier=a,"b"'),
        ),
        *_make_line_rows(
            -3,
            *_make_accounting_record(
                "Stop",
                "s2",
                JULY_EPOCH,
                "Acct-Session-Time=+060",
                "Acct- Session-Time=1",
                "=",
                "NAS-Identifier",
            ),
        ),
        *_make_line_rows(
            -4,
            *_make_accounting_record(
                "Stop",
                "s3",
                JULY_EPOCH,
                "Acct-Session-Time=5",
                "Acct-Session-Time =",
                "acct-session-time=2",
            ),
        ),
        *_make_line_rows(
            -5,
            BOM + "x",
            "\vFramed-IP-Address=198.51.100.7",
            "Framed-IP-Address=198.51.100.7" + LINE_SEPARATOR,
        ),
        *_make_line_rows(-6, ""),
        *_make_line_rows(
            -7,
            _make_accounting_record("", "", "")[0],
            "",
            _make_accounting_record("", "", "")[0],
            "",
            "",
        ),
    ],
    "call_lines": [
        *_make_line_rows(
            -3, "x,000,", "x," + "9" * 30 + ",", ",7,", "x,7", "x,+7,", "x, 7,", ""
        ),
        *_make_line_rows(
            -4,
            "1;+001;a;b;06",
            "1;1;a;b;",
            "1;1",
            "1;-1",
            "1;4294967297;a;b;6",
            "1; 1;a;b;6",
            "1;1;a;b; ;more",
        ),
    ],
    "forum_lines": [
        *_make_line_rows(
            -5,
            "<row Id='1' Reputation = '2147483648' Location='a \"b\" Id=\"2\"'/>",
            '<row Id="-30"/>',
            "<row/>",
        ),
        *_make_line_rows(
            -6,
            '<row Id="-1" PostTypeId="1" Body="old"/>',
            '\t<row Body="&amp;lt; &#x1F642;&#65279;&#000233; &apos;>" PostTypeId="01" Id="-1" b:c-d="" /> ',
            '<row Id="-2" PostTypeId="3" ParentId="-1" Body="'
            + "&lt;" * 20_000
            + '"/>',
            '<row PostTypeId="1" id="-3"/>',
        ),
        *_make_line_rows(
            -7,
            *[
                '<row Id="-1" PostId="-2" Text=" " CreationDate="2024-02-30T00:00:00.000"/>'
            ]
            * 2,
            '<row Id="2" Id="3"/>',
            '<row Id="4"Text="x"/>',
            '<row Id="5" Text="<"/>',
            '<row Id="6" Text="&nbsp;"/>',
            '<row Id="7"></row>',
            '<row Id="8"/><row Id="9"/>',
            '<rows Id="10"/>',
            '<row Id="11" Text="form\ffeed"/>',
            '<row\fId="12"/>',
            '\f<row Id="13"/>\v',
        ),
    ],
}


def write_edge_case_tables(sample_dir: Path, output_dir: Path) -> None:
    """Append the edge-case rows to each sample table and write the result in reverse row order."""
    for name, rows in EDGE_CASE_ROWS.items():
        sample = pq.read_table(sample_dir / f"{name}.parquet")
        edge_cases = pa.Table.from_pylist(
            [dict(zip(sample.column_names, row, strict=True)) for row in rows],
            sample.schema,
        )
        combined = pa.concat_tables([sample, edge_cases])
        pq.write_table(
            combined.take(list(reversed(range(len(combined))))),
            output_dir / f"{name}.parquet",
        )
