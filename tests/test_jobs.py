"""Test jobs end to end, from raw input to output files. All logs, users and comments are synthetic."""

from __future__ import annotations

import json
import os
from pathlib import Path
from xml.etree import ElementTree

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from logloom import cli
from logloom.jobs import access, accounting, files, forum, forum_xml, joins, membership
from logloom.sources.accounting import read_accounting_log
from logloom.sources.datasets import read_access_records
from logloom.sources.generator import generate_comments
from logloom.storage import ScratchDirectory
from tests.support import collect_sorted_rows, write_files, read_output_lines

ACCOUNTING_LOG = """Tue, 01 Jan 2013 10:00:00
    Acct-Status-Type = Start
    Acct-Session-Id = a
    Event-Timestamp = 1357034400
Tue, 01 Jan 2013 10:05:00
    Acct-Status-Type = Stop
    Acct-Session-Id = a
    Event-Timestamp = 1357034700
    Acct-Session-Time = 290
    Framed-IP-Address = 192.0.2.1
    Calling-Station-Id = 5550100
    NAS-Identifier = nas 1
    Acct-Input-Octets = 10
    Acct-Output-Octets = 20
Tue, 01 Jan 2013 10:06:00
    Acct-Status-Type = Start
    Acct-Session-Id = never stopped
    Event-Timestamp = 1357034760
"""
ACCESS_LOG = """20130101091500,20130101090000,192.0.2.1,u1,nas1,10,20,1,s1,p0
20130102094500,20130102093000,192.0.2.1,u1,"nas,2",11,21,1,s2,p0
20130131235959,20130131230000,192.0.2.1,u2,nas1,12,22,9,s3,p0
20130201000000,20130131235000,192.0.2.2,u3,nas1,13,23,2,s4,p1
"""
SUBSCRIBERS = "1,user-a,1975-03-01\n2,user-b,1980-01-01\n3,user-c,1960-07-15\n"
COMMENTS = """<comments>
<row Id="1" PostId="1" Score="0" Text="a" CreationDate="2010-01-02T03:04:05.678" UserId="1" />
<row Id="2" PostId="1" Score="1" Text="b" CreationDate="2010-01-03T03:00:00.000" UserId="1" />
<row Id="3" PostId="2" Score="2" Text="a&amp;b" CreationDate="2010-01-04T03:30:00.000" UserId="2" />
<row Id="4" PostId="99" Score="0" Text="0123456789" CreationDate="2010-01-05T03:59:59.999" UserId="2" />
<row Id="5" PostId="2" Score="0" Text="x" CreationDate="bad" UserId="3" />
</comments>
"""
POSTS = """<row Id="1" PostTypeId="1" OwnerUserId="1" Body="About Hadoop" Tags="&lt;Hive&gt;&lt;pig&gt;" />
<row Id="2" PostTypeId="2" ParentId="1" OwnerUserId="1" Body="answer" />
<row Id="3" PostTypeId="1" OwnerUserId="2" Body="other" Tags="&lt;sql&gt;" />
<row Id="4" PostTypeId="2" ParentId="77" OwnerUserId="9" Body="orphan" />
"""
USERS = """<row Id="1" Reputation="5000" Location="Austin, tx" LastAccessDate="2008-05-01T00:00:00.000" />
<row Id="2" Reputation="4999" Location="CA, USA" LastAccessDate="2012-05-01T00:00:00.000" />
<row Id="3" Reputation="5000" Location="" LastAccessDate="bad" />
"""
JANUARY_RANGE = "20130101091500", "20130131235959"


@pytest.fixture
def raw(tmp_path):
    """Return a function that writes text to a new input directory and returns the directory path."""
    return lambda text: write_files(
        tmp_path / f"input-{len(os.listdir(tmp_path))}", {"file": text}
    )


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


def test_session_report_via_cli_and_rerun_with_target_filter(spark, raw, out, capsys):
    assert (
        cli.main(
            ["report-sessions", raw(ACCOUNTING_LOG), out, "0", "all", *JANUARY_RANGE]
        )
        == 0
    )
    assert json.loads(capsys.readouterr().out) == {"start_events": 2, "stop_events": 1}
    assert read_output_lines(out) == [
        "01/01/2013 10:00:00,01/01/2013 10:05:00,192.0.2.1,NA,nas1,10,20,5550100,a"
    ]

    result = accounting.report_sessions(
        spark, raw(ACCOUNTING_LOG), out, 1, "192.0.2.1", *JANUARY_RANGE
    )
    assert result.counters == {"start_events": 0, "stop_events": 1}
    assert read_output_lines(out) == [
        "01/01/2013 10:00:10,01/01/2013 10:05:00,192.0.2.1,NA,nas1,10,20,5550100,a"
    ]

    result = accounting.report_sessions(
        spark, raw(ACCOUNTING_LOG), out, 0, "nobody", *JANUARY_RANGE
    )
    assert (
        result.counters == {"start_events": 0, "stop_events": 0}
        and read_output_lines(out) == []
    )


def test_ingest_skips_records_with_only_empty_lines(spark, raw, out):
    header = ACCOUNTING_LOG.splitlines()[0]
    result = accounting.ingest_accounting(
        spark, raw(f"\n\n{header}\n\n\n\n{header}\n\n \n{ACCOUNTING_LOG}"), out
    )
    assert result.counters == {"events": 4, "unknown_status": 1}


def test_session_report_tolerates_corrupt_duration(spark, raw, out):
    logs = raw(ACCOUNTING_LOG.replace("290", str(2**62)))
    accounting.report_sessions(spark, logs, out, 0, "555 0100", *JANUARY_RANGE)
    assert read_output_lines(out) == [
        "NA,01/01/2013 10:05:00,192.0.2.1,NA,nas1,10,20,5550100,a"
    ]


def test_counts_sms_statuses(spark, raw):
    lines = "655209;1;796764372490213;804422938115889;6\n"
    assert collect_sorted_rows(files.count_sms_statuses(spark, raw(lines)).rows) == [
        ("6", 1, 0)
    ]
    assert collect_sorted_rows(
        files.count_sms_statuses(spark, raw(lines * 2 + "1;2;10;20;6\n")).rows
    ) == [("6", 2, 1)]


def test_each_hourly_profile_is_written_to_new_directory(spark, raw, out):
    logs = raw(ACCESS_LOG)
    assert collect_sorted_rows(
        access.profile_address(spark, out, logs, "192.0.2.1", *JANUARY_RANGE).rows
    ) == [("09", 2), ("23", 1)]
    assert (
        collect_sorted_rows(
            access.profile_address(spark, out, logs, "192.0.2", *JANUARY_RANGE).rows
        )
        == []
    )
    assert len(os.listdir(out)) == 2


def test_raw_files_and_ingested_table_yield_same_records(spark, raw, out):
    logs = raw(ACCESS_LOG + 'a"b\n')
    assert access.ingest_access(spark, logs, out).counters == {
        "accepted": 4,
        "rejected": 1,
    }
    assert pq.read_table(f"{out}/verdict=rejected")["raw_line"].to_pylist() == ['a"b']
    assert collect_sorted_rows(read_access_records(spark, out)) == collect_sorted_rows(
        read_access_records(spark, logs)
    )
    assert collect_sorted_rows(access.count_by_month(spark, out).rows) == [
        ("201301", 3),
        ("201302", 1),
    ]


def test_access_upsert_is_idempotent(spark, raw, out, tmp_path):
    args = (
        raw(",,,,,1,,,s1,\n,,,,,2,,,s1,\n,,,,,3,,,s9,\nshort\n,,,,,,,,,\n"),
        out,
        str(tmp_path / "rejects"),
    )
    for _ in range(2):
        assert access.upsert_access(spark, *args, raw(ACCESS_LOG)).counters == {
            "rejected": 2
        }
        archive_df = read_access_records(spark, out, placed=True).select(
            "session_id", "input_bytes"
        )
        assert collect_sorted_rows(archive_df) == [
            ("s1", 2),
            ("s2", 11),
            ("s3", 12),
            ("s4", 13),
            ("s9", 3),
        ]
    reject_reasons = pq.read_table(tmp_path / "rejects")["reject_reason"].to_pylist()
    assert sorted(reject_reasons) == ["no_session_id", "too_few_fields"]


def test_few_files_option_compacts_access_point_partitions(spark, out, tmp_path):
    logs = write_files(tmp_path / "logs", {"monday": ACCESS_LOG, "tuesday": ACCESS_LOG})
    result = access.bin_by_access_point(spark, logs, out, few_files=True)
    assert collect_sorted_rows(result.report) == [
        ("u1", "u1", 4, 1),
        ("u2", "u2", 2, 1),
        ("u3", "u3", 2, 1),
    ]
    assert len(list(Path(out).glob("access_point=*/part-*"))) == 3
    assert collect_sorted_rows(read_access_records(spark, out)) == collect_sorted_rows(
        read_access_records(spark, logs)
    )


def test_extracted_events_are_counted_by_status(spark, awkward_dir, out):
    events_path = f"{awkward_dir}/accounting_events.parquet"
    result = accounting.extract_events(
        spark, events_path, out, 1, "198.51.100.7", "20240101000000", "20241231000000"
    )
    statuses = [status for (status,) in result.rows.select("status").collect()]
    assert statuses and result.counters == {
        f"{s.lower()}_events": statuses.count(s) for s in ("START", "STOP")
    }


def test_anonymize_access_drops_address_and_access_point(spark, raw, out):
    access.anonymize_access(spark, raw(ACCESS_LOG), out, seed=1, files=2)
    expected = [
        ",".join(fields[:2] + fields[4:])
        for fields in (line.split(",") for line in ACCESS_LOG.splitlines())
    ]
    assert sorted(read_output_lines(out)) == expected


def test_unmatched_join_side_is_written_as_empty_fields(spark, raw, out):
    joins.join_by_address(
        spark, raw(SUBSCRIBERS), raw(ACCESS_LOG), out, "Anti", "192.0.2.1"
    )
    assert sorted(read_output_lines(out)) == [
        ",,,," + ACCESS_LOG.splitlines()[2],
        "2,2,user-b,1980-01-01" + "," * 10,
        "3,3,user-c,1960-07-15" + "," * 10,
    ]


def test_enrich_access_fails_without_subscriber_extract(spark, raw, out, tmp_path):
    with pytest.raises(FileNotFoundError):
        joins.enrich_access(
            spark,
            write_files(tmp_path / "none", {"_SUCCESS": ""}),
            raw(ACCESS_LOG),
            out,
            "inner",
        )


@pytest.mark.parametrize("page_size", [1, 100])
def test_threads_are_well_formed_and_preserve_comment_attributes(
    spark, raw, out, page_size
):
    inputs = raw(POSTS + '<row Id="5" PostTypeId="2" ParentId="77" />'), raw(COMMENTS)
    outlines_df = forum_xml.build_threads(
        spark, *inputs, f"{out}/posts", f"{out}/threads", page_size
    ).rows
    assert collect_sorted_rows(
        outlines_df.select("comment_ids", "answers.comment_ids")
    ) == [((), ()), ((1, 2), ((3, 5),))]
    posts, threads = (
        {
            document.get("Id"): document
            for document in map(
                ElementTree.fromstring, read_output_lines(f"{out}/{name}")
            )
        }
        for name in ("posts/xml", "threads")
    )
    comments = {row.get("Id"): row.attrib for row in ElementTree.fromstring(COMMENTS)}
    assert {
        post_id: [child.get("Id") for child in post.iter("comments")]
        for post_id, post in posts.items()
    } == {
        "1": ["1", "2"],
        "2": ["3", "5"],
        "3": [],
        "4": [],
        "5": [],
    }
    assert (
        sorted(threads) == ["1", "3"]
        and threads["1"].tag == "post"
        and threads["1"].get("Tags") == "<Hive><pig>"
    )
    (answer,) = threads["1"].findall("answers")
    assert answer.attrib == ElementTree.fromstring(POSTS.splitlines()[1]).attrib
    assert [child.attrib for child in answer] == [comments["3"], comments["5"]]


def test_paged_output_preserves_comments_with_one_page_per_line(spark, raw, out):
    orphans = '<row Id="5" PostTypeId="2" ParentId="77" />\n<row Id="6" PostTypeId="2" ParentId="77" />'
    forum_xml.build_threads(
        spark,
        raw(POSTS + orphans),
        raw(COMMENTS),
        f"{out}/posts",
        f"{out}/threads",
        1,
        paged=True,
    )

    def format_element(element):
        children = [
            child.get("Id") if child.tag == "comments" else format_element(child)
            for child in element
        ]
        return " ".join(
            filter(
                None,
                [*map(element.get, ("Id", "Page", "Pages")), f"({','.join(children)})"],
            )
        )

    posts, threads = (
        map(ElementTree.fromstring, read_output_lines(f"{out}/{name}"))
        for name in ("posts/xml", "threads")
    )
    pages = ["1 1 2 (1)", "1 2 2 (2)", "2 1 2 (3)", "2 2 2 (5)"]
    assert sorted(map(format_element, posts)) == [
        *pages,
        *(f"{post_id} 1 1 ()" for post_id in "3456"),
    ]
    assert sorted(map(format_element, threads)) == [
        f"1 ({pages[2]})",
        f"1 ({pages[3]})",
        *pages[:2],
        "3 ()",
    ]


def test_anonymize_comments_drops_identifiers(spark, raw, out):
    forum_xml.anonymize_comments(spark, raw(COMMENTS), out, seed=1)
    anonymized = [
        ElementTree.fromstring(line).attrib
        for line in read_output_lines(f"{out}/anonymize")
    ]
    assert len(anonymized) == 5 and set().union(*anonymized) == {
        "PostId",
        "Score",
        "Text",
        "CreationDate",
    }
    assert {
        "PostId": "2",
        "Score": "2",
        "Text": "a&b",
        "CreationDate": "2010-01-04",
    } in anonymized
    assert sorted(read_output_lines(f"{out}/distinct")) == ["1", "2", "3"]


def test_random_comments_are_ingested_without_skipped_lines(spark, raw, out):
    forum_xml.write_random_comments(
        spark, 2, 5, raw('a&b\n<"c">\n'), f"{out}/xml", seed=1
    )
    assert (
        len([ElementTree.fromstring(line) for line in read_output_lines(f"{out}/xml")])
        == 10
    )
    result = forum_xml.ingest_forum(spark, "comments", f"{out}/xml", f"{out}/table")
    assert (
        result.counters == {"rows": 10, "skipped_lines": 0}
        and result.rows.dropna().count() == 10
    )


def test_activity_bins_are_written_as_partitioned_tsv(spark, raw, out):
    result = forum.bin_by_activity(spark, raw(POSTS), raw(USERS), out)
    assert read_output_lines(f"{out}/bin_name=aboveavg") == ["1\t2\t5000"]
    assert sorted(read_output_lines(f"{out}/bin_name=belowavg")) == [
        "2\t1\t4999",
        "9\t1\t",
    ]
    assert collect_sorted_rows(result.report) == [("aboveavg", 1), ("belowavg", 2)]


def test_failed_bin_comparison_cleans_up_intermediate_output(spark, raw, out):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    paths_before = set(Path(checkpoint_dir.removeprefix("file:")).iterdir())
    with pytest.raises(Exception, match="already exists"):
        forum.compare_activity_bins(
            spark, raw(POSTS), raw(USERS), out, raw("in the way")
        )
    assert set(Path(checkpoint_dir.removeprefix("file:")).iterdir()) == paths_before


def test_length_histograms_accumulate_across_batches(spark, raw, out):
    lines = COMMENTS.splitlines(keepends=True)
    for batch_id, batch_lines in [
        ("monday", lines[:2]),
        ("tuesday", lines[2:]),
        ("tuesday", lines[2:]),
    ]:
        stats_df = forum.add_length_histograms(
            spark, raw("".join(batch_lines)), out, batch_id
        ).rows
    assert collect_sorted_rows(stats_df) == [
        (3, ((1, 2), (3, 1), (10, 1)), 2.0, pytest.approx(4.272002))
    ]


def test_untagged_questions_are_routed_by_saved_model(spark, raw, out):
    untagged = '<row Id="6" PostTypeId="1" Body="hadoop, about it" />\n<row Id="7" PostTypeId="1" Body="other" />'
    posts = raw(POSTS + untagged)
    forum.train_tag_model(spark, posts, f"{out}/model", ["hive"])
    result = forum.route_untagged(spark, posts, f"{out}/model", f"{out}/bins")
    assert collect_sorted_rows(result.rows.select("bin_name", "post_id")) == [
        ("hive-tag", 6)
    ]


def test_match_comments_accepts_plain_text_word_list(spark, raw, out):
    result = membership.match_comments(spark, raw(COMMENTS), raw("a&b\nB\n"), out)
    assert collect_sorted_rows(result.rows.select("comment_id", "matched_words")) == [
        (3, ("a&b",))
    ]


def test_target_filter_materializes_only_matching_events_and_block_boundaries(
    spark, raw
):
    logs = raw(
        "".join(ACCOUNTING_LOG.replace("5550100", f"555 01{i:02}") for i in range(50))
    )
    events_df = read_accounting_log(
        spark, logs, F.col("msisdn") == "5550107", holding="5550107"
    )
    assert collect_sorted_rows(events_df.select("status", "duration")) == [
        ("STOP", 290)
    ]
    assert spark.read.parquet(*events_df.inputFiles()).count() == 2


def test_anonymize_comments_cleans_up_scratch_data_on_success_and_failure(
    spark, raw, out
):
    scratch_parent = Path(ScratchDirectory(spark).root.removeprefix("file:")).parent
    paths_before = set(scratch_parent.iterdir())
    output_df = forum_xml.anonymize_comments(spark, raw(COMMENTS), out, seed=1).rows
    with pytest.raises(AnalysisException, match="already exists"):
        forum_xml.anonymize_comments(spark, raw(COMMENTS), out, seed=1)
    assert set(scratch_parent.iterdir()) == paths_before and output_df.count() == 8


def test_generate_comments_is_consistent_for_inlined_and_large_word_lists(spark):
    words_df = spark.range(600_000).select(
        F.md5(F.col("id").cast("string")).alias("word")
    )
    assert all(
        len(row.comment_text) % 33 == 32
        for row in generate_comments(words_df, 2, 5, seed=1).collect()
    )
    subset_df = words_df.filter("word < '001'")
    assert collect_sorted_rows(
        generate_comments(subset_df, 2, 5, seed=1)
    ) == collect_sorted_rows(generate_comments(subset_df, 2, 5, seed=1, max_inline=0))


def test_ingest_calls_parses_or_rejects_cdr_and_sms_records(spark, raw, out):
    result = files.ingest_calls(
        spark,
        raw("a,001,,y,06,more\n\na,1,x\n"),
        raw("b;+2;x;y,z;6\nc; 1;x;y;6\n"),
        out,
    )
    assert result.counters == {"accepted": 2, "rejected": 2}
    assert collect_sorted_rows(result.rows.drop("file")) == [
        ("cdr", "a", 1, None, "y", "06", None, None),
        ("cdr", *[None] * 5, "too_few_fields", "a,1,x"),
        ("sms", "b", 2, "x", "y,z", "6", None, None),
        ("sms", *[None] * 5, "bad_type", "c; 1;x;y;6"),
    ]


def test_user_upsert_is_idempotent(spark, raw, out):
    forum_xml.upsert_users(
        spark, raw('<row Id="1" Reputation="5"/>\n<row Id="2" Reputation="6"/>'), out
    )
    for _ in range(2):
        users_df = forum_xml.upsert_users(
            spark, raw('<row Id="2" Reputation="7"/>'), out
        ).rows
        assert collect_sorted_rows(
            users_df.select("user_id", "reputation", "change_kind")
        ) == [(1, 5, "kept"), (2, 7, "updated")]


def test_output_is_partitioned_by_tag_reputation_or_year(spark, raw, out):
    posts = raw(
        '<row Id="1" OwnerUserId="1" Tags="&lt;Hive>&lt;pig>"/>\n<row Id="2" OwnerUserId="2" Body="Hadoop"/>'
    )
    user_with_access_date = (
        '<row Id="1" Reputation="4999" LastAccessDate="2019-12-31T23:59:59.999"/>'
    )
    users = raw(user_with_access_date + '\n<row Id="2" Reputation="5000"/>')
    forum.bin_by_tags(spark, posts, f"{out}/tags")
    forum.bin_by_reputation(spark, posts, users, f"{out}/reputation")
    forum.partition_users(spark, users, f"{out}/years")
    partition_dirs = {
        name: sorted(path.name for path in Path(out, name).glob("*=*"))
        for name in os.listdir(out)
    }
    assert partition_dirs == {
        "tags": ["bin_name=hadoop-post", "bin_name=hive-tag", "bin_name=pig-tag"],
        "reputation": ["bin_name=above5000", "bin_name=below5000"],
        "years": ["access_year=2019"],
    }
