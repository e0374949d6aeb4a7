"""Test CLI argument validation, help text, and parity between jobs and their equivalent catalog queries."""

from __future__ import annotations

import os
import re
from pathlib import Path

import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from logloom import cli
from logloom.plans.catalog import QUERIES, get_reference_sql
from logloom.sources.delimited import read_csv_output
from tests.support import assert_matches_sql, connect_duckdb, write_files

JANUARY_RANGE = "20130101000000", "20130131235959"

# Job name -> (input tables, output delimiter or None for Parquet, equivalent catalog query).
EQUIVALENT_QUERIES = {
    "pair-sessions": (["accounting_events"], None, "session_pairing"),
    "audit-sessions": (["accounting_events"], None, "session_audit"),
    "attribute-accesses": (
        ["access_records", "accounting_events"],
        None,
        "access_attribution",
    ),
    "report-online-time": (["accounting_events"], None, "subscriber_daily_online_time"),
    "report-usage": (
        ["access_records", "subscribers"],
        ",",
        "monthly_usage_by_birth_decade",
    ),
    "report-heaviest-subscribers": (
        ["access_records", "subscribers"],
        ",",
        "top_subscribers_per_access_point",
    ),
    "list-visits": (["access_records"], None, "subscriber_visits"),
    "report-peak-load": (["access_records"], ",", "peak_concurrent_access"),
    "group-by-shared-address": (["access_records"], None, "shared_address_groups"),
    "summarize-commenters": (["forum_comments"], "\t", "user_comment_span"),
    "list-commenters": (["forum_comments"], ",", "distinct_commenters"),
    "average-comment-length": (["forum_comments"], "\t", "comment_length_mean"),
    "median-comment-length": (["forum_comments"], "\t", "comment_length_median_stddev"),
    "count-posts": (["forum_posts"], "\t", "posts_per_owner"),
    "trace-replies": (["forum_posts"], None, "reply_roots"),
    "summarize-tags": (
        ["forum_posts", "forum_comments", "forum_users"],
        None,
        "tag_thread_activity",
    ),
    "rank-users": (
        ["forum_posts", "forum_comments", "forum_users"],
        None,
        "forum_user_rank",
    ),
}


def test_rejects_missing_and_malformed_arguments(spark, tmp_path, capsys):
    logs = write_files(tmp_path / "logs", {"file": "text"})
    out = str(tmp_path / "out")
    for args in (
        ["report-sessions", logs, out],
        ["report-sessions", logs, out, "x", "all", *JANUARY_RANGE],
        [],
    ):
        with pytest.raises(SystemExit):
            cli.main(args)
    assert cli.main(["report-sessions", logs, out, "2", "all", *JANUARY_RANGE]) == 2
    assert "target type" in capsys.readouterr().err
    assert (
        cli.main(
            ["report-sessions", logs, out, "0", "all", "01/01/2013", JANUARY_RANGE[1]]
        )
        == 2
    )
    assert (
        cli.main(
            ["report-sessions", f"{logs}/missing", out, "0", "all", *JANUARY_RANGE]
        )
        == 2
    )
    assert cli.main(["join-by-address", logs, logs, out, "sideways", "192.0.2.1"]) == 2
    assert cli.main(["query", "no_such_query", logs]) == 2
    assert not os.path.exists(out)


def test_every_job_has_help_and_is_listed_in_readme(capsys):
    parser = cli.build_parser()
    documented_jobs = re.findall(
        "`([a-z-]+)`", (Path(cli.__file__).parents[1] / "README.md").read_text()
    )
    for job in cli.JOBS:
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([job, "--help"])
        assert (
            exc_info.value.code == 0
            and job in capsys.readouterr().out
            and job in documented_jobs
        )


@pytest.mark.parametrize(
    ("job", "query"),
    [("count-users-by-state", "users_by_state"), ("top-users", "top_ten_reputations")],
)
def test_printed_report_matches_query_output(spark, awkward_dir, capsys, job, query):
    assert cli.main([job, f"{awkward_dir}/forum_users.parquet"]) == 0
    report_lines = capsys.readouterr().out.splitlines()
    assert cli.main(["query", query, awkward_dir]) == 0
    assert len(report_lines) > 10 and sorted(report_lines) == sorted(
        capsys.readouterr().out.splitlines()
    )


def test_long_report_is_printed_or_written_without_truncation(spark, tmp_path, capsys):
    logs = write_files(tmp_path / "logs", {f"file-{i}": "line" for i in range(1000)})
    assert cli.main(["summarize-files", logs]) == 0
    assert len(capsys.readouterr().out.splitlines()) == 1001
    assert (
        cli.main(["--report-path", str(tmp_path / "report"), "first-last-lines", logs])
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "report")).count() == 1000


@pytest.mark.parametrize("job", EQUIVALENT_QUERIES)
def test_job_output_matches_reference_sql(spark, awkward_dir, tmp_path, job):
    tables, separator, query = EQUIVALENT_QUERIES[job]
    reference_sql = get_reference_sql(QUERIES[query])
    out = str(tmp_path / "out")
    assert (
        cli.main([job, *[f"{awkward_dir}/{table}.parquet" for table in tables], out])
        == 0
    )
    schema = from_arrow_schema(
        connect_duckdb(awkward_dir).sql(reference_sql).to_arrow_table().schema
    )
    output_df = (
        read_csv_output(spark, out, schema, separator)
        if separator
        else spark.read.parquet(out)
    )
    assert_matches_sql(output_df, reference_sql, awkward_dir)
