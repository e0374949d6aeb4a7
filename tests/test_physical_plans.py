"""Test execution properties that query results do not reveal, such as scans, shuffles and partition skew."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from logloom import schemas
from logloom.jobs import forum_xml
from logloom.operators import intervals, joins, nesting, ordering
from logloom.operators.index import FieldIndex
from logloom.plans.catalog import QUERIES
from logloom.session import configured
from logloom.sinks import xml_rows
from tests.support import get_executed_plan, write_files

EXPECTED_SHUFFLE_COUNTS = {
    "access_by_month": 1,
    "session_pairing": 1,
    "session_audit": 1,
    "user_comment_span": 1,
    "comment_length_mean": 1,
    "users_by_state": 1,
    "top_ten_reputations": 1,
    "access_attribution": 2,
    "comment_length_median_stddev": 2,
    "frequent_addresses": 2,
    "subscriber_daily_traffic": 3,
    "subscriber_visits": 3,
    "watch_word_matches": 0,
}


@pytest.fixture
def plan_of(spark, data_root):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield lambda name: get_executed_plan(
            QUERIES[name](spark, str(data_root / "sf0.001"))
        )


@pytest.fixture
def skewed(spark, no_broadcast):
    """Yield a DataFrame in which a third of the rows are identical, with AQE disabled so Spark cannot mitigate skew."""
    with configured(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"},
    ):
        yield spark.range(300_000, numPartitions=24).selectExpr(
            "if(id % 3 = 0, 0, id) AS k", "id % 3 AS t"
        )


def max_partition_share(df, weight=1):
    sizes = [
        size
        for _, size in df.groupBy(F.spark_partition_id())
        .agg(F.sum(F.lit(weight)))
        .collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("name", EXPECTED_SHUFFLE_COUNTS)
def test_summary_queries_run_in_jvm_with_expected_shuffle_count(plan_of, name):
    plan = plan_of(name)
    assert len(re.findall(r"\bExchange ", plan)) == EXPECTED_SHUFFLE_COUNTS[name]
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


def test_unused_columns_are_pruned(plan_of):
    assert "ReadSchema: struct<stop_time:string>" in plan_of("access_by_month")
    assert "hostname" not in re.search("ReadSchema: .*", plan_of("session_audit"))[0]


def test_top_n_limit_is_applied_before_shuffle(plan_of):
    assert "TakeOrderedAndProject(limit=10" in plan_of("top_ten_reputations")
    assert re.search(
        "WindowGroupLimit .* 10, Partial", plan_of("top_subscribers_per_access_point")
    )


@pytest.mark.parametrize("name", ["posts_per_owner", "sms_status_counts"])
def test_totals_reuse_exchange_instead_of_rescanning(plan_of, name):
    assert "ReusedExchange" in plan_of(name)


def test_index_lookup_pushes_filter_down_to_parquet(spark, tmp_path):
    index = FieldIndex.build(
        spark, write_files(tmp_path / "data", {"a": "x\n"}), str(tmp_path / "index"), 0
    )
    assert re.search(
        r"PushedFilters: .*EqualTo\(index_value,x\)",
        get_executed_plan(index.fetch(["x"])),
    )


def test_outer_join_spreads_hot_key_across_partitions(spark, skewed):
    keys_df = spark.range(1000).selectExpr("id * 3 AS key")
    assert (
        max_partition_share(keys_df.join(skewed, F.col("key") == F.col("k"), "full"))
        > 0.33
    )
    assert (
        max_partition_share(joins.join(keys_df, skewed, "key", "k", "fullouter")) < 0.25
    )


def test_inner_join_spreads_many_to_many_key_across_partitions(spark, skewed):
    keys_df = spark.range(1020).selectExpr("if(id < 20, 0, id * 3 + 1) AS key")
    assert max_partition_share(keys_df.join(skewed, F.col("key") == F.col("k"))) > 0.9
    assert (
        max_partition_share(
            joins.join(keys_df, skewed, "key", "k", "inner", min_hot_rows=5000)
        )
        < 0.33
    )


def test_sort_parallelism_is_not_limited_by_file_count_or_hot_key(skewed):
    for df in (
        ordering.total_order_sort(skewed, "k", 10),
        ordering.shuffle_rows(skewed.distinct(), ["k"], 1, 10),
    ):
        assert (
            df.select(F.spark_partition_id()).distinct().count() > 10
            and max_partition_share(df) < 0.1
        )


def test_nesting_spreads_hot_parent_pages_across_partitions(spark, skewed):
    pages_df = nesting.nest_in_pages(
        spark.range(1), skewed, "id", "k", "children", page_size=500
    )
    assert max_partition_share(pages_df, F.size("children")) < 0.25


@pytest.fixture
def hot_post_pages(spark, skewed, tmp_path):
    """Write and return the nested pages for a forum in which one question has a third of the comments."""
    extra_columns = (
        "0 AS score",
        "'text' AS comment_text",
        "'' AS creation_date",
        "k AS user_id",
    )
    comments_df = skewed.limit(60_000).selectExpr(
        "k AS comment_id", "k % 999 AS post_id", *extra_columns
    )
    posts_df = spark.createDataFrame(
        [(key, 1, None, None, "", "") for key in range(999)],
        schemas.FORUM_FEEDS["posts"],
    )
    paths = [str(tmp_path / name) for name in ("posts", "comments", "nested")]
    posts_df.write.parquet(paths[0])
    comments_df.write.parquet(paths[1])
    return forum_xml.nest_comments(spark, *paths, page_size=20, paged=True).rows


def test_paged_documents_spread_hot_post_across_tasks(hot_post_pages, tmp_path):
    comments_per_task = [
        path.read_text().count('PostId="0"')
        for path in tmp_path.glob("nested/xml/part-*")
    ]
    assert sum(comments_per_task) == 20_000 and max(comments_per_task) < 8000
    pages_per_file = (
        hot_post_pages.filter("post_id = 0")
        .groupBy("_metadata.file_name")
        .count()
        .collect()
    )
    assert max(page_count for _, page_count in pages_per_file) < 200
    threads_df = xml_rows.build_thread_documents(
        hot_post_pages, paged=True, max_elements=1000
    )
    assert (
        max_partition_share(threads_df, F.regexp_count("text", F.lit('PostId="0"')))
        < 0.4
    )

    assert "Exchange" not in get_executed_plan(
        xml_rows.build_post_documents(hot_post_pages, paged=True)
    )
    for unpaged_df in (
        xml_rows.build_post_documents(hot_post_pages),
        xml_rows.build_thread_documents(hot_post_pages),
    ):
        plan = get_executed_plan(unpaged_df)
        assert plan.count("Exchange ") == 1 and not re.search("Python|Arrow", plan)


def test_as_of_join_spreads_hot_key_across_partitions(spark, skewed):
    history_df = spark.range(1000).selectExpr("id AS k", "0L AS t", "id AS v")
    assert (
        max_partition_share(intervals.as_of_join(skewed, history_df, "k", "t", "v"))
        < 0.25
    )
