"""Test built-in queries that have no reference SQL: random orderings, samples, approximations and models.

Each query's guarantees are checked against brute-force results computed from the same tables.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from logloom.plans import access, forum, forum_xml, membership, sql_terms
from logloom.session import configured
from tests.support import connect_duckdb, in_order, collect_sorted_rows

ALTERNATE_PARTITIONING_CONF = {
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.files.maxPartitionBytes": "50000",
}


@pytest.fixture(scope="module")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


def select(data_dir, sql):
    return connect_duckdb(data_dir).sql(sql).fetchall()


def validate_output_order(rows):
    """Check that the leading position and file number columns describe ten ordered files; return the sorted rows."""
    rows = sorted(rows, key=lambda row: row[0])
    assert [row[0] for row in rows] == list(range(1, len(rows) + 1))
    file_numbers = [row[1] for row in rows]
    assert file_numbers == sorted(file_numbers) and set(file_numbers) == set(range(10))
    assert all(
        0.04 <= count / len(rows) <= 0.2 for count in Counter(file_numbers).values()
    )
    return rows


def test_total_sort_is_globally_ordered(spark, awkward_dir):
    rows = validate_output_order(access.access_total_sort(spark, awkward_dir).collect())
    sort_keys = [
        (row.stop_time is not None, (row.stop_time or "").encode()) for row in rows
    ]
    assert sort_keys == sorted(sort_keys)
    assert len({(row.stop_time, row.file_no) for row in rows}) == len(set(sort_keys))
    assert in_order(row[2:] for row in rows) == in_order(
        select(awkward_dir, "FROM access_records")
    )


def test_anonymized_output_is_complete_shuffled_and_deterministic(spark, awkward_dir):
    rows = validate_output_order(access.access_anonymize(spark, awkward_dir).collect())
    expected = select(
        awkward_dir, "SELECT * EXCLUDE (client_ip, access_unit) FROM access_records"
    )
    assert in_order(row[2:] for row in rows) == in_order(expected)
    ranks = pd.Series([row.stop_time or "" for row in rows]).rank()
    assert abs(np.corrcoef(ranks, range(len(rows)))[0, 1]) < 5 / math.sqrt(len(rows))
    assert (
        len({row.file_no for row in rows if row.called_st_id == 1}) > 5
    ), "copies of a row stay together"
    with configured(spark, ALTERNATE_PARTITIONING_CONF):
        assert (
            validate_output_order(access.access_anonymize(spark, awkward_dir).collect())
            == rows
        )


def test_sample_rate_is_half_a_percent_in_every_stratum(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    population = select(data_dir, "FROM access_records")
    sample = collect_sorted_rows(access.access_sample(spark, data_dir))
    assert not Counter(sample) - Counter(population)
    for stratum_key in (
        lambda row: None,
        lambda row: row[9][:6],
        lambda row: row[7] == 5_000_000_000,
    ):
        sample_counts = Counter(map(stratum_key, sample))
        for stratum, size in Counter(map(stratum_key, population)).items():
            assert (
                abs(sample_counts[stratum] - 0.005 * size)
                <= 5 * math.sqrt(0.005 * size) + 2
            )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "1000000"}):
        assert collect_sorted_rows(access.access_sample(spark, data_dir)) == sample


def test_active_subscribers_are_estimated_for_every_period(spark, awkward_dir):
    predicate = f"called_st_id IS NOT NULL AND {sql_terms.parse_access_time('stop_time')} IS NOT NULL"
    subscribers_by_period = defaultdict(list)
    for stop_time, subscriber in select(
        awkward_dir,
        f"SELECT stop_time, called_st_id FROM access_records WHERE {predicate}",
    ):
        for period in (
            ("day", stop_time[:8]),
            ("month", stop_time[:6]),
            ("all", "all"),
        ):
            subscribers_by_period[period].append(subscriber)
    rows = access.approx_active_subscribers(spark, awkward_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(subscribers_by_period)
    for row in rows:
        exact_count = len(set(subscribers_by_period[row[:2]]))
        assert row.accesses == len(subscribers_by_period[row[:2]])
        assert abs(row.subscriber_estimate - exact_count) <= max(0.05 * exact_count, 2)


def test_frequent_addresses_finds_all_heavy_hitters(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    exact_counts = dict(
        select(
            data_dir,
            "SELECT client_ip, count(*) FROM access_records WHERE client_ip <> '' GROUP BY ALL",
        )
    )
    total = sum(exact_counts.values())
    rows = access.frequent_addresses(spark, data_dir).collect()
    assert {
        address for address, count in exact_counts.items() if count >= 0.005 * total
    } <= {row.client_ip for row in rows}
    for row in rows:
        assert (
            exact_counts[row.client_ip] >= 0.004 * total and row.total_accesses == total
        )
        assert abs(row.access_estimate - exact_counts[row.client_ip]) <= 0.001 * total


def test_length_quantiles_are_within_rank_error_bound(spark, sample_dir):
    sql = f"""
        SELECT hour({sql_terms.parse_forum_time("creation_date")}) AS hour, list_sort(list(length(comment_text)))
        FROM forum_comments WHERE hour IS NOT NULL AND comment_text IS NOT NULL GROUP BY ALL"""
    lengths_by_hour = dict(select(sample_dir, sql))
    rows = forum.approx_comment_length_quantiles(spark, sample_dir).collect()
    assert {row.hour_of_day: row.comment_count for row in rows} == {
        hour: len(lengths) for hour, lengths in lengths_by_hour.items()
    }
    for hour, count, *estimates in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = [
                rank
                for rank, length in enumerate(lengths_by_hour[hour], 1)
                if length == estimate
            ]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.005 * count + 1
            )


def test_habit_clusters_are_compact_and_deterministic(spark, sample_dir):
    sql = f"SELECT called_st_id, hour({sql_terms.parse_access_time('stop_time')}) AS hour FROM access_records"
    hourly_counts = defaultdict(lambda: np.zeros(24))
    for subscriber, hour in select(
        sample_dir, sql + " WHERE hour IS NOT NULL AND called_st_id IS NOT NULL"
    ):
        hourly_counts[subscriber][hour] += 1
    rows = sorted(access.subscriber_habit_clusters(spark, sample_dir).collect())
    assert [row[:2] for row in rows] == sorted(
        (key, counts.sum())
        for key, counts in hourly_counts.items()
        if counts.sum() >= 10
    )

    profiles = np.array(
        [hourly_counts[row.called_st_id] / row.accesses for row in rows]
    )
    clusters = np.array([row.cluster_no for row in rows])
    assert set(clusters) == {0, 1, 2, 3}
    distances = np.array(
        [
            ((profiles - profiles[clusters == n].mean(axis=0)) ** 2).sum(axis=1)
            for n in range(4)
        ]
    )
    assigned_distances = np.choose(clusters, distances)
    assert np.allclose(assigned_distances, [row.squared_distance for row in rows])
    assert (distances.argmin(axis=0) == clusters).mean() >= 0.98
    assert (
        assigned_distances.sum()
        <= 0.65 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    )
    with configured(spark, ALTERNATE_PARTITIONING_CONF):
        rerun_rows = sorted(
            access.subscriber_habit_clusters(spark, sample_dir).collect()
        )
    assert [row.cluster_no for row in rerun_rows] == list(clusters)


def test_tag_model_meets_auc_threshold_on_held_out_questions(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows = forum.question_tag_model(spark, data_dir).collect()
    expected_sql = f"""
        SELECT post_id, tag,
            CASE WHEN coalesce(tags, '') = '' THEN 'untagged' WHEN post_id % 5 = 0 THEN 'test' ELSE 'train' END,
            CASE WHEN tags <> '' THEN tag IN {sql_terms.TAG_LIST} END
        FROM forum_posts, (SELECT unnest(['hadoop', 'hive', 'pig', 'hbase']) AS tag) WHERE post_type_id = 1"""
    assert in_order(row[:4] for row in rows) == in_order(select(data_dir, expected_sql))
    assert all(0 <= row.probability <= 1 for row in rows)
    for tag in {row.tag for row in rows}:
        held_out = [row for row in rows if row.tag == tag and row.data_split == "test"]
        positive_scores = np.array([row.probability for row in held_out if row.has_tag])
        negative_scores = np.array(
            [row.probability for row in held_out if not row.has_tag]
        )
        assert (positive_scores[:, None] > negative_scores).mean() >= 0.85


def test_untagged_questions_are_routed_to_predicted_tags(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    predictions = forum.question_tag_model(spark, data_dir).collect()
    predicted_positives = [
        row
        for row in predictions
        if row.data_split == "untagged" and row.probability >= 0.5
    ]
    expected = in_order(
        (f"{row.tag}-tag", row.post_id, row.probability) for row in predicted_positives
    )
    assert (
        expected
        and collect_sorted_rows(forum.untagged_question_routes(spark, data_dir))
        == expected
    )


def test_random_comments_are_uniform_and_deterministic(spark, sample_dir):
    ((user_count,),) = select(sample_dir, "SELECT count(*) FROM forum_users")
    words = {
        word
        for (word,) in select(sample_dir, "FROM watch_words")
        if word and " " not in word
    }
    rows = sorted(forum_xml.random_comments(spark, sample_dir).collect())
    assert [row[:2] for row in rows] == [
        (task, row_no) for task in range(10) for row_no in range(user_count)
    ]
    assert {word for row in rows for word in row.comment_text.split(" ")} == words
    values_by_bound = {
        10**9: [row.comment_id for row in rows],
        10**8: [row.post_id for row in rows],
        15_000: [row.score for row in rows],
        10**6: [row.user_id for row in rows],
        30: [row.comment_text.count(" ") for row in rows],
        366
        * 86_400: [
            (row.created_at - datetime(2024, 1, 1)).total_seconds() for row in rows
        ],
    }
    for upper_bound, values in values_by_bound.items():
        assert 0 <= min(values) and max(values) < upper_bound
        assert abs(np.mean(values) - (upper_bound - 1) / 2) <= 2 / math.sqrt(
            len(rows)
        ) * (upper_bound - 1)
    assert np.allclose(
        np.corrcoef(list(values_by_bound.values())),
        np.eye(len(values_by_bound)),
        atol=0.07,
    )
    with configured(spark, ALTERNATE_PARTITIONING_CONF):
        assert sorted(forum_xml.random_comments(spark, sample_dir).collect()) == rows


def test_word_screen_has_no_false_negatives_and_few_false_positives(spark, awkward_dir):
    members = {word for (word,) in select(awkward_dir, "FROM watch_words")}
    comments = select(
        awkward_dir, "SELECT comment_id, comment_text FROM forum_comments"
    )
    token_sets = [set(re.findall(r"[^ \t\n\r\f]+", text or "")) for _, text in comments]
    rows = collect_sorted_rows(membership.watch_word_screen(spark, awkward_dir))
    flagged = {token for row in rows for token in row[2]}
    vocabulary = set().union(*token_sets)
    assert vocabulary & members <= flagged
    assert len(flagged - members) <= 0.02 * len(vocabulary - members) + 10
    expected = [
        (*comment, sorted(tokens & flagged))
        for comment, tokens in zip(comments, token_sets)
        if tokens & flagged
    ]
    assert rows == in_order(expected)


def test_session_id_filter_has_expected_size_and_false_positive_rate(spark, sample_dir):
    members, accounting_ids = (
        {
            session_id
            for (session_id,) in select(
                sample_dir,
                f"SELECT session_id FROM {table} WHERE session_id IS NOT NULL",
            )
        }
        for table in ("access_records", "accounting_events")
    )
    rows = membership.session_id_bloom_filter(spark, sample_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (session_id, session_id in members) for session_id in members | accounting_ids
    )
    assert {row[3:] for row in rows} == {
        (math.floor(-len(members) * math.log(0.01) / math.log(2) ** 2), 7)
    }
    assert all(row.maybe_member for row in rows if row.is_member)
    assert (
        sum(row.maybe_member for row in rows if not row.is_member)
        <= 0.02 * len(accounting_ids - members) + 5
    )
