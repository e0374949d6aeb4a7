"""Check joins against a nested-loop reference, with null keys and keys skewed on one or both sides."""

from __future__ import annotations

import itertools
from collections import Counter
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from logloom.operators import joins, skew
from logloom.operators.bloom import BloomFilter, optimal_filter_size
from logloom.operators.prepared_join import join_prepared, prepare_join
from logloom.session import configured
from logloom.sinks import write_table
from logloom.sinks.bins import write_modulo_buckets
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    max_aggregation_groups,
    collect_sorted_rows,
)

LEFT_ROWS = [(1, "a")] * 2 + [(2, f"b{n % 5}") for n in range(12)] + [(3, "c")] * 9
LEFT_ROWS += [(None, "d")] * 7 + [(4, "e"), (7, None)]
RIGHT_ROWS = [(1, n % 4) for n in range(30)] + [(2, n) for n in range(7)]
RIGHT_ROWS += [(None, 0)] * 8 + [(5, 1)] * 8 + [(6, 2), (7, None)]


def nested_loop_join(how):
    pairs = [
        (*a, *b)
        for a in LEFT_ROWS
        for b in RIGHT_ROWS
        if a[0] is not None and a[0] == b[0]
    ]
    matched_keys = {pair[0] for pair in pairs}
    left_only = [(*a, None, None) for a in LEFT_ROWS if a[0] not in matched_keys]
    right_only = [(None, None, *b) for b in RIGHT_ROWS if b[0] not in matched_keys]
    return {
        "inner": pairs,
        "leftouter": pairs + left_only,
        "rightouter": pairs + right_only,
        "fullouter": pairs + left_only + right_only,
        "anti": left_only + right_only,
    }[how]


@pytest.fixture(scope="module")
def sides(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("sides")
    left = write_table(
        spark.createDataFrame(LEFT_ROWS, "id long, name string").coalesce(3),
        str(base_dir / "left"),
    )
    right = write_table(
        spark.createDataFrame(RIGHT_ROWS, "owner long, amount int").coalesce(3),
        str(base_dir / "right"),
    )
    return left, right, "id", "owner"


@pytest.fixture(scope="module")
def left_keys(sides, tmp_path_factory):
    """Build a deliberately undersized Bloom filter that produces many false positives."""
    return BloomFilter.build(sides[0], "id", 3, 0.3).save(
        str(tmp_path_factory.mktemp("keys") / "filter")
    )


@pytest.mark.parametrize("how", joins.JOIN_TYPES)
def test_salted_join(sides, no_broadcast, how):
    assert_same_rows(
        joins.join(*sides, how.upper(), min_hot_rows=4), nested_loop_join(how)
    )


@pytest.mark.parametrize("how", joins.JOIN_TYPES)
def test_bloom_join_is_exact(sides, left_keys, how):
    assert_same_rows(joins.bloom_join(*sides, how, left_keys), nested_loop_join(how))


def test_join_rejects_unknown_type_and_duplicate_column_names(sides):
    with pytest.raises(ValueError, match="unknown join type"):
        joins.join(*sides, "cross")
    with pytest.raises(ValueError, match="both sides"):
        joins.join(sides[0], sides[0], "id", "id")


def test_prepared_join_avoids_shuffle(spark, sides, tmp_path):
    paths = str(tmp_path / "left's"), str(tmp_path / "right side")
    prepare_join(*sides, *paths, buckets=3, min_hot_rows=4, rows_per_task=10)
    for how in ("inner", "fullouter"):
        joined_df = join_prepared(spark.newSession(), *paths, how)
        assert_same_rows(joined_df, nested_loop_join(how))
        assert (
            "Exchange" not in get_executed_plan(joined_df)
            and joined_df.rdd.getNumPartitions() == 9
        )
    assert not spark.catalog.listTables()


def test_salting_distributes_duplicate_rows_evenly(spark):
    df = spark.range(90_000, numPartitions=60).selectExpr("if(id % 3 > 0, id, -1) AS k")
    hot_keys = skew.find_hot_keys(df, "k", min_hot_rows=5000)
    assert list(hot_keys) == [-1] and 5 <= hot_keys[-1] <= 8
    sizes = (
        skew.with_salt(df, "k", hot_keys, {}, is_left=True)
        .filter("k = -1")
        .groupBy("_salt")
        .count()
        .collect()
    )
    assert len(sizes) == hot_keys[-1] and max(size for _, size in sizes) <= 10_000


def test_finds_all_hot_keys_with_high_partition_count(spark):
    df = spark.range(15_000).selectExpr("id % 1500 AS k")
    assert len(skew.find_hot_keys(df, "k", min_hot_rows=4, partitions=20_000)) == 1500


def test_bloom_filter_above_broadcast_limit_still_prunes_join(spark, tmp_path):
    members_df = spark.range(1000)
    probe_df = spark.range(20_000).toDF("key")
    large_filter = replace(
        BloomFilter.build(members_df, "id").save(str(tmp_path / "filter")),
        max_task_bytes=600,
    )
    candidate_keys = {
        key for (key,) in large_filter.prefiltered(probe_df, "key").collect()
    }
    assert (
        not large_filter.fits_in_task
        and set(range(1000)) <= candidate_keys
        and len(candidate_keys) < 5000
    )
    joined_df = joins.bloom_join(
        members_df, probe_df, "id", "key", "inner", large_filter
    )
    assert (
        joined_df.count() == 1000
        and get_executed_plan(joined_df).count("word_no:bigint") == 1
    )


def test_lookup_join_allows_aqe_skew_join_after_aggregation(spark, no_broadcast):
    df = spark.range(60_000, numPartitions=6).selectExpr(
        "if(id % 2 = 0, 0, id) AS k", "xxhash64(id) AS payload"
    )
    lookup_df = (
        spark.range(120_000, numPartitions=2)
        .groupBy((F.col("id") % 60_000).alias("k"))
        .max("id")
    )
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with configured(spark, skew_conf):
        assert "skew=true" in get_executed_plan(skew.lookup_join(df, lookup_df, "k"))
        assert "skew=true" not in get_executed_plan(df.join(lookup_df, "k", "left"))


def test_upsert_with_change_type_aggregates_only_updated_keys(spark, no_broadcast):
    unchanged_rows = [
        (None, "a"),
        (None, "a"),
        (2, "b"),
        (2, "b"),
        *((key, "c") for key in range(10, 3000)),
    ]
    target_df = spark.createDataFrame(
        [(1, "d"), (3, "e"), *unchanged_rows, (1, "f")], "k long, v string"
    )
    changes_df = spark.createDataFrame(
        [(1, "g"), (3, "e"), (4, None)], target_df.schema
    )
    merged_df = joins.upsert_with_change_type(target_df, changes_df, "k")
    changed_rows = [(1, "g", "updated"), (3, "e", "updated"), (4, None, "inserted")]
    assert 2 <= max_aggregation_groups(merged_df) <= 3
    assert_same_rows(
        merged_df, [*changed_rows, *((*row, "kept") for row in unchanged_rows)]
    )


def test_find_matching_keys_allows_aqe_skew_join_and_deduplicates(spark, no_broadcast):
    df = spark.range(300_000, numPartitions=6).selectExpr(
        "if(id % 100 = 0, id, 7) AS k"
    )
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with configured(spark, skew_conf):
        matched_df = skew.find_matching_keys(df, spark.range(150).toDF("k"), "k")
        assert "skew=true" in get_executed_plan(matched_df)
        assert_same_rows(matched_df, [(0,), (7,), (100,)])


@pytest.mark.parametrize(
    ("limit", "strategy"), [(10_000, "BroadcastHashJoin"), (10, "SortMergeJoin")]
)
def test_enrich_broadcasts_only_within_size_limit(sides, no_broadcast, limit, strategy):
    lookup_df = sides[0].filter("id IN (1, 4)").distinct()
    enriched_df = joins.enrich(
        sides[1], lookup_df, "owner", "id", "leftouter", max_broadcast_bytes=limit
    )
    assert strategy in get_executed_plan(enriched_df)
    assert_same_rows(
        enriched_df,
        [
            (*row, *((1, "a") if row[0] == 1 else (None, None)))
            for row in set(RIGHT_ROWS)
        ],
    )


def test_modulo_buckets_are_sorted_across_part_files(spark, tmp_path):
    keys = [None, -1, -13, 2**62, 9, 100, *[7] * 60, *range(40)]
    df = spark.createDataFrame(
        [(key, n) for n, key in enumerate(keys)], "id long, n int"
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_modulo_buckets(df, "id", str(tmp_path / "out"), buckets=3)
    file_count_by_key = Counter()
    for bucket in range(3):
        part_files = sorted((tmp_path / "out" / f"bucket_no={bucket}").glob("part-*"))
        keys_by_file = [pq.read_table(path)["id"].to_pylist() for path in part_files]
        assert list(itertools.chain(*keys_by_file)) == sorted(
            key for key in keys[1:] if key % 3 == bucket
        )
        file_count_by_key.update(
            key for file_keys in keys_by_file for key in set(file_keys)
        )
    assert file_count_by_key[7] > 2


def test_optimal_filter_size_matches_standard_formula():
    assert optimal_filter_size(1000, 0.01) == (9585, 7)
    assert optimal_filter_size(0, 0.01) == (0, 0)
    with pytest.raises(ValueError):
        optimal_filter_size(10, 1.0)


def test_distributed_bloom_filter_matches_in_memory_filter(spark, tmp_path):
    BloomFilter.build(spark.range(1000), "id").save(str(tmp_path / "filter"))
    bloom = BloomFilter.load(spark, str(tmp_path / "filter"))
    probe_df = spark.range(-1, 11_000).selectExpr(
        "CAST(nullif(id, -1) AS STRING) AS key"
    )
    results = collect_sorted_rows(bloom.with_answers(probe_df, "key", "maybe"))
    assert results == collect_sorted_rows(
        replace(bloom, max_task_bytes=0).with_answers(probe_df, "key", "maybe")
    )
    candidate_keys = {int(key) for key, might_contain in results if might_contain}
    assert set(range(1000)) <= candidate_keys and 1050 < len(candidate_keys) < 1200
