"""Test interval, graph, nesting and model operators against brute-force results on small random inputs."""

from __future__ import annotations

import random
import statistics
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from logloom.operators import (
    aggregates,
    calls,
    clustering,
    filters,
    graphs,
    intervals,
    nesting,
    ordering,
    sketches,
)
from logloom.operators.tagging import TagModel
from logloom.session import configured
from tests.support import assert_same_rows, collect_sorted_rows

# Timestamps are multiples of six hours around the Unix epoch, so ties and midnight boundaries are common.
STEP_SECONDS = 6 * 3600


def table(spark, rows, schema):
    return spark.createDataFrame(rows, schema).coalesce(2)


def random_spans(count=150):
    rng = random.Random(3)
    starts = [(rng.choice("aaabc"), rng.randrange(-40, 40)) for _ in range(count)]
    return [
        (key, start * STEP_SECONDS, (start + rng.choice([1, 1, 2, 9])) * STEP_SECONDS)
        for key, start in starts
    ]


@pytest.mark.parametrize(
    "min_hot_rows", [10, 100, 1000], ids=["all keys hot", "one key hot", "no key hot"]
)
def test_as_of_join(spark, min_hot_rows):
    rng = random.Random(1)
    times = [None, *range(-60 * STEP_SECONDS, 60 * STEP_SECONDS, STEP_SECONDS)]
    rows = [
        (rng.choice(["a", "a", "b", "c", None]), rng.choice(times)) for _ in range(300)
    ]
    history = [
        (rng.choice(["a", "b", None]), rng.choice(times[::7]), value)
        for value in range(40)
    ]

    def get_latest_value(key, time):
        candidates = [
            (t, value)
            for k, t, value in history
            if None not in (k, t, time) and k == key and t <= time
        ]
        return max(candidates, default=(None, None))[1]

    inputs = table(spark, rows, "k string, t long"), table(
        spark, history, "k string, t long, v int"
    )
    joined_df = intervals.as_of_join(*inputs, "k", "t", "v", min_hot_rows)
    assert_same_rows(joined_df, [(*row, get_latest_value(*row)) for row in rows])


def test_peak_overlap(spark):
    spans, expected = random_spans(), []
    for key in "abc":
        overlap_counts = Counter(
            ts
            for k, start, stop in spans
            if k == key
            for ts in range(start, stop, STEP_SECONDS)
        )
        peak = max(overlap_counts.values())
        first_peak_ts = min(ts for ts, count in overlap_counts.items() if count == peak)
        expected.append(
            (key, sum(span[0] == key for span in spans), peak, first_peak_ts)
        )
    assert_same_rows(
        intervals.compute_peak_overlap(
            table(spark, spans, "k string, a long, b long"), "k", "a", "b"
        ),
        expected,
    )


def test_daily_coverage(spark):
    spans = random_spans()
    steps_by_day = defaultdict(list)
    for span_id, (key, start, stop) in enumerate(spans):
        for ts in range(start, stop, STEP_SECONDS):
            steps_by_day[key, date(1970, 1, 1) + timedelta(days=ts // 86_400)].append(
                (span_id, ts)
            )
    expected = [
        (
            *day_key,
            len({span_id for span_id, _ in steps}),
            len(steps) * STEP_SECONDS,
            len({ts for _, ts in steps}) * STEP_SECONDS,
        )
        for day_key, steps in steps_by_day.items()
    ]
    assert_same_rows(
        intervals.compute_daily_coverage(
            table(spark, spans, "k string, a long, b long"), "k", "a", "b"
        ),
        expected,
    )


def test_connected_components_on_chain_star_and_small_subgraphs(spark):
    rng = random.Random(5)
    chain = rng.sample(range(-60, 60), 120)
    edges = [
        *zip(chain, chain[1:]),
        *[(999, leaf) for leaf in range(900, 990)],
        (2000, 2000),
    ]
    edges += [(rng.randrange(100, 300), rng.randrange(100, 300)) for _ in range(110)]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    ]
    assert_same_rows(
        graphs.connected_components(table(spark, edges, "a long, b long")), expected
    )


def test_find_roots_distinguishes_orphans_from_cycles_in_rootless_graph(spark):
    nodes = [(n, n + 1, False) for n in range(9)] + [
        (100 + n, 100 + (n + 1) % 4, None) for n in range(5)
    ]
    roots_df = graphs.find_roots(
        table(spark, nodes, "node long, parent long, is_root boolean")
    )
    assert_same_rows(
        roots_df,
        [
            (node, "orphan" if node < 100 else "loop", None, None)
            for node, _, _ in nodes
        ],
    )


def test_page_rank_with_dangling_nodes_and_salted_source(spark):
    rng = random.Random(2)
    weights = {
        (rng.choice([0, rng.randrange(12)]), rng.randrange(20)): rng.randrange(1, 5)
        for _ in range(60)
    }
    nodes = {node for edge in weights for node in edge}
    out_weight = {
        node: sum(weight for (source, _), weight in weights.items() if source == node)
        for node in nodes
    }
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    transition = {
        (a, b): (
            weights.get((a, b), 0) / out_weight[a] if out_weight[a] else 1 / len(nodes)
        )
        for a in nodes
        for b in nodes
    }
    for _ in range(6):
        scores = {
            b: 0.15 / len(nodes)
            + 0.85 * sum(scores[a] * transition[a, b] for a in nodes)
            for b in nodes
        }
    edges_df = table(
        spark,
        [(*edge, weight) for edge, weight in weights.items()],
        "source long, target long, weight long",
    )
    assert_same_rows(
        graphs.page_rank(edges_df, iterations=6, min_hot_rows=8), scores.items()
    )


@pytest.mark.parametrize("gap", [0, 3, 10])
def test_merge_intervals_matches_sequential_merge_per_key(spark, gap):
    rng, runs = random.Random(gap), defaultdict(list)
    starts = sorted((rng.choice("aaab"), rng.randrange(-400, 400)) for _ in range(200))
    spans = [
        (key, start, start + rng.choice([0, 0, 1, 2, 30]), rng.randrange(9))
        for key, start in starts
    ]
    for key, start, stop, amount in spans:
        if not runs[key] or start - runs[key][-1][3] > gap:
            runs[key].append([key, len(runs[key]) + 1, start, stop, 0])
        runs[key][-1][3:] = max(runs[key][-1][3], stop), runs[key][-1][4] + amount
    merged_df = intervals.merge_intervals(
        table(spark, spans[::-1], "k string, a long, b long, n long"),
        "k",
        "a",
        "b",
        gap,
    )
    assert_same_rows(merged_df, sum(runs.values(), []))


def test_contact_network_matches_brute_force_pair_counts(spark, no_broadcast):
    rng = random.Random(6)
    phone_numbers = [*map(str, range(40)), " 1", None]
    records = [tuple(rng.choices(phone_numbers, k=2)) for _ in range(500)] + [
        ("bulk", str(n)) for n in range(300)
    ]
    edges = {(a, b) for a, b in records if a and b and a != b}
    contacts, expected = defaultdict(set), []
    for a, b in edges:
        contacts[a].add(b)
        contacts[b].add(a)
    for number, neighbors in contacts.items():
        is_linked, callees = [
            b in contacts[a] for a, b in combinations(neighbors, 2)
        ], [b for b in neighbors if (number, b) in edges]
        mutual_count = sum((b, number) in edges for b in callees)
        linked_share = sum(is_linked) / len(is_linked) if is_linked else None
        expected.append(
            (
                number,
                len(neighbors),
                len(callees),
                mutual_count,
                sum(is_linked),
                linked_share,
            )
        )
    assert_same_rows(
        calls.build_contact_network(
            table(spark, records, "caller string, callee string")
        ),
        expected,
    )


def test_contact_network_counts_are_exact_for_high_degree_hub(spark):
    hub_edges_df = spark.range(200_000).selectExpr(
        "'hub' AS caller", "string(id) AS callee"
    )
    chain_edges_df = spark.range(100_000).selectExpr("string(id)", "string(id + 1)")
    hub_df = calls.build_contact_network(hub_edges_df.union(chain_edges_df)).filter(
        "phone_number = 'hub'"
    )
    assert collect_sorted_rows(hub_df.drop("linked_share")) == [
        ("hub", 200_000, 200_000, 0, 100_000)
    ]


def test_nest_in_pages_paginates_one_parent_across_partitions(spark):
    children = [(1, n // 3) for n in range(100)] + [(2, 0), (9, 0), (None, 0)]
    inputs = table(spark, [(1,), (2,), (3,)], "id long"), table(
        spark, children[::-1], "parent long, n int"
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        pages_df = nesting.nest_in_pages(
            *inputs, "id", "parent", "children", page_size=7
        )
    hot_key_pages = [
        (1, page + 1, 15, [(n,) for _, n in children[:100][page * 7 :][:7]])
        for page in range(15)
    ]
    assert_same_rows(pages_df, [*hot_key_pages, (2, 1, 1, [(0,)]), (3, 1, 1, [])])


@pytest.mark.parametrize("common", ["NULL", "1500", "9999"])
def test_total_order_sort_balances_ranges_around_hot_key(spark, common):
    df = spark.range(3000, numPartitions=2).selectExpr(
        f"if(id % 3 = 0, {common}, id) AS k"
    )
    rows = (
        ordering.total_order_sort(df, "k", 10)
        .select("file_no", F.coalesce("k", F.lit(-1)))
        .collect()
    )
    assert [key for _, key in rows] == sorted(key for _, key in rows) and len(
        rows
    ) == 3000
    *other_sizes, max_size = sorted(Counter(file_no for file_no, _ in rows).values())
    assert (
        len(other_sizes) == 9
        and 190 <= min(other_sizes)
        and max(other_sizes) <= 400
        and max_size <= 1230
    )


@pytest.mark.parametrize(
    "key",
    ["id % 19", "id % 11", "least(id, 9)", "id % 3", "if(id % 2 = 0, id % 8, id)"],
)
def test_total_order_sort_fills_all_files_with_low_cardinality_or_skewed_keys(
    spark, key
):
    sorted_df = ordering.total_order_sort(
        spark.range(200_000).selectExpr(f"{key} AS k"), "k", 10
    )
    file_counts = (
        sorted_df.groupBy("file_no", "k")
        .count()
        .groupBy("file_no")
        .agg(F.sum("count") - F.max("count"))
        .collect()
    )
    assert sorted(dict(file_counts)) == list(range(3 if key == "id % 3" else 10))
    assert max(dict(file_counts).values()) <= 0.15 * 200_000


def test_total_order_sort_splits_distinct_keys_into_equal_files(spark):
    sorted_df = ordering.total_order_sort(
        spark.range(100_000).selectExpr("xxhash64(id) AS k"), "k", 10
    )
    assert dict(sorted_df.groupBy("file_no").count().collect()) == dict.fromkeys(
        range(10), 10_000
    )


def test_top_k_with_and_without_distinct_scores(spark):
    users_df = table(
        spark, [(3, 5000), (1, 5000), (2, 4999), (4, None)], "id long, score int"
    )
    assert collect_sorted_rows(ordering.top_k(users_df, "score", "id", 2)) == [
        (1, 1, 5000),
        (2, 2, 4999),
    ]
    assert collect_sorted_rows(
        ordering.top_k(users_df, "score", "id", 2, distinct_scores=False)
    ) == [(1, 1, 5000), (2, 3, 5000)]


def test_median_and_stddev_are_numerically_stable_for_large_values(spark):
    values = [10**9 + offset for offset in (1, 1, 3, 10)]
    df = table(
        spark,
        [*[("many", value) for value in values], ("one", 7), ("one", None)],
        "g string, v long",
    )
    expected = [
        ("many", statistics.median(values), statistics.stdev(values)),
        ("one", 7.0, None),
    ]
    assert_same_rows(aggregates.compute_median_stddev(df, "g", "v"), expected)


def test_distinct_estimate_is_independent_of_duplicates_and_partitioning(spark):
    def estimate_distinct(df, num_groups):
        sketches_df = df.groupBy(F.col("id") % num_groups).agg(
            sketches.distinct_sketch("id").alias("sketch")
        )
        return sketches_df.agg(sketches.distinct_estimate("sketch")).first()[0]

    baseline = estimate_distinct(spark.range(200_000, numPartitions=1), 1)
    assert baseline == estimate_distinct(
        spark.range(199_999, -1, -1).union(spark.range(50_000)), 3
    )
    assert baseline == pytest.approx(200_000, rel=0.03)


def test_sample_percent_takes_percentage_not_fraction(spark):
    df = spark.range(40_000)
    assert filters.sample_percent(df, 0.5, 1).count() == pytest.approx(200, abs=70)
    assert filters.sample_percent(df, 100, 1, ["id"]).count() == 40_000
    with pytest.raises(ValueError):
        filters.sample_percent(df, 101, 1)


@pytest.mark.parametrize("distinct_profiles", [1, 4])
def test_each_distinct_profile_gets_own_cluster_despite_skew(spark, distinct_profiles):
    profiles = [[0.0, 0.0]] * 300 + [[1.0, 0.0], [1.0, 0.01], [0.0, 1.0]][
        : distinct_profiles - 1
    ]
    df = table(spark, list(enumerate(profiles)), "id long, profile array<double>")
    assignments = clustering.assign_clusters(
        df, "id", "profile", clusters=4, seed=42, attempts=1
    ).collect()
    assert len({row.cluster_no for row in assignments}) == distinct_profiles


def test_tag_model_handles_constant_labels_and_null_text(spark, tmp_path):
    rows = [
        (1, "red apple", ["all", "fruit"]),
        (2, "red car", ["all"]),
        (3, None, ["all"]),
    ]
    training_df = table(spark, rows, "id long, body string, labels array<string>")
    TagModel.train(
        training_df, "body", "labels", ["all", "none", "fruit"], str(tmp_path / "model")
    )
    scored_df = TagModel.load(spark, str(tmp_path / "model")).score(
        training_df.drop("labels"), "body"
    )
    scores = {
        (row_id, tag): probability for row_id, tag, probability in scored_df.collect()
    }
    assert all(
        scores[row_id, "all"] == 1 and scores[row_id, "none"] == 0
        for row_id in (1, 2, 3)
    )
    assert scores[1, "fruit"] > scores[3, "fruit"] > scores[2, "fruit"]
    assert scores[3, "fruit"] == pytest.approx(1 / 3)
