"""Graph algorithms on DataFrames.

Intermediate state is checkpointed to scratch storage after each iteration. This truncates the query plan and limits
recomputation after an executor failure to the current iteration.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions import with_column_evaluated_once
from logloom.operators import skew
from logloom.session import get_shuffle_partitions
from logloom.storage import ScratchDirectory

_ITERATIONS_PER_CHECKPOINT = 5
_EDGES_PER_PARTITION = 100_000


def find_roots(nodes: DataFrame) -> DataFrame:
    """Find the root of each ``node`` by following ``parent`` links to a node where ``is_root`` is true.

    The ``outcome`` is ``rooted`` (with ``root`` and ``depth`` set), ``orphan`` if a parent is missing, or ``loop``.
    Pointer jumping doubles the distance covered in each iteration, so depth d takes log2(d) iterations. Once an
    iteration resolves no nodes, all remaining nodes lead into cycles.
    """
    scratch = ScratchDirectory(nodes.sparkSession)
    is_root = F.coalesce(F.col("is_root"), F.lit(False))
    is_unresolved = F.col("outcome").isNull()
    next_state_df = nodes.select(
        "node",
        F.when(is_root, F.col("node")).otherwise(F.col("parent")).alias("ahead"),
        F.when(is_root, 0).otherwise(1).cast("bigint").alias("depth"),
        F.when(is_root, "rooted")
        .when(F.col("parent").isNull(), "orphan")
        .alias("outcome"),
    )
    resolved_dfs: list[DataFrame] = []
    while True:
        state_df, metrics = scratch.keep_measured(
            next_state_df, open=F.count_if(is_unresolved), settled=F.count("outcome")
        )
        resolved_dfs.append(state_df.filter(~is_unresolved))
        all_nodes_df = reduce(DataFrame.union, resolved_dfs[:-1], state_df)
        if not metrics["open"] or (not metrics["settled"] and len(resolved_dfs) > 1):
            break
        ancestors_df = all_nodes_df.toDF(
            "ahead", "further", "further_depth", "further_outcome"
        )
        next_state_df = skew.lookup_join(
            state_df.filter(is_unresolved), ancestors_df, "ahead"
        ).select(
            "node",
            F.col("further").alias("ahead"),
            (F.col("depth") + F.col("further_depth")).alias("depth"),
            F.coalesce(
                "further_outcome", F.when(F.col("further").isNull(), "orphan")
            ).alias("outcome"),
        )
    is_rooted = F.col("outcome") == "rooted"
    return all_nodes_df.select(
        "node",
        F.coalesce("outcome", F.lit("loop")).alias("outcome"),
        F.when(is_rooted, F.col("ahead")).alias("root"),
        F.when(is_rooted, F.col("depth")).alias("depth"),
    )


def page_rank(
    edges: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    min_hot_rows: int = skew.MIN_HOT_KEY_ROWS,
) -> DataFrame:
    """Compute each ``node``'s PageRank ``score`` from one ``source``, ``target``, ``weight`` row per distinct edge.

    Node IDs must be 64-bit integers and weights must be positive. Dangling nodes (those without outgoing edges)
    distribute their score across all nodes, so the scores sum to 1. A virtual node tracks their total score, which
    makes each iteration a single join and sum with no global aggregate to wait for. Edges are partitioned once, with
    hot source keys salted, so only the scores are shuffled.
    """
    scratch = ScratchDirectory(edges.sparkSession)
    transitions_df, virtual_node_id, uniform_score = _build_transition_graph(
        edges, scratch
    )
    transitions_df, metrics = scratch.keep_measured(transitions_df, rows=F.count("*"))
    hot_keys = skew.find_hot_keys(transitions_df, "source", min_hot_rows)
    join_keys = ["source", "_salt"] if hot_keys else ["source"]
    num_partitions = min(
        metrics["rows"] // _EDGES_PER_PARTITION + 1,
        get_shuffle_partitions(edges.sparkSession),
    )
    salted_df = skew.with_salt(transitions_df, "source", hot_keys, {}, is_left=True)
    partitioned_df = (
        salted_df.repartition(num_partitions, *join_keys)
        .sortWithinPartitions(*join_keys)
        .persist()
    )

    incoming_score = F.sum(F.col("score") * F.col("share")).alias("inflow")
    next_score = (damping * F.col("inflow") + (1 - damping) * uniform_score).alias(
        "score"
    )
    scores_df = (
        transitions_df.select(F.col("target").alias("source"))
        .distinct()
        .withColumn("score", uniform_score)
    )
    try:
        for iteration in range(iterations):
            if iteration and iteration % _ITERATIONS_PER_CHECKPOINT == 0:
                scores_df = scratch.keep(scores_df)
            contributions_df = partitioned_df.join(
                skew.with_salt(scores_df, "source", {}, hot_keys, is_left=False),
                join_keys,
            )
            scores_df = (
                contributions_df.groupBy(F.col("target").alias("source"))
                .agg(incoming_score)
                .select("source", next_score)
            )
        ranks_df = scratch.keep(
            scores_df.filter(F.col("source") != virtual_node_id).withColumnRenamed(
                "source", "node"
            )
        )
    finally:
        partitioned_df.unpersist()
    scratch.retain(ranks_df)
    return ranks_df


def _build_transition_graph(
    edges: DataFrame, scratch: ScratchDirectory
) -> tuple[DataFrame, Column, Column]:
    """Return the transition weights, an unused ID for the virtual node, and the uniform score of each ``source``."""
    edges = scratch.keep(edges)
    endpoints_df = edges.select("source", "weight").union(
        edges.select("target", F.lit(0))
    )
    nodes, metrics = scratch.keep_measured(
        endpoints_df.groupBy("source").agg(F.sum("weight").alias("total")),
        nodes=F.count("*"),
        dead_ends=F.count_if(F.col("total") == 0),
        lowest=F.min("source"),
        highest=F.max("source"),
    )
    virtual_node_id = F.lit(
        metrics["lowest"] - 1
        if metrics["lowest"] > -(2**63)
        else metrics["highest"] + 1
    ).cast("bigint")
    node_count = max(metrics["nodes"], 1)
    uniform_score = (
        F.when(F.col("source") == virtual_node_id, metrics["dead_ends"]).otherwise(1)
        / node_count
    )
    return (
        _compute_transition_weights(edges, nodes, virtual_node_id, node_count),
        virtual_node_id,
        uniform_score,
    )


def _compute_transition_weights(
    edges: DataFrame, nodes: DataFrame, virtual_node_id: Column, node_count: int
) -> DataFrame:
    """Compute the ``share`` of its score that each source passes to each target.

    Every contribution to a dangling node is also credited to the virtual node.
    """
    share = (F.col("weight") / F.col("total")).alias("share")
    is_dangling = F.col("total") == 0
    transitions_df = skew.lookup_join(edges, nodes, "source", "inner").select(
        "source", "target", share
    )
    dangling_nodes_df = nodes.filter(is_dangling).select(
        F.col("source").alias("target")
    )
    to_dangling_df = skew.lookup_join(
        transitions_df, dangling_nodes_df, "target", "left_semi"
    )
    to_virtual_df = to_dangling_df.groupBy("source").agg(
        virtual_node_id, F.sum("share")
    )
    from_virtual_df = nodes.select(virtual_node_id, "source", F.lit(1 / node_count))
    self_loop_df = nodes.agg(
        virtual_node_id, virtual_node_id, F.count_if(is_dangling) / node_count
    )
    return (
        transitions_df.union(to_virtual_df).union(from_virtual_df).union(self_loop_df)
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of an undirected two-column edge list with its ``component``, the minimum reachable node ID.

    The minimum node of each component is omitted from the result. Uses the alternating large-star/small-star
    algorithm of Kiveris et al. (SoCC 2014). It converges in few iterations even on long chains, never increases the
    edge count, and only aggregates minima over a node's neighbours, so it never collects adjacency lists.
    """
    scratch = ScratchDirectory(edges.sparkSession)
    high, low = F.col("high"), F.col("low")
    canonical_edges = edges.select(
        F.greatest(*edges.columns).alias("high"), F.least(*edges.columns).alias("low")
    )
    edges = scratch.keep(canonical_edges.filter(high != low).distinct())
    while True:
        endpoints_df = edges.select("high", "low", F.lit(False).alias("is_low")).union(
            edges.select("low", F.lit(None), F.lit(True))
        )
        summary_df = endpoints_df.groupBy(high.alias("node")).agg(
            F.min("low").alias("lowest"),
            ((F.count("low") > 1) | F.max("is_low")).alias("unsettled"),
        )
        min_neighbours_df, metrics = scratch.keep_measured(
            summary_df.dropna(), unsettled=F.count_if("unsettled")
        )
        if not metrics["unsettled"]:
            return min_neighbours_df.select("node", F.col("lowest").alias("component"))
        edges = scratch.keep(_small_star(_large_star(edges, min_neighbours_df)))
        scratch.retain(edges)


def _large_star(edges: DataFrame, min_neighbours_df: DataFrame) -> DataFrame:
    """Replace the lower endpoint of each edge with that endpoint's minimum neighbour, if it has a smaller one."""
    joined_df = skew.lookup_join(
        edges, min_neighbours_df, F.col("low") == F.col("node")
    )
    return joined_df.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours_df = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    high_endpoint = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined_df = skew.lookup_join(edges, min_neighbours_df, "high", "inner")
    return joined_df.select(
        high_endpoint.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def count_triangles(edges: DataFrame, degrees: DataFrame) -> DataFrame:
    """Count ``triangles`` per ``node`` from deduplicated edges and each node's ``degree``, omitting nodes with none.

    Edges are oriented from lower to higher degree (Chiba and Nishizeki, 1985). This bounds the out-degree by
    sqrt(2 * edge count) and leaves hubs with very few outgoing edges, so a hub's neighbour pairs are never enumerated.
    Each triangle is found once, as a common out-neighbour of the endpoints of its lowest-ranked edge.
    """
    ranks_df = degrees.select("node", F.struct("degree", "node").alias("rank"))
    ranked_edges = edges.toDF("a", "b")
    for endpoint in ranked_edges.columns:
        ranked_edges = skew.lookup_join(
            ranked_edges, ranks_df.toDF(endpoint, f"{endpoint}_rank"), endpoint, "inner"
        )
    out_neighbours = F.sort_array(F.collect_list(F.greatest("a_rank", "b_rank")))[
        "node"
    ].alias("ahead")
    low = F.least("a_rank", "b_rank")["node"].alias("low")
    adjacency_df = ScratchDirectory(edges.sparkSession).keep(
        ranked_edges.groupBy(low).agg(out_neighbours)
    )

    remaining_neighbours = F.slice("ahead", F.col("place") + 2, F.size("ahead")).alias(
        "later"
    )
    wedges_df = adjacency_df.select(
        "low", "ahead", F.posexplode("ahead").alias("place", "middle")
    )
    wedges_df = wedges_df.filter(F.col("place") + 1 < F.size("ahead")).select(
        "low", "middle", remaining_neighbours
    )
    joined_df = skew.lookup_join(
        wedges_df, adjacency_df.toDF("middle", "ahead"), "middle", "inner"
    )
    triangles_df = with_column_evaluated_once(
        joined_df, "tops", F.array_intersect("later", "ahead")
    ).filter(F.size("tops") > 0)
    members_df = triangles_df.select(
        F.size("tops").alias("found"),
        F.posexplode(F.concat(F.array("low", "middle"), "tops")),
    )
    triangle_count = F.when(F.col("pos") < 2, F.col("found")).otherwise(1)
    return members_df.groupBy(F.col("col").alias("node")).agg(
        F.sum(triangle_count).alias("triangles")
    )
