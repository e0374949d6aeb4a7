"""Connected components of the text similarity graph."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm.batches import Batches, map_in_arrow
from logloom.operators import graphs
from logloom.storage import ScratchDirectory

# Target number of edges per partition. Contracting this many takes about 100 MB per task.
EDGES_PER_TASK = 1 << 20


def contract_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct nodes of an edge list and the minimum node ID in each node's component."""
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    edges = node_indices.reshape(2, -1)
    parents = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        edges = parents[edges]
    return nodes, nodes[parents]


def _contract_partition(batches: Batches) -> Batches:
    if batches := list(batches):
        nodes, roots = contract_edges(
            *(column.to_numpy() for column in pa.Table.from_batches(batches).columns)
        )
        yield pa.record_batch(
            {"node": nodes[nodes != roots], "component": roots[nodes != roots]}
        )


def connected_components(
    edges_df: DataFrame, scratch: ScratchDirectory, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each ``node`` and its ``component``, the minimum node ID reachable from it.

    ``edges_df`` must have two bigint columns and should already be materialized. The minimum node of each component
    has no output row. Edges are split into partitions of bounded size, and each partition is contracted locally to
    star graphs. Components that span partitions are then merged by distributed star contraction.
    """
    num_partitions = edges_df.count() // edges_per_task + 1
    stars_df = map_in_arrow(
        edges_df.repartition(num_partitions),
        _contract_partition,
        "node bigint, component bigint",
    )
    return (
        scratch.keep(stars_df)
        if num_partitions == 1
        else graphs.connected_components(stars_df)
    )


def with_component(df: DataFrame, components_df: DataFrame, node_col: str) -> DataFrame:
    """Add a ``component`` column by joining on ``node_col``. Unmatched nodes use their own ID as the component."""
    joined_df = df.join(
        components_df.withColumnRenamed("node", node_col), node_col, "left"
    )
    return joined_df.withColumn("component", F.coalesce("component", node_col))
