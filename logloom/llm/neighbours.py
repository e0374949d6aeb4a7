"""Approximate nearest neighbour search by Euclidean distance, using hash-prefix forests.

Vectors are hash-partitioned by id into shards of bounded size, so that many identical vectors cannot skew a task, and
each shard builds its own forest. Queries run against every shard in blocks, and the per-shard top-k results are merged.
"""

from __future__ import annotations

import io
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.llm.batches import map_batches
from logloom.llm.prefix_forest import PrefixForest
from logloom.shipping import ship_package
from logloom.storage import ScratchDirectory

_BYTES_PER_COMPONENT, _BYTES_PER_TREE = 8, 12


@dataclass(frozen=True)
class VectorIndex:
    """A serialized ``forest`` for each ``dimension`` and ``shard``, and the number of shards."""

    forests: DataFrame
    shards: int


def build_index(
    embeddings: DataFrame,
    num_trees: int = 48,
    shard_bytes: int = 16 << 20,
    seed: int = 0,
) -> VectorIndex:
    """Index every valid row of a DataFrame with ``vec_id`` and ``embedding`` columns.

    Rows with a null id are skipped, as are vectors that are null, empty or all zeros, or that contain a null or
    non-finite component. Duplicate rows are indexed once. Vectors are only compared with others of the same dimension.
    """
    vectors_df = _filter_valid_embeddings(embeddings)
    total_bytes = (
        vectors_df.agg(
            F.sum(
                F.col("dimension") * _BYTES_PER_COMPONENT + num_trees * _BYTES_PER_TREE
            )
        ).first()[0]
        or 0
    )
    num_shards = total_bytes // shard_bytes + 1

    def build_forest(key: tuple, table: pa.Table) -> pa.Table:
        ids, first_indices = np.unique(table["vec_id"], return_index=True)
        forest = PrefixForest.grow(
            ids,
            _to_matrix(table["vector"].combine_chunks())[first_indices],
            num_trees,
            seed,
        )
        buffer = io.BytesIO()
        np.savez(buffer, **vars(forest))
        return pa.table(
            {"dimension": [key[0]], "shard": [key[1]], "forest": [buffer.getvalue()]}
        )

    ship_package(embeddings.sparkSession)
    sharded_df = vectors_df.withColumn(
        "shard", F.pmod(F.xxhash64("vec_id"), num_shards)
    ).repartition(num_shards, "dimension", "shard")
    forests_df = sharded_df.groupBy("dimension", "shard").applyInArrow(
        build_forest, "dimension int, shard bigint, forest binary"
    )
    return VectorIndex(
        ScratchDirectory(embeddings.sparkSession).keep(forests_df), num_shards
    )


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 10,
    recall: float = 0.95,
    block_queries: int = 2048,
) -> DataFrame:
    """Return the ``k`` nearest vectors found per valid query as ``query_id``, ``rank``, ``vec_id`` and ``distance``.

    Queries have the same columns as the indexed DataFrame and never match the vector with their own id. Each true
    neighbour is found with a probability of at least ``recall``; 1 makes the search exact. Distances are exact, in
    double precision, and ties go to the lower id. If there are fewer than ``k`` vectors, all are returned; if there
    are none, the query produces no rows.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be positive, and the recall above 0 and at most 1")

    def search_batch(batch: pa.RecordBatch) -> list:
        results = []
        for serialized_forest, query_block in zip(batch["forest"], batch["queries"]):
            ids, vectors = query_block.values.flatten()
            forest = PrefixForest(**np.load(io.BytesIO(serialized_forest.as_py())))
            results.append(
                forest.search(ids.to_numpy(), _to_matrix(vectors), k, recall)
            )
        return [np.concatenate(column) for column in zip(*results)]

    valid_queries_df = _filter_valid_embeddings(queries).dropDuplicates(["vec_id"])
    block_id = F.pmod(F.xxhash64("vec_id"), queries.count() // block_queries + 1)
    blocks_df = valid_queries_df.groupBy("dimension", block_id).agg(
        F.collect_list(F.struct("vec_id", "vector")).alias("queries")
    )
    replicated_df = blocks_df.withColumn(
        "shard", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(index.shards - 1)))
    )
    joined_df = (
        replicated_df.hint("merge")
        .join(index.forests, ["dimension", "shard"])
        .select("forest", "queries")
    )
    candidates_df = map_batches(
        joined_df, search_batch, "query_id bigint, vec_id bigint, distance double"
    )
    rank = (
        F.row_number()
        .over(Window.partitionBy("query_id").orderBy("distance", "vec_id"))
        .alias("rank")
    )
    return candidates_df.select("query_id", rank, "vec_id", "distance").filter(
        F.col("rank") <= k
    )


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    vectors_df = embeddings.selectExpr(
        "CAST(vec_id AS bigint) AS vec_id", "CAST(embedding AS array<double>) AS vector"
    )
    is_finite = F.forall("vector", lambda component: F.abs(component) < float("inf"))
    valid_df = vectors_df.dropna().filter(
        is_finite & F.exists("vector", lambda component: component != 0)
    )
    return valid_df.withColumn("dimension", F.size("vector"))


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)
