"""K-means over profiles, with the same outcome on any cluster."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.storage import ScratchDirectory

_ROWS_PER_PARTITION = 200_000


def _score_model(model: KMeansModel) -> tuple[int, float]:
    return (
        sum(size > 0 for size in model.summary.clusterSizes),
        -model.summary.trainingCost,
    )


def assign_clusters(
    rows: DataFrame, key: str, profile: str, clusters: int, seed: int, attempts: int = 3
) -> DataFrame:
    """Add each row's ``cluster_no``, from the best of several runs on the array column ``profile``.

    K-means draws its first centres per partition, so the rows are laid out by ``key`` alone beforehand.
    """
    stored = ScratchDirectory(rows.sparkSession).keep(rows)
    count = stored.count()
    if not count:
        return stored.withColumn("cluster_no", F.lit(0))
    points = stored.withColumn("_point", array_to_vector(profile))
    laid_out = (
        points.repartition(count // _ROWS_PER_PARTITION + 1, key)
        .sortWithinPartitions(key)
        .persist()
    )
    try:
        means = KMeans(
            k=clusters,
            featuresCol="_point",
            predictionCol="cluster_no",
            initSteps=clusters,
            maxIter=100,
        )
        best = max(
            (
                means.setSeed(seed + attempt).fit(laid_out)
                for attempt in range(attempts)
            ),
            key=_score_model,
        )
    finally:
        laid_out.unpersist()
    return best.transform(points).drop("_point")


def compute_centroids(assigned: DataFrame, profile: str, length: int) -> DataFrame:
    """Each cluster's number of ``members`` and their ``mean_profile``."""
    means = F.array(*[F.avg(F.col(profile)[n]) for n in range(length)])
    return assigned.groupBy("cluster_no").agg(
        F.count("*").alias("members"), means.alias("mean_profile")
    )


def squared_distance(first: str, second: str) -> Column:
    """The squared Euclidean distance between two arrays."""
    return F.aggregate(
        F.zip_with(first, second, lambda a, b: (a - b) * (a - b)),
        F.lit(0.0),
        lambda a, b: a + b,
    )
