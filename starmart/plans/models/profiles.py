"""Cluster count points by their daytime traffic profile using k-means.

With a small k, k-means often wastes a cluster on a few data entry errors. To avoid this, MLlib first fits many
subclusters, which are merged down to the requested number and then refined over all points.
"""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.numbers import doubles, squared_distance
from starmart.schemas import SURVEY_HOURS
from starmart.sources.counts import parse_valid_counts
from starmart.storage.scratch import materialize

_SHARE_COLUMNS = [f"share_{hour}" for hour in SURVEY_HOURS]

_SUBCLUSTERS_PER_CLUSTER = 6
_SUBCLUSTER_ITERATIONS = 4
_PROFILES_PER_TASK = 100_000

# Round centroids to this many decimals so that floating-point summation order cannot change the result.
_DECIMALS = 12


def compute_daily_profiles(counts: DataFrame) -> DataFrame:
    """Normalise each point's twelve hourly mean flows to sum to 1, dropping points with a missing hour."""
    hour, flow = F.col("hour"), F.col("flow")
    means = [
        F.avg(F.when(hour == survey_hour, flow)).alias(name)
        for survey_hour, name in zip(SURVEY_HOURS, _SHARE_COLUMNS)
    ]
    return (
        parse_valid_counts(counts, "count_point_id", "hour", "flow")
        .groupBy("count_point_id")
        .agg(*means)
        .withColumn("day", sum(map(F.col, _SHARE_COLUMNS)))
        .filter(F.col("day") > 0)
        .select(
            "count_point_id",
            *[(F.col(name) / F.col("day")).alias(name) for name in _SHARE_COLUMNS],
        )
    )


def cluster_profiles(
    counts: DataFrame,
    num_clusters: int = 4,
    seed: int = 0,
    min_stable_fraction: float = 0.98,
    max_iterations: int = 1000,
) -> DataFrame:
    """Assign each point a ``cluster`` and compute its ``distance`` to that cluster's mean profile.

    Convergence requires at least ``min_stable_fraction`` of the points to be nearest to their own cluster's mean.
    Raises ``RuntimeError`` if this is not reached within ``max_iterations``.
    """
    profiles = materialize(compute_daily_profiles(counts), "profiles")
    centroids, means = _refine_centroids(
        profiles,
        _init_centroids(profiles, num_clusters, seed),
        min_stable_fraction,
        max_iterations,
    )
    squared_diffs = [
        (F.col(name) - F.col("centre")[i]) ** 2 for i, name in enumerate(_SHARE_COLUMNS)
    ]
    return (
        profiles.withColumn("cluster", _nearest_centroid(centroids))
        .withColumn("centre", F.get(F.array(*map(doubles, means)), "cluster"))
        .select(
            "count_point_id", "cluster", F.sqrt(sum(squared_diffs)).alias("distance")
        )
    )


def _refine_centroids(
    profiles: DataFrame,
    centroids: np.ndarray,
    min_stable_fraction: float,
    max_iterations: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm until at least ``min_stable_fraction`` of the points would stay in their cluster.

    Returns the centroids used for the final assignment and the means of the resulting clusters.
    """
    for _ in range(max_iterations):
        assignments = profiles.withColumn("cluster", _nearest_centroid(centroids))
        means_by_cluster = dict(
            assignments.groupBy("cluster")
            .agg(F.array(*map(F.avg, _SHARE_COLUMNS)))
            .collect()
        )
        means = np.round(
            [
                means_by_cluster.get(cluster, centroid)
                for cluster, centroid in enumerate(centroids)
            ],
            _DECIMALS,
        )
        empty_clusters = [
            cluster
            for cluster in range(len(centroids))
            if cluster not in means_by_cluster
        ]
        stable_fraction = F.avg(
            (_nearest_centroid(means) == F.col("cluster")).cast("int")
        )
        if not means_by_cluster or (
            not empty_clusters
            and assignments.agg(stable_fraction).first()[0] >= min_stable_fraction
        ):
            return centroids, means
        if empty_clusters:
            farthest_profiles = profiles.orderBy(
                F.array_min(_squared_distances(means)).desc(), "count_point_id"
            )
            means[empty_clusters[0]] = farthest_profiles.select(*_SHARE_COLUMNS).first()
        centroids = means
    raise RuntimeError(f"the clusters have not settled in {max_iterations} steps")


def _squared_distances(centroids: np.ndarray) -> Column:
    return F.array(
        *[squared_distance(_SHARE_COLUMNS, centroid) for centroid in centroids.tolist()]
    )


def _nearest_centroid(centroids: np.ndarray) -> Column:
    candidates = [
        F.struct(
            squared_distance(_SHARE_COLUMNS, centroid).alias("distance"),
            F.lit(cluster).alias("number"),
        )
        for cluster, centroid in enumerate(centroids.tolist())
    ]
    return F.array_min(F.array(*candidates))["number"]


def _init_centroids(profiles: DataFrame, num_clusters: int, seed: int) -> np.ndarray:
    num_partitions = math.ceil(profiles.count() / _PROFILES_PER_TASK)
    if not num_partitions:
        return np.zeros((1, len(_SHARE_COLUMNS)))
    # MLlib samples initial centroids per partition. Repartition and sort by id to make this deterministic.
    partitioned = profiles.repartition(
        num_partitions, "count_point_id"
    ).sortWithinPartitions("count_point_id")
    features = VectorAssembler(
        inputCols=_SHARE_COLUMNS, outputCol="features"
    ).transform(partitioned)
    # The default solver fails when there are fewer distinct profiles than requested clusters.
    kmeans = KMeans(
        k=num_clusters * _SUBCLUSTERS_PER_CLUSTER,
        initSteps=3,
        maxIter=_SUBCLUSTER_ITERATIONS,
        solver="row",
    )
    model = kmeans.setSeed(seed).fit(features)
    subclusters = zip(
        model.summary.clusterSizes, np.round(model.clusterCenters(), _DECIMALS)
    )
    return _merge_clusters(
        [(size, centroid) for size, centroid in subclusters if size], num_clusters
    )


def _merge_clusters(
    subclusters: list[tuple[int, np.ndarray]], num_clusters: int
) -> np.ndarray:
    """Merge (size, centroid) subclusters with Ward's method, always picking the pair that adds the least squared error."""

    def compute_merge_cost(pair: tuple[int, int]) -> float:
        (size, centroid), (other_size, other_centroid) = (subclusters[i] for i in pair)
        return (
            size
            * other_size
            / (size + other_size)
            * ((centroid - other_centroid) ** 2).sum()
        )

    while len(subclusters) > num_clusters:
        target_idx, source_idx = min(
            combinations(range(len(subclusters)), 2), key=compute_merge_cost
        )
        sizes, centroids = zip(subclusters[target_idx], subclusters.pop(source_idx))
        subclusters[target_idx] = sum(sizes), np.average(
            centroids, axis=0, weights=sizes
        )
    return np.array([centroid for _, centroid in subclusters])
