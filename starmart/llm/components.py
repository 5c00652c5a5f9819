"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import allow_skew_join
from starmart.storage.scratch import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Given an edge list of id pairs, return each ``node`` and its ``component``, the minimum id reachable from it.

    Component roots are omitted from the output. Neighbours are only aggregated with ``min``, so node degree is
    unbounded. Each iteration is materialized to shared scratch storage, and even a path graph converges in a
    logarithmic number of iterations.
    """
    pairs_df = edges_df.toDF("one", "other").filter(F.col("one") != F.col("other"))
    parents_df = pairs_df.select(
        F.greatest("one", "other").alias("node"),
        F.least("one", "other").alias("parent"),
    )
    while True:
        parents_df = materialize(parents_df.distinct(), "links")
        if _is_star_forest(parents_df):
            return parents_df.withColumnRenamed("parent", "component")
        parents_df = _small_star(_large_star(parents_df))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node that has a parent has degree 1."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "id")
    )
    degrees_df = endpoints_df.groupBy("id").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("degree")
    )
    return (
        degrees_df.filter((F.col("is_child") == 1) & (F.col("degree") > 1)).count() == 0
    )


def _get_min_parents(edges_df: DataFrame) -> DataFrame:
    return allow_skew_join(edges_df.groupBy("node").agg(F.min("parent").alias("least")))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Repoint each edge to its parent's minimum parent, if there is one."""
    grandparents_df = _get_min_parents(edges_df).withColumnRenamed("node", "parent")
    return edges_df.join(grandparents_df, "parent", "left").select(
        "node", F.coalesce("least", "parent").alias("parent")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Attach each node and all of its other parents to its minimum parent."""
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    return edges_df.join(_get_min_parents(edges_df), "node").select(
        child.alias("node"), F.col("least").alias("parent")
    )
