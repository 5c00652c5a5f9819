"""Single-pass estimates over the counts that shuffle only fixed-size sketches."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.sources.areas import with_region
from starmart.sources.counts import parse_valid_counts

_PERCENTILES = {"p50": 0.5, "p85": 0.85, "p99": 0.99}

# Sketches are first merged in groups of this many scan tasks, so that no single task has to merge them all.
_TASKS_PER_MERGE = 512

# The error of a frequent-items sketch that tracks m items is at most this factor * total rows / m.
_FREQUENT_ITEMS_ERROR = 3.5


def _task_group() -> Column:
    return F.floor(F.spark_partition_id() / _TASKS_PER_MERGE)


def estimate_distinct_points(
    counts_df: DataFrame, areas_df: DataFrame, log2_size: int = 14
) -> DataFrame:
    """Estimate distinct count points per region and year, per region, per year and overall.

    A theta sketch keeps the ``2 ** log2_size`` smallest hashes. It is exact up to that many points and
    has a standard error of 0.8% above that; duplicates and row order do not affect it. Subtotals and the
    grand total merge the finest-grained sketches instead of rescanning the rows.
    """
    valid_df = with_region(
        parse_valid_counts(counts_df, "count_point_id", "authority_code", "year"),
        areas_df,
    )
    sketches_df = (
        valid_df.withColumn("tasks", _task_group())
        .groupBy("region_name", "year", "tasks")
        .agg(
            F.count("*").alias("count_rows"),
            F.theta_sketch_agg("count_point_id", log2_size).alias("points"),
        )
    )
    level = F.lit(["region_year", "region", "year", "total"])[
        F.grouping_id().cast("int")
    ]
    return (
        sketches_df.cube("region_name", "year")
        .agg(
            level.alias("level"),
            F.sum("count_rows").alias("count_rows"),
            F.theta_sketch_estimate(F.theta_union_agg("points", log2_size)).alias(
                "points_estimate"
            ),
        )
        .select("level", "region_name", "year", "count_rows", "points_estimate")
    )


def estimate_flow_percentiles(
    counts_df: DataFrame, areas_df: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate flow percentiles per region and year. Each estimate is a value observed in that group."""
    valid_df = with_region(
        parse_valid_counts(counts_df, "authority_code", "year", "flow"), areas_df
    )
    estimates = F.percentile_approx(
        "flow", list(_PERCENTILES.values()), math.ceil(1 / rank_error)
    )
    percentile_columns = [
        estimates[index].alias(name) for index, name in enumerate(_PERCENTILES)
    ]
    return valid_df.groupBy("region_name", "year").agg(
        F.count("*").alias("count_rows"), *percentile_columns
    )


def estimate_frequent_roads(
    counts_df: DataFrame, share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Return frequent road names with their estimated row counts.

    Includes every road with at least ``share`` of the rows, and none below ``share - tolerance``.
    The sketch error is at most half the tolerance regardless of row order, and the threshold is
    the midpoint of those two fractions.
    """
    max_error = tolerance / 2
    max_items_tracked = math.ceil(_FREQUENT_ITEMS_ERROR / max_error)
    top_k = math.ceil(1 / (share - tolerance))
    sketches_df = (
        parse_valid_counts(counts_df, "road_name")
        .withColumn("tasks", _task_group())
        .groupBy("tasks")
        .agg(
            F.count("*").alias("rows"),
            F.expr(f"approx_top_k_accumulate(road_name, {max_items_tracked})").alias(
                "names"
            ),
        )
    )
    # Spark cannot combine an empty set of sketches. A constant grouping key makes empty partitions skip the combine.
    merged_df = sketches_df.groupBy(F.lit(True)).agg(
        F.sum("rows").alias("rows"),
        F.expr(f"approx_top_k_combine(names, {max_items_tracked})").alias("names"),
    )
    return (
        merged_df.select(
            "rows", F.inline(F.expr(f"approx_top_k_estimate(names, {top_k})"))
        )
        .filter(F.col("count") >= (share - max_error) * F.col("rows"))
        .select(F.col("item").alias("road_name"), F.col("count").alias("rows_estimate"))
    )
