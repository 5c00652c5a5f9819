"""Exact modes, medians and percentiles computed from value counts.

Rows are first counted per group and value, with partial aggregation before the shuffle. Later steps process
each distinct value once, so their cost does not grow with the row count of a skewed group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.numbers import ceil_divide
from starmart.storage.scratch import materialize

# Percentiles are ranked within buckets of 2**15 consecutive values; nine-digit values need under 2**15 buckets.
_BUCKET_BITS = 15


def histogram(df: DataFrame, *columns: str) -> DataFrame:
    """Return each distinct combination of ``columns`` with its row count as ``weight``."""
    return df.groupBy(*columns).agg(F.count("*").alias("weight"))


def most_frequent(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return each group's most frequent combination of ``value_cols``, breaking ties in ascending order."""
    return most_frequent_from_histogram(
        histogram(df, *keys, *value_cols), keys, value_cols
    )


def most_frequent_from_histogram(
    histogram_df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Compute :func:`most_frequent` from an existing histogram."""
    mode = F.min(F.struct((-F.col("weight")).alias("rarity"), *value_cols))
    modes_df = histogram_df.groupBy(*keys).agg(mode.alias("winner"))
    return modes_df.select(*keys, *[f"winner.{name}" for name in value_cols])


def with_median(
    histogram_df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add each group's exact median of ``value_col`` to a histogram as ``output_col``."""
    group_window = Window.partitionBy(*keys)
    ordered_window = group_window.orderBy(value_col)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    past_half = 2 * F.sum("weight").over(running_window) - F.sum("weight").over(
        full_window
    )
    lower = F.min(F.when(F.col("_past_half") >= 0, F.col(value_col))).over(group_window)
    upper = F.min(F.when(F.col("_past_half") > 0, F.col(value_col))).over(group_window)
    return (
        histogram_df.withColumn("_past_half", past_half)
        .withColumn(output_col, (lower + upper) / 2)
        .drop("_past_half")
    )


def nearest_rank_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return ``count_rows`` and each named nearest-rank percentile per group.

    ``value_col`` must be an integer column. Ranks are computed within buckets of consecutive values, then offset
    across buckets, so no window partition exceeds one bucket even if all values in a large group are distinct.
    """
    histogram_df = materialize(histogram(df, *keys, value_col), "histogram").select(
        F.struct(*keys).alias("group"),
        value_col,
        "weight",
        F.shiftright(value_col, _BUCKET_BITS).alias("band"),
    )
    group_window = Window.partitionBy("group")
    buckets_df = (
        histogram_df.groupBy("group", "band")
        .agg(F.sum("weight").alias("size"))
        .select(
            "group",
            "band",
            (F.sum("size").over(group_window.orderBy("band")) - F.col("size")).alias(
                "below"
            ),
            F.sum("size").over(group_window).alias("count_rows"),
        )
    )
    rank = F.col("below") + F.sum("weight").over(
        Window.partitionBy("group", "band").orderBy(value_col)
    )
    ranked_df = histogram_df.join(buckets_df, ["group", "band"]).withColumn(
        "rank", rank
    )
    agg_exprs = [
        F.min(
            F.when(
                F.col("rank") >= ceil_divide(F.col("count_rows") * percent, 100),
                F.col(value_col),
            )
        ).alias(name)
        for name, percent in percentiles.items()
    ]
    return (
        ranked_df.groupBy("group", "count_rows")
        .agg(*agg_exprs)
        .select("group.*", "count_rows", *percentiles)
    )
