"""Mergeable quantile sketch tables based on DDSketch (Masson et al., 2019), using only built-in DataFrame functions.

A sketch counts non-negative values in buckets with geometrically growing bounds, so each quantile is accurate to
within :data:`RELATIVE_ERROR`. Sketches merge by summing counts. Unlike with sampling-based sketches, results are
therefore deterministic, independent of partitioning and unaffected by task retries.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.005

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketches(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Return a ``count`` per group and ``bucket``. Zeros go in the null bucket, and null values are ignored."""
    bucket = F.when(value > 0, F.ceil(F.log(value) / math.log(_BUCKET_GROWTH_FACTOR)))
    return df.filter(value.isNotNull()).groupBy(*keys, bucket.alias("bucket")).count()


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge unioned or finer-grained sketches into one sketch per group of ``keys``."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return one row per group of ``keys``, with its value ``count`` and a column for each requested quantile.

    Each window partition holds one sketch, which has at most a few thousand buckets regardless of input size.
    """
    window = Window.partitionBy(*keys)
    cumulative_counts = merge(sketches, keys).withColumns(
        {
            "so_far": F.sum("count").over(window.orderBy(F.asc_nulls_first("bucket"))),
            "all": F.sum("count").over(window),
        }
    )
    bucket_value = F.zeroifnull(
        2 * F.pow(F.lit(_BUCKET_GROWTH_FACTOR), "bucket") / (_BUCKET_GROWTH_FACTOR + 1)
    )
    quantile_cols = [
        F.min(F.when(F.col("so_far") >= q * F.col("all"), bucket_value)).alias(name)
        for name, q in quantiles.items()
    ]
    return cumulative_counts.groupBy(*keys).agg(
        F.sum("count").alias("count"), *quantile_cols
    )
