"""Stratified random sampling of whole survey days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.numbers import ceil_divide
from starmart.sources.counts import parse_valid_counts
from starmart.storage.scratch import materialize

_SAMPLING_UNIT_KEY = ("count_point_id", "survey_date", "road_category")
_STRATUM_KEY = ("road_category", "year")
_BUCKET_BITS = 14


def sample_days(counts_df: DataFrame, one_in_n: int = 20, seed: int = 0) -> DataFrame:
    """Sample exactly one in ``one_in_n`` survey days (rounded up) per road category and year, with sampling weights.

    The days with the lowest key hashes in each stratum are selected, so the sample does not depend on
    row order or partitioning. Hashes are bucketed by their leading bits and ranked within each bucket,
    which spreads a large stratum across many tasks and avoids sorting buckets beyond the quota.
    """
    units_df = (
        parse_valid_counts(counts_df, *_SAMPLING_UNIT_KEY, "flow")
        .groupBy(*_SAMPLING_UNIT_KEY)
        .agg(F.sum("flow").alias("motor_vehicles"))
    )
    hashed_df = (
        materialize(units_df, "survey-days")
        .withColumns(
            {
                "year": F.year("survey_date"),
                "lot": F.xxhash64(F.lit(seed), *_SAMPLING_UNIT_KEY),
            }
        )
        .withColumn("band", F.shiftright("lot", 64 - _BUCKET_BITS))
    )
    stratum_window = Window.partitionBy(*_STRATUM_KEY)
    buckets_df = (
        hashed_df.groupBy(*_STRATUM_KEY, "band")
        .agg(F.count("*").alias("size"))
        .withColumn(
            "below", F.sum("size").over(stratum_window.orderBy("band")) - F.col("size")
        )
        .withColumn("stratum_units", F.sum("size").over(stratum_window))
        .withColumn("quota", ceil_divide(F.col("stratum_units"), one_in_n))
        .filter(F.col("below") < F.col("quota"))
    )
    rank = F.col("below") + F.row_number().over(
        Window.partitionBy(*_STRATUM_KEY, "band").orderBy("lot", *_SAMPLING_UNIT_KEY)
    )
    return (
        hashed_df.join(buckets_df, [*_STRATUM_KEY, "band"])
        .withColumn("rank", rank)
        .filter(F.col("rank") <= F.col("quota"))
        .select(
            *_SAMPLING_UNIT_KEY,
            "motor_vehicles",
            "stratum_units",
            (F.col("stratum_units") / F.col("quota")).alias("weight"),
        )
    )
