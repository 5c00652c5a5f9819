"""Tests for aggregation with a bounded number of rows per task."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmart.operators.shares import (
    ROWS_PER_TASK_SETTING,
    WritePartitioner,
    repartition_and_aggregate,
)
from tests.comparison import assert_same_rows, collect_rows
from tests.samples import frame


@pytest.mark.parametrize("size", [400, 1600])
def test_partition_size_stays_bounded_as_input_grows(spark, settings, size):
    with settings({ROWS_PER_TASK_SETTING: "100"}):
        aggregated_df = repartition_and_aggregate(
            spark.range(size).withColumn("value", F.lit(1)), ["id"], {"value": F.sum}
        )
    partition_sizes = [
        row_count
        for _, row_count in collect_rows(
            aggregated_df.groupBy(F.spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == size and max(partition_sizes) < 150


def test_hot_key_is_preaggregated_before_repartitioning(spark, settings, plan_of):
    df = frame(
        spark,
        [(None, 1)] * 300 + [("a", 2), ("a", None), ("b", None)],
        "key string, value int",
    )
    with settings({ROWS_PER_TASK_SETTING: "100"}):
        aggregated_df = repartition_and_aggregate(df, ["key"], {"value": F.sum})
    assert "Union" in plan_of(aggregated_df)
    assert_same_rows(aggregated_df, [(None, 300), ("a", 2), ("b", None)])


def test_task_count_scales_with_table_partition_size(spark, settings):
    rows = [(1, "busy", i) for i in range(400)]
    rows += [(month, str(i), i) for month in (2, None) for i in range(20)]
    df = frame(spark, rows * 2, "month int, key string, serial int").withColumn(
        "copies", F.lit(1)
    )
    with settings({ROWS_PER_TASK_SETTING: "200"}):
        aggregated_df = WritePartitioner(df, ["month"], ["key"]).folded(
            {"copies": F.sum}
        )
    assert_same_rows(aggregated_df, [(*row, 2) for row in rows])
    with_task_df = aggregated_df.withColumn("task", F.spark_partition_id())
    assert_same_rows(
        with_task_df.groupBy("month").agg(F.count_distinct("task")),
        [(1, 4), (2, 1), (None, 1)],
    )


def compute_sums_by_key(df, value_cols):
    partitioner = WritePartitioner(df, ["month"], ["key"])
    sums_df, _ = partitioner.folded_beside(
        dict.fromkeys(value_cols, F.sum), df.limit(0)
    )
    return sums_df.select("key", *value_cols)


def test_packing_small_integers_reduces_shuffle_size(spark, shuffled_bytes):
    value_cols = {
        f"value_{i}": F.pmod(F.xxhash64("id", F.lit(i)), F.lit(3000)) for i in range(7)
    }
    df = (
        spark.range(20_000)
        .withColumns({"month": F.lit(1), **value_cols})
        .withColumnRenamed("id", "key")
    )
    baseline_bytes = shuffled_bytes(lambda: collect_rows(df.repartition(2, "month")))
    assert (
        0
        < shuffled_bytes(lambda: collect_rows(compute_sums_by_key(df, value_cols)))
        < 0.75 * baseline_bytes
    )


@pytest.mark.parametrize("rows_per_task", ["1", "100"])
def test_shuffle_preserves_nulls_and_integers_of_any_size(
    spark, settings, rows_per_task
):
    numbers = [
        None,
        0,
        2**15 - 1,
        2**15,
        1 - 2**15,
        -(2**15),
        -(2**15) - 1,
        2**61,
        -(2**61),
    ]
    pairs = list(enumerate((left, right) for left in numbers for right in numbers))
    rows = [(1, key, *pair) for key, pair in pairs]
    df = frame(spark, rows * 2, "month int, key int, one bigint, other bigint")
    with settings({ROWS_PER_TASK_SETTING: rows_per_task}):
        sums_df = compute_sums_by_key(df, ["one", "other"])
    assert_same_rows(
        sums_df,
        [(key, *(number and 2 * number for number in pair)) for key, pair in pairs],
    )
