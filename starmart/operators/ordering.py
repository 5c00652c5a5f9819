"""Number rows and runs in a total order without a single-partition sort.

The data is split into ordered ranges. Each range is numbered independently and then offset by the count in
the preceding ranges, which requires only one summary row per range.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.numbers import bigint_array
from starmart.operators.merge import make_reducer
from starmart.storage.scratch import materialize


def add_row_number(df: DataFrame, order: Sequence[str], output_col: str) -> DataFrame:
    """Add a bigint column of consecutive row numbers starting at 1; ``order`` must have no ties."""
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # Range bounds are sampled and can differ between evaluations, so materialize the partitioned data.
    id_cols = {
        "_slice": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    partitioned_df = materialize(sorted_df.withColumns(id_cols), "slices")

    # Collects only one row per partition, regardless of data size.
    partition_stats = sorted(
        partitioned_df.groupBy("_slice").agg(F.count("*"), F.min("_serial")).collect()
    )
    offsets, next_number = {}, 1
    for partition_id, row_count, min_id in partition_stats:
        offsets[partition_id] = next_number - min_id
        next_number += row_count
    offset_array = bigint_array(
        [
            offsets.get(partition_id, 0)
            for partition_id in range(max(offsets, default=0) + 1)
        ]
    )
    return partitioned_df.select(
        *df.columns,
        (F.col("_serial") + F.get(offset_array, "_slice")).alias(output_col),
    )


def aggregate_runs(
    df: DataFrame,
    key: str,
    block: Column,
    order: Sequence[str],
    value: str,
    rules: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Return one row per run of equal, non-null ``value`` (gaps and islands), with ``run_no`` starting at 1 per key.

    ``rules`` maps the other columns to aggregate functions. ``block`` splits a key's rows into independently sorted
    blocks and must be non-decreasing in ``order``; a run may span any number of blocks. ``order`` must have no
    ties between different values.
    """
    block_window = Window.partitionBy(key, "_block").orderBy(*order)
    numbered_df = (
        df.withColumn("_block", block)
        .withColumn(
            "_starts", ~F.lag(value).over(block_window).eqNullSafe(F.col(value))
        )
        .withColumn("_piece", F.count_if("_starts").over(block_window))
    )
    partial_runs_df = materialize(
        make_reducer([key, "_block", "_piece", value], rules)(numbered_df), "run-pieces"
    )

    blocks_df = partial_runs_df.groupBy(key, "_block").agg(
        F.count("*").alias("pieces"),
        F.min_by(value, "_piece").alias("opening"),
        F.max_by(value, "_piece").alias("closing"),
    )
    key_window = Window.partitionBy(key).orderBy("_block")
    continues_run = (
        F.lag("closing").over(key_window).eqNullSafe(F.col("opening")).cast("int")
    )
    last_run_no = F.sum(F.col("pieces") - continues_run).over(key_window)
    offsets_df = blocks_df.select(
        key, "_block", (last_run_no - F.col("pieces")).alias("_shift")
    )
    runs_df = partial_runs_df.join(offsets_df, [key, "_block"]).withColumn(
        "run_no", F.col("_piece") + F.col("_shift")
    )
    return make_reducer([key, "run_no", value], rules)(runs_df)
