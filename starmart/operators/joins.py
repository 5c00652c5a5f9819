"""Size-checked broadcast hints and temporal joins."""

from __future__ import annotations

import math
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.numbers import total
from starmart.functions.times import (
    MINUTES_PER_DAY,
    day_bucket,
    minutes_between,
    add_minutes,
)
from starmart.storage.files import HadoopFileSystem
from starmart.storage.scratch import materialize

BROADCAST_LIMIT_SETTING = "spark.starmart.broadcastLimitBytes"
_DEFAULT_BROADCAST_LIMIT = 64 * 2**20

# Compressed files must be below the broadcast limit by this factor, and few enough to check individually.
_COMPRESSION_FACTOR = 16
_MAX_LISTED_FILES = 64

_WORD_BYTES = 8


def _get_broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT)))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a lookup or dimension table if its input files are small.

    This does not trigger a Spark job. Larger tables use a shuffle join, where adaptive query execution (AQE) splits
    skewed partitions. For derived data whose size is not bounded by its input files, use :func:`materialize_lookup`.
    """
    spark, paths = df.sparkSession, df.inputFiles()
    if not 0 < len(paths) <= _MAX_LISTED_FILES:
        return df
    file_bytes = sum(
        HadoopFileSystem(spark, path).size(path) for path in map(unquote, paths)
    )
    return (
        F.broadcast(df)
        if file_bytes * _COMPRESSION_FACTOR <= _get_broadcast_limit(spark)
        else df
    )


def broadcast_if_fits(df: DataFrame) -> DataFrame:
    """Estimate the size of a stored or cached DataFrame and add a broadcast hint if it is within the limit.

    Supports numeric, date/time, string, binary and numeric array columns.
    """
    lengths = [
        F.octet_length(name)
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    ]
    lengths += [
        F.array_size(name) * _WORD_BYTES
        for name, dtype in df.dtypes
        if dtype.startswith("array")
    ]
    row_bytes = sum(
        map(F.zeroifnull, lengths), F.lit(_WORD_BYTES * (len(df.columns) + 1))
    )
    (estimated_bytes,) = df.agg(total(row_bytes)).first()
    return (
        F.broadcast(df)
        if estimated_bytes <= _get_broadcast_limit(df.sparkSession)
        else df
    )


def materialize_lookup(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize the smaller side of a join and add a broadcast hint if it is within the limit.

    Otherwise, the join shuffles both sides directly from their files. AQE needs that plan shape to split a
    skewed key; it cannot do so when one side is the output of an aggregation on the join key.
    """
    return broadcast_if_fits(materialize(df, purpose))


def allow_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Let AQE split skewed partitions when an aggregate is joined back on its grouping key.

    Spark would otherwise reuse the aggregation's partitioning, which it cannot split. Unlike
    :func:`materialize_lookup`, this is lazy and leaves the broadcast decision to Spark's runtime size check.
    """
    return aggregated_df.hint("rebalance")


def join_covering_period(
    df: DataFrame, periods_df: DataFrame, key: str, time_col: str, block_days: int = 16
) -> DataFrame:
    """Left-join each row to the period with the same ``key`` where ``from_date <= time_col < to_date``.

    Each period is exploded into every block of days it overlaps, which turns the range join into an
    equi-join: a row is compared with the few periods in one block instead of its key's full history.
    Periods for the same key must not overlap.
    """
    start, end = F.col("from_date"), F.col("to_date")
    blocks = F.sequence(day_bucket(start, block_days), day_bucket(end, block_days))
    lookup_df = (
        periods_df.filter(start < end)
        .withColumn("_block", F.explode(blocks))
        .withColumnRenamed(key, "_key")
    )
    join_conditions = [
        F.col(key) == F.col("_key"),
        day_bucket(F.col(time_col), block_days) == F.col("_block"),
        start <= F.col(time_col),
        F.col(time_col) < end,
    ]
    return df.join(
        materialize_lookup(lookup_df, "periods"), join_conditions, "left"
    ).drop("_key", "_block")


def join_latest_event(
    df: DataFrame,
    events_df: DataFrame,
    key: str,
    time_col: str,
    event_time_col: str,
    within_minutes: int,
) -> DataFrame:
    """Left-join each row to the latest event for its ``key`` at most ``within_minutes`` earlier (as-of join).

    Both sides are unioned and events are forward-filled in time order, so no row-event pairs are generated.
    Each key's timeline is split into blocks that are sorted independently; an event near the end of a block is
    replicated into the next. Events must be unique per key and timestamp.
    """
    block_days = 32 * max(1, math.ceil(within_minutes / MINUTES_PER_DAY))
    event_time = F.col(event_time_col)
    block_range = [
        day_bucket(bound, block_days)
        for bound in (event_time, add_minutes(event_time, within_minutes))
    ]
    payload_cols = [name for name in events_df.columns if name != key]
    exploded_events_df = events_df.select(
        key,
        F.explode(F.sequence(*block_range)).alias("_block"),
        event_time.alias(time_col),
        F.struct(*payload_cols).alias("_event"),
    )
    union_df = df.withColumn(
        "_block", day_bucket(F.col(time_col), block_days)
    ).unionByName(exploded_events_df, allowMissingColumns=True)
    is_left_row = F.col("_event").isNull()
    window = (
        Window.partitionBy(key, "_block")
        .orderBy(time_col, is_left_row)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled_df = union_df.withColumn(
        "_latest", F.last("_event", ignorenulls=True).over(window)
    ).filter(is_left_row)
    latest = F.col("_latest")
    is_recent = (
        minutes_between(latest[event_time_col], F.col(time_col)) <= within_minutes
    )
    return filled_df.select(
        *df.columns,
        *[F.when(is_recent, latest[name]).alias(name) for name in payload_cols],
    )
