"""Single-shuffle aggregation for high-cardinality keys, with a task size that is independent of the table size.

``groupBy`` runs a partial aggregation on each input split. When most keys are unique, this holds the split in memory
or spills it without shrinking the shuffle. This module counts the rows, repartitions them across enough tasks, and
then aggregates. Only skewed keys that exceed the per-task row limit, such as mass duplicates, are pre-aggregated.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.numbers import bigint_array

ROWS_PER_TASK_SETTING = "spark.starmart.rowsPerTask"
_DEFAULT_ROWS_PER_TASK = 400_000
_MIN_ROWS_PER_TASK = 20_000

# Count keys by hash bucket to keep the profiling aggregation small.
_NUM_BUCKETS = 2**14
_BUCKETS_PER_PARTITION = 2**8

_FILES_PER_SHARD = 4
_SMALLINT_MAX = 2**15 - 1

SHARD_COLUMN = "_share"

Aggregations = Mapping[str, Callable[[str], Column]]
"""Maps each value column to its aggregate function, such as ``F.sum``. All other columns form the grouping key."""


def get_num_tasks(spark: SparkSession, row_count: int) -> int:
    """Return the number of tasks to use for ``row_count`` rows."""
    return max(1, math.ceil(row_count / _get_task_size(spark, row_count)))


def get_small_file_options(spark: SparkSession) -> dict[str, str]:
    """Return writer options that cap the rows per file, so that repartitioning the data later does not spill.

    Shuffling to many tasks buffers a whole split in memory, and a split of well-compressed numbers has over ten million
    rows. Spark adds an open cost per file, by default 1/32 of a split, so small files limit the rows per split.
    """
    return {
        "maxRecordsPerFile": str(
            math.ceil(_get_max_rows_per_task(spark) / _FILES_PER_SHARD)
        )
    }


def repartition_and_aggregate(
    rows: DataFrame,
    by: Sequence[str],
    aggregations: Aggregations,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Repartition on the key columns ``by`` and aggregate to one row per key.

    Later aggregations and windows whose keys include ``by`` need no shuffle. ``rows`` is scanned twice, unless
    ``sized_by`` provides a cheaper source of the ``by`` columns.
    """
    row_counts, is_skewed = _profile_partitions(
        rows if sized_by is None else sized_by, (), by
    )
    num_tasks = get_num_tasks(rows.sparkSession, sum(row_counts.values()))
    return _aggregate_by_key(
        _preaggregate_skewed_rows(rows, is_skewed, aggregations).repartition(
            num_tasks, *by
        ),
        aggregations,
    )


class WritePartitioner:
    """Assigns rows to tasks for a write partitioned by the columns ``folders``.

    Small partitions share a task, and large ones are sharded on the columns ``by``. The aggregated result can be
    written without another shuffle. ``rows`` is scanned twice.
    """

    def __init__(self, rows: DataFrame, folders: Sequence[str], by: Sequence[str]):
        row_counts, self._is_crowded = _profile_partitions(rows, folders, by)
        task_size = _get_task_size(rows.sparkSession, sum(row_counts.values()))
        first_shards = []
        shard_counts = []
        num_tasks = 0
        remaining_capacity = 0
        for row_count in row_counts.values():
            num_shards = math.ceil(row_count / task_size)
            if row_count > remaining_capacity:
                num_tasks = num_tasks + num_shards
                remaining_capacity = task_size
            remaining_capacity -= row_count
            first_shards.append(num_tasks - num_shards)
            shard_counts.append(num_shards)
        # Position 0 is the fallback for partitions that do not occur in the input rows.
        position = F.array_position(
            bigint_array(list(row_counts)).cast("array<bigint>"), _hash(folders)
        ).cast("int")
        self._first = F.get(bigint_array([0, *first_shards]), position)
        self._width = F.get(bigint_array([1, *shard_counts]), position)
        self._rows = rows
        self._key = _hash(by)
        self._tasks = max(1, num_tasks)

    def folded(self, aggregations: Aggregations) -> DataFrame:
        """Aggregate to one row per key, spreading skewed ``by`` values across their partition's tasks."""
        shard_key = self._key
        if self._is_crowded is not None:
            shard_key = F.when(
                self._is_crowded, _hash(_get_key_columns(self._rows, aggregations))
            ).otherwise(shard_key)
        return _aggregate_by_key(
            self._dealt(
                _preaggregate_skewed_rows(self._rows, self._is_crowded, aggregations),
                shard_key,
            ),
            aggregations,
        ).drop(SHARD_COLUMN)

    def folded_beside(
        self, aggregations: Aggregations, other_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the rows aggregated by key, and ``other_df`` co-partitioned with them.

        Joining the two on the partition columns, ``SHARD_COLUMN`` and ``by`` needs no shuffle.
        """
        df = _preaggregate_skewed_rows(self._rows, self._is_crowded, aggregations)
        bigint_columns = [
            name
            for name, dtype in df.dtypes
            if name in aggregations and dtype == "bigint"
        ]
        sharded_df = _unpack_integers(
            self._dealt(_pack_integers(df, bigint_columns), self._key), bigint_columns
        )
        return _aggregate_by_key(sharded_df, aggregations), self._dealt(
            other_df, self._key
        )

    def _dealt(self, rows: DataFrame, shard_key: Column) -> DataFrame:
        shard_id = (self._first + F.pmod(shard_key, self._width)).cast("int")
        return rows.withColumn(
            SHARD_COLUMN, F.coalesce(shard_id, F.lit(0))
        ).repartitionById(self._tasks, SHARD_COLUMN)


def _get_max_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(_DEFAULT_ROWS_PER_TASK)))


def _get_task_size(spark: SparkSession, row_count: int) -> int:
    rows_per_core = math.ceil(row_count / spark.sparkContext.defaultParallelism)
    return min(_get_max_rows_per_task(spark), max(_MIN_ROWS_PER_TASK, rows_per_core))


def _hash(columns: Sequence[str]) -> Column:
    return F.xxhash64(F.lit(0), *columns)


def _profile_partitions(
    rows: DataFrame, folders: Sequence[str], by: Sequence[str]
) -> tuple[dict[int, int], Column | None]:
    """Return row counts by partition hash, and a predicate for rows in oversized buckets (``None`` if there are none)."""
    partition_hash = _hash(folders)
    bucket = partition_hash.bitwiseXOR(
        F.pmod(_hash(by), F.lit(_BUCKETS_PER_PARTITION if folders else _NUM_BUCKETS))
    )
    bucket_if_skewed = F.when(
        F.col("count") > _get_max_rows_per_task(rows.sparkSession), F.col("bucket")
    )
    bucket_counts_df = rows.groupBy(
        partition_hash.alias("folder"), bucket.alias("bucket")
    ).count()
    partition_stats = sorted(
        bucket_counts_df.groupBy("folder")
        .agg(F.sum("count"), F.collect_list(bucket_if_skewed))
        .collect()
    )
    skewed_buckets = [
        bucket_id for _, _, bucket_ids in partition_stats for bucket_id in bucket_ids
    ]
    return {partition: row_count for partition, row_count, _ in partition_stats}, (
        bucket.isin(skewed_buckets) if skewed_buckets else None
    )


def _preaggregate_skewed_rows(
    rows: DataFrame, is_skewed: Column | None, aggregations: Aggregations
) -> DataFrame:
    if is_skewed is None:
        return rows
    return rows.filter(~is_skewed).unionByName(
        _aggregate_by_key(rows.filter(is_skewed), aggregations)
    )


def _pack_integers(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pack bigint ``columns`` into one array per row: smallint if all of the row's values fit, otherwise bigint.

    A shuffle uses eight bytes per column regardless of type, but stores array elements at their native width.
    """
    packed_df = rows.withColumn("_wide", F.array(*columns).cast("array<bigint>")).drop(
        *columns
    )
    wide_array = F.col("_wide")
    min_value = F.zeroifnull(F.array_min(wide_array))
    max_value = F.zeroifnull(F.array_max(wide_array))
    fits_smallint = (min_value >= -_SMALLINT_MAX) & (max_value <= _SMALLINT_MAX)
    return packed_df.withColumns(
        {
            "_narrow": F.when(fits_smallint, wide_array.cast("array<smallint>")),
            "_wide": F.when(~fits_smallint, wide_array),
        }
    )


def _unpack_integers(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    values = {
        name: F.coalesce(F.get("_narrow", index), F.get("_wide", index))
        for index, name in enumerate(columns)
    }
    return rows.withColumns(values).drop("_narrow", "_wide")


def _get_key_columns(rows: DataFrame, aggregations: Aggregations) -> list[str]:
    return [name for name in rows.columns if name not in aggregations]


def _aggregate_by_key(rows: DataFrame, aggregations: Aggregations) -> DataFrame:
    return rows.groupBy(*_get_key_columns(rows, aggregations)).agg(
        *[agg_func(name).alias(name) for name, agg_func in aggregations.items()]
    )
