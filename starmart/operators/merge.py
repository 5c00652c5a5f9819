"""Merge new rows into a table, reading and writing only the affected partitions."""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import broadcast_if_fits
from starmart.operators.shares import WritePartitioner
from starmart.storage.scratch import cached
from starmart.storage.table import IdempotencyKey, Table

# A bitmap with this many 64-bit words fits the default broadcast limit regardless of batch size.
_BITMAP_WORDS = 2**21


@dataclass(frozen=True)
class Reducer:
    """Combines rows with the same ``keys``. Reducing incrementally must give the same result as reducing at once."""

    keys: Sequence[str]
    reduce: Callable[[DataFrame], DataFrame]

    def __call__(self, rows: DataFrame) -> DataFrame:
        return self.reduce(rows)


def make_reducer(
    keys: Sequence[str], aggregations: Mapping[str, Callable[[str], Column]]
) -> Reducer:
    """Build a reducer that returns one row per key, using each column's aggregate function, such as ``F.sum``."""
    return Reducer(
        keys,
        lambda rows: rows.groupBy(*keys).agg(
            *[fn(name).alias(name) for name, fn in aggregations.items()]
        ),
    )


def merge(
    table: Table, rows: DataFrame, reducer: Reducer, *idempotency_keys: IdempotencyKey
) -> None:
    """Upsert ``rows`` into the table using ``reducer``, creating the table if needed.

    Only existing rows with a changed key are reduced; other rows in their partitions are copied unchanged.
    Idempotency keys are committed with the data, so a repeated or retried merge is applied only once.
    Reducers that only take minima and maxima are already idempotent and do not need one.
    """
    if table.has_applied(*idempotency_keys):
        return
    if not table.exists():
        table.overwrite(reducer(rows), *idempotency_keys)
        return
    with cached(reducer(rows)) as updates_df:
        partitions = table.partitions_of(updates_df)
        existing_df = table.read(partitions)
        changed_keys_df = broadcast_if_fits(
            updates_df.select(F.xxhash64(*reducer.keys).alias("_key"))
        )
        is_changed = F.xxhash64(*reducer.keys) == F.col("_key")
        merged_df = reducer(
            existing_df.join(changed_keys_df, is_changed, "left_semi").unionByName(
                updates_df
            )
        )
        table.replace(
            partitions,
            merged_df,
            *idempotency_keys,
            carried_over=existing_df.join(changed_keys_df, is_changed, "left_anti"),
        )


def null_safe_anti_join(
    rows: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose keys are not in ``existing_df``, treating nulls as equal."""
    join_conditions = [
        F.col(f"new.{key}").eqNullSafe(F.col(f"known.{key}")) for key in keys
    ]
    return rows.alias("new").join(
        existing_df.alias("known"), join_conditions, "left_anti"
    )


def append_new_rows(table: Table, rows: DataFrame, look_under: Sequence[str]) -> None:
    """Append the distinct rows that are not already in the table. Idempotent; ``rows`` is read several times.

    Only existing rows that may match a new row on the ``look_under`` columns are shuffled. The last column's range
    in each partition is pushed down to the scan, so a table sorted by that column is only partially read.
    A single shuffle then deduplicates within the batch and against existing rows, and partitions the result for writing.
    """

    def deduplicate_and_append(flagged_df: DataFrame) -> None:
        deduped_df = WritePartitioner(
            flagged_df, table.partition_by, look_under
        ).folded({"_is_stored": F.bool_or})
        table.append(
            deduped_df.filter(~F.col("_is_stored")).drop("_is_stored"), dealt=True
        )

    incoming_df = rows.withColumn("_is_stored", F.lit(False))
    if not table.exists():
        deduplicate_and_append(incoming_df)
        return
    key_hash = F.xxhash64(*look_under)
    sort_col = F.col(look_under[-1])
    keys_df = rows.select(
        *table.partition_by, sort_col.alias("_at"), key_hash.alias("_heading")
    )
    with cached(keys_df.distinct()) as hashes_df:
        ranges = (
            hashes_df.groupBy(*table.partition_by)
            .agg(F.min("_at"), F.max("_at"))
            .collect()
        )
        in_range = reduce(
            operator.or_,
            [sort_col.between(*row[-2:]) for row in ranges],
            sort_col.isNull(),
        )
        existing_df = (
            table.read([row[:-2] for row in ranges])
            .filter(in_range)
            .withColumn("_heading", key_hash)
        )
        candidates_df = _filter_by_hash_bitmap(existing_df, hashes_df).select(
            *rows.columns, F.lit(True).alias("_is_stored")
        )
        deduplicate_and_append(incoming_df.unionByName(candidates_df))


def _filter_by_hash_bitmap(rows: DataFrame, hashes_df: DataFrame) -> DataFrame:
    """Return all rows whose ``_heading`` hash is in ``hashes_df``, plus a few false positives from bit collisions."""
    word = F.pmod(F.shiftright("_heading", 6), F.lit(_BITMAP_WORDS))
    bit = F.pmod("_heading", F.lit(64)).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)
    bitmap_df = hashes_df.groupBy(word.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    return rows.join(
        broadcast_if_fits(bitmap_df),
        [word == F.col("_word"), F.bit_get("_bits", bit) == 1],
        "left_semi",
    )
