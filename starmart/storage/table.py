"""Parquet tables with atomic commits, used for merges, streaming sinks and quarantined rows.

Spark's own overwrite deletes the old files before the new ones are complete. Here each write goes to
a new directory and is committed by a journal entry listing the directories that make up the table::

    <location>/data/write=w3f.../year=2011/part-....parquet
    <location>/_journal/0000000002.json

Interrupted writes are never visible, and running queries can still read their files. Nothing is deleted:
:meth:`Table.unused_folders` lists what a retention job can remove. Concurrent writers are not supported.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.storage.files import HadoopFileSystem
from starmart.storage.journal import Journal
from starmart.storage.plain import repartition_for_write

Partition = tuple[int | str, ...]

BY_YEAR = ("year",)
BY_MONTH = ("year", "month")
CALENDAR_PARTITIONS = {"month": BY_MONTH, "year": BY_YEAR}


def folders_by(calendar: str) -> tuple[str, ...]:
    """Return the partition columns for ``month`` or ``year`` granularity."""
    if calendar not in CALENDAR_PARTITIONS:
        raise ValueError(
            f"unknown calendar {calendar!r}; choose from {', '.join(CALENDAR_PARTITIONS)}"
        )
    return CALENDAR_PARTITIONS[calendar]


class IdempotencyKey(NamedTuple):
    """Identifies a change so it is applied only once. Covers all of ``sender``'s changes up to ``number``."""

    sender: str
    number: int = 0


class StagedChange(NamedTuple):
    """A change whose files are fully written but not yet visible to readers."""

    journal: Journal
    version: int
    state: dict[str, Any]

    def publish(self) -> None:
        """Commit the change. Raises ``FileExistsError`` if the table has been modified since staging."""
        self.journal.record(self.version, self.state)


class TableNotFoundError(LookupError):
    """The table has not been written yet, or its only write did not finish."""


class Table:
    """A table at ``location``. An existing table keeps the ``partition_by`` it was created with.

    A single partition column is assumed to have low cardinality, so each task writes to every partition. With
    more columns, rows are shuffled first, which coalesces a small partition into one file and splits a
    large one across many tasks. Files are sorted by ``sort_by`` to enable data skipping.
    A change is skipped if its idempotency keys have already been committed.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.location = location.rstrip("/")
        self._data = f"{self.location}/data"
        self._sort_by = sort_by
        self._files = HadoopFileSystem(spark, location)
        self._journal = Journal(spark, f"{self.location}/_journal")
        self.partition_by = tuple(
            self._journal.latest()[1].get("partition_by", partition_by)
        )
        self._rebalance = len(self.partition_by) > 1

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.version() > 0

    def version(self) -> int:
        """Return the number of commits so far."""
        return self._journal.latest()[0]

    def receipts(self) -> dict[str, int]:
        """Return the latest committed sequence number for each sender."""
        return self._journal.latest()[1].get("receipts", {})

    def has_applied(self, *idempotency_keys: IdempotencyKey) -> bool:
        """Return whether all the given idempotency keys are committed, or False if none are given."""
        committed = self.receipts()
        return bool(idempotency_keys) and all(
            committed.get(sender, -1) >= number for sender, number in idempotency_keys
        )

    def folders(self) -> list[str]:
        """Return the data directories of the current version, for non-Spark readers."""
        return [
            f"{self._data}/{folder}"
            for folder in self._journal.latest()[1].get("folders", [])
        ]

    def unused_folders(self) -> list[str]:
        """Return directories left by replaced or uncommitted writes. Call only while no write is in progress."""
        active_leaves = set(self._leaves(self._journal.latest()[1].get("folders", [])))
        all_leaves = self._leaves(self._files.names(self._data))
        return [
            f"{self._data}/{leaf}" for leaf in all_leaves if leaf not in active_leaves
        ]

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the current version, optionally filtered to the given partitions."""
        _, state = self._journal.latest()
        if not state:
            raise TableNotFoundError(f"no table has been written at {self.location}")
        schema = StructType.fromJson(state["schema"])
        reader = self.spark.read.format("parquet").options(basePath=self._data)
        df = reader.schema(schema).load(
            [f"{self._data}/{folder}" for folder in state["folders"]]
        )
        if partitions is not None:
            requested_keys = ["/".join(map(str, values)) for values in partitions]
            partition_key = F.concat_ws(
                "/", *[F.col(name).cast("string") for name in self.partition_by]
            )
            df = df.filter(partition_key.isin(requested_keys))
        return df.select(*schema.names)

    def partitions_of(self, df: DataFrame) -> list[Partition]:
        """Collect the distinct partition values in ``df``. The partitioning schemes keep this list small."""
        if not self.partition_by:
            return [()]
        return [
            tuple(row) for row in df.select(*self.partition_by).distinct().collect()
        ]

    def overwrite(self, df: DataFrame, *idempotency_keys: IdempotencyKey) -> None:
        """Overwrite the whole table with ``df``."""
        self._change(self._dealt(df), None, idempotency_keys)

    def draft(self, df: DataFrame) -> StagedChange:
        """Stage an :meth:`overwrite` by writing its files. The caller decides whether and when to commit it."""
        return self._draft(self._dealt(df), None, ())

    def append(
        self, df: DataFrame, *idempotency_keys: IdempotencyKey, dealt: bool = False
    ) -> None:
        """Append ``df`` without rewriting files. Set ``dealt`` to skip the shuffle if it is already partitioned."""
        self._change(df if dealt else self._dealt(df), (), idempotency_keys)

    def replace(
        self,
        partitions: Collection[Partition],
        df: DataFrame,
        *idempotency_keys: IdempotencyKey,
        carried_over: DataFrame | None = None,
    ) -> None:
        """Atomically drop ``partitions`` and append ``df``, which may also have rows for other partitions.

        ``carried_over`` holds existing rows to retain. They are already partitioned, so they are not shuffled.
        """
        partitioned_df = self._dealt(df)
        self._change(
            (
                partitioned_df
                if carried_over is None
                else partitioned_df.unionByName(carried_over)
            ),
            partitions,
            idempotency_keys,
        )

    def compact(self) -> None:
        """Compact the small files left by appends into a few large ones. Idempotency keys are preserved."""
        df = self.read()
        self.overwrite(
            df if self._rebalance else df.hint("rebalance", *self.partition_by)
        )

    def _dealt(self, df: DataFrame) -> DataFrame:
        return repartition_for_write(df, self.partition_by) if self._rebalance else df

    def _change(
        self,
        df: DataFrame,
        replaced_partitions: Collection[Partition] | None,
        idempotency_keys: Sequence[IdempotencyKey],
    ) -> None:
        if not self.has_applied(*idempotency_keys):
            self._draft(df, replaced_partitions, idempotency_keys).publish()

    def _draft(
        self,
        df: DataFrame,
        replaced_partitions: Collection[Partition] | None,
        idempotency_keys: Sequence[IdempotencyKey],
    ) -> StagedChange:
        version, state = self._journal.latest()
        retained_folders = []
        if state and replaced_partitions is not None:
            retained_folders = (
                self._without(state["folders"], replaced_partitions)
                if replaced_partitions
                else state["folders"]
            )
            self._require_columns(df, StructType.fromJson(state["schema"]))
        new_state = {
            "schema": df.schema.jsonValue(),
            "partition_by": self.partition_by,
            "folders": [*retained_folders, self._write(df)],
            "receipts": state.get("receipts", {}) | dict(idempotency_keys),
        }
        return StagedChange(self._journal, version + 1, new_state)

    def _require_columns(self, df: DataFrame, table_schema: StructType) -> None:
        if dict(df.dtypes) != {
            field.name: field.dataType.simpleString() for field in table_schema
        }:
            raise ValueError(
                f"{self.location} holds {table_schema.simpleString()}, not {df.schema.simpleString()}"
            )

    def _write(self, df: DataFrame) -> str:
        folder = f"write=w{uuid.uuid4().hex}"
        df = (
            df.sortWithinPartitions(*self.partition_by, *self._sort_by)
            if self._sort_by
            else df
        )
        df.write.partitionBy(*self.partition_by).parquet(f"{self._data}/{folder}")
        return folder

    def _leaves(self, folders: Sequence[str]) -> list[str]:
        """Return the leaf partition directories at or below ``folders``."""
        leaves = []
        for folder in folders:
            is_leaf = folder.count("/") == len(self.partition_by)
            children = [] if is_leaf else self._files.names(f"{self._data}/{folder}")
            leaves += (
                self._leaves([f"{folder}/{name}" for name in children])
                if children
                else [folder]
            )
        return leaves

    def _without(
        self, folders: Sequence[str], partitions: Collection[Partition]
    ) -> list[str]:
        """Return the leaf directories of ``folders``, excluding the given partitions."""
        excluded_paths = {
            "/".join(map("{}={}".format, self.partition_by, values))
            for values in partitions
        }
        return [
            leaf
            for leaf in self._leaves(folders)
            if leaf.partition("/")[2] not in excluded_paths
        ]
