"""Storage layer for the warehouse tables."""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starmart.operators.joins import broadcast_if_small
from starmart.storage.files import HadoopFileSystem
from starmart.storage.plain import overwrite_table
from starmart.storage.scratch import get_parquet_compression_options
from starmart.storage.table import BY_MONTH, TableNotFoundError

# In load order: dim_weather depends on dim_regions, and the fact table depends on every dimension.
TABLES = (
    "dim_regions",
    "dim_weather",
    "dim_road",
    "dim_directions",
    "dim_time",
    "fact",
)

DIMENSION_IDS = {
    "dim_regions": "region_auth_id",
    "dim_weather": "weather_id",
    "dim_road": "road_id",
    "dim_directions": "direction_id",
    "dim_time": "timestamp_id",
}

# Schema inference triggers a Spark job for these formats, so the schema is recorded at load time.
_FILE_FORMATS = ("parquet", "orc", "json", "csv")


class StarSchema(ABC):
    """Storage-independent read interface to the six star schema tables, used by analyses and audits."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    @abstractmethod
    def read(self, name: str) -> DataFrame:
        """Read one of :data:`TABLES`."""

    def lookup(self, name: str) -> DataFrame:
        """Read a dimension for a join, with a broadcast hint if its files are small."""
        return broadcast_if_small(self.read(name))

    def publish_views(self) -> None:
        """Register each table as a temporary view of the same name for ``spark.sql``."""
        for name in TABLES:
            self.read(name).createOrReplaceTempView(name)


class ExternalTables(StarSchema):
    """Tables at ``<location>/<table>`` from any writer, read by format alone without load metadata."""

    def __init__(
        self, spark: SparkSession, location: str, table_format: str = "parquet"
    ):
        super().__init__(spark, location)
        self._format = table_format

    def read(self, name: str) -> DataFrame:
        return self.spark.read.format(self._format).load(f"{self.location}/{name}")


class Warehouse(StarSchema):
    """Tables loaded by this library, stored as plain ``<location>/<table>`` directories that any Spark job can read.

    A small marker file tracks completed loads, so an interrupted build can be resumed and partially loaded tables
    are never read. ``table_format`` is passed to Spark's writer: ``parquet``, ``orc``, or ``delta`` with its connector.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        table_format: str = "parquet",
        fact_layout: Sequence[str] = BY_MONTH,
    ):
        super().__init__(spark, location)
        self._format = table_format
        self._fact_layout = fact_layout
        self._files = HadoopFileSystem(spark, location)
        self._marker = f"{self.location}/_loads.json"

    def has(self, name: str) -> bool:
        """Return whether the table is fully loaded and has no incomplete revision."""
        metadata = self._loads().get(name)
        return metadata is not None and not metadata.get("revising")

    def read(self, name: str) -> DataFrame:
        if not self.has(name):
            raise TableNotFoundError(f"no table {name} is loaded at {self.location}")
        metadata = self._loads()[name]
        reader = self.spark.read.format(metadata["format"])
        if metadata["format"] in _FILE_FORMATS:
            reader = reader.schema(StructType.fromJson(metadata["schema"]))
        return reader.load(f"{self.location}/{name}")

    @contextmanager
    def loading(self, name: str, df: DataFrame) -> Iterator[None]:
        """Overwrite a table, and mark it as loaded when the ``with`` block exits without an error.

        Fact rows are written without a shuffle, so they should already be partitioned by month, as in ``fact_rows``.
        """
        self.withdraw(name)
        partition_columns = self._fact_layout if name == "fact" else ()
        self._refresh(name, df, self._format, partition_columns)
        yield
        metadata = {
            "format": self._format,
            "layout": partition_columns,
            "schema": df.schema.jsonValue(),
        }
        self._record(self._loads() | {name: metadata})

    def write(self, name: str, df: DataFrame) -> None:
        """Overwrite a table and mark it as loaded."""
        with self.loading(name, df):
            pass

    def stored_layout(self) -> Sequence[str]:
        """Return the partition columns that the fact table was loaded with."""
        return self._loads().get("fact", {}).get("layout", self._fact_layout)

    def revision(self) -> int | None:
        """Return the number of the last completed :meth:`revise`, or None if a table was since loaded or invalidated."""
        loads = self._loads()
        revisions = {loads.get(name, {}).get("revision") for name in TABLES}
        return revisions.pop() if len(revisions) == 1 else None

    def revise(self, revision: int, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite the given dimensions and only the affected fact partitions, keeping each table's format.

        The tables cannot be read until all are written. Rerun an interrupted revision to complete it.
        """
        loads = self._loads()
        self._record(
            {
                name: metadata | {"revising": name in tables}
                for name, metadata in loads.items()
            }
        )
        for name, df in tables.items():
            partition_columns = self.stored_layout() if name == "fact" else ()
            self._refresh(
                name,
                df,
                loads[name]["format"],
                partition_columns,
                keep_other_folders=True,
            )
        self._record(
            {
                name: metadata | {"revising": False, "revision": revision}
                for name, metadata in loads.items()
            }
        )

    def withdraw(self, *names: str) -> None:
        """Invalidate the given tables so that they cannot be read until they are reloaded."""
        self._record(
            {
                name: metadata
                for name, metadata in self._loads().items()
                if name not in names
            }
        )

    def clear(self, names: Sequence[str] = TABLES) -> None:
        """Invalidate and truncate the given tables, so that stale and newly loaded tables never coexist."""
        self.withdraw(*names)
        for name in names:
            if self._files.names(f"{self.location}/{name}"):
                overwrite_table(self.spark.range(0), self.location, name, self._format)

    def _refresh(
        self,
        name: str,
        df: DataFrame,
        table_format: str,
        partition_columns: Sequence[str],
        keep_other_folders: bool = False,
    ) -> None:
        options = (
            get_parquet_compression_options(self.spark)
            if table_format == "parquet"
            else {}
        )
        overwrite_table(
            df,
            self.location,
            name,
            table_format,
            partition_columns,
            keep_other_folders,
            dealt=True,
            **options,
        )

    def _loads(self) -> dict[str, dict]:
        """Read the load metadata. A marker file that is missing, or left empty by a crash, means no completed loads."""
        return json.loads(
            self._files.exists(self._marker)
            and self._files.read_text(self._marker)
            or "{}"
        )

    def _record(self, loads: dict[str, dict]) -> None:
        if loads != self._loads():
            self._files.write_text(self._marker, json.dumps(loads), replace=True)
