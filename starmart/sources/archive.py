"""Archive of all raw inputs, stored unmodified as Parquet tables in one directory."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import schemas
from starmart.session import run_concurrently
from starmart.sources import folder
from starmart.sources.areas import build_area_hierarchy
from starmart.sources.weather import sound_reports
from starmart.storage.files import HadoopFileSystem
from starmart.storage.scratch import get_named_lock, get_scratch_root

SCHEMAS = {
    "traffic_counts": schemas.TRAFFIC_COUNTS,
    "weather_lines": schemas.WEATHER_LINES,
    "landing_lines": schemas.LANDING_LINES,
    "local_authorities": schemas.LOCAL_AUTHORITIES,
    "traffic_regions": schemas.TRAFFIC_REGIONS,
    "counter_hours": schemas.COUNTER_HOURS,
}

# Maps each warehouse input table to its source file pattern and columns.
_SOURCE_FILES = {
    "traffic_counts": (folder.COUNT_FILES, schemas.COUNT_FILE_COLUMNS),
    "weather_lines": (folder.WEATHER_FILE, ["line_text"]),
    "local_authorities": (folder.AUTHORITY_FILES, schemas.LOCAL_AUTHORITIES.names),
    "traffic_regions": (folder.REGION_FILES, schemas.TRAFFIC_REGIONS.names),
}
WAREHOUSE_INPUTS = tuple(_SOURCE_FILES)

# Spark's minimum input split size, and the smallest input that justifies a separate task.
_MIN_SPLIT_BYTES = 4 * 2**20
_MIN_BYTES_PER_TASK = 2**18

# Uncompressed text would be ten times the size of the Parquet table. Spark decompresses it transparently.
_COMPRESSION = {"compression": "gzip", "zlib.compress.level": "FOUR"}

# Gzip and multiline files are not splittable, so cap each file at one split's worth of rows.
_ROWS_PER_SOURCE_FILE = 1_500_000


@dataclass(frozen=True)
class Archive:
    """Reader for the tables in :data:`SCHEMAS`, stored at ``<location>/<name>.parquet``."""

    spark: SparkSession
    location: str

    def exists(self) -> bool:
        """Return whether any archive table exists."""
        return any(
            map(
                HadoopFileSystem(self.spark, self.location).exists,
                map(self._path, SCHEMAS),
            )
        )

    def counts(self) -> DataFrame:
        """Read the raw count rows with their delivery dates."""
        return self._read("traffic_counts")

    def weather_lines(self) -> DataFrame:
        """Read the raw weather lines with their IDs and delivery dates."""
        return self._spread("weather_lines")

    def deliveries(self, predicate: Column) -> tuple[DataFrame, DataFrame]:
        """Return the count rows and weather lines matching a predicate on ``delivered_on``."""
        return self.counts().filter(predicate), self.weather_lines().filter(predicate)

    def landing_lines(self) -> DataFrame:
        """Read the unparsed count file lines."""
        return self._spread("landing_lines")

    def counter_hours(self) -> DataFrame:
        """Read the hourly records from the continuous automatic counters."""
        return self._read("counter_hours")

    def authorities(self) -> DataFrame:
        """Read the local authority lookup table."""
        return self._read("local_authorities")

    def regions(self) -> DataFrame:
        """Read the region lookup table."""
        return self._read("traffic_regions")

    def areas(self) -> DataFrame:
        """Return each authority joined to its region."""
        return build_area_hierarchy(self.authorities(), self.regions())

    def reports(self) -> DataFrame:
        """Return the valid weather reports."""
        return sound_reports(self.weather_lines())

    def size(self, name: str) -> int:
        """Return a table's stored size in bytes."""
        return HadoopFileSystem(self.spark, self.location).size(self._path(name))

    def workspace(self, *names: str) -> str:
        """Return this application's scratch path for data derived from these tables, keyed by their file metadata."""
        fs = HadoopFileSystem(self.spark, self.location)
        file_stats = [
            (path, fs.size(path), fs.modified_at(path))
            for path in map(self._path, names)
        ]
        return f"{get_scratch_root(self.spark)}/archive-{hashlib.sha256(repr(file_stats).encode()).hexdigest()[:16]}"

    def source_folder(
        self, *names: str, delivered_before: date | None = None
    ) -> folder.SourceFolder:
        """Restore the named tables (default: all warehouse inputs) to their original CSV and text formats.

        Each table is restored on first use in this application, with its values unchanged.
        """
        location = (
            f"{self.workspace(*WAREHOUSE_INPUTS)}/source-{delivered_before or 'all'}"
        )
        restore = partial(self._restore, location, delivered_before)
        for future in run_concurrently(self.spark, restore, names or WAREHOUSE_INPUTS):
            future.result()
        return folder.RestoredFolder(self.spark, location)

    def part_files(self, name: str, at_least: int) -> str:
        """Return a directory of the table's Parquet files, splitting it once if it has fewer than ``at_least``."""
        path = self._path(name)
        if len(HadoopFileSystem(self.spark, path).names(path)) >= max(at_least, 2):
            return path
        location = f"{self.workspace(name)}/parts-{at_least}"
        with get_named_lock(location):
            if not self._is_complete(location):
                num_files = max(
                    at_least, 2 * self.spark.sparkContext.defaultParallelism
                )
                rows_per_file = self._read(name).count() // num_files + 1
                self._spread(name).write.mode("overwrite").option(
                    "maxRecordsPerFile", rows_per_file
                ).parquet(location)
        return location

    def _restore(self, location: str, delivered_before: date | None, name: str) -> None:
        pattern, columns = _SOURCE_FILES[name]
        path = f"{location}/{pattern.replace('*', '')}"
        with get_named_lock(path):
            if self._is_complete(path):
                return
            df = self._spread(name)
            if delivered_before and "delivered_on" in df.columns:
                df = df.filter(F.col("delivered_on") < delivered_before)
            writer = df.select(*columns).write.mode("overwrite")
            writer = writer.options(
                **_COMPRESSION, maxRecordsPerFile=_ROWS_PER_SOURCE_FILE
            )
            if pattern == folder.WEATHER_FILE:
                writer.text(path)
            else:
                writer.options(**folder.WRITTEN_CSV_DIALECT).csv(path)

    def _is_complete(self, output_path: str) -> bool:
        return HadoopFileSystem(self.spark, output_path).exists(
            f"{output_path}/_SUCCESS"
        )

    def _path(self, name: str) -> str:
        return f"{self.location}/{name}.parquet"

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))

    def _spread(self, name: str) -> DataFrame:
        """Read a table for expensive per-row work, repartitioning if it is too small to give each core a split."""
        df, size_bytes = self._read(name), self.size(name)
        num_partitions = min(
            self.spark.sparkContext.defaultParallelism,
            size_bytes // _MIN_BYTES_PER_TASK,
        )
        if num_partitions <= max(2 * size_bytes / _MIN_SPLIT_BYTES, 1):
            return df
        # Hashing the row index distributes duplicates too, and avoids the sort round-robin needs to be deterministic.
        return (
            df.withColumn("_row", F.col("_metadata.row_index"))
            .repartition(num_partitions, "_row")
            .drop("_row")
        )
