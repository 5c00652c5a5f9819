"""Full-refresh tables, stored as plain directories that any Spark job or external tool can read."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from starmart.storage.files import HadoopFileSystem

# High enough to make hash collisions between partitions rare. AQE then coalesces small buckets and splits large ones.
_WRITE_BUCKETS = 997


def repartition_for_write(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance rows before a partitioned write, so small partitions get one file and large ones span many tasks."""
    return rows.hint("rebalance", _WRITE_BUCKETS, *partition_by)


def overwrite_table(
    rows: DataFrame,
    location: str,
    name: str,
    table_format: str = "parquet",
    by: Sequence[str] = (),
    keep_other_folders: bool = False,
    dealt: bool = False,
    **options: str,
) -> str:
    """Overwrite the table at ``<location>/<name>`` with ``rows`` and return its path.

    Other paths under ``location`` are untouched. Raises ``FileExistsError`` if the target contains non-table files.
    With ``keep_other_folders``, dynamic partition overwrite preserves existing partitions absent from ``rows``.
    Set ``dealt`` to skip the shuffle when ``rows`` is already partitioned on the ``by`` columns.
    """
    spark = rows.sparkSession
    path = f"{location}/{name}"
    fs = HadoopFileSystem(spark, path)
    if unexpected := [
        entry
        for entry in fs.names(path)
        if not entry.startswith("part-") and "=" not in entry
    ]:
        raise FileExistsError(
            f"{path} holds {unexpected[0]}, which is no part of a table"
        )
    is_dynamic = keep_other_folders and any("=" in entry for entry in fs.names(path))
    overwrite_options = {
        "partitionOverwriteMode": "dynamic" if is_dynamic else "static",
        "overwriteSchema": not is_dynamic,
    }
    write_options = {
        "format": table_format,
        "mode": "overwrite",
        **overwrite_options,
        **options,
    }
    (repartition_for_write(rows, by) if by and not dealt else rows).write.partitionBy(
        *by
    ).save(path, **write_options)
    if by and not fs.names(path):
        # An empty partitioned write produces no data files, so write an unpartitioned one to preserve the schema.
        spark.createDataFrame([], rows.schema).write.save(path, **write_options)
    return path
