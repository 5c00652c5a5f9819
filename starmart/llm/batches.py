"""Helpers for running NumPy code in Spark tasks on Arrow batch slices small enough to fit in the CPU cache."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from importlib import resources
from importlib.resources.abc import Traversable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.storage.files import HadoopFileSystem
from starmart.storage.scratch import get_named_lock, new_scratch_path

SLICE_ROWS = 1024
_SLICE_BYTES = 2**20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_LIBRARY_NAME = "starmart"
_applications_with_library: set[str] = set()


def set_default_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few slices unless already configured, since copies of each batch are held off-heap."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, str(4 * _SLICE_BYTES))


def slices(texts: pa.Array, slice_bytes: int = _SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row ranges with at most ``slice_bytes`` of text. An oversized text gets its own range."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    start = 0
    while start < len(end_offsets):
        max_stop = int(
            np.searchsorted(
                end_offsets,
                (end_offsets[start - 1] if start else 0) + slice_bytes,
                side="right",
            )
        )
        stop = min(max(max_stop, start + 1), start + SLICE_ROWS)
        yield slice(start, stop)
        start = stop


def make_arrow_udf(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    return_type: str,
    slice_bytes: int = _SLICE_BYTES,
) -> Callable[..., Column]:
    """Wrap ``func`` as an Arrow UDF. It takes a text array plus any other arrays and returns one value per row."""
    ship_library(spark)

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(*(c[rows] for c in columns))
                for rows in slices(columns[0], slice_bytes)
            ]
        )

    return F.arrow_udf(apply_in_slices, return_type)


def slice_batches(
    batches: Iterator[pa.RecordBatch], slice_bytes: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split each batch into :func:`slices` based on its ``text`` column."""
    for batch in batches:
        for row_slice in slices(batch["text"], slice_bytes):
            yield batch[row_slice]
        # Workers are reused across tasks, and Arrow would otherwise retain its peak allocation indefinitely.
        pa.default_memory_pool().release_unused()


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    slice_bytes: int = _SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each slice of a DataFrame with a ``text`` column. It may return any number of rows."""
    return map_batches(
        df, lambda batches: map(func, slice_batches(batches, slice_bytes)), schema
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Ship this library to the executors, then apply ``func`` with ``mapInArrow``."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield rows as tuples of Python values, converting up to ``SLICE_ROWS`` rows at a time."""
    for batch in batches:
        for start in range(0, len(batch), SLICE_ROWS):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, SLICE_ROWS).columns
                )
            )


def ship_library(spark: SparkSession) -> None:
    """Ship this library to the executors once per application, so it does not have to be installed on them."""
    sc = spark.sparkContext
    with get_named_lock("library"):
        if sc.applicationId in _applications_with_library:
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for name, source in _iter_source_files(
                resources.files(_LIBRARY_NAME), _LIBRARY_NAME
            ):
                archive.writestr(name, source)
        path = f"{new_scratch_path(spark, _LIBRARY_NAME)}.zip"
        fs = HadoopFileSystem(spark, path)
        fs.write_bytes(path, zip_buffer.getvalue())
        sc.addPyFile(fs.qualified(path))
        _applications_with_library.add(sc.applicationId)


def _iter_source_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
