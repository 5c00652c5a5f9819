"""Intermediate results stored in the cluster's shared checkpoint directory, so they survive executor loss."""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starmart.storage.files import HadoopFileSystem

# Scratch roots, keyed by (application ID, checkpoint directory).
_roots: dict[tuple[str, str], str] = {}
_locks: dict[str, threading.Lock] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope folder", default=None)


def get_named_lock(name: str) -> threading.Lock:
    """Return the lock for ``name``, used to guard initialization of an application-wide resource."""
    return _locks.setdefault(name, threading.Lock())


def get_scratch_root(spark: SparkSession) -> str:
    """This application's own folder below ``spark.checkpoint.dir``; it lasts as long as the application."""
    with get_named_lock("scratch root"):
        checkpoint_dir = _get_checkpoint_dir(spark)
        cache_key = (spark.sparkContext.applicationId, checkpoint_dir)
        if cache_key not in _roots:
            _roots[cache_key] = HadoopFileSystem(
                spark, checkpoint_dir
            ).make_temporary_folder(checkpoint_dir.rstrip("/"), "starmart-")
        return _roots[cache_key]


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local mode falls back to the temp directory, which executors don't share."""
    sc = spark.sparkContext
    if (
        configured_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return configured_dir
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"file:{os.path.realpath(tempfile.gettempdir())}"


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def get_parquet_compression_options(spark: SparkSession) -> dict[str, str]:
    """Return writer options for input-sized tables: Zstandard, unless the session configures a codec."""
    return {
        "compression": spark.conf.get("spark.sql.parquet.compression.codec", "zstd")
    }


def materialize(rows: DataFrame, purpose: str, **options: str) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, so a plan that reuses them computes them only once.

    Later scans still prune columns, and the optimizer sees the actual size instead of an estimate. The files are kept
    until the enclosing :func:`scratch_scope` exits, or else the application. ``options`` are passed to the writer.
    """
    return _materialize_to_parquet(
        _scope_folder.get() or get_scratch_root(rows.sparkSession),
        rows,
        purpose,
        **options,
    )


def _materialize_to_parquet(
    parent: str, rows: DataFrame, purpose: str, **options: str
) -> DataFrame:
    path = f"{parent}/{purpose}-{uuid.uuid4().hex}"
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _temporary_scratch_folder(spark: SparkSession) -> AbstractContextManager[str]:
    root = get_scratch_root(spark)
    return HadoopFileSystem(spark, root).temporary_folder(root, "interim-")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete everything this thread materialized in the block. Results must be written out before then."""
    with _temporary_scratch_folder(spark) as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


@contextmanager
def interim_tables(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """Yield a function like :func:`materialize` whose files are deleted when the block exits."""
    with _temporary_scratch_folder(spark) as folder:
        yield partial(_materialize_to_parquet, folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within the block. They must be deterministic, since lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
