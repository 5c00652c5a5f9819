"""Replay archived rows through a streaming job to backfill its table or test checkpoint recovery."""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql.streaming import DataStreamWriter

from starmart.sources.archive import SCHEMAS, Archive
from starmart.storage.files import HadoopFileSystem
from starmart.streaming.feeds import read_inbox
from starmart.streaming.sinks import run_available_now

_MIN_FILES = 8
_MAX_FILES_BEFORE_STOP = 1000


def replay(
    archive: Archive,
    build_writer: Callable[..., DataStreamWriter],
    *table_names: str,
    batches: int = 2,
) -> None:
    """Stream the given archive tables through a job. ``build_writer`` takes one stream per table.

    The first run processes one batch of files and stops. The second resumes from the checkpoint, sees all files,
    and must skip those already processed. A batch of historical rows touches most partitions of a
    merge target, so a few large ``batches`` are cheapest.
    """
    if batches < 2:
        raise ValueError("a replay needs a batch before its stop and one after it")
    spark = archive.spark
    initial_streams, resumed_streams = [], []
    for table_name in table_names:
        folder = archive.part_files(table_name, at_least=max(batches, _MIN_FILES))
        file_names = HadoopFileSystem(spark, folder).names(folder)
        initial_files = file_names[
            : min(math.ceil(len(file_names) / batches), _MAX_FILES_BEFORE_STOP)
        ]
        files_per_batch = max(
            1, math.ceil((len(file_names) - len(initial_files)) / (batches - 1))
        )
        read_stream = partial(read_inbox, spark, folder, SCHEMAS[table_name], "parquet")
        initial_streams.append(
            read_stream("{" + ",".join(initial_files) + "}", len(initial_files))
        )
        resumed_streams.append(read_stream("*", files_per_batch))
    run_available_now(build_writer(*initial_streams))
    run_available_now(build_writer(*resumed_streams))
