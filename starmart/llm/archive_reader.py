"""Read WARC records from ZIP packages (WACZ) by byte range, without extracting the packages.

:func:`read_index` lists record locations, and :func:`read_records` fetches the records for any subset of them.
Filtering the index first avoids reading unneeded records, and a large package can be split across many tasks.
A corrupt package fails the job with an error naming the package, rather than silently dropping records.
"""

from __future__ import annotations

import itertools
import operator
import posixpath
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from starmart.llm import stores, warc, zip_directory
from starmart.llm.archive_writer import MANIFEST, MANIFEST_SCHEMA
from starmart.llm.batches import SLICE_ROWS, map_batches, iter_rows
from starmart.llm.zip_directory import CorruptArchiveError
from starmart.storage.files import HadoopFileSystem

INDEX_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("package", "member", "url", "timestamp", "mime"), pa.string()),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        **dict.fromkeys(
            ("record_id", "record_type", "url", "date", "content_type", "refers_to"),
            pa.string(),
        ),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)

_INDEX_SUFFIXES = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")
# Reading through a gap up to this size is cheaper than issuing another storage request.
_MAX_COALESCE_GAP_BYTES = 2**16


def list_packages(spark: SparkSession, location: str) -> DataFrame:
    """List a directory's ``package`` paths from its manifest, or all ``*.wacz`` files if it has no manifest."""
    fs = HadoopFileSystem(spark, location)
    folder = fs.qualified(location)
    if fs.exists(f"{folder}/{MANIFEST}"):
        manifest_df = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/{MANIFEST}")
        return manifest_df.select(
            F.concat(F.lit(f"{folder}/"), "name").alias("package")
        )
    files_df = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.wacz", recursiveFileLookup=True
    )
    return files_df.select(F.col("path").alias("package"))


def read_index(packages_df: DataFrame) -> DataFrame:
    """Return one :data:`INDEX_SCHEMA` row per indexed record, with ``offset`` relative to the start of the package.

    Package paths are deduplicated, and null paths are ignored.
    """
    paths_df = _dealt(packages_df.select("package").dropna(), "package").distinct()
    return map_batches(
        paths_df, _read_index_batches, from_arrow_schema(INDEX_SCHEMA).toDDL()
    )


def read_records(index_df: DataFrame, range_bytes: int = 2**22) -> DataFrame:
    """Return one :data:`RECORD_SCHEMA` row per index row. Revisit records have a null ``payload``.

    Records that start in the same ``range_bytes`` block of a package are fetched together by one task.
    """
    ranges_df = index_df.select(
        "package",
        F.floor(F.col("offset") / range_bytes).alias("range"),
        "offset",
        "length",
    )
    sorted_df = _dealt(ranges_df, "package", "range").sortWithinPartitions(
        "package", "offset"
    )
    return map_batches(
        sorted_df, _read_record_batches, from_arrow_schema(RECORD_SCHEMA).toDDL()
    )


def _dealt(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by key with an explicit count, so AQE does not coalesce small but expensive partitions."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


@contextmanager
def _open_package(package: str) -> Iterator[pa.NativeFile]:
    try:
        with stores.open_random_access(package) as file:
            yield file
    except CorruptArchiveError as error:
        raise CorruptArchiveError(f"{package}: {error}") from error


def _read_index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (package,) in iter_rows(batches):
        with _open_package(package) as file:
            entries = (
                {**entry, "package": package} for entry in read_index_entries(file)
            )
            while batch_entries := list(itertools.islice(entries, SLICE_ROWS)):
                yield pa.RecordBatch.from_pylist(batch_entries, INDEX_SCHEMA)


def read_index_entries(file: pa.NativeFile) -> Iterator[dict]:
    """Yield a package's index entries, each with its record's byte offset and length within the package."""
    members = zip_directory.members(file)
    archives = {
        posixpath.basename(member.name): (member, member.data_offset(file))
        for member in members
        if member.name.startswith("archive/") and member.method == zip_directory.STORED
    }
    indexes = [
        m
        for m in members
        if m.name.startswith("indexes/") and m.name.endswith(_INDEX_SUFFIXES)
    ]
    if not indexes:
        raise CorruptArchiveError("there is no index")
    for index in indexes:
        chunks = index.chunks(file)
        if index.name.endswith(".gz"):
            chunks = zip_directory.decompress_chunks(chunks, zip_directory.GZIP_FORMAT)
        for entry in filter(None, map(warc.parse_index_line, _iter_lines(chunks))):
            name = posixpath.basename(entry.get("filename", ""))
            if name not in archives:
                raise CorruptArchiveError(
                    f"{name!r} is missing, or compressed so that ranges of it cannot be read"
                )
            member, data_offset = archives[name]
            offset = int(entry.get("offset", -1))
            length = int(entry.get("length", 0))
            if not 0 <= offset < offset + length <= member.stored_bytes:
                raise CorruptArchiveError(f"the index points outside {member.name}")
            yield {
                **entry,
                "member": member.name,
                "offset": data_offset + offset,
                "length": length,
            }


def _iter_lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    partial_line = b""
    for chunk in chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from lines
    yield partial_line


def _read_record_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (package, _), rows in itertools.groupby(
        iter_rows(batches), operator.itemgetter(0, 1)
    ):
        with _open_package(package) as file:
            records = [
                warc.parse_record(raw_record)
                for raw_record in read_byte_ranges(file, [row[2:] for row in rows])
            ]
        yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)


def read_byte_ranges(
    file: pa.NativeFile, byte_ranges: list[tuple[int, int]]
) -> Iterator[bytes]:
    """Yield the bytes of each ``(offset, length)`` range, coalescing nearby reads. Offsets must be ascending."""
    range_groups: list[list[tuple[int, int]]] = []
    for offset, length in byte_ranges:
        if (
            not range_groups
            or offset > sum(range_groups[-1][-1]) + _MAX_COALESCE_GAP_BYTES
        ):
            range_groups.append([])
        range_groups[-1].append((offset, length))
    for group in range_groups:
        start = group[0][0]
        data = file.read_at(max(map(sum, group)) - start, start)
        for offset, length in group:
            yield data[offset - start : offset - start + length]
