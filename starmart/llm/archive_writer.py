"""Write pages as web archive packages (WACZ): ZIP files containing a WARC file (``ZIP_STORED``) and its index."""

from __future__ import annotations

import functools
import hashlib
import itertools
import json
import posixpath
import uuid
import zipfile
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm import stores, warc
from starmart.llm.batches import map_batches, iter_rows
from starmart.operators.joins import broadcast_if_fits
from starmart.storage.files import HadoopFileSystem
from starmart.storage.scratch import interim_tables

MANIFEST = "manifest"
MANIFEST_SCHEMA = "name string, n_records long"

_ARCHIVE_MEMBER = "archive/data.warc.gz"
_INDEX_MEMBER = "indexes/index.cdx"
_PAGES_MEMBER = "pages/pages.jsonl"
_PAGES_HEADER = {"format": "json-pages-1.0", "id": "pages", "title": "All Pages"}
_PAGE_URN_PREFIX = "urn:page:"
_PLACEHOLDER_URL = "about:blank"


def extract_page_id(record_id: Column) -> Column:
    """Extract the source page id from a record id written by this module; return null for any other record."""
    return F.regexp_extract(record_id, f"^{_PAGE_URN_PREFIX}(-?[0-9]+)$", 1).try_cast(
        "long"
    )


def write_packages(
    pages_df: DataFrame,
    location: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    package_bytes: int = 2**30,
    package_records: int = 100_000,
) -> None:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to a directory with no existing packages.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest id becomes the
    response record and the rest become revisit records. Null ``html`` is written as an empty payload, and a null or
    empty ``url`` as ``about:blank``. Spaces and control characters in URLs are percent-encoded. Pages without an id
    get a random record id and are never referenced. Duplicate rows produce duplicate records, and other columns
    are ignored.

    Each task rolls over to a new package on reaching ``package_bytes`` or ``package_records``. The ``manifest``
    table is committed last and lists the valid packages, so output from failed or duplicate task attempts is
    never read.
    """
    spark = pages_df.sparkSession
    folder = HadoopFileSystem(spark, location).qualified(location)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    url = F.coalesce(
        F.nullif(F.make_valid_utf8("url"), F.lit("")), F.lit(_PLACEHOLDER_URL)
    )
    payloads_df = pages_df.select(
        F.col("page_id").cast("long"), url.alias("url"), payload.alias("payload")
    )
    # Deduplicate on SHA-256: unlike the SHA-1 digest stored in the records, it has no known collisions.
    payloads_df = payloads_df.withColumn("content", F.unhex(F.sha2("payload", 256)))
    digest_groups = payloads_df.filter(
        F.octet_length("payload") >= min_revisit_bytes
    ).groupBy("content")
    duplicates_df = digest_groups.agg(
        F.max("page_id").alias("response"), F.count("*").alias("pages")
    ).filter(F.col("pages") > 1)
    with interim_tables(spark) as materialize:
        joined_df = payloads_df.join(
            broadcast_if_fits(materialize(duplicates_df.drop("pages"), "responses")),
            "content",
            "left",
        )
        refers_to_id = F.when(
            ~F.col("response").eqNullSafe(F.col("page_id")), F.col("response")
        )
        captures_df = joined_df.select(
            _build_page_urn(F.col("page_id")).alias("id"),
            "url",
            "payload",
            _build_page_urn(refers_to_id).alias("refers"),
        )
        capture_time = (captured_at or datetime.now(UTC)).astimezone(UTC)
        write_partition = functools.partial(
            _write_partition, folder, capture_time, package_bytes, package_records
        )
        map_batches(captures_df, write_partition, MANIFEST_SCHEMA).write.parquet(
            f"{folder}/{MANIFEST}"
        )


def _build_page_urn(page_id: Column) -> Column:
    return F.concat(F.lit(_PAGE_URN_PREFIX), page_id.cast("string"))


def _write_partition(
    folder: str,
    moment: datetime,
    package_bytes: int,
    package_records: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    captures = (
        warc.Capture(record_id or uuid.uuid4().urn, *rest)
        for record_id, *rest in iter_rows(batches)
    )
    for first_capture in captures:
        name = f"{uuid.uuid4().hex}.wacz"
        package_captures = itertools.chain(
            [first_capture], itertools.islice(captures, package_records - 1)
        )
        with stores.create(f"{folder}/{name}") as stream, zipfile.ZipFile(
            stream, "w"
        ) as package:
            record_count = _write_package_contents(
                package, package_captures, moment, package_bytes
            )
        yield pa.record_batch({"name": [name], "n_records": [record_count]})


def _write_package_contents(
    package: zipfile.ZipFile,
    captures: Iterator[warc.Capture],
    moment: datetime,
    max_bytes: int,
) -> int:
    """Write records until ``captures`` is exhausted or ``max_bytes`` is reached, then the index and metadata."""
    date, timestamp = warc.format_date_and_timestamp(moment)
    index_lines = []
    page_lines = [json.dumps(_PAGES_HEADER)]
    offset = 0
    checksum = hashlib.sha256()
    file_name = posixpath.basename(_ARCHIVE_MEMBER)
    with package.open(_ARCHIVE_MEMBER, "w", force_zip64=True) as archive:
        for capture in captures:
            record = capture.record(date)
            archive.write(record)
            checksum.update(record)
            index_lines.append(
                capture.index_line(timestamp, file_name, offset, len(record))
            )
            page_lines.append(json.dumps({"url": capture.url, "ts": date}))
            offset += len(record)
            if offset >= max_bytes:
                break
    resources = [
        _build_resource_descriptor(_ARCHIVE_MEMBER, offset, checksum.hexdigest())
    ]
    for path, content in (
        (_INDEX_MEMBER, b"".join(sorted(index_lines))),
        (_PAGES_MEMBER, "\n".join(page_lines).encode()),
    ):
        package.writestr(path, content, zipfile.ZIP_DEFLATED, compresslevel=1)
        resources.append(
            _build_resource_descriptor(
                path, len(content), hashlib.sha256(content).hexdigest()
            )
        )
    descriptor = {
        "profile": "data-package",
        "wacz_version": "1.1.1",
        "created": date,
        "resources": resources,
    }
    package.writestr("datapackage.json", json.dumps(descriptor))
    return len(index_lines)


def _build_resource_descriptor(path: str, size: int, sha256: str) -> dict:
    return {
        "name": posixpath.basename(path),
        "path": path,
        "bytes": size,
        "hash": f"sha256:{sha256}",
    }
