"""Tests for web archive (WACZ) packages: round trips, third-party packages and corrupt input."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import zipfile

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starmart.llm import archive_reader, warc, zip_directory
from starmart.llm.archive_reader import list_packages, read_index, read_records
from starmart.llm.archive_writer import extract_page_id, write_packages
from starmart.llm.queries import SCHEMAS
from starmart.llm.zip_directory import CorruptArchiveError, ZipEntry
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import generate_text, with_conflicting_columns

_DATE = "2020-01-01T00:00:00Z"
_COMMENT = b"PK\x05\x06" + bytes(30)


def _read_archive_records(spark, path):
    records_df = read_records(read_index(list_packages(spark, path)), range_bytes=500)
    id_cols = extract_page_id(F.col("record_id")), extract_page_id(F.col("refers_to"))
    return records_df.select(
        *id_cols, "url", "record_type", "payload", "payload_bytes", "payload_digest"
    )


def test_pages_round_trip_with_duplicate_payloads_stored_under_max_id(spark, tmp_path):
    html_with_markers = "é\r\n\r\nWARC/1.1\r\nPK\x05\x06"
    long_page = generate_text(300_000, 0)
    cases = [
        (1, "http://a/1", html_with_markers, 9, "http://a/1"),
        (9, "http://a/9", html_with_markers, None, "http://a/9"),
        (9, "http://a/9", html_with_markers, None, "http://a/9"),
        (None, "http://a/", html_with_markers, 9, "http://a/"),
        (-2, None, None, 3, "about:blank"),
        (3, "", "", None, "about:blank"),
        (
            4,
            "http://a/é b\r\nWARC-Type: x",
            long_page,
            None,
            "http://a/é%20b%0D%0AWARC-Type:%20x",
        ),
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame([case[:3] for case in cases], SCHEMAS["pages"]),
        "payload",
        "content",
    )
    output_dir = tmp_path / "with space"
    write_packages(pages_df, str(output_dir), package_records=2)
    expected = []
    for page_id, _, html, refers_to, url in cases:
        payload = (html or "").encode()
        type_and_payload = (
            ("response", payload) if refers_to is None else ("revisit", None)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append(
            (page_id, refers_to, url, *type_and_payload, len(payload), digest)
        )
    packages = list(output_dir.glob("*.wacz"))
    assert len(packages) >= 4 and all(
        zipfile.ZipFile(package).testzip() is None for package in packages
    )
    (output_dir / "left by a lost task.wacz").write_bytes(packages[0].read_bytes())
    assert_same_rows(_read_archive_records(spark, str(output_dir)), expected)


def test_write_packages_respects_min_revisit_bytes_and_handles_empty_input(
    spark, tmp_path
):
    pages_df = spark.createDataFrame(
        [(n, "u", "abc" if n < 3 else "abcd") for n in range(1, 5)], SCHEMAS["pages"]
    )
    write_packages(pages_df, f"{tmp_path}/some", min_revisit_bytes=4)
    references = sorted(
        row[:2]
        for row in collect_rows(_read_archive_records(spark, f"{tmp_path}/some"))
    )
    assert references == [(1, None), (2, None), (3, 4), (4, None)]
    write_packages(pages_df.limit(0), f"{tmp_path}/none")
    assert _read_archive_records(spark, f"{tmp_path}/none").count() == 0


def _make_external_package(
    archive_method=zipfile.ZIP_STORED, index_name="indexes/index.cdx.gz"
) -> bytes:
    """Build a package with gzipped and plain WARCs, a multi-member gzip index and a comment mimicking the ZIP EOCD."""
    captures = [
        warc.Capture(name, f"http://{name}/", name.encode(), None)
        for name in ("a.warc.gz", "b.warc")
    ]
    records = {capture.record_id: capture.record(_DATE) for capture in captures}
    records["b.warc"] = gzip.decompress(records["b.warc"])
    buffer = io.BytesIO()
    index_lines = [b'!meta 0 {"format": "cdxj-gzip-1.0"}\n']
    with zipfile.ZipFile(buffer, "w") as package:
        for name, record in records.items():
            package.writestr(f"archive/{name}", b"?" * 7 + record, archive_method)
            index_entry = {
                "url": f"http://{name}/",
                "filename": name,
                "offset": "7",
                "length": str(len(record)),
            }
            index_lines.append(
                f"key 20200101000000 {json.dumps(index_entry)}\n".encode()
            )
        package.writestr(index_name, b"".join(map(gzip.compress, index_lines)))
        package.comment = _COMMENT
    return buffer.getvalue()


def test_reads_selected_records_from_external_zip64_package(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    package = _make_external_package()
    monkeypatch.undo()
    assert b"PK\x06\x06" in package
    # zipfile mistakes the comment for the end of central directory (EOCD) record, so zero it out first.
    infos = zipfile.ZipFile(
        io.BytesIO(package.replace(_COMMENT, bytes(len(_COMMENT))))
    ).filelist
    expected = [
        ZipEntry(
            info.filename, info.compress_type, info.compress_size, info.header_offset
        )
        for info in infos
    ]
    assert (
        len(expected) == 3
        and zip_directory.members(pa.BufferReader(package)) == expected
    )
    (tmp_path / "a crawl.wacz").write_bytes(package)
    index_df = read_index(list_packages(spark, str(tmp_path)))
    assert index_df.count() == 2
    assert collect_rows(
        read_records(index_df.filter("url = 'http://b.warc/'")).select("payload")
    ) == [(b"b.warc",)]


def test_read_byte_ranges_coalesces_nearby_ranges_and_skips_large_gaps():
    reads = []

    class FakeFile:
        def read_at(self, size, offset):
            reads.append((offset, size))
            return bytes(size)

    assert list(
        map(
            len,
            archive_reader.read_byte_ranges(FakeFile(), [(0, 10), (20, 5), (10**6, 7)]),
        )
    ) == [10, 5, 7]
    assert reads == [(0, 25), (10**6, 7)]


@pytest.mark.parametrize(
    ("package", "message"),
    [
        (b"", "no ZIP end record"),
        (_make_external_package()[:-60], "no ZIP end record"),
        (_make_external_package(archive_method=zipfile.ZIP_DEFLATED), "compressed"),
        (_make_external_package(index_name="notes.txt"), "no index"),
    ],
    ids=["empty", "cut off", "deflated archive", "no index"],
)
def test_corrupt_package_raises(package, message):
    with pytest.raises(CorruptArchiveError, match=message):
        list(archive_reader.read_index_entries(pa.BufferReader(package)))


def test_modified_or_truncated_record_raises():
    # The record is corrupted on purpose.
    record = gzip.decompress(
        warc.Capture("id", "http://a/", b"payload!", None).record(_DATE)
    )
    for corrupt_record in (
        record.replace(b"payload!", b"changed!"),
        record[:-10],
        gzip.compress(record)[:-9],
    ):
        with pytest.raises(CorruptArchiveError):
            warc.parse_record(corrupt_record)
