"""List the members of a ZIP file from its central directory, reading only the required byte ranges."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa

STORED, DEFLATED = 0, 8
GZIP_FORMAT = 16 + zlib.MAX_WBITS
_RAW_DEFLATE_FORMAT = -zlib.MAX_WBITS

# ZIP record signatures and struct layouts; pad bytes (x) skip unused fields.
_END_OF_CENTRAL_DIR = b"PK\x05\x06", struct.Struct("<4x6xHIIH")
_ZIP64_LOCATOR = b"PK\x06\x07", struct.Struct("<4x4xQ4x")
_ZIP64_END_OF_CENTRAL_DIR = b"PK\x06\x06", struct.Struct("<4x28xQQQ")
_DIRECTORY_ENTRY = b"PK\x01\x02", struct.Struct("<4x4xHH8xIIHHH8xI")
_LOCAL_HEADER = b"PK\x03\x04", struct.Struct("<4x22xHH")
_ZIP64_EXTRA_FIELD_ID = 1
_ZIP64_SENTINEL = 0xFFFFFFFF
_ENCRYPTED, _UTF8_NAME = 0x001, 0x800
_MAX_COMMENT_BYTES = 0xFFFF

_CHUNK_BYTES = 2**20


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated, malformed or unsupported."""


@dataclass(frozen=True)
class ZipEntry:
    """A member of a ZIP archive."""

    name: str
    method: int
    stored_bytes: int
    header_offset: int

    def data_offset(self, file: pa.NativeFile) -> int:
        """Return the data offset using the local header, whose length may differ from the directory entry's."""
        header = file.read_at(_LOCAL_HEADER[1].size, self.header_offset)
        return self.header_offset + len(header) + sum(_unpack(_LOCAL_HEADER, header))

    def chunks(self, file: pa.NativeFile) -> Iterator[bytes]:
        """Stream the decompressed content in chunks."""
        if self.method not in (STORED, DEFLATED):
            raise CorruptArchiveError(
                f"{self.name} is compressed by method {self.method}"
            )
        start = self.data_offset(file)
        stop = start + self.stored_bytes
        raw_chunks = (
            file.read_at(min(_CHUNK_BYTES, stop - pos), pos)
            for pos in range(start, stop, _CHUNK_BYTES)
        )
        return (
            raw_chunks
            if self.method == STORED
            else decompress_chunks(raw_chunks, _RAW_DEFLATE_FORMAT)
        )


def members(file: pa.NativeFile) -> list[ZipEntry]:
    """Return all members in central directory order."""
    count, size, offset = _locate_central_directory(file)
    if offset + size > file.size():
        raise CorruptArchiveError("the ZIP directory lies beyond the end of the file")
    directory = file.read_at(size, offset)
    pos = 0
    entries = []
    for _ in range(count):
        (
            flags,
            method,
            stored_bytes,
            uncompressed_bytes,
            name_bytes,
            extra_bytes,
            comment_bytes,
            header_offset,
        ) = _unpack(_DIRECTORY_ENTRY, directory, pos)
        pos += _DIRECTORY_ENTRY[1].size
        name = directory[pos : pos + name_bytes].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise CorruptArchiveError(f"{name} is encrypted")
        extra = directory[pos + name_bytes : pos + name_bytes + extra_bytes]
        _, stored_bytes, header_offset = _resolve_zip64_values(
            (uncompressed_bytes, stored_bytes, header_offset), extra
        )
        entries.append(ZipEntry(name, method, stored_bytes, header_offset))
        pos += name_bytes + extra_bytes + comment_bytes
    return entries


def decompress_chunks(chunks: Iterable[bytes], data_format: int) -> Iterator[bytes]:
    """Decompress concatenated streams, yielding chunks of bounded size."""
    decompressor = zlib.decompressobj(data_format)
    for chunk in chunks:
        while chunk:
            yield decompressor.decompress(chunk, _CHUNK_BYTES)
            chunk = decompressor.unconsumed_tail
            if decompressor.eof:
                chunk = decompressor.unused_data
                decompressor = zlib.decompressobj(data_format)
    yield decompressor.flush()


def _unpack(
    record_format: tuple[bytes, struct.Struct], data: bytes, offset: int = 0
) -> tuple[int, ...]:
    signature, layout = record_format
    if not data.startswith(signature, offset) or offset + layout.size > len(data):
        raise CorruptArchiveError(
            f"a ZIP record with the signature {signature!r} is missing"
        )
    return layout.unpack_from(data, offset)


def _locate_central_directory(file: pa.NativeFile) -> tuple[int, ...]:
    """Return the central directory's entry count, size and offset, using the ZIP64 end record if present."""
    locator_bytes = _ZIP64_LOCATOR[1].size
    end_bytes = _END_OF_CENTRAL_DIR[1].size
    tail_bytes = min(file.size(), locator_bytes + end_bytes + _MAX_COMMENT_BYTES)
    tail = file.read_at(tail_bytes, file.size() - tail_bytes)
    pos = len(tail)
    # The archive comment may also contain the signature; the valid record is the one whose comment ends at EOF.
    while (pos := tail.rfind(_END_OF_CENTRAL_DIR[0], 0, pos)) >= 0:
        if pos + end_bytes > len(tail) or pos + end_bytes + _unpack(
            _END_OF_CENTRAL_DIR, tail, pos
        )[-1] != len(tail):
            continue
        if pos >= locator_bytes and tail.startswith(
            _ZIP64_LOCATOR[0], pos - locator_bytes
        ):
            (offset,) = _unpack(_ZIP64_LOCATOR, tail, pos - locator_bytes)
            return _unpack(
                _ZIP64_END_OF_CENTRAL_DIR,
                file.read_at(
                    _ZIP64_END_OF_CENTRAL_DIR[1].size, min(offset, file.size())
                ),
            )
        return _unpack(_END_OF_CENTRAL_DIR, tail, pos)[:3]
    raise CorruptArchiveError("there is no ZIP end record")


def _resolve_zip64_values(values: tuple[int, ...], extra: bytes) -> list[int]:
    """Replace 32-bit overflow sentinels with values from the ZIP64 extra field, which stores only those values."""
    overflow_count = values.count(_ZIP64_SENTINEL)
    pos = 0
    while overflow_count and pos + 4 <= len(extra):
        field_id, size = struct.unpack_from("<HH", extra, pos)
        if field_id == _ZIP64_EXTRA_FIELD_ID and 8 * overflow_count <= min(
            size, len(extra) - pos - 4
        ):
            zip64_values = iter(
                struct.unpack_from(f"<{overflow_count}Q", extra, pos + 4)
            )
            return [
                next(zip64_values) if value == _ZIP64_SENTINEL else value
                for value in values
            ]
        pos += 4 + size
    return list(values)
