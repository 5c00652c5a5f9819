"""Serialise and parse individual WARC 1.1 records and their CDXJ index lines."""

from __future__ import annotations

import base64
import hashlib
import json
import re
import zlib
from dataclasses import dataclass
from datetime import datetime
from urllib.parse import quote

from starmart.llm.zip_directory import GZIP_FORMAT, CorruptArchiveError

RESPONSE, REVISIT = "response", "revisit"

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BLANK_LINE = b"\r\n\r\n"
_GZIP_SIGNATURE = b"\x1f\x8b"
_UNSAFE_HEADER_CHAR_PATTERN = re.compile(r"[\x00-\x20\x7f]")
_URL_PARTS_PATTERN = re.compile(r"(?:[^:/]*://)?([^/?#]*)([^#]*)")
_FOLDED_LINE_PATTERN = re.compile(r"\r\n[ \t]+")
_HTTP_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n|\Z")


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase Base32, as is conventional in WARC files."""
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()


@dataclass
class Capture:
    """An HTML page to archive. If ``refers_to`` is set, it is written as a revisit of that record, with no payload."""

    record_id: str
    url: str
    payload: bytes
    refers_to: str | None

    def __post_init__(self) -> None:
        self.url = _UNSAFE_HEADER_CHAR_PATTERN.sub(
            lambda match: quote(match[0]), self.url
        )
        self.digest = f"sha1:{payload_digest(self.payload)}"

    def record(self, date: str) -> bytes:
        """Serialise the record as a separate gzip member, so that it can be read independently."""
        http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(self.payload)}"
        fields = {
            "WARC-Type": REVISIT if self.refers_to else RESPONSE,
            "WARC-Record-ID": f"<{self.record_id}>",
            "WARC-Date": date,
            "WARC-Target-URI": self.url,
            "WARC-Payload-Digest": self.digest,
            "Content-Type": "application/http; msgtype=response",
        }
        if self.refers_to:
            fields |= {
                "WARC-Refers-To": f"<{self.refers_to}>",
                "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            }
        block = (
            http_header.encode()
            + _BLANK_LINE
            + (b"" if self.refers_to else self.payload)
        )
        lines = [
            "WARC/1.1",
            *(f"{name}: {value}" for name, value in fields.items()),
            f"Content-Length: {len(block)}",
        ]
        record_bytes = "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE
        return zlib.compress(record_bytes, zlib.Z_BEST_SPEED, GZIP_FORMAT)

    def index_line(
        self, timestamp: str, file_name: str, offset: int, length: int
    ) -> bytes:
        """Build the CDXJ line that locates the record, with a SURT-style key so a domain's pages sort together."""
        host, path_and_query = _URL_PARTS_PATTERN.match(self.url.lower()).groups()
        fields = {
            "url": self.url,
            "mime": "warc/revisit" if self.refers_to else "text/html",
            "status": 200,
            "digest": self.digest,
            "length": length,
            "offset": offset,
            "filename": file_name,
        }
        return f"{','.join(reversed(host.split('.')))}){path_and_query or '/'} {timestamp} {json.dumps(fields)}\n".encode()


def format_date_and_timestamp(utc_time: datetime) -> tuple[str, str]:
    """Format a UTC datetime as a WARC date and a CDXJ timestamp."""
    return f"{utc_time:%Y-%m-%dT%H:%M:%SZ}", f"{utc_time:%Y%m%d%H%M%S}"


def parse_index_line(line: bytes) -> dict | None:
    """Parse a CDXJ line into its fields and ``timestamp``. Return None for blank and metadata lines."""
    if not line.strip() or line.startswith(b"!meta "):
        return None
    try:
        _, timestamp, fields = line.split(b" ", 2)
        return {"timestamp": timestamp.decode(), **json.loads(fields)}
    except (ValueError, TypeError) as error:
        raise CorruptArchiveError(f"not a CDXJ line: {line!r}") from error


def parse_record(data: bytes) -> dict:
    """Parse a gzipped or uncompressed WARC record into its fields and payload.

    The size and digest are computed from the payload, and the digest is validated against the header. For a
    revisit record, both are read from the headers and describe the referenced payload.
    """
    try:
        record_bytes = (
            zlib.decompress(data, GZIP_FORMAT)
            if data.startswith(_GZIP_SIGNATURE)
            else data
        )
    except zlib.error as error:
        raise CorruptArchiveError(
            f"a record cannot be decompressed: {error}"
        ) from error
    header, _, body = record_bytes.partition(_BLANK_LINE)
    fields = _fields(header)
    length = _parse_int(fields.get("content-length"))
    if not header.startswith(b"WARC/") or length is None or length > len(body):
        raise CorruptArchiveError("a record is cut off or has no WARC header")
    payload, http_fields = body[:length], {}
    if fields.get("content-type", "").startswith("application/http"):
        separator = _HTTP_HEADER_END_PATTERN.search(payload)
        http_fields = _fields(payload[: separator.start()])
        payload = payload[separator.end() :]
    algorithm, _, declared_digest = (
        fields.get("warc-payload-digest", "").upper().partition(":")
    )
    declared_digest = (
        declared_digest if algorithm == "SHA1" and len(declared_digest) == 32 else None
    )
    if fields.get("warc-type") == REVISIT:
        payload = None
        size = _parse_int(http_fields.get("content-length"))
        digest = declared_digest
    else:
        size = len(payload)
        digest = payload_digest(payload)
        if declared_digest not in (None, digest):
            raise CorruptArchiveError(
                f"the payload of {fields.get('warc-record-id')} does not have its stated digest"
            )
    return {
        "record_id": _strip_angle_brackets(fields.get("warc-record-id")),
        "record_type": fields.get("warc-type"),
        "url": _strip_angle_brackets(fields.get("warc-target-uri")),
        "date": fields.get("warc-date"),
        "content_type": (http_fields or fields).get("content-type"),
        "refers_to": _strip_angle_brackets(fields.get("warc-refers-to")),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def _fields(header: bytes) -> dict[str, str]:
    lines = _FOLDED_LINE_PATTERN.sub(" ", header.decode(errors="replace")).split("\n")[
        1:
    ]
    return {
        name.lower(): value.strip(" \t\r")
        for name, _, value in (line.partition(":") for line in lines)
    }


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and text.isdecimal() else None


def _strip_angle_brackets(uri: str | None) -> str | None:
    return uri[1:-1] if uri and uri[0] == "<" and uri[-1] == ">" else uri
