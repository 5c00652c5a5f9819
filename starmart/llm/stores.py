"""Binary file I/O for tasks, on storage shared by all executors."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

_LOCATION_PATTERN = re.compile(
    r"(?:(?P<scheme>[a-z][a-z0-9]*):(?://(?P<authority>[^/]*))?)?(?P<path>.*)",
    re.DOTALL,
)
# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    scheme, authority, path = _LOCATION_PATTERN.fullmatch(location).groups()
    if scheme in (None, "file"):
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority or ''}{quote(path)}"
    )


def open_random_access(location: str) -> pa.NativeFile:
    """Open a file for random access, fetching only the byte ranges that are read."""
    filesystem, path = _resolve_filesystem(location)
    return filesystem.open_input_file(path)


@contextmanager
def create(location: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so a failed task leaves no partial file at ``location``."""
    filesystem, path = _resolve_filesystem(location)
    parent_dir = posixpath.dirname(path)
    filesystem.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.part"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)
