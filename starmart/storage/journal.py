"""A small, versioned JSON document with atomic commits."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession

from starmart.storage.files import HadoopFileSystem


class Journal:
    """A commit log stored as a directory of JSON files numbered from 1; the highest version is the current state."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._files = HadoopFileSystem(spark, folder)
        self._last_seen = 0

    def latest(self) -> tuple[int, dict[str, Any]]:
        """Return the latest version and its content, or ``(0, {})`` if the journal is empty."""
        version = self._last_seen or max(map(int, self._stems()), default=0)
        while self._files.exists(self._entry(version + 1)):
            version += 1
        self._last_seen = version
        return version, (
            json.loads(self._files.read_text(self._entry(version))) if version else {}
        )

    def record(self, version: int, content: dict[str, Any]) -> None:
        """Commit ``version`` with a single rename; raise ``FileExistsError`` if another writer committed it first."""
        temp_path = f"{self._folder}/_draft-{uuid.uuid4().hex}"
        self._files.write_text(temp_path, json.dumps(content, indent=1))
        self._files.move(temp_path, self._entry(version))

    def _stems(self) -> list[str]:
        return [name.removesuffix(".json") for name in self._files.names(self._folder)]

    def _entry(self, version: int) -> str:
        return f"{self._folder}/{version:010}.json"
