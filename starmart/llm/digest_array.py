"""A read-only string dictionary shared by all Python workers on an executor through memory-mapped files.

Keys are sorted by their 64-bit xxHash digests. A lookup runs a vectorised binary search over the digests for a
batch of keys, then compares against the stored keys, so hash collisions never produce a wrong result.
"""

from __future__ import annotations

import functools
import itertools
import math
import posixpath
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm import stores
from starmart.llm.batches import ship_library
from starmart.storage.files import HadoopFileSystem
from starmart.storage.scratch import cached, new_scratch_path

# Must match the seed of Spark's xxhash64, which hashes the stored keys.
_SEED = 42


@dataclass(frozen=True)
class DigestArray:
    """A lightweight handle that is cheap to send to tasks. The entries stay in the shard files."""

    name: str
    shard_count: int
    filled_shards: frozenset[int]
    dropped_bits: int

    @classmethod
    def build(
        cls,
        entries_df: DataFrame,
        max_bytes: int = 8 * 2**30,
        shard_keys: int = 2**20,
        digest_bits: int = 64,
    ) -> DigestArray:
        """Build the dictionary from rows with a unique, non-null ``key`` and distribute it once to each executor.

        Tasks sort and write shards of about ``shard_keys`` entries. Raises ``ValueError`` if the total size exceeds
        ``max_bytes``, because each executor keeps a copy on disk. Lowering ``digest_bits`` only adds collisions.
        """
        spark = entries_df.sparkSession
        ship_library(spark)
        shard_dir = new_scratch_path(spark, "digests")
        shard_dir, name = HadoopFileSystem(spark, shard_dir).qualified(
            shard_dir
        ), posixpath.basename(shard_dir)

        def write_shard(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
            sorted_table = (
                table.drop_columns("shard").sort_by("digest").combine_chunks()
            )
            with stores.create(
                f"{shard_dir}/{_shard_file_name(name, key[0].as_py())}"
            ) as stream:
                with pa.ipc.new_file(stream, sorted_table.schema) as writer:
                    writer.write_table(sorted_table)
            return pa.table({"shard": [key[0].as_py()], "bytes": [sorted_table.nbytes]})

        digest = F.shiftright(F.xxhash64("key"), 64 - digest_bits)
        with cached(entries_df.withColumn("digest", digest)) as hashed_df:
            shard_count = max(1, math.ceil(hashed_df.count() / shard_keys))
            by_shard = hashed_df.withColumn(
                "shard", F.pmod("digest", F.lit(shard_count))
            ).groupBy("shard")
            shard_sizes = dict(
                by_shard.applyInArrow(write_shard, "shard long, bytes long").collect()
            )
        if sum(shard_sizes.values()) > max_bytes:
            raise ValueError(
                f"the entries take {sum(shard_sizes.values())} bytes, and max_bytes is {max_bytes}"
            )
        for shard in shard_sizes:
            spark.sparkContext.addFile(f"{shard_dir}/{_shard_file_name(name, shard)}")
        return cls(name, shard_count, frozenset(shard_sizes), 64 - digest_bits)

    def look_up(self, keys: Sequence[str], column: str) -> dict[str, object]:
        """Return a mapping from each key to its value in ``column``. Missing keys are omitted."""
        digests = np.array(
            [xxhash.xxh64_intdigest(key.encode(), _SEED) for key in keys], np.uint64
        )
        digests = digests.view(np.int64) >> self.dropped_bits
        shards = digests % self.shard_count
        lookup_keys = pa.array(keys, pa.large_string())
        results = {}
        for shard in self.filled_shards.intersection(shards.tolist()):
            shard_batch = _memory_map_batch(
                SparkFiles.get(_shard_file_name(self.name, shard))
            )
            sorted_digests = shard_batch["digest"].to_numpy()
            probes = np.flatnonzero(shards == shard)
            start, stop = (
                np.searchsorted(sorted_digests, digests[probes], side)
                for side in ("left", "right")
            )
            for offset in itertools.count():
                in_range = start + offset < stop
                if not in_range.any():
                    break
                candidates = shard_batch.take(start[in_range] + offset)
                matches = candidates.filter(
                    pc.equal(candidates["key"], lookup_keys.take(probes[in_range]))
                )
                results.update(
                    zip(matches["key"].to_pylist(), matches[column].to_pylist())
                )
        return results


def _shard_file_name(name: str, shard: int) -> str:
    return f"{name}-{shard}.arrow"


@functools.lru_cache(maxsize=1024)
def _memory_map_batch(path: str) -> pa.RecordBatch:
    with pa.memory_map(path) as file:
        return pa.ipc.open_file(file).get_batch(0)
