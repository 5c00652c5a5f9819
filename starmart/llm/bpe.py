"""Distributed BPE encoding and decoding that keeps long texts from causing straggler tasks.

A long text is recursively bisected into leaf chunks, regardless of word boundaries, and the leaves are encoded in
separate tasks. They are then merged bottom-up: a window around each boundary is re-encoded and expanded until its
tokens match both sides. The resulting token ids are identical to those from encoding the whole text at once.
"""

from __future__ import annotations

import itertools
import operator
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.batches import (
    make_arrow_udf,
    map_batches,
    map_slices,
    set_default_batch_size,
    iter_rows,
    slice_batches,
)
from starmart.llm.bpe_codec import (
    ID_TYPE,
    Codec,
    EncodedChunk,
    merge_chunks,
    bisect_text,
    shared_codec,
)
from starmart.llm.spans import to_strings


@dataclass(frozen=True)
class BpeTokenizer:
    """A trained tokenizer broadcast to the executors. Texts over ``leaf_size`` bytes are split across tasks."""

    definition: Broadcast
    leaf_size: int

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, leaf_size: int = 2**14
    ) -> BpeTokenizer:
        """Load and broadcast a local ``tokenizers`` JSON file, whose size depends only on the vocabulary.

        Also sets a small Arrow batch size for the rest of the session, unless one is already configured.
        """
        set_default_batch_size(spark)
        return cls(
            spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8")),
            leaf_size,
        )

    def encode(
        self,
        documents_df: DataFrame,
        id_column: str = "doc_id",
        text_column: str = "text",
        decoded: bool = False,
    ) -> DataFrame:
        """Return the id, ``token_ids`` (packed as little-endian uint32) and ``n_tokens`` for each input row.

        If ``decoded`` is true, the output of :meth:`decode` is added as a ``decoded`` column in the same pass. Null
        text is treated as empty and has no tokens. Row ids may be null or duplicated. Other columns are ignored.
        """
        text = F.coalesce(text_column, F.lit(""))
        texts_df = documents_df.select(F.col(id_column).alias("id"), text.alias("text"))
        id_field = f"id {texts_df.schema['id'].dataType.simpleString()}"
        schema = f"{id_field}, token_ids binary" + (
            ", decoded string" if decoded else ""
        )
        leaf_schema = f"{id_field}, content string, leaf int, text string"
        is_long = F.octet_length("text") > self.leaf_size

        def build_output_batch(
            doc_ids: pa.Array, packed_ids: pa.Array
        ) -> pa.RecordBatch:
            extra_columns = (
                {"decoded": self._codec().decode(packed_ids)} if decoded else {}
            )
            return pa.record_batch(
                {"id": doc_ids, "token_ids": packed_ids, **extra_columns}
            )

        def encode_short_texts(batch: pa.RecordBatch) -> pa.RecordBatch:
            return build_output_batch(
                batch["id"], self._codec().encode(to_strings(batch["text"]))
            )

        def encode_leaves(batch: pa.RecordBatch) -> pa.RecordBatch:
            return batch.append_column(
                "token_ids", self._codec().encode(to_strings(batch["text"]))
            )

        def merge_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for first in batches:
                for doc_id, packed_ids in self._joined(
                    iter_rows(slice_batches(itertools.chain([first], batches)))
                ):
                    yield build_output_batch(
                        pa.array([doc_id], first["id"].type),
                        pa.array([packed_ids], pa.binary()),
                    )

        long_df = texts_df.filter(is_long).withColumn("content", F.sha2("text", 256))
        leaves_df = map_slices(long_df, self._leaves, leaf_schema).repartition(
            "id", "content", "leaf"
        )
        encoded_leaves_df = map_slices(
            leaves_df, encode_leaves, f"{leaf_schema}, token_ids binary"
        )
        sorted_df = encoded_leaves_df.repartition("id", "content").sortWithinPartitions(
            "id", "content", "leaf"
        )
        short_df = map_slices(texts_df.filter(~is_long), encode_short_texts, schema)
        result_df = short_df.union(
            map_batches(sorted_df, merge_leaves, schema)
        ).withColumnRenamed("id", id_column)
        return result_df.withColumn(
            "n_tokens", (F.octet_length("token_ids") / ID_TYPE.itemsize).cast("long")
        )

    def decode(self, encoded_df: DataFrame, ids_column: str = "token_ids") -> DataFrame:
        """Decode packed token ids, including special tokens, into a ``decoded`` column, replacing any existing one."""
        decode_udf = make_arrow_udf(
            encoded_df.sparkSession, lambda ids: self._codec().decode(ids), "string"
        )
        return encoded_df.withColumn("decoded", decode_udf(F.col(ids_column)))

    def _codec(self) -> Codec:
        return shared_codec(self.definition.value)

    def _leaves(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        split_texts = [
            bisect_text(text, self.leaf_size) for text in to_strings(batch["text"])
        ]
        doc_keys = batch.select(["id", "content"]).take(
            [row for row, leaves in enumerate(split_texts) for _ in leaves]
        )
        leaf_indices = pa.array(
            [index for leaves in split_texts for index in range(len(leaves))],
            pa.int32(),
        )
        leaf_texts = pa.array(itertools.chain.from_iterable(split_texts), pa.string())
        return doc_keys.append_column("leaf", leaf_indices).append_column(
            "text", leaf_texts
        )

    def _joined(self, leaves: Iterator[tuple]) -> Iterator[tuple[object, bytes]]:
        """Merge sorted leaves into (id, packed token ids) per input row. Duplicate input rows repeat every leaf."""
        for (doc_id, _), rows in itertools.groupby(leaves, operator.itemgetter(0, 1)):
            chunks, num_copies = {}, 0
            for *_, leaf_index, text, packed_ids in rows:
                chunks[leaf_index] = EncodedChunk(
                    text, np.frombuffer(packed_ids, ID_TYPE)
                )
                num_copies += leaf_index == 0
            merged = merge_chunks(self._codec(), list(chunks.values()))
            yield from itertools.repeat((doc_id, merged.ids.tobytes()), num_copies)
