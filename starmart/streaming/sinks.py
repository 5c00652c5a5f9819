"""Exactly-once sinks for the streaming jobs."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from starmart.operators.merge import Reducer, merge
from starmart.storage.files import HadoopFileSystem
from starmart.storage.table import IdempotencyKey, Table

_CHECKPOINT = "_checkpoint"


def with_checkpoint(writer: DataStreamWriter, location: str) -> DataStreamWriter:
    """Store the checkpoint inside the output directory, so the two are always moved or deleted together."""
    return writer.option("checkpointLocation", f"{location}/{_CHECKPOINT}")


def get_batch_idempotency_key(table: Table, batch_id: int) -> IdempotencyKey:
    """Return a micro-batch's idempotency key. After a restart, Spark retries the last batch with the same ID.

    A query with a new checkpoint is rejected, because its batch IDs restart at 0 and refer to different data.
    """
    metadata = HadoopFileSystem(table.spark, table.location).read_text(
        f"{table.location}/{_CHECKPOINT}/metadata"
    )
    sender = f"stream {json.loads(metadata)['id']}"
    if table.receipts().keys() - {sender}:
        raise ValueError(
            f"{table.location} was filled under another checkpoint; restore that, or start a new table"
        )
    return IdempotencyKey(sender, batch_id)


def create_merge_writer(
    table: Table, stream_df: DataFrame, reducer: Reducer
) -> DataStreamWriter:
    """Create a writer that merges each micro-batch of ``stream_df`` into the table using ``reducer``."""

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge(table, batch_df, reducer, get_batch_idempotency_key(table, batch_id))

    return with_checkpoint(
        stream_df.writeStream.foreachBatch(merge_batch), table.location
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
