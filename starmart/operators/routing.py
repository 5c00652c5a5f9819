"""Route each row to either the accepted or the quarantined output in a single pass.

The outputs are two partitions of the same write, so they are committed atomically. Each output's columns
are stored in a struct that is null, and takes no space, in the other output's files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.storage.table import Table

OUTCOME = "outcome"
_ACCEPTED = "accepted"
_QUARANTINED = "quarantined"
QUARANTINE_PARTITION = (_QUARANTINED,)
"""The partition containing rows that failed validation."""


def get_routed_table(spark: SparkSession, location: str) -> Table:
    """Return the table that holds both outputs; rows are written without a shuffle."""
    return Table(spark, location, [OUTCOME])


def route(
    df: DataFrame,
    passes: Column,
    accept: Sequence[Column | str],
    quarantine: Sequence[Column | str],
) -> DataFrame:
    """Tag each row with its outcome and nest its columns for writing to a :func:`get_routed_table` table."""
    tagged_df = df.withColumn(
        OUTCOME, F.when(passes, _ACCEPTED).otherwise(_QUARANTINED)
    )
    outputs = {_ACCEPTED: accept, _QUARANTINED: quarantine}
    payloads = [
        F.when(F.col(OUTCOME) == outcome, F.struct(*cols)).alias(outcome)
        for outcome, cols in outputs.items()
    ]
    return tagged_df.select(*payloads, OUTCOME)


def accepted(routed_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation, with the ``accept`` columns."""
    return routed_df.filter(F.col(OUTCOME) == _ACCEPTED).select(f"{_ACCEPTED}.*")


def quarantined(routed_df: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with the ``quarantine`` columns."""
    return routed_df.filter(F.col(OUTCOME) == _QUARANTINED).select(f"{_QUARANTINED}.*")
