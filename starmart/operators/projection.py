"""Control where computed columns are evaluated in the query plan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def prevent_filter_pushdown(df: DataFrame) -> DataFrame:
    """Add an optimization barrier so downstream filters reuse computed columns instead of recomputing them.

    The optimizer inlines a column's expression into every filter and join condition it pushes down, so
    text that is parsed and then filtered would be parsed several times. Predicates are not pushed through
    a generator, which has negligible cost and stays in the same codegen stage. The generator also blocks
    column pruning, so select only the required columns first.
    """
    return df.select(F.inline(F.array(F.struct("*"))))
