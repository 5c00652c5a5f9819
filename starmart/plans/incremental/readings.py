"""Maintain the latest reading per count point, direction and hour as duplicates and corrections arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.times import year_and_month
from starmart.operators.merge import Reducer, merge
from starmart.sources.counts import parse_valid_counts
from starmart.storage.table import BY_MONTH, Table

_KEY = ("count_point_id", "direction_of_travel", "counted_at")
_MEASURES = ("all_motor_vehicles", "all_hgvs", "pedal_cycles")

READING_COLUMNS = (*_KEY, *_MEASURES, "delivered_on", "first_delivered_on")


def _deduplicate_readings(rows: DataFrame) -> DataFrame:
    latest_df = rows.groupBy(*_KEY, *BY_MONTH).agg(
        F.max(F.struct("delivered_on", *_MEASURES)).alias("winner"),
        F.min("first_delivered_on").alias("first_delivered_on"),
    )
    return latest_df.select("*", "winner.*").select(*READING_COLUMNS, *BY_MONTH)


def upsert_readings(table: Table, counts_df: DataFrame) -> None:
    """Upsert readings, keeping the latest delivery per key and breaking ties by the highest measure values.

    The upsert is idempotent and order-independent, so deliveries may be replayed or arrive out of order.
    """
    valid_df = parse_valid_counts(
        counts_df, *_KEY, optional=[*_MEASURES, "delivered_on"]
    )
    derived_columns = {
        "first_delivered_on": F.col("delivered_on"),
        **year_and_month("counted_at"),
    }
    merge(
        table,
        valid_df.withColumns(derived_columns),
        Reducer(_KEY, _deduplicate_readings),
    )
