"""An append-only road dimension. Surrogate keys never change, because fact rows may reference them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.merge import null_safe_anti_join
from starmart.operators.ordering import add_row_number
from starmart.sources.counts import parse_valid_counts
from starmart.storage.table import Table

_ROAD_KEY = ("road_category", "road_type")


def append_new_roads(table: Table, counts_df: DataFrame) -> None:
    """Append new road category and type combinations, assigning ids after the current maximum in delivery order."""
    valid_df = parse_valid_counts(counts_df, optional=[*_ROAD_KEY, "delivered_on"])
    new_roads_df = valid_df.groupBy(*_ROAD_KEY).agg(
        F.min("delivered_on").alias("first_delivered_on")
    )
    max_id = 0
    if table.exists():
        existing_df = table.read()
        new_roads_df = null_safe_anti_join(new_roads_df, existing_df, _ROAD_KEY)
        max_id = existing_df.agg(F.max("road_id")).first()[0] or 0
    numbered_df = add_row_number(
        new_roads_df, ["first_delivered_on", *_ROAD_KEY], "arrival"
    )
    road_id = (F.col("arrival") + max_id).cast("int")
    table.append(
        numbered_df.select(*_ROAD_KEY, road_id.alias("road_id"), "first_delivered_on")
    )
