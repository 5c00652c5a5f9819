"""Count point dimensions. Unlike the five star schema dimensions, these grow with the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.frequencies import histogram, most_frequent
from starmart.operators.ordering import add_row_number
from starmart.sources.counts import parse_valid_counts

_ROAD_COLUMNS = ("road_name", "road_category", "road_type")


def build_count_point_dimension(counts: DataFrame) -> DataFrame:
    """Return one row per count point, with a consecutive surrogate ``point_key`` ordered by count point id."""
    valid_counts = parse_valid_counts(
        counts, "count_point_id", optional=["survey_date"]
    )
    points = (
        histogram(valid_counts, "count_point_id", "survey_date")
        .groupBy("count_point_id")
        .agg(
            F.sum("weight").alias("count_rows"),
            F.count("survey_date").alias("survey_days"),
            F.min("survey_date").alias("first_date"),
            F.max("survey_date").alias("last_date"),
        )
    )
    return add_row_number(points, ["count_point_id"], "point_key").select(
        "point_key", *points.columns
    )


def build_road_history(counts: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each count point's road name, category and type.

    Each day uses its most frequent combination, so a single mistyped row does not create a version. ``valid_to`` is
    exclusive, and null for the current version. The window functions run over one row per point and date.
    """
    daily_key = ["count_point_id", "survey_date"]
    daily_states = most_frequent(
        parse_valid_counts(counts, *daily_key, *_ROAD_COLUMNS), daily_key, _ROAD_COLUMNS
    )
    window = Window.partitionBy("count_point_id").orderBy("survey_date")
    state = F.struct(*_ROAD_COLUMNS)
    changes = daily_states.withColumn(
        "is_new", ~state.eqNullSafe(F.lag(state).over(window))
    ).filter("is_new")
    return changes.select(
        "count_point_id",
        F.row_number().over(window).alias("version"),
        *_ROAD_COLUMNS,
        F.col("survey_date").alias("valid_from"),
        F.lead("survey_date").over(window).alias("valid_to"),
    )
