"""Annual statistics for automatic counters, which record traffic continuously."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.numbers import total
from starmart.functions.times import at_hour
from starmart.schemas import SURVEY_HOURS, VEHICLE_CLASSES

MIN_HOURS = 7000
"""Minimum number of recorded hours required for a reliable annual mean."""


def measured_flows(counter_hours: DataFrame, min_hours: int = MIN_HOURS) -> DataFrame:
    """Compute the average daily ``measured_flow`` per counter, year and vehicle class with at least ``min_hours`` of data.

    Negative readings from failed sensors are ignored, and duplicate hours resolve to the maximum value.
    """
    hour_keys = ["count_point_id", "count_date", "hour"]
    return (
        counter_hours.dropna(subset=hour_keys)
        .filter(F.col("hour").between(0, 23))
        .groupBy(*hour_keys)
        .agg(
            *[
                F.max(F.when(F.col(name) >= 0, F.col(name))).alias(name)
                for name in VEHICLE_CLASSES
            ]
        )
        .groupBy("count_point_id", F.year("count_date").alias("year"))
        .agg(
            *[
                F.when(F.count(name) >= min_hours, 24 * F.avg(name)).alias(name)
                for name in VEHICLE_CLASSES
            ]
        )
        .unpivot(
            ["count_point_id", "year"],
            list(VEHICLE_CLASSES),
            "vehicle_class",
            "measured_flow",
        )
        .dropna(subset="measured_flow")
    )


def build_annual_report(
    counter_hours: DataFrame, design_rank: int = 30, min_hours: int = MIN_HOURS
) -> DataFrame:
    """Report hours counted, longest outage, daily flow, night share and design hour per counter and year.

    Negative readings from failed sensors are ignored, and duplicate hours resolve to the maximum value. Daily flow
    requires at least ``min_hours`` of data. The design hour, used to size roads, is the hour ranked ``design_rank``
    by traffic, with ties ordered earliest first. Rows are pre-aggregated by hour, so each window partition holds
    at most one year of hours.
    """
    hour, value = F.col("hour"), F.col("value")
    valid_readings = counter_hours.filter(
        hour.between(0, 23) & (F.col("all_motor_vehicles") >= 0)
    )
    hourly_flows = (
        valid_readings.dropna(subset=["count_point_id", "count_date"])
        .groupBy("count_point_id", "count_date", "hour")
        .agg(F.max("all_motor_vehicles").cast("bigint").alias("value"))
        .withColumns(
            {
                "year": F.year("count_date"),
                "place": (F.dayofyear("count_date") - 1) * 24 + hour,
            }
        )
    )
    year_window = Window.partitionBy("count_point_id", "year")
    preceding_gap = (
        F.col("place")
        - F.lag("place", default=-1).over(year_window.orderBy("place"))
        - 1
    )
    is_design_hour = (
        F.row_number().over(year_window.orderBy(value.desc(), "place")) == design_rank
    )
    last_hour_index = 24 * F.dayofyear(F.make_date("year", F.lit(12), F.lit(31))) - 1
    return (
        hourly_flows.withColumns(
            {"outage": preceding_gap, "is_design_hour": is_design_hour}
        )
        .groupBy("count_point_id", "year")
        .agg(
            F.count("*").cast("int").alias("hours_counted"),
            F.greatest(F.max("outage"), last_hour_index - F.max("place")).alias(
                "longest_outage"
            ),
            F.when(F.count("*") >= min_hours, 24 * F.sum(value) / F.count("*")).alias(
                "measured_flow"
            ),
            F.try_divide(
                total(F.when(~hour.isin(*SURVEY_HOURS), value)), F.sum(value)
            ).alias("night_share"),
            F.max(
                F.when(F.col("is_design_hour"), at_hour(F.col("count_date"), hour))
            ).alias("design_hour_at"),
            F.max(F.when(F.col("is_design_hour"), value)).alias("design_hour_flow"),
        )
    )
