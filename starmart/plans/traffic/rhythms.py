"""Traffic patterns by hour of day and day of week."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.times import iso_weekday
from starmart.sources.counts import parse_valid_counts

_MORNING_PEAK = (7, 9)
_EVENING_PEAK = (16, 18)


def find_peak_hours(counts: DataFrame) -> DataFrame:
    """Find each survey day's peak hour (the earliest on ties) and its share of daily volume.

    The 24 hourly volumes use conditional aggregation, which needs one shuffle of one row per survey day.
    """
    survey_keys = ("count_point_id", "survey_date")
    hourly_volumes = F.array(
        *[F.sum(F.when(F.col("hour") == hour, F.col("flow"))) for hour in range(24)]
    )
    daily_totals = (
        parse_valid_counts(counts, *survey_keys, "hour", "flow")
        .groupBy(*survey_keys)
        .agg(hourly_volumes.alias("volumes"), F.sum("flow").alias("day_volume"))
    )
    peak_volume = F.array_max("volumes")
    return daily_totals.select(
        *survey_keys,
        F.size(F.array_compact("volumes")).alias("hours_counted"),
        "day_volume",
        (F.array_position("volumes", peak_volume) - 1).cast("int").alias("peak_hour"),
        peak_volume.alias("peak_volume"),
        F.try_divide(peak_volume, "day_volume").alias("peak_share"),
    )


def compute_weekly_profile(counts: DataFrame) -> DataFrame:
    """Compute flow mean, standard deviation and ratio to the category mean per road category, weekday and hour."""
    rows = parse_valid_counts(
        counts, "survey_date", "hour", "flow", optional=["road_category"]
    )
    hourly_stats = rows.groupBy(
        "road_category", iso_weekday(F.col("survey_date")).alias("weekday"), "hour"
    ).agg(
        F.count("*").alias("count_rows"),
        F.avg("flow").alias("mean_flow"),
        F.stddev_samp("flow").alias("sd_flow"),
        F.sum("flow").alias("volume"),
    )
    category_window = Window.partitionBy("road_category")
    category_mean = F.sum("volume").over(category_window) / F.sum("count_rows").over(
        category_window
    )
    return hourly_stats.withColumn(
        "relative_flow", F.try_divide("mean_flow", category_mean)
    ).drop("volume")


def compute_tidal_imbalance(counts: DataFrame) -> DataFrame:
    """Compute each peak's northbound or eastbound share per count point and axis, flagging dominant direction reversals.

    Only hours with counts in both directions are compared.
    """
    hour = F.col("hour")
    direction = F.col("direction_letter")
    flow = F.col("flow")
    is_forward = direction.isin("N", "E")
    paired_hours = (
        parse_valid_counts(
            counts, "count_point_id", "survey_date", "hour", "direction_letter", "flow"
        )
        .filter(
            direction.isin("N", "S", "E", "W")
            & (hour.between(*_MORNING_PEAK) | hour.between(*_EVENING_PEAK))
        )
        .withColumn("axis", F.when(direction.isin("N", "S"), "NS").otherwise("EW"))
        .groupBy("count_point_id", "axis", "survey_date", "hour")
        .agg(
            F.sum(F.when(is_forward, flow)).alias("forward"),
            F.sum(F.when(~is_forward, flow)).alias("back"),
        )
        .dropna(subset=["forward", "back"])
    )

    def compute_forward_share(peak_hours: tuple[int, int]) -> Column:
        forward_flow, reverse_flow = (
            F.sum(F.when(hour.between(*peak_hours), F.col(name)))
            for name in ("forward", "back")
        )
        return F.try_divide(forward_flow, forward_flow + reverse_flow)

    return (
        paired_hours.groupBy("count_point_id", "axis")
        .agg(
            F.count("*").alias("paired_hours"),
            compute_forward_share(_MORNING_PEAK).alias("morning_share"),
            compute_forward_share(_EVENING_PEAK).alias("evening_share"),
        )
        .dropna(subset=["morning_share", "evening_share"])
        .withColumn(
            "reverses",
            (F.col("morning_share") - 0.5) * (F.col("evening_share") - 0.5) < 0,
        )
    )
