"""Analyses without join fan-out: each count row contributes exactly once, with its own road and local weather."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.times import month_label, month_start
from starmart.operators.joins import join_covering_period
from starmart.operators.pivot import CrossTab, cross_tab, pivot_sum
from starmart.plans.analyses.star import NO_VALUE
from starmart.plans.weather.periods import compute_non_empty_periods
from starmart.schemas import DIRECTIONS
from starmart.sources.areas import with_region
from starmart.sources.counts import parse_valid_counts


def pivot_by_weather(fact_df: DataFrame, areas_df: DataFrame) -> CrossTab:
    """Sum vehicles from ``build_local_fact`` per month and region, pivoted by the conditions in the data."""
    counted_at = F.col("counted_at")
    totals_df = (
        with_region(fact_df, areas_df)
        .fillna(NO_VALUE, "condition")
        .groupBy(
            month_label(F.year(counted_at), F.month(counted_at)).alias(
                "particular_month"
            ),
            "region_name",
            "condition",
        )
        .agg(F.sum("sum_all_vehicles").alias("vehicles"))
    )
    return cross_tab(
        totals_df, ["particular_month", "region_name"], "condition", "vehicles"
    )


def pivot_by_normalised_direction(
    counts_df: DataFrame, areas_df: DataFrame
) -> DataFrame:
    """Sum vehicles per hour of day and region, pivoted by direction, ignoring case and padding."""
    valid_df = parse_valid_counts(
        counts_df,
        "authority_code",
        "hour",
        optional=["direction_letter", "flow", "pedal_cycles"],
    )
    return pivot_sum(
        with_region(valid_df, areas_df),
        keys=["hour", "region_name"],
        label=F.col("direction_letter"),
        value=F.zeroifnull("flow") + F.zeroifnull("pedal_cycles"),
        columns=DIRECTIONS,
        other="other_direction",
    )


def compute_motor_series(
    counts_df: DataFrame, reports_df: DataFrame, areas_df: DataFrame, region: str
) -> DataFrame:
    """Return a region's daily and monthly motor vehicle totals by the local weather at the time of each count."""
    region_counts_df = _filter_by_region(
        parse_valid_counts(counts_df, "authority_code", "counted_at", "flow"),
        areas_df,
        region,
    )
    hourly_df = region_counts_df.groupBy("authority_code", "counted_at").agg(
        F.sum("flow").alias("motor_vehicles")
    )
    periods_df = compute_non_empty_periods(
        _filter_by_region(reports_df, areas_df, region)
    ).drop("line_id")
    joined_df = join_covering_period(
        hourly_df, periods_df, "authority_code", "counted_at"
    ).fillna(NO_VALUE, "condition")
    dated_df = joined_df.withColumn("survey_date", F.col("counted_at").cast("date"))
    return _sum_by_day_and_month(dated_df, "condition", "motor_vehicles")


def compute_truck_series(
    counts_df: DataFrame, areas_df: DataFrame, region: str
) -> DataFrame:
    """Return a region's daily and monthly truck totals by road type."""
    valid_df = parse_valid_counts(
        counts_df, "authority_code", "survey_date", "all_hgvs", optional=["road_type"]
    )
    trucks_df = _filter_by_region(valid_df, areas_df, region).withColumnRenamed(
        "all_hgvs", "trucks"
    )
    return _sum_by_day_and_month(trucks_df, "road_type", "trucks")


def _filter_by_region(df: DataFrame, areas_df: DataFrame, region: str) -> DataFrame:
    return with_region(
        df, areas_df.filter(F.col("region_name") == region), how="left_semi"
    )


def _sum_by_day_and_month(df: DataFrame, series: str, measure: str) -> DataFrame:
    daily_df = df.groupBy("survey_date", series).agg(F.sum(measure).alias(measure))
    period_starts = {
        "day": F.col("survey_date"),
        "month": month_start(F.col("survey_date")),
    }
    unpivoted_df = daily_df.withColumns(period_starts).unpivot(
        [series, measure], list(period_starts), "grain", "period_start"
    )
    return unpivoted_df.groupBy("grain", "period_start", series).agg(
        F.sum(measure).alias(measure)
    )
