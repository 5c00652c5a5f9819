"""Daily, monthly and yearly traffic time series.

Rows are aggregated by period before any window runs, so window partition size is bounded by the number of periods.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.times import month_start, months_spanned
from starmart.sources.areas import get_authority_codes, with_region
from starmart.sources.counts import aggregate_flow_totals, mean_flow, parse_valid_counts
from starmart.storage.scratch import materialize

_TREND_ORIGIN = date(2010, 1, 1)
_DAYS_PER_YEAR = 365.25


def compute_rolling_flow(counts: DataFrame, window_days: int = 28) -> DataFrame:
    """Compute each authority's mean flow per day and over a trailing calendar-day window, weighting rows equally."""
    day_keys = ("authority_code", "survey_date")
    trailing_window = (
        Window.partitionBy("authority_code")
        .orderBy(F.unix_date("survey_date"))
        .rangeBetween(1 - window_days, 0)
    )
    trailing_rows = F.sum("count_rows").over(trailing_window)
    return aggregate_flow_totals(
        parse_valid_counts(counts, *day_keys, "flow"), *day_keys
    ).select(
        *day_keys,
        F.col("count_rows").alias("day_rows"),
        mean_flow().alias("day_mean"),
        F.count("*").over(trailing_window).cast("int").alias("trailing_days"),
        trailing_rows.alias("trailing_rows"),
        (F.sum("motor_vehicles").over(trailing_window) / trailing_rows).alias(
            "trailing_mean"
        ),
    )


def build_gap_filled_monthly_series(
    counts: DataFrame, authorities: DataFrame
) -> DataFrame:
    """Build monthly totals for every known authority over the observed date range, filling missing months with 0."""
    authority_codes = get_authority_codes(authorities)
    rows = parse_valid_counts(counts, "authority_code", "survey_date", "flow")
    monthly_totals = aggregate_flow_totals(
        rows, "authority_code", month_start(F.col("survey_date")).alias("month_start")
    )
    matched_totals = materialize(
        monthly_totals.join(authority_codes, "authority_code", "left_semi"), "monthly"
    )
    first_month, last_month = (
        F.lit(day).cast("date")
        for day in matched_totals.agg(
            F.min("month_start"), F.max("month_start")
        ).first()
    )
    date_spine = authority_codes.withColumn(
        "month_start", F.explode(months_spanned(first_month, last_month))
    )

    authority_window = Window.partitionBy("authority_code").orderBy("month_start")
    ytd_window = Window.partitionBy("authority_code", F.year("month_start")).orderBy(
        "month_start"
    )
    return (
        date_spine.join(matched_totals, ["authority_code", "month_start"], "left")
        .fillna(0)
        .withColumn("year_before", F.lag("motor_vehicles", 12).over(authority_window))
        .withColumn("year_to_date", F.sum("motor_vehicles").over(ytd_window))
        .select(*matched_totals.columns, "year_to_date", "year_before")
    )


def compute_chained_growth(levels: DataFrame, *series_keys: str) -> DataFrame:
    """Compute year-over-year growth per series, using count points that have a ``level`` in both years.

    ``levels`` has one row per series, ``count_point_id`` and ``year``. The growth ratios are chained into
    an index with a base of 100.
    """
    point_window = Window.partitionBy(*series_keys, "count_point_id").orderBy("year")
    previous_level = F.when(
        F.lag("year").over(point_window) == F.col("year") - 1,
        F.lag("level").over(point_window),
    )
    growth = (
        levels.withColumn("level_before", previous_level)
        .filter(F.col("level_before").isNotNull())
        .groupBy(*series_keys, "year")
        .agg(
            F.count("*").alias("matched_points"),
            F.try_divide(F.sum("level"), F.sum("level_before")).alias("growth_ratio"),
        )
    )
    cumulative_growth = F.product("growth_ratio").over(
        Window.partitionBy(*series_keys).orderBy("year")
    )
    return growth.withColumn(
        "chained_index", 100 * F.coalesce(cumulative_growth, F.lit(1.0))
    )


def compute_regional_growth(counts: DataFrame, areas: DataFrame) -> DataFrame:
    """Compute like-for-like growth in mean flow per region, controlling for changes in the set of surveyed points."""
    rows = with_region(
        parse_valid_counts(counts, "count_point_id", "authority_code", "year", "flow"),
        areas,
    )
    levels = aggregate_flow_totals(
        rows, "region_name", "count_point_id", "year"
    ).withColumn("level", mean_flow())
    return compute_chained_growth(levels, "region_name")


def fit_flow_trend(counts: DataFrame) -> DataFrame:
    """Fit a least-squares line of flow over time for each authority and road category with at least two dates.

    The sums are exact integers, so a constant flow has a slope of exactly 0 regardless of row order.
    """
    group_keys = ("authority_code", "road_category")
    daily_totals = aggregate_flow_totals(
        parse_valid_counts(counts, *group_keys, "survey_date", "flow"),
        *group_keys,
        "survey_date",
    )
    day_offset = F.datediff("survey_date", F.lit(_TREND_ORIGIN)).cast("decimal(10,0)")
    row_count = F.col("count_rows")
    flow = F.col("motor_vehicles")
    n = F.sum(row_count)
    sum_x = F.sum(day_offset * row_count)
    sum_y = F.sum(flow)
    covariance = n * F.sum(day_offset * flow) - sum_x * sum_y
    variance = n * F.sum(day_offset * day_offset * row_count) - sum_x * sum_x
    slope_per_day = F.try_divide(covariance.cast("double"), variance.cast("double"))
    return (
        daily_totals.groupBy(*group_keys)
        .agg(
            n.alias("count_rows"),
            F.count("*").alias("dates_counted"),
            (slope_per_day * _DAYS_PER_YEAR).alias("slope_per_year"),
            ((sum_y - slope_per_day * sum_x) / n).alias("flow_at_2010"),
        )
        .filter(F.col("dates_counted") > 1)
    )
