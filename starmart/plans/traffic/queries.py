"""Entry points for computing traffic statistics from an archive folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.plans.traffic import (
    counters,
    distributions,
    rankings,
    rhythms,
    series,
    totals,
)
from starmart.sources.archive import Archive


def traffic_rollup_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up motor vehicle totals by year, region and authority, with each row's share of its parent."""
    archive = Archive(spark, data_dir)
    return totals.build_area_rollup(archive.counts(), archive.areas())


def truck_cube_by_road(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute truck totals and truck share by year, road category and direction, with all subtotals."""
    return totals.build_truck_cube(Archive(spark, data_dir).counts())


def vehicle_mix_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vehicle class's share of traffic per region and year."""
    archive = Archive(spark, data_dir)
    return totals.compute_vehicle_mix(archive.counts(), archive.areas())


def busiest_count_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 count points by mean hourly flow per region and year."""
    archive = Archive(spark, data_dir)
    return rankings.rank_busiest_points(archive.counts(), archive.areas())


def busiest_authority_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 (authority, hour) pairs by motor vehicle total, in rank order."""
    archive = Archive(spark, data_dir)
    return rankings.rank_busiest_hours(archive.counts(), archive.areas())


def rolling_authority_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each authority's mean hourly flow per day and its 28-day rolling mean."""
    return series.compute_rolling_flow(Archive(spark, data_dir).counts())


def monthly_series_gap_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled monthly series per authority, with year-to-date and same-month-last-year totals."""
    archive = Archive(spark, data_dir)
    return series.build_gap_filled_monthly_series(
        archive.counts(), archive.authorities()
    )


def like_for_like_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year growth and a chained index per region, using points surveyed in both years."""
    archive = Archive(spark, data_dir)
    return series.compute_regional_growth(archive.counts(), archive.areas())


def authority_flow_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend of hourly flow over time per authority and road category."""
    return series.fit_flow_trend(Archive(spark, data_dir).counts())


def peak_hour_by_survey_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the peak hour and its share of daily volume per count point and survey date."""
    return rhythms.find_peak_hours(Archive(spark, data_dir).counts())


def weekly_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of flow per road category, weekday and hour."""
    return rhythms.compute_weekly_profile(Archive(spark, data_dir).counts())


def tidal_flow_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare morning and evening peak directional splits to find commuter roads whose dominant direction reverses."""
    return rhythms.compute_tidal_imbalance(Archive(spark, data_dir).counts())


def flow_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact design percentiles of hourly flow per road category and hour of day."""
    return distributions.compute_design_percentiles(Archive(spark, data_dir).counts())


def flow_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hourly counts that are outliers for their count point, such as data entry errors and road closures."""
    return distributions.outliers(Archive(spark, data_dir).counts())


def clipped_baseline_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each count point's baseline flow using iterative sigma clipping."""
    return distributions.compute_clipped_baselines(Archive(spark, data_dir).counts())


def counter_year_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report availability, longest outage, daily flow, night share and design hour per automatic counter and year."""
    return counters.build_annual_report(Archive(spark, data_dir).counter_hours())
