"""Entry points for the weather jobs, which read from an archive directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.plans.warehouse.dimensions import assign_weather_ids, region_dimension
from starmart.plans.weather import matching, patterns, periods
from starmart.sources.archive import Archive
from starmart.sources.weather import TEXT_FIELDS, with_pieces


def parse_weather_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each weather line into authority code, date, time and condition; missing fields are null."""
    return with_pieces(Archive(spark, data_dir).weather_lines()).select(
        "line_id", *TEXT_FIELDS, "reported_at"
    )


def weather_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid report with a validity period extending halfway to the adjacent reports."""
    return periods.compute_report_periods(Archive(spark, data_dir).reports())


def authority_weather_timeline(
    spark: SparkSession, data_dir: str, authority_id: str = "1"
) -> DataFrame:
    """Return one authority's reports and validity periods in chronological order."""
    archive = Archive(spark, data_dir)
    return periods.build_timeline(
        archive.weather_lines(), archive.authorities(), authority_id
    )


def weather_time_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the duration of each condition per authority and month."""
    return periods.compute_duration_by_month(Archive(spark, data_dir).reports())


def dominant_weather_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent condition per authority and hour, making ``weather_id`` a unique key."""
    archive = Archive(spark, data_dir)
    return patterns.find_dominant_conditions(
        assign_weather_ids(archive.weather_lines(), region_dimension(archive.areas()))
    )


def weather_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse each authority's consecutive reports with the same condition into spells."""
    return patterns.find_weather_spells(Archive(spark, data_dir).reports())


def weather_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-to-day transition frequencies between dominant weather conditions."""
    return patterns.transitions(Archive(spark, data_dir).reports())


def match_weather_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each count row to the report from the same authority whose validity period covers it."""
    archive = Archive(spark, data_dir)
    return matching.join_reports_by_period(archive.counts(), archive.reports())


def weather_coverage_by_authority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of counts per authority and year with the local weather data that analyses require."""
    archive = Archive(spark, data_dir)
    return matching.coverage(archive.counts(), archive.reports())


def latest_weather_before_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each distinct authority and count hour to the latest report within a 24-hour lookback."""
    archive = Archive(spark, data_dir)
    return matching.join_latest_report(archive.counts(), archive.reports())


def weather_report_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find weather reporting gaps longer than a week, with the number of count rows in each."""
    archive = Archive(spark, data_dir)
    return matching.find_report_gaps(archive.counts(), archive.reports())


def weather_effect_on_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cycle, HGV and motor traffic under each condition with the baseline for the same count points."""
    archive = Archive(spark, data_dir)
    return matching.compute_effect_on_flow(archive.counts(), archive.reports())
