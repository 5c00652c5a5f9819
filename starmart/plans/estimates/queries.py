"""Entry points that run the approximate queries on an archive directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.plans.estimates import sampling, sketches
from starmart.sources.archive import Archive


def approx_count_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct count points surveyed per region and year, with subtotals and a grand total."""
    archive = Archive(spark, data_dir)
    return sketches.estimate_distinct_points(archive.counts(), archive.areas())


def approx_flow_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of hourly flow per region and year."""
    archive = Archive(spark, data_dir)
    return sketches.estimate_flow_percentiles(archive.counts(), archive.areas())


def approx_most_counted_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which roads account for at least 0.5% of the count rows."""
    return sketches.estimate_frequent_roads(Archive(spark, data_dir).counts())


def sample_survey_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic, weighted 5% sample of survey days, stratified by road category and year."""
    return sampling.sample_days(Archive(spark, data_dir).counts())
