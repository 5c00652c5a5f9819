"""Entry points that run the models on an archive directory. Predictive models hold out dates from ``learn_before`` onward."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starmart.plans.models import (
    annual_flow,
    forecast,
    hourly,
    profiles,
    road_type,
    seasonality,
)
from starmart.plans.traffic import counters
from starmart.sources.archive import Archive

HOLDOUT_START_DATE = date(2014, 1, 1)


def fit_seasonal_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit month, weekday and hour traffic factors, controlling for which points were surveyed when."""
    return seasonality.fit_flow_factors(Archive(spark, data_dir).counts())


def annual_average_daily_flow(
    spark: SparkSession, data_dir: str, night_factor: float = annual_flow.NIGHT_FACTOR
) -> DataFrame:
    """Estimate average daily flow per count point, vehicle class and year, including years without a survey."""
    archive = Archive(spark, data_dir)
    return annual_flow.estimate_annual_flows(
        archive.counts(), archive.areas(), night_factor
    )


def annual_flow_accuracy(
    spark: SparkSession,
    data_dir: str,
    night_factor: float = annual_flow.NIGHT_FACTOR,
    tolerance: float = annual_flow.TOLERANCE,
) -> DataFrame:
    """Evaluate survey-based annual flow estimates against automatic counter measurements."""
    measured = counters.measured_flows(Archive(spark, data_dir).counter_hours())
    return annual_flow.evaluate_accuracy(
        annual_average_daily_flow(spark, data_dir, night_factor), measured, tolerance
    )


def cluster_daily_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group count points into four clusters by their daytime traffic profile."""
    return profiles.cluster_profiles(Archive(spark, data_dir).counts())


def predict_hourly_flow(
    spark: SparkSession, data_dir: str, learn_before: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Model hourly motor traffic from location, road and calendar features, and predict the holdout readings."""
    return hourly.predict_flows(Archive(spark, data_dir).counts(), learn_before)


def impute_missing_cycles(
    spark: SparkSession, data_dir: str, learn_before: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Impute missing pedal cycle counts, and estimate the holdout readings for evaluation."""
    return hourly.impute_cycles(Archive(spark, data_dir).counts(), learn_before)


def classify_road_type(
    spark: SparkSession, data_dir: str, learn_before: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Classify roads as major or minor from a day's traffic, to fill in missing types and identify suspect ones."""
    return road_type.classify_survey_days(
        Archive(spark, data_dir).counts(), learn_before
    )


def forecast_region_flow(
    spark: SparkSession, data_dir: str, year: int = HOLDOUT_START_DATE.year
) -> DataFrame:
    """Forecast each region's monthly mean flow for a year, and compare it with the actuals."""
    archive = Archive(spark, data_dir)
    return forecast.forecast_year(archive.counts(), archive.areas(), year)
