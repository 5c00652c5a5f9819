"""Entry points that run the incremental loads on an archive directory.

Each runs an initial load of the deliveries before the ``cut_over`` date, then applies the remaining
deliveries as one increment. ``location`` is the path of the new table and defaults to a new scratch
directory. ``calendar`` selects partitioning by ``month`` or by ``year``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans.incremental import periods, readings, roads, totals
from starmart.plans.warehouse.build import build
from starmart.plans.warehouse.store import Warehouse
from starmart.sources.archive import Archive
from starmart.sources.weather import sound_reports
from starmart.storage.scratch import new_scratch_path, scratch_scope
from starmart.storage.table import BY_MONTH, Table, folders_by

CUT_OVER = date(2014, 1, 1)


def _split_deliveries(df: DataFrame, cut_over: date) -> tuple[DataFrame, DataFrame]:
    is_before_cut_over = F.col("delivered_on") < cut_over
    return df.filter(is_before_cut_over), df.filter(~is_before_cut_over)


def merge_fact_increment(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    cut_over: date = CUT_OVER,
    calendar: str = "month",
) -> DataFrame:
    """Merge the increment, including late-arriving rows, into the stored hourly totals."""
    archive = Archive(spark, data_dir)
    table = Table(
        spark,
        location or new_scratch_path(spark, "hourly-totals"),
        folders_by(calendar),
    )
    for batch_df in _split_deliveries(archive.counts(), cut_over):
        totals.add_to_hourly_totals(table, batch_df, archive.areas())
    return totals.hourly_totals(table)


def upsert_corrected_counts(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    cut_over: date = CUT_OVER,
    calendar: str = "month",
) -> DataFrame:
    """Upsert corrections, keeping the latest reading per count point, direction and hour."""
    archive = Archive(spark, data_dir)
    table = Table(
        spark, location or new_scratch_path(spark, "readings"), folders_by(calendar)
    )
    for batch_df in _split_deliveries(archive.counts(), cut_over):
        readings.upsert_readings(table, batch_df)
    return table.read().select(*readings.READING_COLUMNS)


def extend_dim_road(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    cut_over: date = CUT_OVER,
) -> DataFrame:
    """Append new category and type combinations to the road dimension, preserving existing surrogate keys."""
    table = Table(spark, location or new_scratch_path(spark, "roads"))
    for batch_df in _split_deliveries(Archive(spark, data_dir).counts(), cut_over):
        roads.append_new_roads(table, batch_df)
    return table.read().withColumn("added", F.col("first_delivered_on") >= cut_over)


def restate_weather_periods(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    cut_over: date = CUT_OVER,
    calendar: str = "month",
) -> DataFrame:
    """Merge the weather increment into the stored periods, and return the inserted and updated periods."""
    archive = Archive(spark, data_dir)
    table = periods.get_period_table(
        spark, location or new_scratch_path(spark, "periods"), folders_by(calendar)
    )
    initial_df, increment_df = map(
        sound_reports, _split_deliveries(archive.weather_lines(), cut_over)
    )
    with scratch_scope(spark):
        periods.restate_periods(table, initial_df)
    return periods.restate_periods(table, increment_df)


def reload_fact_month(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    cut_over: date = CUT_OVER,
    year: int = 2011,
    month: int = 10,
) -> DataFrame:
    """Reload one month of stored daily totals from all deliveries, leaving the other months untouched."""
    counts_df = Archive(spark, data_dir).counts()
    table = Table(spark, location or new_scratch_path(spark, "daily-totals"), BY_MONTH)
    table.overwrite(totals.daily_totals(_split_deliveries(counts_df, cut_over)[0]))
    totals.reload_month(table, counts_df, year, month)
    return (
        table.read()
        .withColumn("reloaded", (F.col("year") == year) & (F.col("month") == month))
        .drop(*BY_MONTH)
    )
