"""Incremental load jobs. Each applies one day's delivery to its table and is idempotent."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.plans.incremental import periods, readings, roads, totals
from starmart.sources.archive import Archive
from starmart.sources.weather import sound_reports
from starmart.storage.scratch import scratch_scope
from starmart.storage.table import Table

Job = Callable[[Archive, date, str, Sequence[str]], DataFrame]
"""Takes the archive, delivery date, table location and date partition columns, and returns the stored rows."""


def _filter_by_delivery_date(df: DataFrame, day: date) -> DataFrame:
    return df.filter(F.col("delivered_on") == day)


def _run_hourly_totals_job(
    archive: Archive, day: date, location: str, calendar: Sequence[str]
) -> DataFrame:
    table = Table(archive.spark, location, calendar)
    totals.add_to_hourly_totals(
        table, _filter_by_delivery_date(archive.counts(), day), archive.areas()
    )
    return totals.hourly_totals(table)


def _run_readings_job(
    archive: Archive, day: date, location: str, calendar: Sequence[str]
) -> DataFrame:
    table = Table(archive.spark, location, calendar)
    readings.upsert_readings(table, _filter_by_delivery_date(archive.counts(), day))
    return table.read().select(*readings.READING_COLUMNS)


def _run_roads_job(
    archive: Archive, day: date, location: str, _calendar: Sequence[str]
) -> DataFrame:
    table = Table(archive.spark, location)
    roads.append_new_roads(table, _filter_by_delivery_date(archive.counts(), day))
    return table.read()


def _run_weather_periods_job(
    archive: Archive, day: date, location: str, calendar: Sequence[str]
) -> DataFrame:
    table = periods.get_period_table(archive.spark, location, calendar)
    with scratch_scope(archive.spark):
        periods.restate_periods(
            table, sound_reports(_filter_by_delivery_date(archive.weather_lines(), day))
        )
    return table.read()


JOBS: dict[str, Job] = {
    "hourly_totals": _run_hourly_totals_job,
    "readings": _run_readings_job,
    "roads": _run_roads_job,
    "weather_periods": _run_weather_periods_job,
}
