"""Entry points that run the analyses on an archive directory. Star schema analyses read its stored warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.plans.analyses import standard, star, unmultiplied
from starmart.plans.warehouse.local_fact import build_local_fact
from starmart.plans.warehouse.queries import get_or_build_warehouse
from starmart.plans.warehouse.store import Warehouse
from starmart.sources.archive import Archive
from starmart.storage.scratch import new_scratch_path

DEFAULT_REGION = "Brenmarch"


def _get_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    return get_or_build_warehouse(Archive(spark, data_dir))


def vehicles_by_region_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vehicle totals per month and region, pivoted by weather condition."""
    return standard.VEHICLES_BY_WEATHER.table(_get_warehouse(spark, data_dir))


def trucks_by_region_road(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return truck totals per month and region, pivoted by road category."""
    return standard.TRUCKS_BY_ROAD.table(_get_warehouse(spark, data_dir))


def vehicles_by_region_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vehicle totals per hour of day and region, pivoted by the raw direction value."""
    return standard.VEHICLES_BY_DIRECTION.table(_get_warehouse(spark, data_dir))


def preview_vehicles_by_region_weather(
    spark: SparkSession, data_dir: str, rows: int = 100
) -> DataFrame:
    """Return the first rows of the weather analysis in chronological order, to spot-check a build."""
    return standard.VEHICLES_BY_WEATHER.preview(_get_warehouse(spark, data_dir), rows)


def preview_trucks_by_region_road(
    spark: SparkSession, data_dir: str, rows: int = 100
) -> DataFrame:
    """Return the first rows of the truck analysis in chronological order, to spot-check a build."""
    return standard.TRUCKS_BY_ROAD.preview(_get_warehouse(spark, data_dir), rows)


def preview_vehicles_by_region_direction(
    spark: SparkSession, data_dir: str, rows: int = 100
) -> DataFrame:
    """Return the first rows of the direction analysis ordered by hour, to spot-check a build."""
    return standard.VEHICLES_BY_DIRECTION.preview(_get_warehouse(spark, data_dir), rows)


def vehicles_by_weather_month_view(
    spark: SparkSession, data_dir: str, month: str = "2006-4"
) -> DataFrame:
    """Publish one month of vehicles by region and weather as the view ``analysis1_vehicles_number``."""
    return standard.VEHICLES_BY_WEATHER.publish(_get_warehouse(spark, data_dir), month)


def trucks_by_road_month_view(
    spark: SparkSession, data_dir: str, month: str = "2011-10"
) -> DataFrame:
    """Publish one month of trucks by region and road category as the view ``analysis2_trucks_number``."""
    return standard.TRUCKS_BY_ROAD.publish(_get_warehouse(spark, data_dir), month)


def vehicles_by_direction_hour_view(
    spark: SparkSession, data_dir: str, hour: str = "17"
) -> DataFrame:
    """Publish one hour of vehicles by region and direction as the view ``analysis3_vehicles_number``."""
    return standard.VEHICLES_BY_DIRECTION.publish(_get_warehouse(spark, data_dir), hour)


def analysis_by_found_series(
    spark: SparkSession, data_dir: str, analysis: str = "direction"
) -> DataFrame:
    """Return the ``weather``, ``road`` or ``direction`` analysis with pivot columns inferred from the data."""
    if analysis not in standard.ANALYSES:
        raise ValueError(
            f"unknown analysis {analysis!r}; choose from {', '.join(standard.ANALYSES)}"
        )
    return standard.ANALYSES[analysis].as_found(_get_warehouse(spark, data_dir)).whole()


def chart_totals_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data for the three standard analyses, with each series summed per region."""
    return standard.compute_chart_totals(_get_warehouse(spark, data_dir))


def adhoc_star_analysis(
    spark: SparkSession,
    data_dir: str,
    measure: str = "sum_buses_and_coaches",
    rows: str = "year",
    columns: str = "region_name",
    filter_by: str = "road_type",
    filter_value: str | None = "Major",
) -> DataFrame:
    """Pivot a fact measure using three dimension attributes: one for rows, one for columns and one as a filter."""
    return star.analyse(
        _get_warehouse(spark, data_dir),
        measure,
        rows,
        columns,
        {filter_by: filter_value},
    ).whole()


def vehicles_by_local_weather(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write vehicle totals per month and region, pivoted by the local conditions in the data, and return the cells."""
    archive = Archive(spark, data_dir)
    areas_df = archive.areas()
    fact_df = build_local_fact(
        archive.counts(),
        archive.reports(),
        areas_df,
        measures=["all_motor_vehicles", "pedal_cycles"],
    )
    pivot_table = unmultiplied.pivot_by_weather(fact_df, areas_df)
    return pivot_table.store(location or new_scratch_path(spark, "cross-tab")).cells(
        "vehicles"
    )


def vehicles_by_folded_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vehicle totals per hour of day and region, pivoted by direction with spelling variants merged."""
    archive = Archive(spark, data_dir)
    return unmultiplied.pivot_by_normalised_direction(archive.counts(), archive.areas())


def region_motor_series_by_weather(
    spark: SparkSession, data_dir: str, region: str = DEFAULT_REGION
) -> DataFrame:
    """Return a region's daily and monthly motor vehicle totals by local weather condition."""
    archive = Archive(spark, data_dir)
    return unmultiplied.compute_motor_series(
        archive.counts(), archive.reports(), archive.areas(), region
    )


def region_truck_series_by_road_type(
    spark: SparkSession, data_dir: str, region: str = DEFAULT_REGION
) -> DataFrame:
    """Return a region's daily and monthly truck totals by road type."""
    archive = Archive(spark, data_dir)
    return unmultiplied.compute_truck_series(archive.counts(), archive.areas(), region)
