"""Entry points for the warehouse loads.

The six star schema tables are loaded from CSV and text files. ``data_dir`` is either the directory containing
them, or an archive, which is first restored to such files. Each load writes to ``<location>/<table>``, using
a scratch directory if no location is given.
"""

from __future__ import annotations

from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.times import year_and_month
from starmart.plans.warehouse import build, count_points, export, replacement
from starmart.plans.warehouse.fact import read_resolved_fact
from starmart.plans.warehouse.local_fact import build_local_fact
from starmart.plans.warehouse.store import ExternalTables, Warehouse
from starmart.sources.archive import WAREHOUSE_INPUTS, Archive
from starmart.sources.folder import SourceFolder
from starmart.storage.plain import overwrite_table
from starmart.storage.scratch import get_named_lock, new_scratch_path
from starmart.storage.table import folders_by

_CODE_LISTS = ("local_authorities", "traffic_regions")

# Location of the warehouse this application built for each archive. Analyses read from it, so it is never reloaded.
_built_warehouses: dict[str, str] = {}


def _get_source(spark: SparkSession, data_dir: str, *tables: str) -> SourceFolder:
    archive = Archive(spark, data_dir)
    return (
        archive.source_folder(*tables)
        if archive.exists()
        else SourceFolder(spark, data_dir)
    )


def _get_warehouse(
    spark: SparkSession,
    location: str | None,
    table_format: str,
    calendar: str = "month",
) -> Warehouse:
    return Warehouse(
        spark,
        location or new_scratch_path(spark, "warehouse"),
        table_format,
        folders_by(calendar),
    )


def _write_and_read_back(
    df: DataFrame,
    location: str | None,
    name: str,
    partition_columns: tuple[str, ...] = (),
) -> DataFrame:
    spark = df.sparkSession
    path = overwrite_table(
        df, location or new_scratch_path(spark, "tables"), name, by=partition_columns
    )
    return spark.read.schema(df.schema).parquet(path)


def get_or_build_warehouse(archive: Archive) -> Warehouse:
    """Return the archive's warehouse, building it first if this application has not already done so."""
    cache_key = archive.workspace(*WAREHOUSE_INPUTS)
    with get_named_lock(cache_key):
        warehouse = _get_warehouse(
            archive.spark, _built_warehouses.get(cache_key), "parquet"
        )
        if cache_key not in _built_warehouses:
            build.build(archive, warehouse)
            _built_warehouses[cache_key] = warehouse.location
    return warehouse


def build_warehouse(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    table_format: str = "parquet",
    calendar: str = "month",
) -> DataFrame:
    """Rebuild the five dimensions and the fact table, and report each table's stored row count."""
    archive = Archive(spark, data_dir)
    warehouse = _get_warehouse(spark, location, table_format, calendar)
    build.build(_get_source(spark, data_dir), warehouse)
    if location is None and archive.exists():
        with get_named_lock(cache_key := archive.workspace(*WAREHOUSE_INPUTS)):
            _built_warehouses.setdefault(cache_key, warehouse.location)
    return build.summarise_tables(warehouse)


def resume_warehouse_build(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    stop_during: str = "dim_directions",
) -> DataFrame:
    """Simulate failure recovery: interrupt a build during one load, resume it, and report which tables were kept."""
    source = _get_source(spark, data_dir)
    warehouse = _get_warehouse(spark, location, "parquet")
    with suppress(build.BuildStoppedError):
        build.build(source, warehouse, should_stop=lambda name: name == stop_during)
    return build.summarise_resumed_build(warehouse, build.resume(source, warehouse))


def replace_warehouse(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    cut_over: date = date(2014, 1, 1),
    first_format: str = "parquet",
    table_format: str = "orc",
) -> DataFrame:
    """Build from the deliveries before ``cut_over``, rebuild from the full archive, and report the differences."""
    archive = Archive(spark, data_dir)
    initial_warehouse = _get_warehouse(spark, location, first_format)
    build.build(archive.source_folder(delivered_before=cut_over), initial_warehouse)
    return replacement.replace(
        archive.source_folder(),
        ExternalTables(spark, initial_warehouse.location, first_format),
        table_format,
    )


def load_dim_regions(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    table_format: str = "parquet",
) -> DataFrame:
    """Load the region dimension: each local authority with its region."""
    return build.load(
        _get_source(spark, data_dir, *_CODE_LISTS),
        _get_warehouse(spark, location, table_format),
        "dim_regions",
    )


def load_dim_weather(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    table_format: str = "parquet",
) -> DataFrame:
    """Load the weather dimension: one row per line of a known authority, with an id and a validity period."""
    warehouse = _get_warehouse(spark, location, table_format)
    if not warehouse.has("dim_regions"):
        build.load(_get_source(spark, data_dir, *_CODE_LISTS), warehouse, "dim_regions")
    return build.load(
        _get_source(spark, data_dir, "weather_lines"), warehouse, "dim_weather"
    )


def load_dim_road(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    table_format: str = "parquet",
) -> DataFrame:
    """Load the road dimension: each distinct combination of category and type, with a surrogate key."""
    return build.load(
        _get_source(spark, data_dir, "traffic_counts"),
        _get_warehouse(spark, location, table_format),
        "dim_road",
    )


def load_dim_directions(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    table_format: str = "parquet",
) -> DataFrame:
    """Load the direction dimension: each distinct direction as spelt in the source, with consecutive surrogate keys."""
    source = _get_source(spark, data_dir, "traffic_counts")
    return build.load(
        source, _get_warehouse(spark, location, table_format), "dim_directions"
    )


def load_dim_time(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    table_format: str = "parquet",
) -> DataFrame:
    """Load the time dimension: each distinct count date and hour, with its id and calendar fields."""
    return build.load(
        _get_source(spark, data_dir, "traffic_counts"),
        _get_warehouse(spark, location, table_format),
        "dim_time",
    )


def load_fact(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    table_format: str = "parquet",
) -> DataFrame:
    """Load any missing dimensions and the fact table, and return the facts with road and direction ids resolved."""
    source = _get_source(spark, data_dir)
    warehouse = _get_warehouse(spark, location, table_format)
    if "fact" not in build.resume(source, warehouse):
        build.load(source, warehouse, "fact")
    return read_resolved_fact(warehouse)


def load_fact_local_weather(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    calendar: str = "month",
) -> DataFrame:
    """Load the local-weather fact table, which counts each row once and joins it to its own authority's weather."""
    archive = Archive(spark, data_dir)
    fact = build_local_fact(archive.counts(), archive.reports(), archive.areas())
    dated_fact = fact.withColumns(year_and_month("counted_at"))
    return _write_and_read_back(
        dated_fact, location, "fact_local_weather", folders_by(calendar)
    ).select(*fact.columns)


def export_flat_fact(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Export the local-weather fact table as CSV partitioned by year and region, and return the manifest."""
    archive = Archive(spark, data_dir)
    areas = archive.areas()
    fact = build_local_fact(archive.counts(), archive.reports(), areas)
    return export.manifest(
        export.export_fact(fact, areas, location or new_scratch_path(spark, "export"))
    )


def load_dim_count_point(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load the count point dimension, with deterministic, consecutive surrogate keys."""
    return _write_and_read_back(
        count_points.build_count_point_dimension(Archive(spark, data_dir).counts()),
        location,
        "dim_count_point",
    )


def count_point_history(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load the SCD Type 2 history of each count point's road name, category and type."""
    return _write_and_read_back(
        count_points.build_road_history(Archive(spark, data_dir).counts()),
        location,
        "count_point_history",
    )
