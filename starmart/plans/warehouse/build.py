"""Load the warehouse from raw data: a single table, a full rebuild, or the remainder of an interrupted build."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache, reduce
from itertools import dropwhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.numbers import total
from starmart.operators.shares import get_small_file_options
from starmart.plans.warehouse import dimensions
from starmart.plans.warehouse.fact import (
    count_terms,
    fact_rows,
    select_keys_and_measures,
)
from starmart.plans.warehouse.store import TABLES, Warehouse
from starmart.sources.archive import Archive
from starmart.sources.areas import build_area_hierarchy
from starmart.sources.folder import SourceFolder
from starmart.storage.scratch import (
    get_parquet_compression_options,
    interim_tables,
    materialize,
    scratch_scope,
)

log = logging.getLogger(__name__)

Source = SourceFolder | Archive
"""Both provide the same raw rows: ``SourceFolder`` from CSV and text files, ``Archive`` from Parquet tables."""

StopSignal = Callable[[str], bool]
"""Called with the table name after its files are written, before the load is committed. Return True to abort."""

# These dimensions get their surrogate keys at load time. Reassigning them invalidates the fact table's foreign keys.
_SURROGATE_KEY_DIMENSIONS = ("dim_road", "dim_directions")
_COUNT_DIMENSION_BUILDERS = {
    "dim_road": dimensions.road_dimension,
    "dim_directions": dimensions.direction_dimension,
    "dim_time": dimensions.time_dimension,
}


class BuildStoppedError(RuntimeError):
    """Raised when the stop signal aborts a build. Call :func:`resume` to complete it."""


def _rows(
    source: Source, warehouse: Warehouse, name: str, get_terms: Callable[[], DataFrame]
) -> DataFrame:
    if name == "dim_regions":
        areas = build_area_hierarchy(source.authorities(), source.regions())
        return dimensions.region_dimension(areas).orderBy("region_auth_id")
    if name == "dim_weather":
        return dimensions.weather_dimension(
            source.weather_lines(), warehouse.read("dim_regions")
        )
    return (
        fact_rows(get_terms(), warehouse)
        if name == "fact"
        else _COUNT_DIMENSION_BUILDERS[name](get_terms())
    )


@contextmanager
def _parse_counts_lazily(
    source: Source, warehouse: Warehouse
) -> Iterator[Callable[[], DataFrame]]:
    """Yield a memoized function that parses the count files on first use, so four tables share a single parse."""
    with interim_tables(warehouse.spark) as write_interim:

        def get_terms() -> DataFrame:
            parsed = count_terms(source.counts(), warehouse.read("dim_regions"))
            return write_interim(
                parsed,
                "count-terms",
                **get_parquet_compression_options(warehouse.spark),
                **get_small_file_options(warehouse.spark),
            )

        yield cache(get_terms)


def load(source: Source, warehouse: Warehouse, name: str) -> DataFrame:
    """Overwrite one table and read it back. Any dimensions it depends on are read from the warehouse.

    Existing roads and directions keep their surrogate keys. If one has been removed from the source, the keys are
    reassigned and the fact table is invalidated until it is reloaded.
    """
    if name not in TABLES:
        raise ValueError(f"unknown table {name!r}; choose from {', '.join(TABLES)}")
    with _parse_counts_lazily(source, warehouse) as get_terms, scratch_scope(
        warehouse.spark
    ):
        df = _rows(
            source,
            warehouse,
            name,
            (
                get_terms
                if name == "fact"
                else lambda: select_keys_and_measures(source.counts())
            ),
        )
        if name in _SURROGATE_KEY_DIMENSIONS and warehouse.has("fact"):
            extended = (
                dimensions.try_extend_dimension(warehouse.read(name), df)
                if warehouse.has(name)
                else None
            )
            if extended is None:
                warehouse.withdraw("fact")
            else:
                df = materialize(extended, name)
        with warehouse.loading(name, df):
            log.info("loaded %s into %s", name, warehouse.location)
    return warehouse.read(name)


def resume(
    source: Source, warehouse: Warehouse, should_stop: StopSignal | None = None
) -> list[str]:
    """Load the first incomplete table and all later ones, and return their names. The source must be unchanged.

    Fails fast: a failed load ends the run before any work starts on the next table.
    """
    pending_tables = list(dropwhile(warehouse.has, TABLES))
    warehouse.clear(pending_tables)
    with _parse_counts_lazily(source, warehouse) as get_terms:
        for name in pending_tables:
            with scratch_scope(warehouse.spark), warehouse.loading(
                name, _rows(source, warehouse, name, get_terms)
            ):
                if should_stop and should_stop(name):
                    raise BuildStoppedError(f"stopped while loading {name}")
                log.info("loaded %s into %s", name, warehouse.location)
    return pending_tables


def build(
    source: Source, warehouse: Warehouse, should_stop: StopSignal | None = None
) -> None:
    """Clear the warehouse and load all its tables in order."""
    warehouse.withdraw(*TABLES)
    resume(source, warehouse, should_stop)


def summarise_tables(warehouse: Warehouse) -> DataFrame:
    """Return the row count of each table, plus the total vehicle count for the fact table."""

    def summarise_table(name: str) -> DataFrame:
        vehicles = (
            total("sum_all_vehicles") if name == "fact" else F.lit(None).cast("bigint")
        )
        stats = warehouse.read(name).agg(
            F.count("*").alias("row_count"), vehicles.alias("all_vehicles")
        )
        return stats.select(F.lit(name).alias("table_name"), "*")

    return reduce(DataFrame.unionByName, map(summarise_table, TABLES))


def summarise_resumed_build(
    warehouse: Warehouse, loaded_tables: list[str]
) -> DataFrame:
    """Return each table's load order, whether :func:`resume` kept or loaded it, and its row count."""
    name = F.col("table_name")
    return summarise_tables(warehouse).select(
        name,
        F.array_position(F.lit(list(TABLES)), name).cast("int").alias("load_order"),
        F.when(name.isin(loaded_tables), "loaded").otherwise("kept").alias("action"),
        "row_count",
    )
