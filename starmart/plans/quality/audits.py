"""Audit the fact load for dropped rows, join fan-out and referential integrity of the star schema."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.numbers import total
from starmart.operators.frequencies import histogram
from starmart.operators.joins import materialize_lookup
from starmart.plans.warehouse import keys
from starmart.plans.warehouse.dimensions import with_authority_id
from starmart.plans.warehouse.fact import (
    merge_limb_sums,
    select_keys_and_measures,
    sum_by_limb,
    count_weather_by_end_hour,
    truncated_total,
)
from starmart.plans.warehouse.store import DIMENSION_IDS, StarSchema, Warehouse
from starmart.sources.areas import with_region
from starmart.storage.scratch import materialize


def audit_dropped_counts(counts: DataFrame, areas: DataFrame) -> DataFrame:
    """Count the rows dropped by the fact load per authority code, broken down by missing dimension."""
    required_keys = {
        "no_region": "region_ons_code",
        "no_road": "road_category",
        "no_direction": "direction_of_travel",
        "no_time": "timestamp_id",
    }
    drop_conditions = {name: F.col(key).isNull() for name, key in required_keys.items()}
    drop_conditions["dropped_rows"] = reduce(operator.or_, drop_conditions.values())
    return (
        with_region(
            select_keys_and_measures(counts), areas, "region_ons_code", how="left"
        )
        .groupBy("authority_code")
        .agg(
            F.count("*").alias("count_rows"),
            *[
                F.count_if(condition).alias(name)
                for name, condition in drop_conditions.items()
            ],
        )
    )


def reconcile_with_source(counts: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Report how the road and weather joins inflate source row counts and motor vehicle totals per region and year.

    ``foreign_pairings`` counts matches with another authority's weather. Join fan-out is computed by
    multiplying match counts, without producing the joined rows.
    """
    fact_totals = (
        warehouse.read("fact")
        .join(warehouse.lookup("dim_regions"), "region_auth_id")
        .groupBy("region_name", "year")
        .agg(total("sum_all_motor_vehicles").alias("fact_motor"))
    )
    return (
        _compute_expected_matches(counts, warehouse)
        .join(fact_totals, ["region_name", "year"], "full")
        .fillna(0)
    )


def _compute_expected_matches(counts: DataFrame, warehouse: Warehouse) -> DataFrame:
    with_direction = select_keys_and_measures(counts).filter(
        F.col("direction_of_travel").isNotNull()
    )
    with_authority = with_authority_id(
        with_direction, warehouse.read("dim_regions"), "region_name"
    )
    road_types = histogram(
        warehouse.read("dim_road"), "road_category"
    ).withColumnRenamed("weight", "road_types")
    clock_hour = keys.extract_clock_hour(F.col("timestamp_id")).alias("clock_hour")
    hours = warehouse.lookup("dim_time").select("timestamp_id", "year", clock_hour)
    weather_by_authority = materialize(
        count_weather_by_end_hour(warehouse.read("dim_weather"))
        .join(hours, "clock_hour", "left_semi")
        .groupBy(
            "clock_hour",
            keys.extract_authority_id(F.col("weather_id")).alias("region_auth_id"),
        )
        .agg(F.sum("weather_rows").alias("own_weather")),
        "own-weather",
    )
    weather_by_hour = weather_by_authority.groupBy("clock_hour").agg(
        F.sum("own_weather").alias("any_weather")
    )
    with_weather = with_authority.join(hours, "timestamp_id").join(
        materialize_lookup(weather_by_hour, "any-weather"), "clock_hour", "left"
    )
    # Hour and authority matter only when a weather period ends. Null them otherwise, leaving few groups per region and year.
    weather_join_keys = {
        name: F.when(F.col("any_weather") > 0, F.col(name))
        for name in ("clock_hour", "region_auth_id")
    }
    matched_sums = (
        sum_by_limb(
            with_weather.withColumns(weather_join_keys),
            "region_name",
            "year",
            "road_category",
            "any_weather",
            *weather_join_keys,
        )
        .join(road_types, "road_category")
        .join(weather_by_authority, list(weather_join_keys), "left")
        .fillna(0, ["any_weather", "own_weather"])
    )
    road_matches = F.col("count_rows") * F.col("road_types")
    metrics = {
        "kept_rows": F.col("count_rows"),
        "road_pairings": road_matches,
        "all_pairings": road_matches * F.greatest("any_weather", F.lit(1)),
        "foreign_pairings": road_matches
        * (F.col("any_weather") - F.col("own_weather")),
    }
    totals = merge_limb_sums(
        materialize(matched_sums.withColumns(metrics), "kept-sums"),
        ["region_name", "year"],
        list(metrics),
    )
    return totals.select(
        "region_name",
        "year",
        *metrics,
        truncated_total("all_motor_vehicles").alias("source_motor"),
    )


def key_checks(warehouse: StarSchema) -> DataFrame:
    """Count null, duplicate and unreferenced ids, as well as orphaned fact rows, for each dimension.

    The fact table is scanned once; fact and dimension ids are unioned and aggregated together to avoid five joins.
    """

    def unpivot_ids(table: str, dimensions: list[str], held: int) -> DataFrame:
        id_cols = [
            F.col(DIMENSION_IDS[name]).cast("string").alias(name) for name in dimensions
        ]
        unpivoted = (
            warehouse.read(table)
            .select(*id_cols)
            .unpivot([], dimensions, "table_name", "id")
        )
        return unpivoted.withColumns({"held": F.lit(held), "used": F.lit(1 - held)})

    dimension_names = list(DIMENSION_IDS)
    all_dimensions = warehouse.spark.range(1, numPartitions=1).select(
        F.explode(F.lit(dimension_names)).alias("table_name")
    )
    id_dfs = [
        unpivot_ids("fact", dimension_names, held=0),
        *[unpivot_ids(name, [name], held=1) for name in dimension_names],
    ]
    id_counts = (
        reduce(DataFrame.unionByName, id_dfs)
        .unionByName(all_dimensions, allowMissingColumns=True)
        .groupBy("table_name", "id")
        .agg(total("held").alias("held"), total("used").alias("used"))
    )
    dim_count = F.col("held")
    fact_count = F.col("used")
    is_null = F.col("id").isNull()
    return id_counts.groupBy("table_name").agg(
        total(dim_count).alias("row_count"),
        total(F.when(is_null, dim_count)).alias("null_id_rows"),
        F.count_if(~is_null & (dim_count > 1)).alias("repeated_ids"),
        total(F.when(is_null | (fact_count == 0), dim_count)).alias("unused_rows"),
        total(F.when(~is_null & (dim_count == 0), fact_count)).alias("orphan_facts"),
    )
