"""Traffic totals and shares across the area, road and vehicle class hierarchies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.schemas import VEHICLE_CLASSES
from starmart.sources.areas import with_region
from starmart.sources.counts import aggregate_flow_totals, parse_valid_counts


def build_area_rollup(counts: DataFrame, areas: DataFrame) -> DataFrame:
    """Roll up motor vehicles by year, region and authority, with a grand total and each row's share of its parent."""
    yearly_totals = aggregate_flow_totals(
        parse_valid_counts(counts, "authority_code", "year", "flow"),
        "year",
        "authority_code",
    )
    level_index = F.bit_count(F.grouping_id())
    rollup = (
        with_region(yearly_totals, areas)
        .rollup("year", "region_name", "authority_code")
        .agg(
            F.lit(["authority", "region", "year", "total"])[level_index].alias("level"),
            F.sum("count_rows").alias("count_rows"),
            F.sum("motor_vehicles").alias("motor_vehicles"),
        )
    )
    level = F.col("level")
    parent_window = Window.partitionBy(
        level,
        F.when(level.isin("authority", "region"), F.col("year")),
        F.when(level == "authority", F.col("region_name")),
    )
    share = F.when(
        level != "total",
        F.try_divide("motor_vehicles", F.sum("motor_vehicles").over(parent_window)),
    )
    columns = (
        "level",
        "year",
        "region_name",
        "authority_code",
        "count_rows",
        "motor_vehicles",
    )
    return rollup.select(*columns, share.alias("share_of_parent"))


def build_truck_cube(counts: DataFrame) -> DataFrame:
    """Build a cube of truck totals and traffic share over year, road category and direction.

    Rows are pre-aggregated per count point, so the eight grouping sets expand those sums instead of the raw rows.
    """
    dimension_flags = {
        "year": "by_year",
        "road_category": "by_category",
        "direction_of_travel": "by_direction",
    }
    rows = parse_valid_counts(
        counts,
        "year",
        "flow",
        "all_hgvs",
        optional=["road_category", "direction_of_travel", "count_point_id"],
    )
    cube = (
        rows.groupBy(*dimension_flags, "count_point_id")
        .agg(F.sum("all_hgvs").alias("trucks"), F.sum("flow").alias("motor_vehicles"))
        .cube(*dimension_flags)
        .agg(
            *[
                (F.grouping(dimension) == 0).alias(flag)
                for dimension, flag in dimension_flags.items()
            ],
            F.sum("trucks").alias("trucks"),
            F.sum("motor_vehicles").alias("motor_vehicles"),
            F.count_distinct("count_point_id").alias("count_points"),
        )
    )
    share = F.try_divide("trucks", "motor_vehicles").alias("truck_share")
    return cube.select(
        *dimension_flags.values(),
        *dimension_flags,
        "trucks",
        "motor_vehicles",
        share,
        "count_points",
    )


def compute_vehicle_mix(counts: DataFrame, areas: DataFrame) -> DataFrame:
    """Compute each vehicle class's share per region and year, using only rows with valid values for all classes."""
    classes = list(VEHICLE_CLASSES)
    return (
        with_region(
            parse_valid_counts(counts, "authority_code", "year", *classes), areas
        )
        .groupBy("region_name", "year")
        .agg(*[F.sum(name).alias(name) for name in classes])
        .withColumn("all_classes", sum(map(F.col, classes)))
        .unpivot(
            ["region_name", "year", "all_classes"], classes, "vehicle_class", "vehicles"
        )
        .withColumn("share", F.try_divide("vehicles", "all_classes"))
        .drop("all_classes")
    )
