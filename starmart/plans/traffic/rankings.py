"""Top-N rankings of count points and hours by traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.sources.areas import with_region
from starmart.sources.counts import aggregate_flow_totals, mean_flow, parse_valid_counts


def rank_busiest_points(
    counts: DataFrame, areas: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` count points by mean hourly flow per region and year.

    Filtering on the row number lets Spark apply the limit within each task before the shuffle.
    """
    rows = with_region(
        parse_valid_counts(counts, "count_point_id", "authority_code", "year", "flow"),
        areas,
    )
    point_flows = aggregate_flow_totals(
        rows, "region_name", "year", "count_point_id"
    ).withColumn("mean_flow", mean_flow())
    rank_window = Window.partitionBy("region_name", "year").orderBy(
        F.desc("mean_flow"), "count_point_id"
    )
    return (
        point_flows.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(
            "region_name", "year", "place", "count_point_id", "count_rows", "mean_flow"
        )
    )


def rank_busiest_hours(
    counts: DataFrame, areas: DataFrame, top_n: int = 100
) -> DataFrame:
    """Return the ``top_n`` (authority, hour) pairs ordered by motor vehicles; only the top rows reach the final task."""
    hourly_totals = aggregate_flow_totals(
        parse_valid_counts(counts, "authority_code", "counted_at", "flow"),
        "authority_code",
        "counted_at",
    )
    sort_order = [F.desc("motor_vehicles"), "counted_at", "authority_code"]
    top_hours = (
        with_region(hourly_totals, areas, "local_authority_name")
        .orderBy(*sort_order)
        .limit(top_n)
    )
    return top_hours.select(
        F.row_number().over(Window.orderBy(*sort_order)).alias("place"),
        "authority_code",
        "local_authority_name",
        "region_name",
        "counted_at",
        "count_rows",
        "motor_vehicles",
    ).orderBy("place")
