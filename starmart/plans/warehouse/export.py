"""Denormalized CSV export of the fact table, for tools that cannot join a star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.numbers import total
from starmart.sources.areas import with_region
from starmart.sources.folder import WRITTEN_CSV_DIALECT
from starmart.storage.plain import overwrite_table


def export_fact(fact: DataFrame, areas: DataFrame, location: str) -> DataFrame:
    """Overwrite ``<location>/flat_fact`` with ``build_local_fact`` rows enriched with area names, and read it back.

    The output is CSV with headers, partitioned by year and region. Partition paths use the region code, because
    names may contain characters that a file system would alter.
    """
    enriched = with_region(
        fact, areas, "local_authority_name", "region_ons_code"
    ).withColumn("year", F.year("counted_at"))
    path = overwrite_table(
        enriched,
        location,
        "flat_fact",
        "csv",
        ("year", "region_ons_code"),
        **WRITTEN_CSV_DIALECT,
    )
    return fact.sparkSession.read.options(**WRITTEN_CSV_DIALECT).csv(
        path, enriched.schema
    )


def manifest(exported: DataFrame) -> DataFrame:
    """Compute control totals per year and region from the exported files."""
    # Pre-aggregate to a few rows per partition; the two distinct counts would otherwise triple the input rows.
    subtotals = exported.groupBy(
        "year", "region_name", "authority_code", "condition"
    ).agg(F.count("*").alias("fact_rows"), F.sum("sum_all_vehicles").alias("vehicles"))
    return subtotals.groupBy("year", "region_name").agg(
        F.sum("fact_rows").alias("fact_rows"),
        F.count_distinct("authority_code").alias("authorities"),
        F.count_distinct("condition").alias("conditions"),
        total("vehicles").alias("all_vehicles"),
    )
