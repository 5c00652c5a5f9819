"""Row-level validation that splits raw data into valid, typed rows and quarantined rows with rejection reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.numbers import total, vehicle_count
from starmart.operators.joins import broadcast_if_small
from starmart.operators.routing import accepted, quarantined, route
from starmart.schemas import MEASURES
from starmart.sources.areas import get_authority_codes, with_region
from starmart.sources.counts import field, normalize_authority_column
from starmart.sources.weather import TEXT_FIELDS, REPORT_COLUMNS, with_pieces

_TYPED_FIELDS = (
    "count_point_id",
    "direction_of_travel",
    "direction_letter",
    "survey_date",
    "hour",
    "authority_code",
    "road_name",
    "road_category",
    "road_type",
    *MEASURES,
    "delivered_on",
)
TYPED_COLUMNS = (*_TYPED_FIELDS, "region_ons_code", "region_name")


def parse_counts_with_raw(counts: DataFrame, areas: DataFrame) -> DataFrame:
    """Parse every count row into :data:`TYPED_COLUMNS` (null if invalid), keeping the original in a ``raw`` struct."""
    typed_rows = normalize_authority_column(
        counts.withColumn("raw", F.struct(*counts.columns))
    ).select("raw", *map(field, _TYPED_FIELDS))
    return with_region(typed_rows, areas, "region_ons_code", how="left")


def apply_count_checks(counts: DataFrame, areas: DataFrame) -> DataFrame:
    """Parse counts with :func:`parse_counts_with_raw` and add a ``verdict`` column listing all failed checks."""
    required_fields = {
        "date": ["survey_date"],
        "hour": ["hour"],
        "region": ["region_ons_code"],
        "direction": ["direction_letter"],
        "road": ["road_category", "road_type"],
        "measure": MEASURES,
    }
    failures = [
        F.when(F.expr(" OR ".join(f"{name} IS NULL" for name in fields)), check)
        for check, fields in required_fields.items()
    ]
    return parse_counts_with_raw(counts, areas).withColumn(
        "verdict", F.concat_ws(",", *failures)
    )


def route_counts(counts: DataFrame, areas: DataFrame) -> DataFrame:
    """Accept rows that pass every check, and quarantine the rest with their ``verdict``."""
    checked_rows = apply_count_checks(counts, areas)
    return route(
        checked_rows,
        F.col("verdict") == "",
        accept=TYPED_COLUMNS,
        quarantine=["raw.*", "verdict"],
    )


def summarise_verdicts(routed_rows: DataFrame) -> DataFrame:
    """Count rows and motor vehicles per ``verdict`` from :func:`route_counts`, labelling accepted rows ``ok``."""
    flow = F.col("all_motor_vehicles")
    accepted_rows = accepted(routed_rows).select(
        F.lit("ok").alias("verdict"), flow.alias("flow")
    )
    quarantined_rows = quarantined(routed_rows).select(
        "verdict", vehicle_count(flow).alias("flow")
    )
    by_verdict = accepted_rows.unionByName(quarantined_rows).groupBy("verdict")
    return by_verdict.agg(
        F.count("*").alias("count_rows"), total("flow").alias("motor_vehicles")
    )


def route_weather_lines(lines: DataFrame, authorities: DataFrame) -> DataFrame:
    """Accept complete reports for known authorities, and quarantine the rest with the first matching ``reason``."""
    authority_lookup = broadcast_if_small(
        get_authority_codes(authorities).withColumn("is_known", F.lit(True))
    )
    reason = (
        F.when(F.trim("line_text") == "", "blank")
        .when(F.concat(*TEXT_FIELDS).isNull(), "missing_piece")
        .when(F.col("is_known").isNull(), "unknown_authority")
        .when(F.col("report_date").isNull(), "bad_date")
        .when(F.col("reported_at").isNull(), "bad_time")
        .when(F.col("condition") == "", "no_condition")
    )
    checked_lines = (
        with_pieces(lines)
        .join(authority_lookup, "authority_code", "left")
        .withColumn("reason", reason)
    )
    return route(
        checked_lines,
        F.col("reason").isNull(),
        REPORT_COLUMNS,
        ["line_id", "reason", "line_text"],
    )
