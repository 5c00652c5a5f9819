"""Parse the string columns of raw count rows into typed fields."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.numbers import vehicle_count
from starmart.functions.text import ascii_upper, null_if_empty
from starmart.functions.times import at_hour, hour_of_day, leading_iso_date
from starmart.operators.projection import prevent_filter_pushdown
from starmart.schemas import CODE_COLUMN, DIRECTIONS, MEASURES, MISSPELT_CODE_COLUMN


def _parse_direction(text: Column) -> Column:
    valid_codes = list(DIRECTIONS)
    normalized = ascii_upper(F.trim(text))
    return F.when(text.isin(valid_codes), text).when(
        normalized.isin(valid_codes), normalized
    )


def _parse_timestamp(date_text: Column, hour_text: Column) -> Column:
    return at_hour(leading_iso_date(date_text), hour_of_day(hour_text))


# Maps each typed field to its source columns and parser. Unparseable values become null.
_FIELDS: dict[str, tuple[tuple[str, ...], Callable[..., Column]]] = {
    "count_point_id": (("count_point_id",), lambda col: col.try_cast("bigint")),
    "authority_code": ((CODE_COLUMN,), null_if_empty),
    "direction_of_travel": (("direction_of_travel",), null_if_empty),
    "direction_letter": (("direction_of_travel",), _parse_direction),
    "survey_date": (("count_date",), leading_iso_date),
    "year": (("count_date",), lambda text: F.year(leading_iso_date(text))),
    "hour": (("hour",), hour_of_day),
    "counted_at": (("count_date", "hour"), _parse_timestamp),
    "road_name": (("road_name",), null_if_empty),
    "road_category": (("road_category",), null_if_empty),
    "road_type": (("road_type",), null_if_empty),
    **{measure: ((measure,), vehicle_count) for measure in MEASURES},
    "flow": (("all_motor_vehicles",), vehicle_count),
    "delivered_on": (("delivered_on",), lambda col: col),
}


def normalize_authority_column(counts: DataFrame) -> DataFrame:
    """Rename the misspelt authority code column, if present, to its canonical name."""
    return counts.withColumnRenamed(MISSPELT_CODE_COLUMN, CODE_COLUMN)


def field(name: str) -> Column:
    """Return the expression that parses a typed field from the output of :func:`normalize_authority_column`."""
    source_cols, parser = _FIELDS[name]
    return parser(*map(F.col, source_cols)).alias(name)


def parse_valid_counts(
    counts: DataFrame, *required: str, optional: Sequence[str] = ()
) -> DataFrame:
    """Parse the requested fields, dropping rows where any ``required`` field is missing or invalid.

    Only the source columns for these fields are scanned, and their null checks are pushed down to the scan.
    """
    source_cols = sorted(
        {source_col for name in required for source_col in _FIELDS[name][0]}
    )
    non_null = normalize_authority_column(counts).filter(
        _not_null_predicate(source_cols)
    )
    return prevent_filter_pushdown(
        non_null.select(*map(field, [*required, *optional]))
    ).filter(_not_null_predicate(required))


def aggregate_flow_totals(
    valid_counts: DataFrame, *group_cols: Column | str
) -> DataFrame:
    """Compute the row count (``count_rows``) and total flow (``motor_vehicles``) per group."""
    return valid_counts.groupBy(*group_cols).agg(
        F.count("*").alias("count_rows"), F.sum("flow").alias("motor_vehicles")
    )


def mean_flow() -> Column:
    """Return the mean flow expression for the output of :func:`aggregate_flow_totals`."""
    return F.col("motor_vehicles") / F.col("count_rows")


def _not_null_predicate(names: Sequence[str]) -> str:
    return " AND ".join(f"{name} IS NOT NULL" for name in names) or "TRUE"
