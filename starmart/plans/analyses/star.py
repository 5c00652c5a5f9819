"""Star schema queries that aggregate any fact measure by any dimension attributes."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.times import month_label
from starmart.operators.frequencies import histogram
from starmart.operators.pivot import CrossTab, cross_tab
from starmart.plans.warehouse.fact import FACT_MEASURES
from starmart.plans.warehouse.store import DIMENSION_IDS, StarSchema
from starmart.schemas import CODE_COLUMN

NO_VALUE = "No value"

# Attributes of each small dimension. The large weather dimension provides ``condition``.
_LOOKUP_ATTRIBUTES = {
    "dim_regions": ("region_id", "region_name", "local_authority_name", CODE_COLUMN),
    "dim_time": ("year", "month", "day", "hour", "particular_month"),
    "dim_road": ("road_category", "road_type"),
    "dim_directions": ("direction_of_travel",),
}
ATTRIBUTES = (
    *(name for names in _LOOKUP_ATTRIBUTES.values() for name in names),
    "condition",
)

_MONTH_LABEL = re.compile(r"([0-9]{4})-([0-9]{1,2})")

Filters = Mapping[str, object]


def totals(
    warehouse: StarSchema,
    measure: str,
    group_by: Sequence[str],
    filters: Filters | None = None,
) -> DataFrame:
    """Return the ``total`` of a fact measure, grouped by the attributes in ``group_by``.

    ``filters`` maps attributes to required values; ``None`` matches null, and a value that cannot
    be cast to the attribute's type matches nothing. Only referenced dimensions are joined. When using
    ``condition``, a fact row is counted once per matching weather row, and dropped if there is none.
    """
    filters = dict(filters or {})
    used_attributes = [*group_by, *filters]
    _validate_names("measure", [measure], FACT_MEASURES)
    _validate_names("attribute", used_attributes, ATTRIBUTES)

    fact_df = _apply_filters(
        warehouse.read("fact"), _get_partition_filters(filters)
    ).select(*DIMENSION_IDS.values(), measure)
    for name, available_attributes in _LOOKUP_ATTRIBUTES.items():
        if attributes := [
            attribute
            for attribute in available_attributes
            if attribute in used_attributes
        ]:
            dimension_df = _read_dimension(warehouse, name).select(
                DIMENSION_IDS[name], *attributes
            )
            fact_df = fact_df.join(
                _apply_filters(dimension_df, filters), DIMENSION_IDS[name]
            )
    if "condition" not in used_attributes:
        return fact_df.groupBy(*group_by).agg(F.sum(measure).alias("total"))

    # Pre-aggregate both sides by weather id, so duplicate ids scale the sum instead of fanning out the join.
    weather_df = _apply_filters(
        warehouse.read("dim_weather").fillna(NO_VALUE, "condition"), filters
    )
    other_attributes = [attribute for attribute in group_by if attribute != "condition"]
    return (
        fact_df.groupBy("weather_id", *other_attributes)
        .agg(F.sum(measure).alias(measure))
        .join(histogram(weather_df, "weather_id", "condition"), "weather_id")
        .groupBy(*group_by)
        .agg(F.sum(F.col(measure) * F.col("weight")).alias("total"))
    )


def analyse(
    warehouse: StarSchema,
    measure: str,
    rows: str,
    columns: str,
    filters: Filters | None = None,
) -> CrossTab:
    """Cross-tabulate a measure by the ``rows`` and ``columns`` attributes."""
    if rows == columns:
        raise ValueError(
            f"rows and columns must be different attributes, not both {rows!r}"
        )
    return cross_tab(
        totals(warehouse, measure, [rows, columns], filters), [rows], columns, "total"
    )


def _validate_names(
    kind: str, names: Sequence[str], valid_names: Sequence[str]
) -> None:
    for name in names:
        if name not in valid_names:
            raise ValueError(
                f"unknown {kind} {name!r}; choose from {', '.join(valid_names)}"
            )


def _read_dimension(warehouse: StarSchema, name: str) -> DataFrame:
    dimension_df = warehouse.lookup(name)
    if name == "dim_time":
        return dimension_df.withColumn(
            "particular_month", month_label(F.col("year"), F.col("month"))
        )
    return dimension_df


def _get_partition_filters(filters: Filters) -> Filters:
    """Derive year and month filters for partition pruning on the fact table."""
    partition_filters = {
        name: filters[name] for name in ("year", "month") if name in filters
    }
    if month_match := _MONTH_LABEL.fullmatch(str(filters.get("particular_month"))):
        partition_filters.update(year=int(month_match[1]), month=int(month_match[2]))
    return partition_filters


def _apply_filters(df: DataFrame, filters: Filters) -> DataFrame:
    """Apply the filters that refer to columns of ``df``, ignoring the rest."""
    predicates = [
        (
            F.col(name).isNull()
            if filters[name] is None
            else F.col(name) == F.lit(filters[name]).try_cast(dtype)
        )
        for name, dtype in df.dtypes
        if name in filters
    ]
    return reduce(lambda acc, predicate: acc.filter(predicate), predicates, df)
