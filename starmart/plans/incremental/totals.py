"""Persisted hourly and daily traffic aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.times import year_and_month
from starmart.operators.merge import make_reducer, merge
from starmart.plans.incremental.deliveries import unapplied
from starmart.plans.warehouse.local_fact import (
    HOURLY_KEY,
    HOURLY_SUMS,
    select_hourly_terms,
)
from starmart.sources.counts import aggregate_flow_totals, parse_valid_counts
from starmart.storage.table import BY_MONTH, Table

_HOURLY_TOTALS_REDUCER = make_reducer(
    [*HOURLY_KEY, *BY_MONTH],
    {**dict.fromkeys(HOURLY_SUMS, F.sum), "first_load": F.min, "last_load": F.max},
)


def add_to_hourly_totals(table: Table, counts: DataFrame, areas: DataFrame) -> None:
    """Merge complete deliveries of counts into the hourly totals, skipping those already applied.

    The table tracks the row count of each ``delivered_on`` date and rejects a delivery whose count has since changed.
    """
    new_counts, pending_deliveries = unapplied(table, counts)
    if not pending_deliveries and not counts.isEmpty():
        return
    load_version = F.lit(table.version() + 1)
    metadata_cols = {
        "first_load": load_version,
        "last_load": load_version,
        **year_and_month("counted_at"),
    }
    merge(
        table,
        select_hourly_terms(new_counts, areas).withColumns(metadata_cols),
        _HOURLY_TOTALS_REDUCER,
        *pending_deliveries,
    )


def hourly_totals(table: Table) -> DataFrame:
    """Read the hourly totals, with a ``change`` column showing how the latest write affected each row."""
    latest_version = table.version()
    change_type = (
        F.when(F.col("last_load") < latest_version, "unchanged")
        .when(F.col("first_load") == latest_version, "inserted")
        .otherwise("updated")
    )
    return table.read().select(*HOURLY_KEY, *HOURLY_SUMS, change_type.alias("change"))


def daily_totals(counts: DataFrame) -> DataFrame:
    """Aggregate row counts and motor vehicles by authority code and date, adding year and month partition columns."""
    group_keys = ("authority_code", "survey_date")
    return aggregate_flow_totals(
        parse_valid_counts(counts, *group_keys, "flow"), *group_keys
    ).withColumns(year_and_month("survey_date"))


def reload_month(table: Table, counts: DataFrame, year: int, month: int) -> None:
    """Overwrite one month's partition of the stored :func:`daily_totals`, leaving other partitions untouched."""
    if table.partition_by != BY_MONTH:
        raise ValueError(f"{table.location} is not laid out by year and month")
    # Filter on the raw string for predicate pushdown; a filter on the parsed date would not be pushed down.
    month_counts = counts.filter(
        F.col("count_date").startswith(f"{year:04}-{month:02}-")
    )
    table.replace([(year, month)], daily_totals(month_counts))
