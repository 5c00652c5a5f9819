"""A fact table without fan-out: each row is counted once, by its full road key and its own authority's weather."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import join_covering_period
from starmart.operators.merge import make_reducer
from starmart.plans.warehouse.fact import with_all_vehicles
from starmart.plans.weather.periods import compute_non_empty_periods
from starmart.schemas import MEASURES, SUM_COLUMNS
from starmart.sources.areas import with_region
from starmart.sources.counts import parse_valid_counts

HOURLY_KEY = (
    "authority_code",
    "road_category",
    "road_type",
    "direction_of_travel",
    "counted_at",
)
HOURLY_SUMS = ("count_rows", *SUM_COLUMNS.values())


def select_hourly_terms(
    counts: DataFrame, areas: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Select the hourly key and the values to sum from counts that have a region, timestamp, category and direction."""
    required_columns = [name for name in HOURLY_KEY if name != "road_type"]
    valid_counts = parse_valid_counts(
        counts, *required_columns, optional=["road_type", *measures]
    )
    return with_region(valid_counts, areas, how="left_semi").select(
        *HOURLY_KEY,
        F.lit(1).cast("bigint").alias("count_rows"),
        *[F.col(measure).alias(SUM_COLUMNS[measure]) for measure in measures],
    )


def build_local_fact(
    counts: DataFrame,
    reports: DataFrame,
    areas: DataFrame,
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Compute hourly totals with the authority's weather ``condition`` at that time, or null if there is none.

    Only ``measures`` are read; they must include both inputs of ``sum_all_vehicles``.
    """
    terms = select_hourly_terms(counts, areas, measures)
    sum_columns = [name for name in terms.columns if name not in HOURLY_KEY]
    totals = make_reducer(HOURLY_KEY, dict.fromkeys(sum_columns, F.sum))(terms)
    periods = compute_non_empty_periods(reports).drop("line_id")
    with_weather = join_covering_period(totals, periods, "authority_code", "counted_at")
    return with_all_vehicles(
        with_weather.select(*HOURLY_KEY, "condition", *sum_columns)
    )
