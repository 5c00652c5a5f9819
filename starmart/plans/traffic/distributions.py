"""Distribution statistics for hourly flows: percentiles, outliers and sigma-clipped baselines.

All three are computed from per-group flow histograms rather than individual rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.numbers import integer_divide
from starmart.functions.times import at_hour
from starmart.operators.frequencies import (
    histogram,
    nearest_rank_percentiles,
    with_median,
)
from starmart.operators.joins import materialize_lookup
from starmart.sources.counts import parse_valid_counts

_DESIGN_PERCENTILES = {"p50": 50, "p85": 85, "p99": 99, "max_flow": 100}

_SQUARE_SPLIT = 2**30

# Well above the relative rounding error that a few double-precision operations can accumulate.
_DOUBLE_TOLERANCE = 1e-12


def compute_design_percentiles(counts: DataFrame) -> DataFrame:
    """Compute exact nearest-rank flow percentiles per road category and hour of day; each is an observed value."""
    rows = parse_valid_counts(counts, "hour", "flow", optional=["road_category"])
    return nearest_rank_percentiles(
        rows, ["road_category", "hour"], "flow", _DESIGN_PERCENTILES
    )


def outliers(
    counts: DataFrame, mad_threshold: int = 10, min_rows: int = 5
) -> DataFrame:
    """Return rows over ``mad_threshold`` median absolute deviations from the median for their point, direction and hour."""
    site_keys = ("count_point_id", "direction_of_travel")
    group_keys = [*site_keys, "hour"]
    rows = parse_valid_counts(counts, *group_keys, "survey_date", "flow")
    deviations = (
        with_median(
            histogram(rows, *group_keys, "flow"), group_keys, "flow", "median_flow"
        )
        .withColumn("group_rows", F.sum("weight").over(Window.partitionBy(*group_keys)))
        .filter(F.col("group_rows") >= min_rows)
        .withColumn("deviation", F.abs(F.col("flow") - F.col("median_flow")))
    )
    mad = F.col("median_deviation")
    outlier_flows = (
        with_median(deviations, group_keys, "deviation", "median_deviation")
        .filter((mad > 0) & (F.col("deviation") > mad_threshold * mad))
        .select(*group_keys, "flow", "median_flow", mad)
    )
    counted_at = at_hour(F.col("survey_date"), F.col("hour")).alias("counted_at")
    outlier_rows = rows.join(
        materialize_lookup(outlier_flows, "outliers"), [*group_keys, "flow"]
    )
    return outlier_rows.select(*site_keys, counted_at, "flow", "median_flow", mad)


def compute_clipped_baselines(
    counts: DataFrame, sigma_threshold: int = 3, max_iterations: int = 10
) -> DataFrame:
    """Compute each count point's mean flow after iterative sigma clipping.

    ``rounds`` is the number of iterations that removed outliers. Each iteration is a window over a point's
    distinct flows. The windows share one shuffle and one sort, so iterating triggers no additional jobs.
    """
    flow = F.col("flow")
    retained_weight = F.when(F.col("discarded_in") == 0, F.col("weight"))
    # Sum squares in high and low parts, because a few squared nine-digit flows would overflow a bigint.
    terms = {
        "rows": retained_weight,
        "flows": retained_weight * flow,
        "squares_high": retained_weight * integer_divide(flow * flow, _SQUARE_SPLIT),
        "squares_low": retained_weight * (flow * flow % _SQUARE_SPLIT),
    }
    point_sums = {
        name: F.sum(term).over(Window.partitionBy("count_point_id"))
        for name, term in terms.items()
    }
    is_new_outlier = (F.col("discarded_in") == 0) & _is_outlier(sigma_threshold)

    flow_histogram = histogram(
        parse_valid_counts(counts, "count_point_id", "flow"), "count_point_id", "flow"
    )
    flagged_flows = flow_histogram.withColumn("discarded_in", F.lit(0))
    for iteration in range(1, max_iterations + 1):
        discarded_in = F.when(is_new_outlier, iteration).otherwise(
            F.col("discarded_in")
        )
        flagged_flows = flagged_flows.withColumns(point_sums).select(
            *flow_histogram.columns, discarded_in.alias("discarded_in")
        )
    return flagged_flows.groupBy("count_point_id").agg(
        F.sum("weight").alias("count_rows"),
        F.sum(retained_weight).alias("kept_rows"),
        F.max("discarded_in").alias("rounds"),
        (F.sum(retained_weight * flow) / F.sum(retained_weight)).alias("baseline_flow"),
    )


def _is_outlier(sigma_threshold: int) -> Column:
    """Check whether ``flow`` is over ``sigma_threshold`` standard deviations from the mean, using the window sums.

    Clear cases use doubles. Borderline cases use exact decimals, so a flow exactly on the threshold is retained.
    """

    def compute_excess_and_scale(data_type: str) -> tuple[Column, Column]:
        n, flow_sum, squares_high, squares_low = (
            F.col(name).cast(data_type)
            for name in ("rows", "flows", "squares_high", "squares_low")
        )
        scaled_deviation = n * F.col("flow") - flow_sum
        scale = n * (squares_high * _SQUARE_SPLIT + squares_low)
        return (
            scaled_deviation * scaled_deviation
            - sigma_threshold**2 * (scale - flow_sum * flow_sum),
            sigma_threshold**2 * scale,
        )

    approx_excess, scale = compute_excess_and_scale("double")
    exact_excess, _ = compute_excess_and_scale("decimal(38,0)")
    return F.when(
        F.abs(approx_excess) > _DOUBLE_TOLERANCE * scale, approx_excess > 0
    ).otherwise(exact_excess > 0)
