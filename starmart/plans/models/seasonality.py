"""Seasonal traffic factors that control for which points were surveyed when.

A value is modelled as its count point's factor times one factor per seasonal *component*, such as
month or hour, and fitted by iterative proportional fitting. Each point's calendar cells are collected into
one row, whose size is bounded by the calendar. Each iteration is then a single scan with no join: point
factors are computed on the executors, and only one sum per calendar cell is collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.numbers import doubles
from starmart.functions.times import iso_weekday
from starmart.operators.shares import repartition_and_aggregate
from starmart.sources.counts import parse_valid_counts
from starmart.storage.scratch import materialize

SEASONAL_COMPONENTS = ("month", "weekday", "hour")


@dataclass(frozen=True)
class SeasonalFactors:
    """Fitted factors for one measure, keyed by seasonal component and observed level."""

    levels: Mapping[str, Mapping[int, float]]

    def of(self, component: str, level: Column, default: float = 1.0) -> Column:
        """Look up the factor for a level, returning ``default`` if the level was never observed."""
        factors = self.levels[component]
        min_level = min(factors, default=0)
        max_level = max(factors, default=0)
        lookup = doubles(
            [factors.get(i, default) for i in range(min_level, max_level + 1)]
        )
        return F.coalesce(F.get(lookup, level - min_level), F.lit(default))

    def product(self, defaults: Mapping[str, float] | None = None) -> Column:
        """Return the product of a row's factors. Requires a column named after each component."""
        return math.prod(
            self.of(component, F.col(component), (defaults or {}).get(component, 1.0))
            for component in self.levels
        )


def with_calendar(df: DataFrame) -> DataFrame:
    """Add ``year``, ``month`` and ``weekday`` columns derived from ``survey_date``."""
    survey_date = F.col("survey_date")
    return df.withColumns(
        {
            "year": F.year(survey_date),
            "month": F.month(survey_date),
            "weekday": iso_weekday(survey_date),
        }
    )


def point_cells(
    df: DataFrame,
    measures: Sequence[str],
    components: Sequence[str] = SEASONAL_COMPONENTS,
    weight: str | None = None,
) -> DataFrame:
    """Materialize one row per count point with the aggregates that :func:`fit_factors` needs.

    For pre-aggregated input, ``weight`` names the column holding the source row count.
    """
    sums = [F.sum(name).alias(name) for name in measures]
    projected = df.select(
        "count_point_id",
        *components,
        (F.col(weight) if weight else F.lit(1)).alias("rows"),
        *measures,
    )
    points = (
        repartition_and_aggregate(
            projected, ["count_point_id"], dict.fromkeys(["rows", *measures], F.sum)
        )
        .groupBy("count_point_id")
        .agg(
            *sums,
            F.collect_list(F.struct(*components, "rows")).alias("cells"),
            F.collect_list(F.struct(*components, "rows", *measures)).alias("cell_sums"),
        )
    )
    return materialize(points, "point-cells")


def fit_factors(
    points: DataFrame, measures: Sequence[str], num_iterations: int
) -> dict[str, SeasonalFactors]:
    """Fit each measure's seasonal factors, normalised to a row-weighted mean of 1.

    Each iteration rescales the point factors and then each component's factors in turn, so that fitted totals match
    the observed totals.
    """
    components = points.schema["cells"].dataType.elementType.names[:-1]
    observed = _sum_by_calendar_cell(
        points.select(F.inline("cell_sums")),
        components,
        list(map(F.col, ["rows", *measures])),
    )
    levels, level_indices = zip(
        *(
            np.unique(observed[:, k].astype(int), return_inverse=True)
            for k in range(len(components))
        )
    )
    row_counts = observed[:, len(components)]
    cell_totals = observed[:, len(components) + 1 :].T
    estimates = {
        name: [np.ones(len(component_levels)) for component_levels in levels]
        for name in measures
    }

    def as_factors(arrays: Sequence[np.ndarray]) -> SeasonalFactors:
        return SeasonalFactors(
            {
                component: dict(zip(levels[k].tolist(), arrays[k].tolist()))
                for k, component in enumerate(components)
            }
        )

    for _ in range(num_iterations if len(observed) else 0):
        weights = _compute_point_weights(
            points, components, {name: as_factors(estimates[name]) for name in measures}
        )
        for name, weight, totals in zip(measures, weights, cell_totals):
            _rescale_factors(estimates[name], level_indices, weight, totals, row_counts)
    return {name: as_factors(estimates[name]) for name in measures}


def _rescale_factors(
    factors: list[np.ndarray],
    level_indices: Sequence[np.ndarray],
    weight: np.ndarray,
    totals: np.ndarray,
    row_counts: np.ndarray,
) -> None:
    """Update each component's factors in place, then normalise; the next point factors absorb the change of scale."""
    for factor, indices in zip(factors, level_indices):
        fitted = np.bincount(
            indices,
            weight
            * math.prod(values[idx] for values, idx in zip(factors, level_indices)),
        )
        factor *= np.divide(
            np.bincount(indices, totals),
            fitted,
            out=np.ones_like(fitted),
            where=fitted > 0,
        )
    for factor, indices in zip(factors, level_indices):
        factor /= np.average(factor[indices], weights=row_counts)


def _compute_point_weights(
    points: DataFrame, components: Sequence[str], factors: Mapping[str, SeasonalFactors]
) -> np.ndarray:
    """Sum the best-fit point factors, weighted by row count, for each measure and calendar cell."""

    def fit_point_factor(name: str) -> Column:
        def add_cell(exposure: Column, cell: Column) -> Column:
            return exposure + math.prod(
                (
                    factors[name].of(component, cell[component])
                    for component in components
                ),
                start=cell["rows"],
            )

        return F.try_divide(name, F.aggregate("cells", F.lit(0.0), add_cell)).alias(
            name
        )

    cells = points.select(*map(fit_point_factor, factors), "cells").select(
        *factors, F.inline("cells")
    )
    return _sum_by_calendar_cell(
        cells, components, [F.col("rows") * F.zeroifnull(name) for name in factors]
    )[:, len(components) :].T


def _sum_by_calendar_cell(
    cells: DataFrame, components: Sequence[str], value_cols: Sequence[Column]
) -> np.ndarray:
    """Collect each calendar cell's levels and summed ``value_cols`` into an array sorted by level."""
    sums = cells.groupBy(*components).agg(*map(F.sum, value_cols))
    return np.array(sorted(sums.collect()), dtype=float).reshape(-1, len(sums.columns))


def fit_flow_factors(counts: DataFrame, num_iterations: int = 10) -> DataFrame:
    """Fit month, weekday and hour factors on positive flows, and return each with its row count."""
    positive_counts = parse_valid_counts(
        counts, "count_point_id", "survey_date", "hour", "flow"
    ).filter(F.col("flow") > 0)
    points = point_cells(with_calendar(positive_counts), ["flow"])
    factors = fit_factors(points, ["flow"], num_iterations)["flow"]
    factor = F.coalesce(
        *[
            F.when(F.col("kind") == component, factors.of(component, F.col("level")))
            for component in SEASONAL_COMPONENTS
        ]
    )
    return (
        points.select(F.inline("cells"))
        .unpivot("rows", list(SEASONAL_COMPONENTS), "kind", "level")
        .groupBy("kind", "level")
        .agg(F.sum("rows").alias("count_rows"))
        .withColumn("factor", factor)
    )
