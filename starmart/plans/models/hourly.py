"""Estimate hourly readings from location and time.

The estimate is a site's baseline level times seasonal factors. The level is fitted on a log scale, to limit the
influence of data entry errors, using hierarchical shrinkage from all roads down to a single count point, direction
and hour. Each tier moves the estimate toward its own mean according to its sample size, so a well-observed point
relies on its own history while an unseen point falls back to the level of similar roads.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.times import at_hour
from starmart.operators.joins import allow_skew_join
from starmart.operators.merge import make_reducer
from starmart.operators.projection import prevent_filter_pushdown
from starmart.plans.models.seasonality import (
    SeasonalFactors,
    fit_factors,
    point_cells,
    with_calendar,
)
from starmart.schemas import SURVEY_HOURS
from starmart.sources.counts import parse_valid_counts
from starmart.storage.scratch import materialize, scratch_scope

_SITE_KEY = ("count_point_id", "direction_of_travel")
_READING_KEY = (*_SITE_KEY, "survey_date", "hour")
_GROUP_KEY = ("road_category", "authority_code")

# Hierarchy tiers, coarsest first, each with its prior weight: the sample size at which its own mean is weighted 50%.
# Sample size is measured in count points for the groups, and in readings for a point's own history.
_GROUP_HIERARCHY = ((_GROUP_KEY[:1], 1.0), (_GROUP_KEY, 4.0))
_POINT_HALF_SAY = 0.5
_SITE_HALF_SAY = 6.0
_HOUR_HALF_SAY = 2.0

# The seasonal fit proportionally downweights days whose peak exceeds this multiple of the site's typical peak.
_OUTLIER_PEAK_THRESHOLD = 3

_DAY_COMPONENTS = ("year", "month", "weekday")
_NUM_ITERATIONS = 2
_MIN_FACTOR = 0.01
_DECIMALS = 3


def predict_flows(counts: DataFrame, learn_before: date) -> DataFrame:
    """Return actual and predicted flows from ``learn_before`` onward, training on earlier readings."""
    site_days = _aggregate_site_days(
        parse_valid_counts(counts, *_READING_KEY, "flow", optional=_GROUP_KEY), "flow"
    )
    return _predict_readings(site_days, learn_before).withColumnsRenamed(
        {"actual": "actual_flow", "estimate": "predicted_flow"}
    )


def impute_cycles(counts: DataFrame, learn_before: date) -> DataFrame:
    """Impute missing pedal cycle counts, and estimate all readings from ``learn_before`` onward as a holdout set."""
    site_days = _aggregate_site_days(
        parse_valid_counts(
            counts, *_READING_KEY, optional=[*_GROUP_KEY, "pedal_cycles"]
        ),
        "pedal_cycles",
    )
    column_renames = {"actual": "actual_cycles", "estimate": "estimated_cycles"}
    return _predict_readings(site_days, learn_before).withColumnsRenamed(column_renames)


def _aggregate_site_days(readings: DataFrame, measure: str) -> DataFrame:
    """Materialize one row per site and date, with 24 hourly ``means`` and an ``hours`` bitmask of the hours present.

    Group keys are hashed because aggregating string columns would force a sort-based aggregation.
    """
    means = F.array(
        *[F.avg(F.when(F.col("hour") == hour, F.col(measure))) for hour in range(24)]
    )
    site_days = readings.groupBy(*_SITE_KEY, "survey_date").agg(
        means.alias("means"),
        F.bit_or(F.expr("shiftleft(1, hour)")).alias("hours"),
        *[F.min(F.xxhash64(*keys)).alias(keys[-1]) for keys, _ in _GROUP_HIERARCHY],
    )
    return with_calendar(materialize(site_days, "site-days"))


def _explode_readings(site_days: DataFrame) -> DataFrame:
    hourly = site_days.select("*", F.posexplode("means").alias("hour", "actual"))
    return hourly.filter(F.bit_get("hours", "hour") == 1).drop("means", "hours")


def _predict_readings(site_days: DataFrame, learn_before: date) -> DataFrame:
    """Predict holdout and missing readings. ``estimate`` is null only when there is no training data."""
    in_training_period = F.col("survey_date") < learn_before
    seasonal_factor = _seasonal_factor(site_days.filter(in_training_period))
    has_missing_values = F.bit_count("hours") > F.size(F.array_compact("means"))
    # Join levels before exploding: the daily grain has one twelfth as many rows as the hourly grain.
    with_levels = _with_site_level(
        site_days.filter(~in_training_period | has_missing_values),
        _aggregate_site_hours(site_days.filter(in_training_period), seasonal_factor),
    )
    level = _shrink_toward_mean(F.try_element_at("by_hour", "hour"), _HOUR_HALF_SAY)
    return (
        _explode_readings(with_levels)
        .filter(~in_training_period | F.col("actual").isNull())
        .select(
            *_SITE_KEY,
            at_hour(F.col("survey_date"), F.col("hour")).alias("counted_at"),
            "actual",
            F.round(F.expm1(level) * seasonal_factor, _DECIMALS).alias("estimate"),
        )
    )


def _aggregate_site_hours(site_days: DataFrame, seasonal_factor: Column) -> DataFrame:
    """Compute the ``sum`` and count (``evidence``) of seasonally adjusted log readings per group, site and hour."""
    # A site has at most one row per date, so it fits in one partition; the hourly aggregation then needs no shuffle.
    training_readings = _explode_readings(site_days.repartition(*_SITE_KEY)).dropna(
        subset="actual"
    )
    log_level = F.log1p(F.col("actual") / seasonal_factor)
    sums = training_readings.groupBy(*_GROUP_KEY, *_SITE_KEY, "hour").agg(
        F.sum(log_level).alias("sum"), F.count("*").alias("evidence")
    )
    return materialize(sums, "site-levels")


def _with_site_level(site_days: DataFrame, site_hours: DataFrame) -> DataFrame:
    """Add each site's ``level`` after hierarchical shrinkage, and its hourly statistics as the ``by_hour`` map."""
    point_level = (F.sum("sum") / F.sum("evidence")).alias("sum")
    points = site_hours.groupBy(*_GROUP_KEY, "count_point_id").agg(
        point_level, F.lit(1).alias("evidence")
    )
    points = materialize(points, "point-levels")

    site_days = site_days.withColumn("level", points.agg(F.avg("sum")).scalar())
    for keys, prior_weight in _GROUP_HIERARCHY:
        site_days = _apply_group_shrinkage(site_days, points, keys, prior_weight)
    site_days = _apply_group_shrinkage(
        site_days, site_hours, ["count_point_id"], _POINT_HALF_SAY
    )
    hourly_stats = make_reducer(
        [*_SITE_KEY, "hour"], {"sum": F.sum, "evidence": F.sum}
    )(site_hours)
    by_hour = F.map_from_entries(
        F.collect_list(F.struct("hour", F.struct("sum", "evidence")))
    )
    return _apply_group_shrinkage(
        site_days, hourly_stats, _SITE_KEY, _SITE_HALF_SAY, by_hour.alias("by_hour")
    )


def _apply_group_shrinkage(
    site_days: DataFrame,
    training_stats: DataFrame,
    keys: Sequence[str],
    prior_weight: float,
    *extra_aggs: Column,
) -> DataFrame:
    stats = F.struct(F.sum("sum").alias("sum"), F.sum("evidence").alias("evidence"))
    group_stats = training_stats.groupBy(*keys).agg(stats.alias("record"), *extra_aggs)
    joined = site_days.join(allow_skew_join(group_stats), list(keys), "left")
    return joined.withColumn(
        "level", _shrink_toward_mean(F.col("record"), prior_weight)
    ).drop("record")


def _shrink_toward_mean(stats: Column, prior_weight: float) -> Column:
    """Return the weighted average of ``level`` and the mean of ``stats``, or ``level`` if ``stats`` is null."""
    return (F.zeroifnull(stats["sum"]) + prior_weight * F.col("level")) / (
        F.zeroifnull(stats["evidence"]) + prior_weight
    )


def _seasonal_factor(site_days: DataFrame) -> Column:
    """Fit an expression for a reading's seasonal factor, always positive. Unseen years use the latest year's factor.

    Hour factors are relative to the same day's daytime mean, and day factors to other days at the same point. All days
    are used, normalised by site level so that neither busy roads nor data entry errors dominate the fit.
    """
    daytime = F.array_compact(F.slice("means", SURVEY_HOURS[0] + 1, len(SURVEY_HOURS)))
    day_mean = F.try_divide(
        F.aggregate(daytime, F.lit(0.0), lambda acc, mean: acc + mean), F.size(daytime)
    )
    peak = F.array_max("means")
    typical_peak = F.exp(F.avg(F.log1p(peak)).over(Window.partitionBy(*_SITE_KEY)))
    weighted = site_days.withColumn(
        "scale", F.greatest(typical_peak, peak / _OUTLIER_PEAK_THRESHOLD)
    ).select(
        "count_point_id",
        *_DAY_COMPONENTS,
        "means",
        "scale",
        (day_mean / F.col("scale")).alias("day_mean"),
    )
    scaled_days = prevent_filter_pushdown(weighted)
    scaled_days = scaled_days.dropna(subset="day_mean")

    with scratch_scope(site_days.sparkSession):
        day_factors = fit_factors(
            point_cells(scaled_days, ["day_mean"], _DAY_COMPONENTS),
            ["day_mean"],
            _NUM_ITERATIONS,
        )["day_mean"]
    hour_factors = (
        scaled_days.select(
            "day_mean", "scale", F.posexplode("means").alias("hour", "actual")
        )
        .dropna(subset="actual")
        .groupBy("hour")
        .agg(
            F.try_divide(
                F.sum(F.col("actual") / F.col("scale")), F.sum("day_mean")
            ).alias("factor")
        )
        .dropna()
    )
    factors = SeasonalFactors(
        {**day_factors.levels, "hour": dict(hour_factors.collect())}
    )
    year_factors = factors.levels["year"]
    return F.greatest(
        factors.product(
            {"year": year_factors[max(year_factors)] if year_factors else 1.0}
        ),
        F.lit(_MIN_FACTOR),
    )
