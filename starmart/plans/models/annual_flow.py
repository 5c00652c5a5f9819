"""Annual average daily flow (AADF): the traffic passing a count point on an average day of the year."""

from __future__ import annotations

import calendar
from statistics import fmean

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.frequencies import most_frequent_from_histogram
from starmart.operators.joins import materialize_lookup
from starmart.operators.shares import repartition_and_aggregate, get_num_tasks
from starmart.plans.models.seasonality import (
    SEASONAL_COMPONENTS,
    SeasonalFactors,
    fit_factors,
    point_cells,
    with_calendar,
)
from starmart.plans.traffic.series import compute_chained_growth
from starmart.schemas import SURVEY_HOURS, VEHICLE_CLASSES
from starmart.sources.areas import with_region
from starmart.sources.counts import parse_valid_counts
from starmart.storage.scratch import interim_tables, materialize, scratch_scope

NIGHT_FACTOR = 0.25
"""Assumed traffic for a night hour with no observations at any point, as a fraction of the mean daytime hour."""
TOLERANCE = 0.2
"""Maximum error, relative to the measured flow, for an estimate to count as close."""

_NUM_ITERATIONS = 2
_DECIMALS = 2

_SERIES_KEY = ("region_name", "vehicle_class")


def estimate_annual_flows(
    counts: DataFrame, areas: DataFrame, night_factor: float = NIGHT_FACTOR
) -> DataFrame:
    """Estimate the two-way ``daily_flow`` per count point and vehicle class for every year the counts span.

    Each direction is estimated separately. In surveyed years, hourly counts are expanded using the class's month,
    weekday and hour factors. Other years are extrapolated from the latest earlier survey (or the first survey, if none
    is earlier) using the class's regional growth at matching points and directions. ``survey_year`` is the nearest
    survey contributing to an estimate; ``basis`` is ``surveyed`` if that is the same year and ``grown`` otherwise.
    Points without a region are treated as one region.
    """
    with interim_tables(counts.sparkSession) as materialize_interim:
        cells = materialize_interim(_aggregate_calendar_cells(counts), "calendar-cells")
        surveyed = materialize(
            _estimate_surveyed_years(cells, areas, night_factor), "surveyed-years"
        )
    num_surveys, first_year, last_year = surveyed.agg(
        F.count("*"), F.min("year"), F.max("year")
    ).first()
    first_year_col, last_year_col = (
        F.lit(year).cast("int") for year in (first_year, last_year)
    )
    ratios = F.collect_list(
        F.when(F.col("growth_ratio") > 0, F.struct("year", "growth_ratio"))
    )
    sites = surveyed.withColumn(
        "count_point_id", F.struct("count_point_id", "direction_letter")
    )
    growth = (
        compute_chained_growth(sites, *_SERIES_KEY)
        .groupBy(F.struct(*_SERIES_KEY).alias("series"))
        .agg(ratios.alias("ratios"))
    )
    growth_indexes = growth.select(
        "series",
        F.transform(F.sequence(first_year_col, last_year_col), _growth_index_at).alias(
            "index"
        ),
    )

    year_window = Window.partitionBy(
        "count_point_id", "direction_letter", "vehicle_class"
    ).orderBy("year")
    valid_from = F.when(
        F.row_number().over(year_window) == 1, first_year_col
    ).otherwise(F.col("year"))
    valid_to = F.coalesce(F.lead("year").over(year_window) - 1, last_year_col)
    # Repartition by count point before exploding each survey into the years it covers, so no later step shuffles.
    num_partitions = get_num_tasks(
        counts.sparkSession,
        num_surveys * (last_year - first_year + 1) if num_surveys else 0,
    )
    exploded = (
        surveyed.repartition(num_partitions, "count_point_id")
        .withColumn("served_years", F.sequence(valid_from, valid_to))
        .withColumnRenamed("year", "survey_year")
        .join(
            materialize_lookup(growth_indexes, "growth-indexes"),
            F.struct(*_SERIES_KEY) == F.col("series"),
            "left",
        )
        .withColumn("year", F.explode("served_years"))
    )
    base_index, target_index = (
        F.get("index", F.col(name) - first_year_col) for name in ("survey_year", "year")
    )
    extrapolated = exploded.withColumn(
        "level",
        F.col("level") * F.coalesce(F.try_divide(target_index, base_index), F.lit(1.0)),
    )
    return _combine_directions(extrapolated).select(
        "count_point_id",
        "region_name",
        "year",
        "vehicle_class",
        F.round("level", _DECIMALS).alias("daily_flow"),
        F.when(F.col("year") == F.col("survey_year"), "surveyed")
        .otherwise("grown")
        .alias("basis"),
        "survey_year",
    )


def evaluate_accuracy(
    estimated: DataFrame, measured: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Compare :func:`estimate_annual_flows` with the counters' ``measured_flow`` by vehicle class and ``basis``.

    ``bias`` and ``error`` are the summed signed and absolute errors divided by total measured traffic, so low-volume
    sites cannot dominate them. ``share_close`` is the fraction of ``counter_years`` with a relative error of at most
    ``tolerance``. Years without an estimate are counted under a null basis.
    """
    actual = F.col("measured_flow")
    difference = F.col("daily_flow") - actual
    measured = materialize(measured, "measured-flows")
    counters = materialize_lookup(
        measured.select("count_point_id").distinct(), "counters"
    )
    counter_estimates = estimated.join(counters, "count_point_id", "left_semi")
    compared = measured.join(
        counter_estimates, ["count_point_id", "year", "vehicle_class"], "left"
    )
    return compared.groupBy("vehicle_class", "basis").agg(
        F.count("*").alias("counter_years"),
        F.try_divide(F.sum(difference), F.sum(actual)).alias("bias"),
        F.try_divide(F.sum(F.abs(difference)), F.sum(actual)).alias("error"),
        F.avg((F.abs(difference) <= tolerance * actual).cast("int")).alias(
            "share_close"
        ),
    )


def _combine_directions(directional_flows: DataFrame) -> DataFrame:
    """Sum a point's individual directions, or use its combined count if that was surveyed closer to the year.

    Rows with an unknown direction usually belong to one of the known directions, so they are excluded from the sum
    and used only as a fallback when a point has no other rows.
    """
    group_keys = ("count_point_id", "region_name", "year", "vehicle_class")
    year_gap = F.abs(F.col("year") - F.col("survey_year"))
    candidates = directional_flows.groupBy(
        *group_keys, (F.col("direction_letter") == "C").alias("is_combined")
    ).agg(
        F.sum("level").alias("level"),
        F.min(F.struct(year_gap, "survey_year"))["survey_year"].alias("survey_year"),
    )
    best = F.max(
        F.struct(F.col("is_combined").isNotNull(), -year_gap, "level", "survey_year")
    )
    return candidates.groupBy(*group_keys).agg(
        best["level"].alias("level"), best["survey_year"].alias("survey_year")
    )


def _growth_index_at(year: Column) -> Column:
    ratios_to_date = F.filter(
        F.sort_array("ratios"), lambda entry: entry["year"] <= year
    )
    return F.aggregate(
        ratios_to_date, F.lit(1.0), lambda acc, entry: acc * entry["growth_ratio"]
    )


def _aggregate_calendar_cells(counts: DataFrame) -> DataFrame:
    """Sum each vehicle class by location and calendar cell in a single pass, with the row count as ``weight``.

    Rows are also grouped by which classes are null, so that one weight applies to every non-null sum.
    """
    location_cols = ("authority_code", "direction_letter")
    valid_counts = parse_valid_counts(
        counts,
        "count_point_id",
        optional=[*location_cols, "survey_date", "hour", *VEHICLE_CLASSES],
    )
    null_mask = sum(
        F.col(name).isNull().cast("int") * 2**bit
        for bit, name in enumerate(VEHICLE_CLASSES)
    )
    projected = with_calendar(valid_counts).select(
        "count_point_id",
        *location_cols,
        "year",
        *SEASONAL_COMPONENTS,
        null_mask.alias("lacking"),
        F.lit(1).alias("weight"),
        *VEHICLE_CLASSES,
    )
    aggregations = dict.fromkeys(["weight", *VEHICLE_CLASSES], F.sum)
    return repartition_and_aggregate(
        projected,
        ["count_point_id"],
        aggregations,
        sized_by=parse_valid_counts(counts, "count_point_id"),
    )


def _estimate_surveyed_years(
    cells: DataFrame, areas: DataFrame, night_factor: float
) -> DataFrame:
    """Estimate the average daily flow (``level``) per point, direction, vehicle class and surveyed year.

    The flow is the vehicle count divided by the fraction of an average day that was observed. Duplicate rows add to
    both the numerator and the denominator, so they do not inflate the estimate.
    """
    classes = list(VEHICLE_CLASSES)
    readings = cells.dropna(subset=list(SEASONAL_COMPONENTS))
    with scratch_scope(cells.sparkSession):
        factors = fit_factors(
            point_cells(readings.dropna(subset=classes), classes, weight="weight"),
            classes,
            _NUM_ITERATIONS,
        )

    def estimate_daily_flow(name: str) -> Column:
        exposure = F.sum(
            F.when(F.col(name).isNotNull(), F.col("weight") * factors[name].product())
        )
        return F.try_divide(
            F.sum(name),
            exposure / _compute_average_day_factor(factors[name], night_factor),
        ).alias(name)

    region_histogram = (
        with_region(cells, areas)
        .groupBy("count_point_id", "region_name")
        .agg(F.sum("weight").alias("weight"))
    )
    return (
        readings.groupBy("count_point_id", "year", "direction_letter")
        .agg(*map(estimate_daily_flow, classes))
        .join(
            most_frequent_from_histogram(
                region_histogram, ["count_point_id"], ["region_name"]
            ),
            "count_point_id",
            "left",
        )
        .unpivot(
            ["count_point_id", "direction_letter", "region_name", "year"],
            classes,
            "vehicle_class",
            "level",
        )
        .dropna(subset="level")
    )


def _compute_average_day_factor(factors: SeasonalFactors, night_factor: float) -> float:
    """Return the seasonal factors summed over 24 hours and averaged over the days of a year."""
    months, weekdays, hours = (
        factors.levels[component] for component in ("month", "weekday", "hour")
    )
    return (
        fmean(
            [months.get(month, 1.0) for month in range(1, 13)],
            weights=calendar.mdays[1:],
        )
        * fmean(weekdays.get(weekday, 1.0) for weekday in range(1, 8))
        * sum(
            hours.get(hour, 1.0 if hour in SURVEY_HOURS else night_factor)
            for hour in range(24)
        )
    )
