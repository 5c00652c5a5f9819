"""Join traffic counts to weather reports from the same authority."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.numbers import total
from starmart.functions.times import hour_start, minutes_between, add_minutes
from starmart.operators.frequencies import histogram
from starmart.operators.joins import (
    materialize_lookup,
    join_covering_period,
    join_latest_event,
)
from starmart.plans.weather.patterns import find_daily_conditions
from starmart.plans.weather.periods import compute_non_empty_periods, report_day
from starmart.sources.counts import parse_valid_counts
from starmart.storage.scratch import materialize


def join_reports_by_period(counts: DataFrame, reports: DataFrame) -> DataFrame:
    """Left join each count row to the report whose validity period covers it, without duplicating rows."""
    id_cols = ("count_point_id", "direction_of_travel")
    valid_counts = parse_valid_counts(
        counts, "authority_code", "counted_at", optional=id_cols
    )
    matched = join_covering_period(
        valid_counts, compute_non_empty_periods(reports), "authority_code", "counted_at"
    )
    return matched.select(
        *id_cols, "authority_code", "counted_at", "line_id", "condition"
    )


def coverage(counts: DataFrame, reports: DataFrame) -> DataFrame:
    """Compute the share of count rows covered by a local weather period, per authority and year."""
    hourly_counts = histogram(
        parse_valid_counts(counts, "authority_code", "counted_at"),
        "authority_code",
        "counted_at",
    )
    covered_weight = F.when(F.col("line_id").isNotNull(), F.col("weight"))
    return (
        join_covering_period(
            hourly_counts,
            compute_non_empty_periods(reports).drop("condition"),
            "authority_code",
            "counted_at",
        )
        .groupBy("authority_code", F.year("counted_at").alias("year"))
        .agg(
            F.sum("weight").alias("count_rows"),
            total(covered_weight).alias("covered_rows"),
        )
        .withColumn("covered_share", F.col("covered_rows") / F.col("count_rows"))
    )


def join_latest_report(
    counts: DataFrame, reports: DataFrame, max_age_hours: int = 24
) -> DataFrame:
    """As-of join each distinct authority and count hour to its latest report within ``max_age_hours``."""
    count_hours = parse_valid_counts(counts, "authority_code", "counted_at").distinct()
    # Counts start on the hour, so only the last report at or before each hour boundary can match.
    hour_ceiling = hour_start(add_minutes(F.col("reported_at"), 59))
    latest_per_hour = (
        reports.groupBy("authority_code", hour_ceiling)
        .agg(F.max(F.struct("reported_at", "line_id", "condition")).alias("last"))
        .select("authority_code", "last.line_id", "last.reported_at", "last.condition")
    )
    matched = join_latest_event(
        count_hours,
        latest_per_hour,
        "authority_code",
        "counted_at",
        "reported_at",
        max_age_hours * 60,
    )
    age = minutes_between(F.col("reported_at"), F.col("counted_at"))
    return matched.withColumn("age_minutes", age.cast("int"))


def find_report_gaps(
    counts: DataFrame, reports: DataFrame, threshold_hours: int = 168
) -> DataFrame:
    """Find gaps between an authority's consecutive reports, with the number of count rows strictly inside each."""
    if threshold_hours < 24:
        raise ValueError("only silences of more than a day are looked for")
    daily_bounds = reports.groupBy("authority_code", report_day().alias("day")).agg(
        F.min("reported_at").alias("first_at"),
        F.max("reported_at").alias("silent_from"),
    )
    next_report_at = F.lead("first_at").over(
        Window.partitionBy("authority_code").orderBy("day")
    )
    gaps = materialize(
        daily_bounds.select(
            "authority_code", "silent_from", next_report_at.alias("silent_to")
        )
        .withColumn(
            "silent_minutes", minutes_between(F.col("silent_from"), F.col("silent_to"))
        )
        .filter(F.col("silent_minutes") > threshold_hours * 60),
        "gaps",
    )
    gap_periods = gaps.withColumns(
        {
            "from_date": add_minutes(F.col("silent_from"), 1),
            "to_date": F.col("silent_to"),
        }
    )
    hourly_counts = histogram(
        parse_valid_counts(counts, "authority_code", "counted_at"),
        "authority_code",
        "counted_at",
    )
    matched = join_covering_period(
        hourly_counts, gap_periods, "authority_code", "counted_at"
    ).dropna(subset="silent_from")
    gap_weights = matched.select(*gaps.columns, "weight").unionByName(
        gaps.withColumn("weight", F.lit(0))
    )
    return gap_weights.groupBy(*gaps.columns).agg(F.sum("weight").alias("count_rows"))


def compute_effect_on_flow(
    counts: DataFrame,
    reports: DataFrame,
    measures: Sequence[str] = ("pedal_cycles", "all_hgvs", "all_motor_vehicles"),
) -> DataFrame:
    """Compare traffic under each weather condition with the mean for the same count points and hours.

    A per-point baseline avoids overstating traffic for conditions that happen to be common
    in areas with busy roads.
    """
    valid_counts = parse_valid_counts(
        counts,
        "count_point_id",
        "authority_code",
        "survey_date",
        "hour",
        optional=measures,
    )
    weather = materialize_lookup(
        find_daily_conditions(reports).withColumnRenamed("day", "survey_date"),
        "daily-weather",
    )
    condition_totals = (
        valid_counts.join(weather, ["authority_code", "survey_date"])
        .groupBy("count_point_id", "hour", "condition")
        .agg(
            *[
                F.struct(F.count(name).alias("rows"), F.sum(name).alias("sum")).alias(
                    name
                )
                for name in measures
            ]
        )
    )
    window = Window.partitionBy("count_point_id", "hour")
    baselines = {
        f"usual_{name}": F.try_divide(
            F.sum(f"{name}.sum").over(window), F.sum(f"{name}.rows").over(window)
        )
        for name in measures
    }
    measure_aggs = [
        F.struct(
            F.lit(name).alias("measure"),
            F.sum(f"{name}.rows").alias("count_rows"),
            F.sum(f"{name}.sum").alias("observed"),
            F.sum(F.col(f"{name}.rows") * F.col(f"usual_{name}")).alias("expected"),
        )
        for name in measures
    ]
    ratio = F.try_divide("observed", "expected")
    return (
        condition_totals.withColumns(baselines)
        .groupBy("condition")
        .agg(F.array(*measure_aggs).alias("measures"))
        .select("condition", F.inline("measures"))
        .filter(F.col("count_rows") > 0)
        .select(
            "measure",
            "condition",
            "count_rows",
            "observed",
            "expected",
            ratio.alias("ratio"),
        )
    )
