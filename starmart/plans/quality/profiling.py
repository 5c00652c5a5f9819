"""Column profiling, consistency checks and completeness checks for raw counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.numbers import total
from starmart.functions.text import null_if_empty
from starmart.schemas import COUNT_TEXT_COLUMNS, MOTOR_CLASSES, SURVEY_HOURS
from starmart.sources.counts import parse_valid_counts


def profile_columns(counts: DataFrame) -> DataFrame:
    """Compute each text column's null count, exact distinct count, maximum length and mode in a single scan."""
    columns = list(COUNT_TEXT_COLUMNS)
    weighted_rows = counts.select(
        *[null_if_empty(name).alias(name) for name in columns], F.lit(1).alias("weight")
    )
    # A zero-weight row of nulls ensures every column gets an output row, even when the input is empty.
    placeholder_row = counts.sparkSession.range(1, numPartitions=1).select(
        F.lit(0).alias("weight")
    )
    frequencies = (
        weighted_rows.unionByName(placeholder_row, allowMissingColumns=True)
        .unpivot("weight", columns, "column_name", "value")
        .groupBy("column_name", "value")
        .agg(F.sum("weight").alias("weight"))
    )
    is_not_null = F.col("value").isNotNull()
    weight = F.col("weight")
    most_frequent = F.min(
        F.when(is_not_null, F.struct((-weight).alias("rarity"), "value"))
    )
    return frequencies.groupBy("column_name").agg(
        total(F.when(~is_not_null, weight)).alias("null_rows"),
        total(F.when(is_not_null, weight)).alias("filled_rows"),
        F.count("value").alias("distinct_values"),
        F.max(F.length("value")).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        F.zeroifnull(-most_frequent["rarity"]).alias("top_rows"),
    )


def find_total_mismatches(counts: DataFrame) -> DataFrame:
    """Return count rows whose reported motor vehicle total differs from the sum of the five motor classes."""
    id_columns = ("count_point_id", "direction_of_travel", "counted_at", "delivered_on")
    class_total = sum(map(F.col, MOTOR_CLASSES))
    return (
        parse_valid_counts(counts, "flow", *MOTOR_CLASSES, optional=id_columns)
        .select(
            *id_columns,
            F.col("flow").alias("stated_total"),
            class_total.alias("class_total"),
        )
        .withColumn("difference", F.col("stated_total") - F.col("class_total"))
        .filter(F.col("difference") != 0)
    )


def find_incomplete_surveys(counts: DataFrame) -> DataFrame:
    """Return surveys (count point, direction and date) with missing or duplicate standard survey hours.

    Observed hours are aggregated into a bitmask, so only one shuffle is needed.
    """
    survey_keys = ("count_point_id", "direction_of_travel", "survey_date")
    hour_coverage = (
        parse_valid_counts(counts, *survey_keys, "hour")
        .filter(F.col("hour").between(SURVEY_HOURS[0], SURVEY_HOURS[-1]))
        .groupBy(*survey_keys)
        .agg(
            F.bit_or(F.expr("shiftleft(1, hour)")).alias("hours"),
            F.count("*").alias("count_rows"),
        )
    )
    hours_present = F.bit_count("hours")
    missing_hours = [
        F.when(F.bit_get("hours", F.lit(hour)) == 0, str(hour)) for hour in SURVEY_HOURS
    ]
    return hour_coverage.select(
        *survey_keys,
        hours_present.alias("hours_present"),
        F.concat_ws(",", *missing_hours).alias("missing_hours"),
        (F.col("count_rows") - hours_present).alias("surplus_rows"),
    ).filter((F.col("hours_present") < len(SURVEY_HOURS)) | (F.col("surplus_rows") > 0))
