"""Delivery metrics for traffic counts: late-arriving data and corrections to earlier deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.numbers import total
from starmart.functions.times import month_start
from starmart.operators.shares import repartition_and_aggregate
from starmart.schemas import OPEN_DAYS
from starmart.sources.counts import parse_valid_counts

_DELAY_PERCENTILES = {"median_delay_days": 50, "p99_delay_days": 99}


def compute_delays_by_month(counts: DataFrame, open_days: int = OPEN_DAYS) -> DataFrame:
    """Compute the late row count, latest delivery date, and median and p99 delay in days per survey month.

    Use this to decide which stored months need a reload and how long daily totals should accept late data.
    Rows are pre-aggregated by delay, so each window partition holds one row per day of delay.
    """
    delay = F.datediff("delivered_on", "survey_date")
    delay_histogram = (
        parse_valid_counts(counts, "survey_date", "delivered_on")
        .groupBy(
            month_start(F.col("survey_date")).alias("month_start"), delay.alias("delay")
        )
        .agg(F.count("*").alias("weight"), F.max("delivered_on").alias("delivered_on"))
    )
    month_window = Window.partitionBy("month_start")
    cumulative_counts = delay_histogram.withColumns(
        {
            "so_far": F.sum("weight").over(month_window.orderBy("delay")),
            "count_rows": F.sum("weight").over(month_window),
        }
    )
    percentiles = [
        F.min(
            F.when(
                F.col("so_far") * 100 >= F.col("count_rows") * percent, F.col("delay")
            )
        ).alias(name)
        for name, percent in _DELAY_PERCENTILES.items()
    ]
    return cumulative_counts.groupBy("month_start", "count_rows").agg(
        total(F.when(F.col("delay") > open_days, F.col("weight"))).alias("late_rows"),
        F.max("delivered_on").alias("last_delivered_on"),
        *percentiles,
    )


def summarise_corrections(counts: DataFrame) -> DataFrame:
    """Count each delivery's new, repeated and corrected readings, compared with their previously delivered flow.

    A reading is keyed by count point, direction, date and hour. Duplicates within a delivery resolve to the
    maximum flow. ``motor_change`` is the net effect of the corrections on the total.
    """
    reading_keys = ("count_point_id", "direction_of_travel", "survey_date", "hour")
    readings = parse_valid_counts(counts, *reading_keys, "flow", "delivered_on")
    partition_keys = ("count_point_id", "survey_date")
    deduplicated = repartition_and_aggregate(
        readings,
        partition_keys,
        {"flow": F.max},
        sized_by=parse_valid_counts(counts, *partition_keys),
    )
    previous_flow = F.lag("flow").over(
        Window.partitionBy(*reading_keys).orderBy("delivered_on")
    )
    change = F.col("change")
    return (
        deduplicated.withColumn("change", F.col("flow") - previous_flow)
        .groupBy("delivered_on")
        .agg(
            F.count_if(change.isNull()).alias("new_readings"),
            F.count_if(change == 0).alias("repeated_readings"),
            F.count_if(change != 0).alias("corrected_readings"),
            total(change).alias("motor_change"),
        )
    )
