"""Dominant weather conditions, spells and day-to-day transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.text import null_if_empty
from starmart.functions.times import day_bucket
from starmart.operators.frequencies import histogram, most_frequent
from starmart.operators.ordering import aggregate_runs
from starmart.plans.weather.periods import report_day

_SPELL_BLOCK_DAYS = 32


def find_dominant_conditions(weather: DataFrame) -> DataFrame:
    """Return the most frequent condition per ``weather_id``; ties go to the one that sorts first."""
    conditions = weather.select(
        "weather_id", null_if_empty("condition").alias("condition")
    ).dropna(subset="weather_id")
    sort_key = F.when(
        F.col("condition").isNotNull(),
        F.struct((-F.col("weight")).alias("rarity"), "condition"),
    )
    stats = (
        histogram(conditions, "weather_id", "condition")
        .groupBy("weather_id")
        .agg(
            F.min(sort_key).alias("winner"),
            F.count("condition").alias("distinct_conditions"),
            F.sum("weight").alias("reports"),
        )
    )
    dominant_count = F.zeroifnull(-F.col("winner.rarity"))
    return stats.select(
        "weather_id",
        "winner.condition",
        dominant_count.alias("votes"),
        "distinct_conditions",
        "reports",
    )


def find_daily_conditions(reports: DataFrame) -> DataFrame:
    """Return the most frequent ``condition`` per ``authority_code`` and ``day``."""
    return most_frequent(
        reports.withColumn("day", report_day()),
        ["authority_code", "day"],
        ["condition"],
    )


def find_weather_spells(reports: DataFrame) -> DataFrame:
    """Group each authority's consecutive same-condition reports into spells; reporting gaps do not end a spell."""
    reported_at = F.col("reported_at")
    reports_per_minute = histogram(
        reports, "authority_code", "reported_at", "condition"
    ).withColumns(
        {"first_at": reported_at, "last_at": reported_at, "reports": F.col("weight")}
    )
    return aggregate_runs(
        reports_per_minute,
        key="authority_code",
        block=day_bucket(reported_at, _SPELL_BLOCK_DAYS),
        order=["reported_at", "condition"],
        value="condition",
        rules={"first_at": F.min, "last_at": F.max, "reports": F.sum},
    ).withColumnRenamed("run_no", "spell_no")


def transitions(reports: DataFrame) -> DataFrame:
    """Compute transition counts and probabilities between the dominant conditions of consecutive calendar days."""
    window = Window.partitionBy("authority_code").orderBy("day")
    day_pairs = find_daily_conditions(reports).select(
        F.col("condition").alias("from_condition"),
        F.lead("condition").over(window).alias("to_condition"),
        F.datediff(F.lead("day").over(window), "day").alias("days_apart"),
    )
    grouped = day_pairs.filter(F.col("days_apart") == 1).groupBy(
        "from_condition", "to_condition"
    )
    outgoing_total = F.sum("transitions").over(Window.partitionBy("from_condition"))
    return grouped.agg(F.count("*").alias("transitions")).withColumn(
        "probability", F.col("transitions") / outgoing_total
    )
