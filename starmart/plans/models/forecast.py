"""One-year forecast of monthly mean flow by region."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.times import year_and_month
from starmart.sources.areas import with_region
from starmart.sources.counts import parse_valid_counts
from starmart.storage.scratch import materialize

# Years of history at which a region's own monthly median gets 50% of the weight.
_SHRINKAGE_YEARS = 10


def forecast_year(counts: DataFrame, areas: DataFrame, year: int) -> DataFrame:
    """Forecast each month of ``year`` per region from earlier years, alongside actuals and a naive baseline.

    Monthly means are noisy because they depend heavily on which points were surveyed, so medians are used
    throughout. The forecast is the region's level times a seasonal factor pooled across regions, blended with the
    region's own median for that month. ``naive_flow`` is the region's latest earlier value for the same month.
    """
    regional_counts = with_region(
        parse_valid_counts(counts, "authority_code", "survey_date", "flow"), areas
    )
    by_month = regional_counts.withColumns(year_and_month("survey_date")).groupBy(
        "region_name", "year", "month"
    )
    monthly = materialize(by_month.agg(F.avg("flow").alias("flow")), "region-months")

    history = monthly.filter(F.col("year") < year)
    relative_flow = F.try_divide(
        "flow", F.median("flow").over(Window.partitionBy("region_name"))
    )
    seasonal_factors = (
        history.withColumn("relative", relative_flow)
        .groupBy("month")
        .agg(F.median("relative").alias("season"))
    )
    levels = history.groupBy("region_name").agg(F.median("flow").alias("level"))
    monthly_stats = history.groupBy("region_name", "month").agg(
        F.median("flow").alias("record"),
        F.count("*").alias("years"),
        F.max_by("flow", "year").alias("naive_flow"),
    )
    actuals = monthly.filter(F.col("year") == year).select(
        "region_name", "month", F.col("flow").alias("actual_flow")
    )

    prior = F.col("level") * F.coalesce("season", F.lit(1.0))
    blended = (prior * _SHRINKAGE_YEARS + F.col("record") * F.col("years")) / (
        _SHRINKAGE_YEARS + F.col("years")
    )
    return (
        levels.withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12))))
        .join(seasonal_factors, "month", "left")
        .join(monthly_stats, ["region_name", "month"], "left")
        .join(actuals, ["region_name", "month"], "left")
        .select(
            "region_name",
            F.make_date(F.lit(year), "month", F.lit(1)).alias("month_start"),
            "actual_flow",
            "naive_flow",
            F.coalesce(blended, prior).alias("forecast_flow"),
        )
    )
