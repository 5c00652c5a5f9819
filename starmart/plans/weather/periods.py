"""Validity periods of weather reports within each authority."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.times import (
    MINUTES_PER_DAY,
    day_start,
    minutes_between,
    months_spanned,
)
from starmart.operators.ordering import add_row_number
from starmart.operators.periods import compute_boundary_periods, with_periods
from starmart.sources.areas import get_authority_codes
from starmart.sources.weather import REPORT_COLUMNS, sound_reports
from starmart.storage.scratch import materialize

PERIOD_COLUMNS = (*REPORT_COLUMNS, "from_date", "to_date")


def report_day() -> Column:
    """Return ``reported_at`` as a date."""
    return F.col("reported_at").cast("date")


def compute_report_periods(reports: DataFrame) -> DataFrame:
    """Add the half-open validity period ``[from_date, to_date)`` to each report.

    A report with both earlier and later reports on the same day gets an empty period.
    """
    return with_periods(
        materialize(reports, "reports"), "authority_code", report_day()
    ).select(*PERIOD_COLUMNS)


def compute_non_empty_periods(reports: DataFrame) -> DataFrame:
    """Return the non-empty periods: at most two per authority and day, regardless of report frequency."""
    boundary_periods = compute_boundary_periods(reports, "authority_code", report_day())
    return boundary_periods.filter(F.col("from_date") < F.col("to_date")).drop(
        "reported_at"
    )


def build_timeline(
    lines: DataFrame, authorities: DataFrame, authority_id: str
) -> DataFrame:
    """Return one authority's reports and periods, numbered and sorted by time; empty for an unknown ID."""
    authority = get_authority_codes(
        authorities.filter(F.col("local_authority_id") == authority_id)
    ).first()
    code = F.lit(authority.authority_code if authority else None).cast("string")
    # Pre-filter lines by authority code, since a substring match is much cheaper than parsing.
    reports = sound_reports(lines.filter(F.col("line_text").contains(code))).filter(
        F.col("authority_code") == code
    )
    numbered = add_row_number(
        compute_report_periods(reports),
        ["reported_at", "condition", "line_id"],
        "position",
    )
    columns = (
        "position",
        "line_id",
        "reported_at",
        "condition",
        "from_date",
        "to_date",
    )
    return numbered.select(*columns).orderBy("position")


def compute_duration_by_month(reports: DataFrame) -> DataFrame:
    """Compute each condition's duration per authority and month, in minutes and as a share of the month."""
    start = F.col("from_date")
    end = F.col("to_date")
    month = F.col("month_start")
    overlap = minutes_between(
        F.greatest(start, day_start(month)),
        F.least(end, day_start(F.add_months(month, 1))),
    )
    return (
        compute_non_empty_periods(reports)
        .withColumn("month_start", F.explode(months_spanned(start, end)))
        .groupBy("authority_code", "month_start", "condition")
        .agg(F.sum(overlap).alias("minutes"))
        .filter(F.col("minutes") > 0)
        .withColumn(
            "share_of_month",
            F.col("minutes") / (F.dayofmonth(F.last_day(month)) * MINUTES_PER_DAY),
        )
    )
