"""Compute validity periods bounded by the midpoints between adjacent reports.

Reports in a series are ordered by block, ``reported_at`` (nulls first), ``condition`` and ``line_id``; a
block is a day or part of a day. The boundary between adjacent reports is the midnight halfway between their dates.
If the adjacent report is missing or has a null timestamp, the period is bounded by the report's own timestamp.

Adjacent reports within a block share a date, so their boundary is the start of that day. Only a block's
first and last reports, its *boundary reports*, can have any other period. They are found by aggregation, so the
window that links them processes one row per block and no task has to hold all reports of a skewed series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.times import midpoint_day_start, day_start
from starmart.operators.joins import materialize_lookup

_REPORT_COLUMNS = ("reported_at", "condition", "line_id")


def compute_boundary_periods(
    reports: DataFrame, series: str, block: Column
) -> DataFrame:
    """Return the boundary reports with ``from_date`` and ``to_date``; these include all non-empty periods."""
    timestamped_report = F.when(
        F.col("reported_at").isNotNull(), F.struct(*_REPORT_COLUMNS)
    )
    blocks_df = reports.groupBy(series, block.alias("block")).agg(
        F.min(timestamped_report).alias("first"),
        F.max(timestamped_report).alias("last"),
        F.bool_and(F.col("reported_at").isNotNull()).alias("all_timed"),
    )
    first, last = F.col("first"), F.col("last")
    first_time = first["reported_at"]
    last_time = last["reported_at"]
    # Null timestamps sort first in their block, which disconnects it from the previous block.
    leading_time = F.when(F.col("all_timed"), first_time)
    window = Window.partitionBy(series).orderBy("block")
    block_bounds_df = blocks_df.withColumns(
        {
            "start": F.coalesce(
                midpoint_day_start(F.lag(last_time).over(window), leading_time),
                first_time,
            ),
            "end": F.coalesce(
                midpoint_day_start(last_time, F.lead(leading_time).over(window)),
                last_time,
            ),
        }
    ).filter(first.isNotNull())

    boundary_report = F.col("edge")
    boundary_reports = F.when(
        first["line_id"] == last["line_id"], F.array(first)
    ).otherwise(F.array(first, last))

    def get_bound(report: Column, bound_col: str) -> Column:
        return F.when(
            boundary_report["line_id"] == report["line_id"], F.col(bound_col)
        ).otherwise(day_start(first_time))

    return block_bounds_df.withColumn("edge", F.explode(boundary_reports)).select(
        series,
        "edge.*",
        get_bound(first, "start").alias("from_date"),
        get_bound(last, "end").alias("to_date"),
    )


def with_periods(
    reports: DataFrame, series: str, block: Column, blocked: DataFrame | None = None
) -> DataFrame:
    """Add ``from_date`` and ``to_date`` to every report; ``reports`` is read twice.

    The lookup holds only periods with a bound other than the start of the report's day, so it can usually be broadcast.
    If computing ``block`` requires a join, pass the joined reports as ``blocked``, which is read once.
    """
    has_non_default_period = (F.col("from_date") != _report_day_start()) | (
        F.col("to_date") != _report_day_start()
    )
    boundary_df = compute_boundary_periods(
        reports if blocked is None else blocked, series, block
    )
    return _join_boundary_periods(
        reports, boundary_df.filter(has_non_default_period)
    ).drop("is_edge")


def with_periods_and_edges(reports: DataFrame, series: str, block: Column) -> DataFrame:
    """Like :func:`with_periods`, but add ``is_edge`` to flag reports whose period a later report could change."""
    return _join_boundary_periods(
        reports, compute_boundary_periods(reports, series, block)
    )


def find_affected_days(
    reports: DataFrame, series: str, day_cols: Sequence[str], is_new: Column
) -> DataFrame:
    """Return the days of each series needed to merge the new reports; ``day_cols`` identify and order the days.

    A new report can change periods only on its own day and the nearest reported day on each side, flagged ``may_move``.
    One more reported day on each side is included as context; its own periods may be wrong if computed from this subset.
    """
    days_df = reports.groupBy(series, *day_cols).agg(F.bool_or(is_new).alias("has_new"))
    window = Window.partitionBy(series).orderBy(*day_cols)
    may_change, is_needed = (
        F.bool_or("has_new").over(window.rowsBetween(-offset, offset))
        for offset in (1, 2)
    )
    flagged_df = days_df.select(
        series, *day_cols, may_change.alias("may_move"), is_needed.alias("is_needed")
    )
    return flagged_df.filter("is_needed").drop("is_needed")


def _report_day_start() -> Column:
    return day_start(F.col("reported_at"))


def _join_boundary_periods(reports: DataFrame, boundary_df: DataFrame) -> DataFrame:
    """Join boundary periods to the reports. The join key ``line_id`` is unique, so there is no skew."""
    bounds_df = materialize_lookup(
        boundary_df.select("line_id", "from_date", "to_date"), "edges"
    )
    return reports.join(bounds_df, "line_id", "left").select(
        *reports.columns,
        F.coalesce("from_date", _report_day_start()).alias("from_date"),
        F.coalesce("to_date", _report_day_start()).alias("to_date"),
        F.col("from_date").isNotNull().alias("is_edge"),
    )
