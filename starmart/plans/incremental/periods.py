"""Restate stored validity periods when new or late-arriving reports change the bounds of adjacent periods.

A report between two others on the same day always has an empty period. Only the periods of a day's first
and last reports, its *edges*, can change, and their count is bounded by the number of days. Edges are stored
in separate partitions, so a merge rewrites those partitions and only appends to the rest of the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.times import year_and_month
from starmart.operators.joins import materialize_lookup, broadcast_if_fits
from starmart.operators.periods import find_affected_days, with_periods_and_edges
from starmart.plans.weather.periods import report_day
from starmart.storage.scratch import materialize
from starmart.storage.table import BY_MONTH, Table

_OLD_COLUMN_NAMES = {"from_date": "old_from_date", "to_date": "old_to_date"}


def get_period_table(
    spark: SparkSession, location: str, calendar: Sequence[str] = BY_MONTH
) -> Table:
    """Return the table maintained by :func:`restate_periods`."""
    return Table(spark, location, ("is_edge", *calendar))


def restate_periods(table: Table, reports: DataFrame) -> DataFrame:
    """Merge valid reports into a table from :func:`get_period_table`, and return the inserted and updated periods.

    Only the days around the new reports are recomputed. Reports that are already stored are ignored.
    """
    incoming_df = materialize(
        reports.withColumns(year_and_month("reported_at")), "reports"
    )
    if not table.exists():
        table.overwrite(_with_periods(incoming_df))
        null_old_bounds = dict.fromkeys(
            _OLD_COLUMN_NAMES.values(), F.lit(None).cast("timestamp_ntz")
        )
        return _build_change_report(table.read().withColumns(null_old_bounds))

    existing_df = table.read()
    # A redelivered report has the same timestamp, so only the incoming reports' partitions can contain duplicates.
    matching_partitions_df = table.read(
        table.partitions_of(incoming_df.withColumn("is_edge", F.explode(F.lit([0, 1]))))
    )
    # Semi join first: an anti join cannot broadcast its left side, so on its own it would shuffle every stored id.
    duplicates_df = matching_partitions_df.join(
        broadcast_if_fits(incoming_df.select("line_id")), "line_id", "left_semi"
    )
    new_df = incoming_df.join(duplicates_df, "line_id", "left_anti")
    edges_df = (
        existing_df.filter(F.col("is_edge") == 1)
        .drop("is_edge")
        .withColumnsRenamed(_OLD_COLUMN_NAMES)
    )
    combined_df = edges_df.unionByName(new_df, allowMissingColumns=True).withColumn(
        "day", report_day()
    )
    affected_days_df = materialize_lookup(
        find_affected_days(
            combined_df, "authority_code", ["day"], F.col("old_from_date").isNull()
        ),
        "near-days",
    )
    candidates_df = materialize(
        combined_df.join(affected_days_df, ["authority_code", "day"]).drop("day"),
        "contenders",
    )
    is_unchanged = F.array(*_OLD_COLUMN_NAMES.keys()) == F.array(
        *_OLD_COLUMN_NAMES.values()
    )
    restated_df = _with_periods(candidates_df).filter(F.col("may_move") & ~is_unchanged)
    changes_df = materialize(restated_df.drop("may_move"), "changes")
    if not changes_df.isEmpty():
        updated_df = changes_df.filter(F.col("old_from_date").isNotNull())
        partitions_to_rewrite = table.partitions_of(
            updated_df.withColumn("is_edge", F.lit(1))
        )
        unchanged_df = table.read(partitions_to_rewrite).join(
            updated_df, "line_id", "left_anti"
        )
        table.replace(
            partitions_to_rewrite,
            unchanged_df.unionByName(changes_df.drop(*_OLD_COLUMN_NAMES.values())),
        )
    return _build_change_report(changes_df)


def _with_periods(reports: DataFrame) -> DataFrame:
    periods_df = with_periods_and_edges(reports, "authority_code", report_day())
    return periods_df.withColumn("is_edge", F.col("is_edge").cast("int"))


def _build_change_report(changes_df: DataFrame) -> DataFrame:
    change_type = (
        F.when(F.col("old_from_date").isNull(), "inserted")
        .otherwise("updated")
        .alias("change")
    )
    return changes_df.select(
        "line_id",
        change_type,
        "authority_code",
        "condition",
        *_OLD_COLUMN_NAMES,
        *_OLD_COLUMN_NAMES.values(),
    )
