"""Streaming jobs for weather lines. Each returns a writer that can be started with any trigger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starmart.functions.numbers import total
from starmart.functions.times import hour_start, year_and_month
from starmart.operators.merge import make_reducer
from starmart.sources.counts import parse_valid_counts
from starmart.sources.weather import sound_reports
from starmart.storage.table import BY_MONTH, Table
from starmart.streaming.sinks import create_merge_writer


def _prepare_report_aggregates(lines: DataFrame) -> DataFrame:
    """Return valid reports with a ``reports`` count of 1 and a ``latest`` struct whose maximum is the latest report."""
    aggregate_inputs = {
        "reports": F.lit(1),
        "latest": F.struct("reported_at", "line_id", "condition"),
    }
    return sound_reports(lines).withColumns(aggregate_inputs)


def keep_current_weather(lines: DataFrame, table: Table) -> DataStreamWriter:
    """Maintain the latest report per authority. A late report is counted but never replaces a newer one."""
    return create_merge_writer(
        table,
        _prepare_report_aggregates(lines),
        make_reducer(["authority_code"], {"latest": F.max, "reports": F.sum}),
    )


def current_weather(table: Table) -> DataFrame:
    """Read the output of :func:`keep_current_weather`."""
    return table.read().select(
        "authority_code",
        "latest.line_id",
        "latest.reported_at",
        "latest.condition",
        "reports",
    )


def keep_hours_with_weather(
    counts: DataFrame, lines: DataFrame, table: Table
) -> DataStreamWriter:
    """Combine counts and reports by authority and clock hour, regardless of arrival order.

    The streams are unioned and aggregated instead of joined, which avoids fan-out and lets an unmatched
    hour stay in the table indefinitely until the other side arrives.
    """
    key_columns = ["authority_code", "counted_at"]
    traffic_df = parse_valid_counts(counts, *key_columns, "flow").select(
        *key_columns,
        F.lit(1).alias("count_rows"),
        F.col("flow").alias("motor_vehicles"),
    )
    weather_df = _prepare_report_aggregates(lines).withColumn(
        "counted_at", hour_start(F.col("reported_at"))
    )
    combined_df = traffic_df.unionByName(
        weather_df.select(*key_columns, "reports", "latest"), allowMissingColumns=True
    )
    aggregations = {
        "count_rows": total,
        "motor_vehicles": total,
        "reports": total,
        "latest": F.max,
    }
    return create_merge_writer(
        table,
        combined_df.withColumns(year_and_month("counted_at")),
        make_reducer([*key_columns, *BY_MONTH], aggregations),
    )


def hours_with_weather(table: Table) -> DataFrame:
    """Read the output of :func:`keep_hours_with_weather`, filtered to hours with traffic counts."""
    counted_hours_df = table.read().filter(F.col("count_rows") > 0)
    return counted_hours_df.select(
        "authority_code",
        "counted_at",
        "count_rows",
        "motor_vehicles",
        "reports",
        "latest.condition",
    )
