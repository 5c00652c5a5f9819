"""Incremental sessionization of out-of-order weather reports into bad-weather episodes.

Episodes are partitioned by month. The few that cross a month boundary, at most one per authority and month,
share the partition with year and month 0. A batch therefore only needs that partition and those of its own
months to find every episode it could extend, no matter how long ago the episode started.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starmart.functions.numbers import integer_divide
from starmart.functions.times import (
    day_bucket,
    day_start,
    minutes_between,
    month_start,
    add_minutes,
    year_and_month,
)
from starmart.operators.joins import materialize_lookup, broadcast_if_fits
from starmart.operators.merge import make_reducer
from starmart.sources.weather import sound_reports
from starmart.storage.scratch import materialize, scratch_scope
from starmart.storage.table import IdempotencyKey, Table
from starmart.streaming.sinks import get_batch_idempotency_key, with_checkpoint

_BAD_WEATHER_PATTERN = r"(?i)\A(?:rain|snow|fog)"
_KEY = ["authority_code", "first_at"]


def keep_bad_weather_episodes(
    lines: DataFrame, table: Table, max_pause_hours: int = 6
) -> DataStreamWriter:
    """Maintain episodes of rain, snow and fog per authority. A late report may extend one episode or merge two."""
    bad_weather_df = sound_reports(lines).filter(
        F.col("condition").rlike(_BAD_WEATHER_PATTERN)
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        add_to_episodes(
            table,
            batch_df,
            max_pause_hours * 60,
            get_batch_idempotency_key(table, batch_id),
        )

    writer = bad_weather_df.select(
        "authority_code", "reported_at"
    ).writeStream.foreachBatch(merge_batch)
    return with_checkpoint(writer, table.location)


def add_to_episodes(
    table: Table,
    reports_df: DataFrame,
    max_gap_minutes: int,
    idempotency_key: IdempotencyKey,
) -> None:
    """Merge reports into the stored episodes, once per idempotency key.

    Only episodes on the days around the reports are shuffled, and only the partitions containing them are rewritten.
    """
    if table.has_applied(idempotency_key):
        return
    reported_at = F.col("reported_at")
    single_report_episodes_df = reports_df.withColumns(
        {"first_at": reported_at, "last_at": reported_at, "reports": F.lit(1)}
    )
    incoming_df = _merge_episodes(single_report_episodes_df, max_gap_minutes)
    if not table.exists():
        table.overwrite(incoming_df, idempotency_key)
        return
    with scratch_scope(table.spark):
        incoming_df = materialize(incoming_df, "episodes")
        nearby_df = materialize(
            _read_nearby_episodes(table, incoming_df, max_gap_minutes), "near-episodes"
        )
        affected_partitions = table.partitions_of(nearby_df)
        unchanged_df = table.read(affected_partitions).join(
            broadcast_if_fits(nearby_df.select(*_KEY)), _KEY, "left_anti"
        )
        table.replace(
            affected_partitions,
            _merge_episodes(incoming_df.unionByName(nearby_df), max_gap_minutes),
            idempotency_key,
            carried_over=unchanged_df,
        )


def _read_nearby_episodes(
    table: Table, episodes_df: DataFrame, padding_minutes: int
) -> DataFrame:
    """Read stored episodes that share an authority and day with any given episode padded by ``padding_minutes``."""
    days_df = materialize_lookup(
        _explode_by_day(episodes_df, padding_minutes)
        .select("authority_code", "day")
        .distinct(),
        "reached-days",
    )
    cross_month_partition = (0,) * len(table.partition_by)
    stored_df = table.read(
        [
            cross_month_partition,
            *table.partitions_of(days_df.withColumns(year_and_month("day"))),
        ]
    )
    return (
        _explode_by_day(stored_df)
        .join(days_df, days_df.columns, "left_semi")
        .drop("day")
        .distinct()
    )


def _explode_by_day(episodes_df: DataFrame, padding_minutes: int = 0) -> DataFrame:
    """Explode each episode into one row per ``day`` it covers, after padding both ends by ``padding_minutes``."""
    start = add_minutes(F.col("first_at"), -padding_minutes)
    end = add_minutes(F.col("last_at"), padding_minutes)
    exploded_df = episodes_df.withColumn(
        "day", F.explode(F.sequence(day_bucket(start, 1), day_bucket(end, 1)))
    )
    return exploded_df.withColumn(
        "day", F.date_from_unix_date(F.col("day").cast("int"))
    )


def _merge_episodes(episodes_df: DataFrame, max_gap_minutes: int) -> DataFrame:
    """Merge each authority's episodes that overlap or are at most ``max_gap_minutes`` apart, and add partition columns.

    Episodes that start in the same gap-sized bucket of a day always belong together. They are
    pre-aggregated so that the window only processes a few rows per authority and day.
    """
    aggregations = {"first_at": F.min, "last_at": F.max, "reports": F.sum}
    start = F.col("first_at")
    time_bucket = F.struct(
        start.cast("date"),
        integer_divide(minutes_between(day_start(start), start), max_gap_minutes + 1),
    )
    preaggregated_df = make_reducer(["authority_code", "day_part"], aggregations)(
        episodes_df.withColumn("day_part", time_bucket)
    )

    window = Window.partitionBy("authority_code").orderBy("first_at")
    previous_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sessionized_df = preaggregated_df.withColumn(
        "follows_pause", minutes_between(previous_end, start) > max_gap_minutes
    ).withColumn("episode", F.count_if("follows_pause").over(window))
    is_single_month = month_start(start) == month_start(F.col("last_at"))
    partition_columns = {
        name: F.when(is_single_month, value).otherwise(0)
        for name, value in year_and_month(start).items()
    }
    return (
        make_reducer(["authority_code", "episode"], aggregations)(sessionized_df)
        .drop("episode")
        .withColumns(partition_columns)
    )
