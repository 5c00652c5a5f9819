"""Builders for the five dimension tables of the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.numbers import parse_int32
from starmart.operators.joins import materialize_lookup, broadcast_if_small
from starmart.operators.merge import null_safe_anti_join
from starmart.operators.ordering import add_row_number
from starmart.operators.periods import with_periods
from starmart.operators.projection import prevent_filter_pushdown
from starmart.plans.warehouse import keys
from starmart.schemas import CODE_COLUMN
from starmart.sources.weather import with_pieces
from starmart.storage.scratch import get_parquet_compression_options, materialize


def region_dimension(areas: DataFrame) -> DataFrame:
    """Build the region dimension, which maps each local authority to its region."""
    return areas.select(
        parse_int32(F.col("local_authority_id")).alias("region_auth_id"),
        parse_int32(F.col("region_id")).alias("region_id"),
        "region_name",
        "local_authority_name",
        F.col("authority_code").alias(CODE_COLUMN),
    )


def with_authority_id(
    df: DataFrame, regions: DataFrame, *extra_columns: str, how: str = "inner"
) -> DataFrame:
    """Look up ``region_auth_id`` in the region dimension. By default, rows with an unknown code are dropped."""
    lookup = regions.select(
        F.col(CODE_COLUMN).alias("authority_code"), "region_auth_id", *extra_columns
    )
    return df.join(broadcast_if_small(lookup), "authority_code", how)


def _assign_surrogate_keys(
    df: DataFrame, columns: list[str], id_column: str
) -> DataFrame:
    """Number the distinct values from 1 in sort order, so the keys are deterministic across runs."""
    numbered = add_row_number(df.select(*columns).distinct(), columns, id_column)
    return numbered.withColumn(id_column, F.col(id_column).cast("int"))


def append_dimension_values(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Append new values from ``incoming`` to a dimension, continuing from its last surrogate key."""
    *columns, id_column = existing.columns
    new_rows = _assign_surrogate_keys(
        null_safe_anti_join(incoming.select(*columns).distinct(), existing, columns),
        columns,
        id_column,
    )
    return existing.unionByName(
        new_rows.withColumn(id_column, F.col(id_column) + existing.count())
    )


def try_extend_dimension(existing: DataFrame, incoming: DataFrame) -> DataFrame | None:
    """Append new values to a dimension, or return None if ``incoming`` is missing any existing value."""
    return (
        append_dimension_values(existing, incoming)
        if null_safe_anti_join(existing, incoming, existing.columns[:-1]).isEmpty()
        else None
    )


def road_dimension(keyed_counts: DataFrame) -> DataFrame:
    """Build the road dimension from the distinct combinations of category and type, including nulls."""
    return _assign_surrogate_keys(
        keyed_counts, ["road_category", "road_type"], "road_id"
    )


def direction_dimension(keyed_counts: DataFrame) -> DataFrame:
    """Build the direction dimension from the distinct directions as spelt in the source, including null."""
    return _assign_surrogate_keys(keyed_counts, ["direction_of_travel"], "direction_id")


def time_dimension(keyed_counts: DataFrame) -> DataFrame:
    """Build the time dimension from the distinct count dates and hours. Unparseable values share one all-null row."""
    return (
        keyed_counts.select("timestamp_id")
        .distinct()
        .withColumns(keys.extract_time_fields(F.col("timestamp_id")))
    )


def assign_weather_ids(lines: DataFrame, regions: DataFrame) -> DataFrame:
    """Parse the weather lines of known authorities and add ``weather_id``. Malformed lines are retained."""
    slot = keys.weather_slot(F.col("report_date"), F.col("time_text"))
    parsed = with_pieces(lines).select(
        "authority_code", slot.alias("slot"), "reported_at", "condition"
    )
    return _with_weather_id(with_authority_id(prevent_filter_pushdown(parsed), regions))


def _with_weather_id(lines: DataFrame) -> DataFrame:
    return lines.withColumn(
        "weather_id", keys.weather_id(F.col("slot"), F.col("region_auth_id"))
    )


def weather_dimension(lines: DataFrame, regions: DataFrame) -> DataFrame:
    """Return one row per line of a known authority, valid between the midpoints to that authority's adjacent lines."""
    # line_id only distinguishes duplicate lines. Materialize it so that both downstream reads see the same ids.
    numbered = assign_weather_ids(lines, regions).withColumn(
        "line_id", F.monotonically_increasing_id()
    )
    pruned = numbered.drop("authority_code", "weather_id")
    return weather_rows(
        _with_weather_id(
            materialize(
                pruned,
                "weather-lines",
                **get_parquet_compression_options(lines.sparkSession),
            )
        )
    )


def weather_rows(lines: DataFrame) -> DataFrame:
    """Build the weather dimension from materialized :func:`assign_weather_ids` rows with a unique ``line_id``."""
    periods = with_periods(
        lines, "region_auth_id", F.col("block"), blocked=_with_block(lines)
    )
    return periods.select("weather_id", "condition", "from_date", "to_date")


def _with_block(lines: DataFrame) -> DataFrame:
    """Add the ``block`` key for boundary linking. Blocks are daily, so more frequent reports do not add blocks.

    A line with an unparseable time breaks the sequence within a day, so only those days use one block per slot.
    """
    day = keys.extract_slot_day(F.col("slot"))
    authority_day = F.concat_ws("/", day, F.col("region_auth_id").cast("string"))
    invalid_time_lines = lines.filter(
        F.col("reported_at").isNull() & F.col("slot").isNotNull()
    )
    split_days = materialize_lookup(
        invalid_time_lines.select(authority_day.alias("parted_day")).distinct(),
        "parted-days",
    )
    block = F.when(F.col("parted_day").isNull(), day).otherwise(F.col("slot"))
    return lines.join(split_days, authority_day == F.col("parted_day"), "left").select(
        *lines.columns, block.alias("block")
    )
