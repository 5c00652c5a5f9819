"""Streaming jobs for traffic counts. Each returns a writer that can be started with any trigger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starmart.functions.numbers import total
from starmart.functions.text import null_if_empty
from starmart.functions.times import leading_iso_date, month_start, year_and_month
from starmart.operators.merge import append_new_rows, make_reducer, merge
from starmart.operators.projection import prevent_filter_pushdown
from starmart.operators.routing import accepted, quarantined, route
from starmart.plans.quality.validation import TYPED_COLUMNS, parse_counts_with_raw
from starmart.schemas import COUNT_TEXT_COLUMNS, OPEN_DAYS
from starmart.sources.areas import with_region
from starmart.sources.counts import (
    field,
    normalize_authority_column,
    parse_valid_counts,
)
from starmart.storage.scratch import cached
from starmart.storage.table import BY_MONTH, Table
from starmart.streaming.sinks import (
    get_batch_idempotency_key,
    with_checkpoint,
    create_merge_writer,
)

_DAILY_KEY = ("authority_code", "survey_date")
_DAILY_SUMS = ("on_time_rows", "on_time_vehicles", "late_rows", "late_vehicles")


def load_counts(counts: DataFrame, areas: DataFrame, table: Table) -> DataStreamWriter:
    """Append rows with a valid region, date and hour as typed records, and quarantine the rest unchanged.

    ``table`` comes from ``get_routed_table``, so both outputs of a batch are committed atomically.
    """
    is_valid = (
        F.col("region_ons_code").isNotNull()
        & F.col("survey_date").isNotNull()
        & F.col("hour").isNotNull()
    )
    routed_df = route(
        parse_counts_with_raw(counts, areas),
        is_valid,
        accept=TYPED_COLUMNS,
        quarantine=["raw.*"],
    )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(batch_df, get_batch_idempotency_key(table, batch_id))

    return with_checkpoint(
        routed_df.writeStream.foreachBatch(append_batch), table.location
    )


def delivery_summary(table: Table) -> DataFrame:
    """Summarize :func:`load_counts` per delivery: accepted and quarantined row counts, and accepted motor vehicles."""
    loaded_df = table.read()
    accepted_df = accepted(loaded_df).select(
        "delivered_on", "all_motor_vehicles", F.lit(True).alias("is_accepted")
    )
    quarantined_df = quarantined(loaded_df).select(
        "delivered_on", F.lit(False).alias("is_accepted")
    )
    return (
        accepted_df.unionByName(quarantined_df, allowMissingColumns=True)
        .groupBy("delivered_on")
        .agg(
            F.count_if("is_accepted").alias("accepted_rows"),
            F.count_if(~F.col("is_accepted")).alias("quarantined_rows"),
            total("all_motor_vehicles").alias("motor_vehicles"),
        )
    )


def keep_truck_totals(
    counts: DataFrame, areas: DataFrame, table: Table
) -> DataStreamWriter:
    """Maintain truck totals by month, region and road category. Late rows still update their survey month."""
    valid_df = parse_valid_counts(
        counts,
        "authority_code",
        "survey_date",
        "road_category",
        "all_hgvs",
        "delivered_on",
    )
    measures_df = with_region(valid_df, areas).select(
        month_start(F.col("survey_date")).alias("month_start"),
        "region_name",
        "road_category",
        F.lit(1).alias("count_rows"),
        F.col("all_hgvs").alias("trucks"),
        F.col("delivered_on").alias("last_delivered_on"),
    )
    aggregations = {"count_rows": F.sum, "trucks": F.sum, "last_delivered_on": F.max}
    return create_merge_writer(
        table,
        measures_df,
        make_reducer(["month_start", "region_name", "road_category"], aggregations),
    )


def keep_distinct_records(counts: DataFrame, table: Table) -> DataStreamWriter:
    """Append records, deduplicating across all deliveries no matter how late a duplicate arrives.

    Duplicates share a count point and date, so a batch is compared only with existing rows for its survey dates.
    Records with an unparseable date go to the partition with year and month 0.
    """
    records_df = counts.select(
        "count_point_id",
        *[null_if_empty(name).alias(name) for name in COUNT_TEXT_COLUMNS],
    )
    partition_columns = year_and_month(leading_iso_date(F.col("count_date")))
    output_df = records_df.withColumns(
        {name: F.zeroifnull(value) for name, value in partition_columns.items()}
    )

    def append_batch(batch_df: DataFrame, _batch_id: int) -> None:
        append_new_rows(table, batch_df, look_under=["count_point_id", "count_date"])

    return with_checkpoint(
        output_df.writeStream.foreachBatch(append_batch), table.location
    )


def late_rows_table(totals: Table) -> Table:
    """Return the side output table for late rows from :func:`keep_daily_totals`."""
    return Table(totals.spark, f"{totals.location}/late")


def keep_daily_totals(
    counts: DataFrame, totals: Table, open_days: int = OPEN_DAYS
) -> DataStreamWriter:
    """Maintain daily totals per authority, with an allowed lateness of ``open_days``.

    Rows delivered after that are aggregated separately and appended unchanged to :func:`late_rows_table`.
    Lateness is based on the row's delivery date, so it does not depend on processing time.
    """
    late_table = late_rows_table(totals)
    required_fields = [*_DAILY_KEY, "flow"]
    is_late = F.datediff("delivered_on", field("survey_date")) > open_days
    tagged_df = normalize_authority_column(
        counts.withColumn("late_row", F.when(is_late, F.struct(*counts.columns)))
    )
    valid_df = prevent_filter_pushdown(
        tagged_df.select(*map(field, required_fields), "late_row")
    ).dropna(subset=required_fields)
    on_time = F.col("late_row").isNull().cast("int")
    measures = [
        on_time,
        on_time * F.col("flow"),
        1 - on_time,
        (1 - on_time) * F.col("flow"),
    ]
    columns = {**dict(zip(_DAILY_SUMS, measures)), **year_and_month("survey_date")}
    reducer = make_reducer([*_DAILY_KEY, *BY_MONTH], dict.fromkeys(_DAILY_SUMS, F.sum))

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        idempotency_key = get_batch_idempotency_key(totals, batch_id)
        with cached(batch_df):
            late_table.append(
                batch_df.filter(F.col("late_row").isNotNull()).select("late_row.*"),
                idempotency_key,
            )
            merge(totals, batch_df.withColumns(columns), reducer, idempotency_key)

    return with_checkpoint(
        valid_df.writeStream.foreachBatch(apply_batch), totals.location
    )
