"""Repair and reprocessing of quarantined count rows whose errors have an unambiguous fix."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.numbers import vehicle_count
from starmart.functions.text import ascii_upper
from starmart.functions.times import at_hour, day_first_date
from starmart.operators.joins import broadcast_if_small
from starmart.operators.projection import prevent_filter_pushdown
from starmart.operators.routing import QUARANTINE_PARTITION, quarantined, route
from starmart.plans.quality.validation import TYPED_COLUMNS, apply_count_checks
from starmart.schemas import MEASURES, MISSPELT_CODE_COLUMN, MOTOR_CLASSES
from starmart.storage.scratch import materialize
from starmart.storage.table import Table

_TOTAL_COLUMN = "all_motor_vehicles"


def reprocess_quarantine(routed_table: Table, areas: DataFrame) -> DataFrame:
    """Repair and revalidate the quarantined rows of a routed counts table, returning the outcome for each row.

    Rows that now pass are accepted; the rest stay quarantined with their raw values and an updated ``verdict``.
    Both are committed together, so a rerun or interrupted run never accepts a row twice.
    """
    quarantined_rows = quarantined(routed_table.read())
    repaired_rows = _repair_counts(
        quarantined_rows.withColumn(
            "original", F.struct(*quarantined_rows.columns)
        ).drop("verdict"),
        areas,
    )
    checked_rows = materialize(apply_count_checks(repaired_rows, areas), "repaired")
    original_columns = [
        f"raw.original.{name}" for name in quarantined_rows.columns if name != "verdict"
    ]
    routed_table.replace(
        [QUARANTINE_PARTITION],
        route(
            checked_rows,
            F.col("verdict") == "",
            TYPED_COLUMNS,
            [*original_columns, "verdict"],
        ),
    )
    return checked_rows.select(
        "count_point_id",
        "direction_of_travel",
        "delivered_on",
        "authority_code",
        at_hour(F.col("survey_date"), F.col("hour")).alias("counted_at"),
        *MEASURES,
        F.col("raw.original.verdict").alias("verdict_before"),
        F.when(F.col("verdict") == "", "ok")
        .otherwise(F.col("verdict"))
        .alias("verdict_after"),
    )


def _repair_counts(counts: DataFrame, areas: DataFrame) -> DataFrame:
    """Apply the repair rules, preserving the raw schema. Values that cannot be repaired remain invalid."""
    repair_exprs = {
        "count_date": F.coalesce(
            day_first_date(F.col("count_date")).cast("string"), "count_date"
        ),
        "hour": F.regexp_replace("hour", r"h\z", ""),
        **{name: _normalise_number(F.trim(name)) for name in MEASURES},
    }
    normalised_rows = prevent_filter_pushdown(
        _repair_authority_code(counts, areas).withColumns(repair_exprs)
    )
    class_total = sum(map(F.zeroifnull, MOTOR_CLASSES))
    has_single_null = (
        sum(
            F.col(name).isNull().cast("int") for name in (*MOTOR_CLASSES, _TOTAL_COLUMN)
        )
        == 1
    )
    derived_values = {
        **dict.fromkeys(MOTOR_CLASSES, F.col(_TOTAL_COLUMN) - class_total),
        _TOTAL_COLUMN: class_total,
    }
    imputed_measures = {
        name: F.coalesce(name, F.when(has_single_null, derived_values.get(name))).cast(
            "string"
        )
        for name in MEASURES
    }
    return normalised_rows.withColumns(imputed_measures)


def _normalise_number(text: Column) -> Column:
    without_separators = F.when(
        text.rlike(r"\A[0-9]{1,3}(,[0-9]{3}){1,2}\z"), F.replace(text, F.lit(","))
    )
    return vehicle_count(
        without_separators.otherwise(F.regexp_replace(text, r"(?<=[0-9])\.0+\z", ""))
    )


def _repair_authority_code(counts: DataFrame, areas: DataFrame) -> DataFrame:
    code = F.col(MISSPELT_CODE_COLUMN)
    for name, join_key in {
        "_as_written": code,
        "_tidied": ascii_upper(F.trim(code)),
    }.items():
        authority_lookup = broadcast_if_small(
            areas.select(F.col("authority_code").alias(name))
        )
        counts = counts.join(authority_lookup, join_key == F.col(name), "left")
    resolved_code = F.coalesce("_as_written", "_tidied", code)
    return counts.withColumn(MISSPELT_CODE_COLUMN, resolved_code).drop(
        "_as_written", "_tidied"
    )
