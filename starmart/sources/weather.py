"""Parse free-text weather lines into typed fields.

Example line: ``Roadside mast of Q41000103 on 29/03/2013 at 17:30 the sensor reported: Dry calm``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import (
    substring_between_offsets,
    offset_after_first,
    offset_of_last,
)
from starmart.functions.times import (
    day_first_date,
    day_start,
    minute_of_day,
    add_minutes,
)
from starmart.operators.projection import prevent_filter_pushdown

# Each field lies between the first start delimiter and the last end delimiter (None means end of line).
_FIELD_DELIMITERS = {
    "authority_code": ("of ", " on"),
    "date_text": (" on ", " at"),
    "time_text": ("at ", " the"),
    "condition": ("reported: ", None),
}

TEXT_FIELDS = tuple(_FIELD_DELIMITERS)
REPORT_COLUMNS = ("line_id", "authority_code", "reported_at", "condition")


def with_pieces(lines: DataFrame) -> DataFrame:
    """Extract the untrimmed :data:`TEXT_FIELDS` from ``line_text`` and add ``report_date`` and ``reported_at``.

    Missing or unparseable fields are null; no rows are dropped.
    """
    text = F.col("line_text")
    # Store offsets as separate columns so each delimiter is searched for only once.
    offsets, fields = {}, {}
    for name, (start_delimiter, end_delimiter) in _FIELD_DELIMITERS.items():
        start_col = f"_{name}_start"
        end_col = f"_{name}_end"
        offsets[start_col] = offset_after_first(text, start_delimiter)
        offsets[end_col] = (
            offset_of_last(text, end_delimiter)
            if end_delimiter
            else F.octet_length(text)
        )
        fields[name] = substring_between_offsets(text, F.col(start_col), F.col(end_col))
    reported_at = add_minutes(
        day_start(F.col("report_date")), minute_of_day(F.col("time_text"))
    )
    return (
        lines.withColumns(offsets)
        .withColumns(fields)
        .drop(*offsets)
        .withColumn("report_date", day_first_date(F.col("date_text")))
        .withColumn("reported_at", reported_at)
    )


def sound_reports(lines: DataFrame) -> DataFrame:
    """Return valid reports: those with a timestamp, a condition and an authority code (known or not) without spaces."""
    code = F.col("authority_code")
    is_valid = (
        F.col("reported_at").isNotNull()
        & (F.col("condition") != "")
        & (code != "")
        & ~code.contains(" ")
    )
    return prevent_filter_pushdown(with_pieces(lines).select(*REPORT_COLUMNS)).filter(
        is_valid
    )
