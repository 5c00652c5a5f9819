"""Validation and parsing of count files in the landing folder before they are loaded.

Both operate on lines (``file_name``, ``line_no``, ``line_text``); the lowest ``line_no`` in a file is its header.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import csv_lines
from starmart.functions.text import null_if_empty
from starmart.operators.joins import materialize_lookup
from starmart.operators.routing import accepted, route, get_routed_table
from starmart.schemas import CODE_COLUMN, COUNT_FILE_COLUMNS, MISSPELT_CODE_COLUMN
from starmart.sources.folder import COUNT_FILES, SourceFolder
from starmart.sources.landing import read_landing_folder

_COLUMNS = [
    CODE_COLUMN if name == MISSPELT_CODE_COLUMN else name for name in COUNT_FILE_COLUMNS
]
_HEADER_SPELLINGS = [
    sorted({source_name, canonical_name})
    for source_name, canonical_name in zip(COUNT_FILE_COLUMNS, _COLUMNS)
]
_FILE_NAME_PATTERN = (
    r"(?s)\A" + ".*".join(map(re.escape, COUNT_FILES.split("*"))) + r"\z"
)

_LINE_CATEGORIES = (
    "blank_lines",
    "broken_lines",
    "short_lines",
    "long_lines",
    "full_lines",
)
_BLANK, _BROKEN, _SHORT, _LONG, _FULL = range(len(_LINE_CATEGORIES))


def _is_count_file() -> Column:
    return F.col("file_name").rlike(_FILE_NAME_PATTERN)


def _has_valid_header() -> Column:
    return F.min_by(
        csv_lines.is_header(F.col("line_text"), _HEADER_SPELLINGS), "line_no"
    )


def check_files(lines: DataFrame) -> DataFrame:
    """Return each file's validation status and line counts by category, excluding the header.

    To use a single aggregation, all lines are counted and the header is subtracted from its category.
    """
    text = F.col("line_text")
    field_diff_sign = F.signum(csv_lines.field_count(text) - len(_COLUMNS)).cast("int")
    length_category = F.lit([_SHORT, _FULL, _LONG])[field_diff_sign + 1]
    category = (
        F.when(text == "", _BLANK)
        .when(~csv_lines.is_well_quoted(text), _BROKEN)
        .otherwise(length_category)
    )
    header_category = F.min_by("shape", "line_no")
    category_counts = [
        (
            F.count_if(F.col("shape") == code) - (header_category == code).cast("int")
        ).alias(name)
        for code, name in enumerate(_LINE_CATEGORIES)
    ]
    status = (
        F.when(~_is_count_file(), "ignored")
        .when(_has_valid_header(), "accepted")
        .otherwise("bad_header")
    )
    return (
        lines.withColumn("shape", category)
        .groupBy("file_name")
        .agg(status.alias("status"), *category_counts)
    )


def route_lines(lines: DataFrame) -> DataFrame:
    """Parse count files, quarantining lines with malformed quoting and entire files with an invalid header.

    Fields remain strings, and missing fields are null. Extra fields and blank lines are dropped.
    """
    count_file_lines = lines.filter(_is_count_file())
    headers = count_file_lines.groupBy("file_name").agg(
        F.min("line_no").alias("header_no"), _has_valid_header().alias("is_good")
    )
    text = F.col("line_text")
    is_record = (F.col("line_no") > F.col("header_no")) & (text != "")
    reason = F.when(~F.col("is_good"), "bad_header").when(
        ~csv_lines.is_well_quoted(text), "broken_quoting"
    )
    checked_lines = (
        count_file_lines.join(materialize_lookup(headers, "headers"), "file_name")
        .filter(is_record | ~F.col("is_good"))
        .withColumn("reason", reason)
        .withColumn("fields", F.when(F.col("reason").isNull(), csv_lines.fields(text)))
    )
    parsed_columns = [
        null_if_empty(F.get("fields", index)).alias(name)
        for index, name in enumerate(_COLUMNS)
    ]
    return route(
        checked_lines,
        passes=F.col("reason").isNull(),
        accept=["file_name", *parsed_columns],
        quarantine=["file_name", "line_no", "reason", "line_text"],
    )


@dataclass(frozen=True, kw_only=True)
class ValidatedSourceFolder(SourceFolder):
    """A source folder that validates count files with :func:`route_lines`, writing both outputs to ``checked_location``."""

    checked_location: str

    def counts(self) -> DataFrame:
        """Validate the count files, write the results and return the accepted records."""
        table = get_routed_table(self.spark, self.checked_location)
        table.overwrite(
            route_lines(
                read_landing_folder(self.spark, f"{self.location}/{COUNT_FILES}")
            )
        )
        return accepted(table.read())
