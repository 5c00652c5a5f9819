"""Readers for the directory of CSV and text files that a warehouse is built from."""

from __future__ import annotations

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.schemas import CODE_COLUMN, MISSPELT_CODE_COLUMN

# Source file name patterns.
COUNT_FILES = "mainData*.csv"
AUTHORITY_FILES = "authorities*.csv"
REGION_FILES = "regions*.csv"
WEATHER_FILE = "weather.txt"

# Standard CSV with a header: embedded quotes are doubled and whitespace is preserved.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# For files written by this library, whose quoted values may contain any line break. These are not splittable.
WRITTEN_CSV_DIALECT = CSV_DIALECT | {"multiLine": "true", "lineSep": "\n"}


def drop_header_rows(df: DataFrame) -> DataFrame:
    """Drop CSV header rows that were read as data, failing if any has a different column order.

    Spark's own header handling would either map columns by position or reject the code column's alternate spelling.
    """
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    code_aliases = [CODE_COLUMN, MISSPELT_CODE_COLUMN]
    columns = {name: F.col(f"`{name.replace('`', '``')}`") for name in string_cols}
    is_header = (
        sum(
            F.when(col.isin(*string_cols, *code_aliases), 1).otherwise(0)
            for col in columns.values()
        )
        >= 2
    )
    header_mismatches = [
        ~F.btrim(col, F.lit("\ufeff")).isin(
            code_aliases if name in code_aliases else [name.strip("\ufeff")]
        )
        for name, col in columns.items()
    ]
    error_message = F.concat(
        F.lit("the columns are in another order in "), F.col("_metadata.file_path")
    )
    is_data = F.when(~is_header, True).when(
        reduce(operator.or_, header_mismatches), F.raise_error(error_message)
    )
    return df.filter(is_data)


@dataclass(frozen=True)
class SourceFolder:
    """Reader for source files at any location Spark supports. Each file may also be a directory of part files.

    CSV columns are resolved by header name and read as strings, so extra columns are allowed.
    Files from the same dataset must have the same column order, or the job fails.
    With ``multiline``, quoted values may contain line breaks, but files are not splittable.
    """

    spark: SparkSession
    location: str
    multiline: bool = False

    def counts(self) -> DataFrame:
        """Read all count files."""
        return self._csv(COUNT_FILES)

    def authorities(self) -> DataFrame:
        """Read all authority lookup files."""
        return self._csv(AUTHORITY_FILES)

    def regions(self) -> DataFrame:
        """Read all region lookup files."""
        return self._csv(REGION_FILES)

    def weather_lines(self) -> DataFrame:
        """Read the weather file into a ``line_text`` column, one row per line."""
        return self.spark.read.text(f"{self.location}/{WEATHER_FILE}").select(
            F.col("value").alias("line_text")
        )

    def _csv(self, pattern: str) -> DataFrame:
        reader = self.spark.read.options(**CSV_DIALECT, multiLine=self.multiline)
        path = f"{self.location}/{pattern}"
        return drop_header_rows(
            reader.csv(path, schema=reader.csv(path).schema, header=False)
        )


class RestoredFolder(SourceFolder):
    """Reader for source files written by this library."""

    def _csv(self, pattern: str) -> DataFrame:
        return self.spark.read.options(**WRITTEN_CSV_DIALECT).csv(
            f"{self.location}/{pattern}"
        )
