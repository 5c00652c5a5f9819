"""Streaming file sources for inbox directories. Move a file into an inbox only after it is fully written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.functions.times import utc_date
from starmart.schemas import TRAFFIC_COUNTS, WEATHER_LINES
from starmart.sources.folder import CSV_DIALECT, drop_header_rows

# By default Spark ignores files more than a week older than the newest one, which could drop late deliveries.
_MAX_FILE_AGE = "36500d"


def read_inbox(
    spark: SparkSession,
    inbox: str,
    schema: StructType,
    file_format: str,
    pattern: str | None = None,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Stream the files arriving in ``inbox`` that match ``pattern``, which defaults to the format's extension."""
    reader = (
        spark.readStream.format(file_format)
        .schema(schema)
        .options(
            pathGlobFilter=pattern or f"*.{file_format}",
            maxFilesPerTrigger=files_per_batch,
            maxFileAge=_MAX_FILE_AGE,
        )
    )
    if file_format == "csv":
        return drop_header_rows(reader.options(**CSV_DIALECT).load(inbox, header=False))
    return reader.load(inbox)


def read_count_stream(spark: SparkSession, inbox: str) -> DataFrame:
    """Stream rows from incoming CSV count files.

    ``delivered_on`` comes from a trailing column in the files, or from partition directories such as
    ``delivered_on=2014-01-10``. If neither is present, it falls back to the file's modification date.
    """
    modification_date = utc_date(F.col("_metadata.file_modification_time"))
    counts_df = read_inbox(spark, inbox, TRAFFIC_COUNTS, "csv")
    return counts_df.withColumn(
        "delivered_on", F.coalesce("delivered_on", modification_date)
    )


def read_weather_stream(spark: SparkSession, inbox: str) -> DataFrame:
    """Stream lines from incoming ``.txt`` files. Lines have no ID, so a hash of the text is the tiebreaker."""
    lines_df = read_inbox(
        spark, inbox, StructType([WEATHER_LINES["line_text"]]), "text", "*.txt"
    )
    return lines_df.withColumn("line_id", F.xxhash64("line_text"))
