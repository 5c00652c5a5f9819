"""Read unvalidated files from a landing directory, line by line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.storage.scratch import materialize


def read_landing_folder(spark: SparkSession, location: str) -> DataFrame:
    """Read every file in the directory as rows of ``file_name``, 1-based ``line_no`` and ``line_text``.

    Large files are read in parallel splits. Lines are numbered within each split and offset by the
    line count of the preceding splits, so no file has to be processed by a single task.
    """
    lines = spark.read.text(location).select(
        F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))).alias(
            "file_name"
        ),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("serial"),
        F.col("value").alias("line_text"),
    )
    lines = materialize(lines, "landing")
    split_stats = lines.groupBy("file_name", "split").agg(
        F.count("*").alias("size"), F.max("serial").alias("last")
    )
    last_line_no = F.sum("size").over(Window.partitionBy("file_name").orderBy("split"))
    offsets = split_stats.select(
        "file_name", "split", (last_line_no - F.col("last")).alias("shift")
    )
    line_no = F.col("serial") + F.col("shift")
    return lines.join(offsets, ["file_name", "split"]).select(
        "file_name", line_no.alias("line_no"), "line_text"
    )
