"""Entry points that run the streaming jobs against an archive directory.

Each replays the archive as a file stream, stopping and restarting partway through, and returns the
final result. ``location`` is the path of the new table and defaults to a new scratch directory.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starmart.sources.archive import Archive
from starmart.storage.scratch import new_scratch_path
from starmart.storage.table import folders_by
from starmart.streaming import jobs
from starmart.streaming.replay import replay


def _replay_job(
    job: jobs.Job,
    archive: Archive,
    location: str | None,
    granularity: str = "month",
    batches: int = 2,
) -> DataFrame:
    table = job.table(
        archive.spark,
        location or new_scratch_path(archive.spark, "streamed"),
        folders_by(granularity),
    )
    if table.exists():
        raise FileExistsError(
            f"a replay would add the archive to {table.location} a second time"
        )
    areas = archive.areas() if job.needs_areas else None
    replay(archive, partial(job.writer, table, areas), *job.feeds, batches=batches)
    return job.result(table)


def stream_load_counts(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load incoming count files into a typed table, quarantine invalid rows, and summarize each delivery."""
    return _replay_job(jobs.LOAD_COUNTS, Archive(spark, data_dir), location, batches=3)


def stream_truck_totals(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Maintain truck totals by month, region and road category."""
    return _replay_job(jobs.TRUCK_TOTALS, Archive(spark, data_dir), location)


def stream_distinct_counts(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    granularity: str = "month",
) -> DataFrame:
    """Deduplicate the stream of count records."""
    return _replay_job(
        jobs.DISTINCT_COUNTS, Archive(spark, data_dir), location, granularity
    )


def stream_daily_totals_with_late(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    granularity: str = "month",
) -> DataFrame:
    """Maintain daily totals with 60 days of allowed lateness. Later rows go to the table ``<location>/late``."""
    return _replay_job(
        jobs.DAILY_TOTALS, Archive(spark, data_dir), location, granularity
    )


def stream_current_weather(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Maintain the latest weather condition for each authority."""
    return _replay_job(jobs.CURRENT_WEATHER, Archive(spark, data_dir), location)


def stream_counts_with_weather(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    granularity: str = "month",
) -> DataFrame:
    """Combine the count and weather streams by authority and hour."""
    return _replay_job(
        jobs.COUNTS_WITH_WEATHER, Archive(spark, data_dir), location, granularity
    )


def stream_bad_weather_episodes(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    granularity: str = "month",
) -> DataFrame:
    """Sessionize rain, snow and fog reports into bad-weather episodes per authority."""
    return _replay_job(
        jobs.BAD_WEATHER_EPISODES, Archive(spark, data_dir), location, granularity
    )
