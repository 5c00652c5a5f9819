"""Streaming job definitions: each job's sources, table partitioning and result reader."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from starmart.operators.routing import OUTCOME
from starmart.storage.table import BY_MONTH, Table
from starmart.streaming import counts, episodes, weather

COUNTS, LINES = "traffic_counts", "weather_lines"


def _read_stored_rows(table: Table) -> DataFrame:
    return table.read().drop(*BY_MONTH, *table.partition_by)


@dataclass(frozen=True)
class Job:
    """A streaming job. ``keep`` takes one stream per feed, then the areas if ``needs_areas``, then the output table."""

    feeds: Sequence[str]
    keep: Callable[..., DataStreamWriter]
    result: Callable[[Table], DataFrame] = _read_stored_rows
    layout: Sequence[str] = ()
    needs_areas: bool = False
    sort_by: Sequence[str] = ()

    def table(
        self,
        spark: SparkSession,
        location: str,
        date_partition_columns: Sequence[str] = BY_MONTH,
    ) -> Table:
        """Return the job's output table. ``date_partition_columns`` sets the granularity if it is date-partitioned."""
        return Table(
            spark,
            location,
            date_partition_columns if self.layout == BY_MONTH else self.layout,
            self.sort_by,
        )

    def writer(
        self, table: Table, areas: DataFrame | None, *streams: DataFrame
    ) -> DataStreamWriter:
        """Build the job's writer for the given streams. It can be started with any trigger."""
        return (
            self.keep(*streams, areas, table)
            if self.needs_areas
            else self.keep(*streams, table)
        )


LOAD_COUNTS = Job(
    [COUNTS], counts.load_counts, counts.delivery_summary, [OUTCOME], needs_areas=True
)
TRUCK_TOTALS = Job([COUNTS], counts.keep_truck_totals, needs_areas=True)
DISTINCT_COUNTS = Job(
    [COUNTS], counts.keep_distinct_records, layout=BY_MONTH, sort_by=["count_date"]
)
DAILY_TOTALS = Job([COUNTS], counts.keep_daily_totals, layout=BY_MONTH)
CURRENT_WEATHER = Job([LINES], weather.keep_current_weather, weather.current_weather)
COUNTS_WITH_WEATHER = Job(
    [COUNTS, LINES],
    weather.keep_hours_with_weather,
    weather.hours_with_weather,
    BY_MONTH,
)
BAD_WEATHER_EPISODES = Job([LINES], episodes.keep_bad_weather_episodes, layout=BY_MONTH)

JOBS = {
    "load_counts": LOAD_COUNTS,
    "truck_totals": TRUCK_TOTALS,
    "distinct_counts": DISTINCT_COUNTS,
    "daily_totals": DAILY_TOTALS,
    "current_weather": CURRENT_WEATHER,
    "counts_with_weather": COUNTS_WITH_WEATHER,
    "bad_weather_episodes": BAD_WEATHER_EPISODES,
}
