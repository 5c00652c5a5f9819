"""Tests for the streaming jobs with incrementally arriving CSV files and crash recovery."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from starmart.operators.routing import accepted, quarantined
from starmart.sources.archive import SCHEMAS
from starmart.storage.table import StagedChange
from starmart.streaming import jobs
from starmart.streaming.counts import late_rows_table
from starmart.streaming.feeds import read_inbox
from starmart.streaming.sinks import run_available_now
from tests.comparison import assert_same_rows
from tests.samples import areas, count, lines, make_weather_line, write_csv


class StreamingJobHarness:
    """Manage a job's input directories and output table. Each run restarts from the state on disk."""

    def __init__(self, spark, folder, job):
        self._spark = spark
        self._folder = folder
        self._job = job
        self._files = 0
        for feed in job.feeds:
            (folder / feed).mkdir()

    def table(self):
        return self._job.table(self._spark, str(self._folder / "table"))

    def deliver_counts(self, *rows):
        self._deliver(jobs.COUNTS, rows)

    def deliver_reports(self, *reports):
        self._deliver(
            jobs.LINES,
            lines(
                [make_weather_line("A1", *report) for report in reports],
                first_id=100 * self._files,
            ),
        )

    def run(self):
        streams = [
            read_inbox(self._spark, str(self._folder / feed), SCHEMAS[feed], "csv")
            for feed in self._job.feeds
        ]
        run_available_now(self._job.writer(self.table(), areas(self._spark), *streams))
        return self._job.result(self.table())

    def run_and_crash_after_publishing(self):
        """Simulate a crash after a batch is published to a table but before Spark commits it to the checkpoint."""
        original_publish = StagedChange.publish

        def publish_and_crash(staged_change):
            original_publish(staged_change)
            raise OSError("power cut")

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(StagedChange, "publish", publish_and_crash)
            self.run()

    def _deliver(self, feed, rows):
        self._files += 1
        write_csv(self._folder / feed / f"{self._files}.csv", SCHEMAS[feed].names, rows)


def test_rows_are_loaded_or_quarantined_exactly_once(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, jobs.LOAD_COUNTS)
    harness.deliver_counts(count(), count(), count(hour="8h"))
    harness.run_and_crash_after_publishing()
    harness.deliver_counts(count(flow="n/a"), count(code="X1"))
    assert_same_rows(harness.run(), [(date(2006, 5, 10), 3, 2, 200)])
    stored_df = harness.table().read()
    assert_same_rows(quarantined(stored_df), [count(hour="8h"), count(code="X1")])
    assert_same_rows(
        accepted(stored_df).select("region_name", "hour").distinct(), [("Brenmarch", 7)]
    )


def test_late_truck_counts_update_their_event_month_exactly_once(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, jobs.TRUCK_TOTALS)
    harness.deliver_counts(count(), count(road_category="TM"))
    harness.run()
    harness.deliver_counts(count(all_hgvs=7, delivered_on=date(2012, 1, 1)))
    harness.run_and_crash_after_publishing()
    month_region = (date(2006, 4, 1), "Brenmarch")
    assert_same_rows(
        harness.run(),
        [
            (*month_region, "PA", 2, 12, date(2012, 1, 1)),
            (*month_region, "TM", 1, 5, date(2006, 5, 10)),
        ],
    )


def test_new_checkpoint_is_rejected_instead_of_skipping_new_files(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, jobs.TRUCK_TOTALS)
    harness.deliver_counts(count())
    harness.run()
    (tmp_path / "table" / "_checkpoint").rename(tmp_path / "mislaid")
    harness.deliver_counts(count(all_hgvs=1000))
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        harness.run()


def test_file_with_reordered_columns_fails_the_stream(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, jobs.TRUCK_TOTALS)
    columns = SCHEMAS[jobs.COUNTS].names
    column_swaps = {"lgvs": "all_hgvs", "all_hgvs": "lgvs"}
    write_csv(
        tmp_path / jobs.COUNTS / "swapped.csv",
        [column_swaps.get(name, name) for name in columns],
        [count()],
    )
    with pytest.raises(StreamingQueryException, match="another order in .*swapped.csv"):
        harness.run()


def test_deduplicates_records_after_a_crash(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, jobs.DISTINCT_COUNTS)
    records = [
        count(),
        count(point=None, day="never"),
        count(hour="07"),
        count(flow=101),
    ]
    harness.deliver_counts(*records[:2])
    harness.run_and_crash_after_publishing()
    harness.deliver_counts(*records, count(delivered_on=date(2014, 1, 1)))
    assert_same_rows(harness.run(), [record[:-1] for record in records])


def test_late_rows_reach_totals_and_side_output_exactly_once(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, jobs.DAILY_TOTALS)
    day_60_row = count(delivered_on=date(2006, 6, 9))
    day_61_row = count(flow=7, delivered_on=date(2006, 6, 10))
    harness.deliver_counts(day_60_row, day_61_row)
    harness.run_and_crash_after_publishing()
    harness.deliver_counts(day_60_row)
    assert_same_rows(harness.run(), [("A1", date(2006, 4, 10), 2, 200, 1, 7)])
    assert_same_rows(late_rows_table(harness.table()).read(), [day_61_row])


def test_out_of_order_report_is_counted_but_does_not_become_current(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, jobs.CURRENT_WEATHER)
    harness.deliver_reports(("2006-04-10 12:00", "Fog"))
    harness.run_and_crash_after_publishing()
    harness.deliver_reports(("2006-04-09 12:00", "Rain calm"))
    assert_same_rows(harness.run(), [("A1", 0, datetime(2006, 4, 10, 12), "Fog", 2)])


def test_counts_and_weather_join_regardless_of_arrival_order(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, jobs.COUNTS_WITH_WEATHER)
    harness.deliver_reports(
        ("2006-04-10 07:00", "Fog"), ("2006-04-10 07:59", "Snow calm")
    )
    harness.deliver_counts(count(hour=8))
    assert_same_rows(harness.run(), [("A1", datetime(2006, 4, 10, 8), 1, 100, 0, None)])
    harness.deliver_reports(("2006-04-10 08:00", "Fog"))
    harness.deliver_counts(count(), count())
    expected = [
        (datetime(2006, 4, 10, 7), 2, 200, 2, "Snow calm"),
        (datetime(2006, 4, 10, 8), 1, 100, 1, "Fog"),
    ]
    assert_same_rows(harness.run().drop("authority_code"), expected)


def test_late_report_merges_two_episodes(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, jobs.BAD_WEATHER_EPISODES)
    harness.deliver_reports(
        ("2006-12-31 18:00", "Fog"),
        ("2007-01-01 06:00", "RAIN"),
        ("2007-01-01 12:01", "Snow"),
    )
    assert harness.run().count() == 3
    harness.deliver_reports(
        ("2007-01-01 00:00", "fog"), ("2007-01-01 09:00", "Dry calm")
    )
    harness.run_and_crash_after_publishing()
    isolated_ts = datetime(2007, 1, 1, 12, 1)
    merged_episode = ("A1", datetime(2006, 12, 31, 18), datetime(2007, 1, 1, 6), 3)
    assert_same_rows(
        harness.run(), [merged_episode, ("A1", isolated_ts, isolated_ts, 1)]
    )
