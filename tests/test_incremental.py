"""Tests that incremental loads into partitioned tables match a full load, even after replays or failures."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from starmart.operators.merge import Reducer, make_reducer, merge
from starmart.plans.incremental import jobs, periods, readings, roads, totals
from starmart.plans.incremental.queries import CUT_OVER, merge_fact_increment
from starmart.plans.weather.periods import PERIOD_COLUMNS
from starmart.sources.archive import Archive
from starmart.storage.table import BY_MONTH, BY_YEAR, Table
from tests.comparison import assert_matches_sql, assert_same_rows, get_input_files
from tests.samples import (
    count,
    make_counts_df,
    make_failing_df,
    make_reports_df,
    write_archive,
)


@pytest.fixture
def archive(spark, awkward_dir):
    return Archive(spark, awkward_dir)


@pytest.fixture
def deliveries(archive):
    is_before_cutover = F.col("delivered_on") < CUT_OVER
    return archive.counts().filter(is_before_cutover), archive.counts().filter(
        ~is_before_cutover
    )


def test_merge_is_idempotent_after_failure_or_replay(
    spark, archive, deliveries, tmp_path
):
    table, (earlier_df, later_df) = Table(spark, str(tmp_path), BY_MONTH), deliveries
    totals.add_to_hourly_totals(table, earlier_df, archive.areas())
    with pytest.raises(Exception, match="executor lost"):
        totals.add_to_hourly_totals(table, make_failing_df(later_df), archive.areas())
    for _ in range(2):
        totals.add_to_hourly_totals(table, later_df, archive.areas())
    assert_matches_sql(
        totals.hourly_totals(table), "merge_fact_increment", archive.location
    )


def test_delivery_without_valid_rows_leaves_totals_unchanged(spark, archive, tmp_path):
    table = Table(spark, str(tmp_path), BY_YEAR)
    for row in (count(), count(hour="8h", delivered_on=date(2007, 1, 10))):
        totals.add_to_hourly_totals(
            table, make_counts_df(spark, [row]), archive.areas()
        )
    assert_same_rows(
        totals.hourly_totals(table).select("count_rows", "change"), [(1, "unchanged")]
    )


def test_archive_merge_and_daily_job_apply_each_delivery_exactly_once(spark, tmp_path):
    location = str(tmp_path / "totals")
    delivery_date = date(2014, 1, 10)
    rows = [
        count(),
        count(flow=7, delivered_on=delivery_date),
        count(flow=1000, delivered_on=date(2014, 2, 10)),
    ]
    merge_fact_increment(spark, write_archive(tmp_path / "first", rows[:2]), location)
    extended_archive_dir = write_archive(tmp_path / "grown", rows)
    merge_fact_increment(spark, extended_archive_dir, location)
    totals_df = jobs.JOBS["hourly_totals"](
        Archive(spark, extended_archive_dir), delivery_date, location, BY_MONTH
    )
    assert_same_rows(totals_df.select("sum_all_motor_vehicles"), [(1107,)])
    with pytest.raises(ValueError, match="2014-01-10 has changed"):
        merge_fact_increment(
            spark, write_archive(tmp_path / "changed", [*rows, rows[1]]), location
        )


def test_small_merge_into_large_table_reduces_only_matching_keys(spark, tmp_path):
    table = Table(spark, str(tmp_path), BY_MONTH)
    sum_reducer = make_reducer(["id", *BY_MONTH], {"value": F.sum})
    input_row_counts = []
    initial_df = spark.range(60_000).selectExpr(
        "id", "2010 AS year", "int(id % 12 + 1) AS month", "1L AS value"
    )
    merge(table, initial_df, sum_reducer)
    files_before = get_input_files(table.read())
    spy_reducer = Reducer(
        sum_reducer.keys,
        lambda df: input_row_counts.append(df.count()) or sum_reducer(df),
    )
    merge(table, initial_df.filter("id IN (0, 1, 12)"), spy_reducer)
    assert (
        input_row_counts == [3, 6]
        and len(files_before - get_input_files(table.read())) == 2
    )
    assert table.read().agg(F.count("*"), F.sum("value")).first() == (60_000, 60_003)


def test_upsert_readings_is_independent_of_delivery_order(
    spark, archive, deliveries, tmp_path
):
    table, (earlier_df, later_df) = Table(spark, str(tmp_path), BY_YEAR), deliveries
    for delivery_df in (later_df, earlier_df, later_df):
        readings.upsert_readings(table, delivery_df)
    assert_matches_sql(
        table.read().select(*readings.READING_COLUMNS),
        "upsert_corrected_counts",
        archive.location,
    )


def test_road_ids_are_stable_when_new_natural_key_sorts_first(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    later_rows = [
        count(),
        count(road_category=None, road_type="", delivered_on=date(2014, 1, 1)),
    ]
    for delivery in ([count()], later_rows, later_rows):
        roads.append_new_roads(table, make_counts_df(spark, delivery))
    assert_same_rows(
        table.read().drop("first_delivered_on"), [("PA", "Major", 1), (None, None, 2)]
    )


def test_periods_from_overlapping_batches_match_full_load(spark, archive, tmp_path):
    table = periods.get_period_table(spark, str(tmp_path))
    for buckets in ([0], [0, 1], [2]):
        periods.restate_periods(
            table, archive.reports().filter(F.pmod("line_id", F.lit(3)).isin(buckets))
        )
    assert_matches_sql(
        table.read().select(*PERIOD_COLUMNS), "weather_periods", archive.location
    )
    version = table.version()
    assert periods.restate_periods(table, archive.reports()).isEmpty()
    assert table.version() == version


def test_late_report_updates_only_adjacent_periods(spark, tmp_path):
    table = periods.get_period_table(spark, str(tmp_path))
    periods.restate_periods(
        table,
        make_reports_df(
            spark, [("A1", f"2006-04-{day} 12:00", "Fog") for day in (10, 20, 30)]
        ),
    )
    changes_df = periods.restate_periods(
        table, make_reports_df(spark, [("A1", "2006-04-14 12:00", "Rain")], first_id=9)
    )
    assert_same_rows(
        changes_df.select("line_id", "change", "to_date", "old_to_date"),
        [
            (1, "updated", datetime(2006, 4, 12), datetime(2006, 4, 15)),
            (9, "inserted", datetime(2006, 4, 17), None),
            (2, "updated", datetime(2006, 4, 25), datetime(2006, 4, 25)),
        ],
    )


def test_reload_month_does_not_rewrite_other_partitions(spark, tmp_path):
    table = Table(spark, str(tmp_path), BY_MONTH)
    april_row = count()
    may_row = count(day="2006-05-01")
    table.overwrite(totals.daily_totals(make_counts_df(spark, [april_row, may_row])))
    may_files = get_input_files(table.read([(2006, 5)]))
    for _ in range(2):
        totals.reload_month(
            table, make_counts_df(spark, [april_row, may_row] * 3), 2006, 4
        )
    assert_same_rows(
        table.read().select("month", "motor_vehicles"), [(4, 300), (5, 100)]
    )
    assert get_input_files(table.read([(2006, 5)])) == may_files


def test_late_report_recomputes_only_surrounding_days(spark, tmp_path, monkeypatch):
    table = periods.get_period_table(spark, str(tmp_path))
    original_with_periods = periods.with_periods_and_edges
    input_row_counts = []
    days = [f"2006-{month:02}-{day}" for month in range(1, 13) for day in (10, 20)]
    periods.restate_periods(
        table, make_reports_df(spark, [("A1", f"{day} 12:00", "Fog") for day in days])
    )

    def spy_with_periods(reports_df, *args):
        input_row_counts.append(reports_df.count())
        return original_with_periods(reports_df, *args)

    monkeypatch.setattr(periods, "with_periods_and_edges", spy_with_periods)
    changes_df = periods.restate_periods(
        table, make_reports_df(spark, [("A1", "2006-04-14 12:00", "Rain")], first_id=99)
    )
    assert_same_rows(
        changes_df.select("line_id", "change"),
        [(7, "updated"), (8, "updated"), (99, "inserted")],
    )
    assert input_row_counts == [5]
