"""Tests that building and writing the fact table shuffles the counts only once."""

from __future__ import annotations

from starmart.operators.shares import ROWS_PER_TASK_SETTING
from starmart.plans.warehouse import build
from starmart.plans.warehouse.fact import read_resolved_fact
from starmart.plans.warehouse.store import Warehouse
from starmart.sources.archive import Archive
from tests.comparison import assert_matches_sql
from tests.samples import count, lines, make_weather_line, write_archive


def write_small_archive(output_dir):
    counts = [
        count(),
        count(flow="0.3333333333"),
        count(day="2006-07-01", direction="S"),
    ]
    return write_archive(
        output_dir, counts, lines([make_weather_line("A1", "2006-04-10 07:15", "Fog")])
    )


def assert_counts_were_shuffled_once(written_plans):
    (parse_plan,), (fact_plan,) = written_plans("has_region"), written_plans(
        "sum_all_vehicles"
    )
    assert " Exchange " not in parse_plan
    post_join_plan, _, join_inputs = fact_plan.partition("SortMergeJoin")
    assert " Exchange " not in post_join_plan
    counts_side, _, _ = join_inputs.partition("FileScan")
    assert counts_side.count(" Exchange ") == 1


def test_counts_are_aggregated_joined_and_written_with_one_shuffle(
    spark, tmp_path, settings, written_plans
):
    data_dir = write_small_archive(tmp_path / "archive")
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    with settings({ROWS_PER_TASK_SETTING: "2"}):
        build.build(Archive(spark, data_dir), warehouse)
    assert_counts_were_shuffled_once(written_plans)
    assert_matches_sql(read_resolved_fact(warehouse), "load_fact", data_dir)
    assert len(warehouse.read("fact").inputFiles()) == 2


def test_weather_join_handles_skewed_hours_and_months_split_across_tasks(
    spark, tmp_path, settings
):
    counts = [
        count(day=f"2006-04-{day}", hour=hour)
        for day in range(10, 20)
        for hour in ("0", "00", "7")
    ]
    weather = [
        make_weather_line("A1", f"2006-04-{day} {hour}:15", "Fog")
        for day in range(10, 20)
        for hour in (10, 11)
    ]
    data_dir = write_archive(
        tmp_path / "archive", counts + [count(hour=0, flow="0.5")] * 21, lines(weather)
    )
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    with settings({ROWS_PER_TASK_SETTING: "10"}):
        build.build(Archive(spark, data_dir), warehouse)
    assert_matches_sql(read_resolved_fact(warehouse), "load_fact", data_dir)
    assert len(warehouse.read("fact").inputFiles()) > 1
