"""End-to-end CLI tests, from source files to query results."""

from __future__ import annotations

import os
from datetime import UTC, date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starmart import catalog, schemas
from starmart.cli import main
from starmart.plans.warehouse.store import TABLES, Warehouse
from tests.samples import (
    count,
    make_weather_line,
    write_archive,
    write_csv,
    write_source_folder,
)


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    """Provide a function that runs a CLI command and returns its output rows."""

    def run_command(*arguments):
        output_dir = tmp_path_factory.mktemp("command") / "output"
        assert main([*map(str, arguments), "--output", str(output_dir)]) == 0
        return pq.read_table(output_dir).to_pylist()

    return run_command


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    count_files = [[count(), count(direction="n", all_hgvs=6)]]
    return write_source_folder(
        tmp_path_factory.mktemp("source"),
        count_files,
        [make_weather_line("A1", "2006-04-10 07:00", "Hail")],
    )


@pytest.fixture(scope="module")
def warehouse(run, source, tmp_path_factory):
    location = tmp_path_factory.mktemp("warehouse")
    assert {"table_name": "fact", "row_count": 2, "all_vehicles": 202} in run(
        "build", source, location
    )
    return location


def test_resuming_completed_build_skips_all_tables(run, source, warehouse):
    assert [row["action"] for row in run("build", source, warehouse, "--resume")] == [
        "kept"
    ] * 6


def test_analysis_pivot_and_sql_commands_query_the_warehouse(run, warehouse):
    assert run("analysis", warehouse, "road", "--period", "2006-4")[0]["pa"] == 11
    assert run("analysis", warehouse, "weather", "--as-found")[0]["hail"] == 202
    pivot = run(
        "pivot",
        warehouse,
        "--rows",
        "year",
        "--columns",
        "road_type",
        "--where",
        "direction_of_travel=n",
    )
    assert pivot == [{"year": 2006, "major": 101}]
    assert run("sql", warehouse, "SELECT sum(sum_hgvs) AS trucks FROM fact") == [
        {"trucks": 11}
    ]


def test_orc_build_passes_foreign_key_checks_as_plain_tables(run, source, tmp_path):
    run("build", source, tmp_path, "--format", "orc", "--calendar", "year")
    assert list(tmp_path.glob("fact/year=2006/*.orc"))
    assert [
        row["orphan_facts"] for row in run("check-keys", tmp_path, "--plain", "orc")
    ] == [0] * 5


def test_foreign_key_checks_fail_when_dimension_is_empty(spark, warehouse, tmp_path):
    for name in TABLES:
        Warehouse(spark, str(warehouse)).read(name).filter(
            F.lit(name != "dim_road")
        ).write.parquet(str(tmp_path / name))
    with pytest.raises(SystemExit) as exc_info:
        main(["check-keys", str(tmp_path), "--plain", "parquet"])
    assert exc_info.value.code == 1


def test_reloading_table_overwrites_existing_rows(run, source, warehouse):
    assert (
        len(run("load", source, warehouse, "dim_road"))
        == pq.read_table(warehouse / "dim_road").num_rows
        == 1
    )


def test_deliveries_are_applied_one_day_at_a_time(run, tmp_path, capsys):
    archive = write_archive(
        tmp_path / "archive", [count(), count(flow=7, delivered_on=date(2007, 1, 10))]
    )
    for delivery_date in ("2006-05-10", "2007-01-10", "2007-01-10"):
        (hourly_row,) = run(
            "apply", archive, tmp_path / "totals", "hourly_totals", delivery_date
        )
    assert (hourly_row["sum_all_motor_vehicles"], hourly_row["change"]) == (
        107,
        "updated",
    )
    assert main(
        ["unused", str(tmp_path / "totals")]
    ) == 0 and capsys.readouterr().out.endswith("year=2006/month=4\n")
    assert [
        row["motor_vehicles"]
        for row in run("reload-month", archive, tmp_path / "daily", 2006, 4)
    ] == [107]


@pytest.mark.parametrize("job", ["readings", "roads", "weather_periods"])
def test_apply_loads_only_the_requested_delivery_date(run, tmp_path, job):
    counts = [count(delivered_on=date(2006, 5, 1)), count(hour=8, road_category="TM")]
    text = make_weather_line("A1", "2006-04-10 07:00", "Fog")
    archive = write_archive(
        tmp_path / "archive",
        counts,
        [(1, text, date(2006, 5, 1)), (2, text, date(2006, 5, 2))],
    )
    assert len(run("apply", archive, tmp_path / "table", job, "2006-05-01")) == 1
    assert main(["compact", str(tmp_path / "table")]) == 0


@pytest.mark.parametrize(
    "folder, day",
    [("delivered_on=2014-01-10", date(2014, 1, 10)), (".", date(2007, 3, 1))],
)
def test_stream_infers_delivery_date_from_partition_path_or_file_mtime(
    run, source, tmp_path, folder, day
):
    csv_path = tmp_path / "inbox" / folder / "mainData.csv"
    write_csv(csv_path, schemas.COUNT_FILE_COLUMNS, [count()])
    os.utime(csv_path, (0, datetime(2007, 3, 1, 1, tzinfo=UTC).timestamp()))
    (monthly_row,) = run(
        "stream",
        "truck_totals",
        tmp_path / "trucks",
        "--counts",
        tmp_path / "inbox",
        "--source",
        source,
    )
    assert (monthly_row["trucks"], monthly_row["last_delivered_on"]) == (5, day)


def test_weather_stream_reads_plain_text(run, source, tmp_path):
    (current_weather,) = run("stream", "current_weather", tmp_path, "--weather", source)
    assert (current_weather["authority_code"], current_weather["condition"]) == (
        "A1",
        "Hail",
    )


def test_named_queries_are_listed_and_accept_parameters(run, tmp_path, capsys):
    assert main(["queries"]) == 0
    assert set(catalog.get_all_queries()) <= set(capsys.readouterr().out.split())
    forecast_rows = run(
        "query",
        "forecast_region_flow",
        write_archive(tmp_path, [count()]),
        "--set",
        "year=2007",
    )
    assert {row["month_start"].year for row in forecast_rows} == {2007}


@pytest.mark.parametrize(
    "arguments, hint",
    [
        (["query", "nonesuch", "{folder}"], "unknown query"),
        (["query", "weather_spells", "{folder}", "--set", "a=b"], "no parameter"),
        (["analysis", "{folder}", "road"], "no table"),
        (["stream", "current_weather", "{folder}"], "needs an inbox"),
    ],
)
def test_invalid_arguments_exit_with_error_message(
    spark, tmp_path, capsys, arguments, hint
):
    with pytest.raises(SystemExit) as exc_info:
        main([argument.format(folder=tmp_path) for argument in arguments])
    assert exc_info.value.code == 2 and hint in capsys.readouterr().err
