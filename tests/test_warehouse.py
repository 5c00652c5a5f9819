"""Tests for a warehouse built from real CSV and text files, small enough to verify by hand."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.errors import AnalysisException

from starmart.plans.analyses.standard import TRUCKS_BY_ROAD, VEHICLES_BY_WEATHER
from starmart.plans.quality.audits import key_checks, reconcile_with_source
from starmart.plans.warehouse import build, export, queries
from starmart.plans.warehouse.fact import read_resolved_fact
from starmart.plans.warehouse.local_fact import build_local_fact
from starmart.plans.warehouse.store import TABLES, Warehouse
from starmart.schemas import CODE_COLUMN, COUNT_FILE_COLUMNS, MISSPELT_CODE_COLUMN
from starmart.session import run_concurrently
from starmart.sources.archive import Archive
from starmart.sources.areas import with_region
from starmart.sources.folder import SourceFolder
from starmart.storage.table import BY_MONTH, TableNotFoundError
from tests.comparison import assert_same_rows, get_input_files, collect_rows
from tests.samples import (
    count,
    make_weather_line,
    write_archive,
    write_csv,
    write_source_folder,
)

COUNT_FILES = [
    [
        count(),
        count(flow="12.5"),
        count(code="Z9"),
        count(direction=None),
        count(day="2006-02-30"),
    ],
    [
        count(flow="0.5", road_name='Hill, "Upper"'),
        count(
            code="B1",
            day="2006-04-11",
            hour=0,
            direction="e",
            road_category="MB",
            road_type="Minor",
        ),
        count(hour="09", road_category="MB", pedal_cycles="n/a"),
    ],
]
WEATHER = [
    make_weather_line("A1", "2006-04-10 06:30", "Fog"),
    make_weather_line("A1", "2006-04-13 18:00", "Rain calm"),
    make_weather_line("A2", "2006-04-10 07:15", "Snow calm"),
    make_weather_line("Z9", "2006-04-10 07:15", "Fog"),
    "# not a report",
]


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    return SourceFolder(
        spark,
        write_source_folder(tmp_path_factory.mktemp("source"), COUNT_FILES, WEATHER),
    )


@pytest.fixture(scope="module")
def warehouse(spark, source, tmp_path_factory):
    built_warehouse = Warehouse(
        spark, str(tmp_path_factory.mktemp("warehouse")), fact_layout=BY_MONTH
    )
    build.build(source, built_warehouse)
    return built_warehouse


def loaded_tables(warehouse):
    return [name for name in TABLES if warehouse.has(name)]


def test_small_dimensions_contain_all_values_with_stable_ids(warehouse):
    assert [row.region_auth_id for row in warehouse.read("dim_regions").collect()] == [
        1,
        2,
        11,
        12,
        13,
    ]
    assert_same_rows(
        warehouse.read("dim_road"),
        [("MB", "Major", 1), ("MB", "Minor", 2), ("PA", "Major", 3)],
    )
    assert_same_rows(warehouse.read("dim_directions"), [(None, 1), ("N", 2), ("e", 3)])
    expected_hours = [
        (200604107, 2006, 4, 10, 7),
        (2006041009, 2006, 4, 10, 9),
        (200604110, 2006, 4, 11, 0),
        (None,) * 5,
    ]
    assert_same_rows(warehouse.read("dim_time"), expected_hours)


def test_weather_validity_for_known_authorities_extends_to_midpoints_between_reports(
    warehouse,
):
    assert_same_rows(
        warehouse.read("dim_weather"),
        [
            ("20060410061", "Fog", datetime(2006, 4, 10, 6, 30), datetime(2006, 4, 11)),
            (
                "20060413181",
                "Rain calm",
                datetime(2006, 4, 11),
                datetime(2006, 4, 13, 18),
            ),
            (
                "20060410072",
                "Snow calm",
                datetime(2006, 4, 10, 7, 15),
                datetime(2006, 4, 10, 7, 15),
            ),
        ],
    )


def test_counts_join_all_road_types_in_their_category_and_any_weather_ending_that_hour(
    warehouse,
):
    fact_df = read_resolved_fact(warehouse)
    assert_same_rows(
        fact_df.select(
            *fact_df.columns[:6], "sum_all_motor_vehicles", "sum_all_vehicles"
        ),
        [
            (1, "PA", "Major", "20060410072", "N", 200604107, 113, 116),
            (11, "MB", "Major", "20060410061", "e", 200604110, 100, 101),
            (11, "MB", "Minor", "20060410061", "e", 200604110, 100, 101),
            (1, "MB", "Major", None, "N", 2006041009, 100, None),
            (1, "MB", "Minor", None, "N", 2006041009, 100, None),
        ],
    )


@pytest.mark.parametrize("analysis", [VEHICLES_BY_WEATHER, TRUCKS_BY_ROAD])
def test_month_filter_prunes_fact_partitions(warehouse, plan_of, analysis):
    partition_filters = [
        line
        for line in plan_of(analysis.table(warehouse, "2006-4")).splitlines()
        if "PartitionFilters" in line
    ]
    assert any("= 2006)" in line and "= 4)" in line for line in partition_filters)


def test_build_stopped_at_any_table_resumes_to_the_same_result(
    spark, source, warehouse, tmp_path
):
    expected = {name: collect_rows(warehouse.read(name)) for name in TABLES}

    def stop_and_resume(stop_table):
        partial_warehouse = Warehouse(spark, str(tmp_path / stop_table))
        with pytest.raises(build.BuildStoppedError):
            build.build(
                source, partial_warehouse, should_stop=lambda name: name == stop_table
            )
        files_by_table = {
            name: get_input_files(partial_warehouse.read(name))
            for name in loaded_tables(partial_warehouse)
        }
        assert tuple(files_by_table) == TABLES[: TABLES.index(stop_table)]

        resumed_warehouse = Warehouse(spark, partial_warehouse.location)
        assert (*files_by_table, *build.resume(source, resumed_warehouse)) == TABLES
        assert {
            name: get_input_files(resumed_warehouse.read(name))
            for name in files_by_table
        } == files_by_table
        for name in TABLES:
            assert_same_rows(resumed_warehouse.read(name), expected[name])

    for future in run_concurrently(spark, stop_and_resume, TABLES):
        future.result()


def test_failed_load_aborts_build_before_reading_counts(
    spark, source, warehouse, tmp_path
):
    class SourceWithoutWeather(SourceFolder):
        def counts(self):
            raise AssertionError("the counts were read")

    partial_warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    with pytest.raises(AnalysisException, match="weather.txt"):
        build.build(
            SourceWithoutWeather(
                spark, write_source_folder(tmp_path / "source", COUNT_FILES, None)
            ),
            partial_warehouse,
        )
    assert loaded_tables(partial_warehouse) == ["dim_regions"]
    build.resume(source, partial_warehouse)
    assert_same_rows(partial_warehouse.read("fact"), warehouse.read("fact"))


def test_clear_removes_old_rows_for_all_readers(spark, source, tmp_path):
    target_warehouse = Warehouse(spark, str(tmp_path))
    for _ in range(2):
        queries.load_dim_regions(spark, source.location, target_warehouse.location)
    assert spark.read.parquet(f"{tmp_path}/dim_regions").count() == 5
    target_warehouse.clear()
    assert spark.read.parquet(f"{tmp_path}/dim_regions").count() == 0
    with pytest.raises(TableNotFoundError):
        build.load(source, target_warehouse, "dim_weather")


def test_replacement_in_another_format_deletes_old_files_and_counts_changes(
    spark, tmp_path
):
    late_date = date(2014, 3, 1)
    counts = [
        count(),
        count(hour=8),
        count(hour=8, delivered_on=late_date),
        count(road_category="MB", delivered_on=late_date),
    ]
    weather_line = make_weather_line("A1", "2006-04-12 07:00", "Fog")
    archive_dir = write_archive(
        tmp_path / "archive",
        counts,
        [(1, weather_line, date(2006, 5, 1)), (2, weather_line, late_date)],
    )
    expected = [
        ("dim_regions", 5, 5, 0, 0),
        ("dim_weather", 1, 2, 1, 2),
        ("dim_road", 1, 2, 0, 1),
    ]
    expected += [
        ("dim_directions", 1, 1, 0, 0),
        ("dim_time", 2, 2, 0, 0),
        ("fact", 2, 3, 1, 2),
    ]
    assert_same_rows(
        queries.replace_warehouse(spark, archive_dir, f"{tmp_path}/warehouse"), expected
    )
    assert {file.suffix for file in tmp_path.glob("warehouse/**/part-*")} == {".orc"}


def test_reloading_road_dimension_does_not_relabel_existing_truck_facts(
    spark, tmp_path
):
    def make_source(*categories):
        count_files = [[count(road_category=category) for category in categories]]
        return SourceFolder(
            spark, write_source_folder(tmp_path / "".join(categories), count_files, [])
        )

    target_warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    build.build(make_source("PA"), target_warehouse)
    assert_same_rows(
        build.load(make_source("MB", "PA"), target_warehouse, "dim_road"),
        [("PA", "Major", 1), ("MB", "Major", 2)],
    )
    assert_same_rows(
        TRUCKS_BY_ROAD.table(target_warehouse).select("pa", "mb"), [(5, 0)]
    )
    build.load(make_source("MB"), target_warehouse, "dim_road")
    with pytest.raises(TableNotFoundError, match="fact"):
        TRUCKS_BY_ROAD.table(target_warehouse)


def test_arbitrary_precision_decimals_from_crlf_files_sum_exactly(spark, tmp_path):
    one_third = "0." + "3" * 50
    cases_by_hour = {
        7: (["0.3333333333", "0.6666666667"], 1),
        8: ([one_third, one_third, one_third], 0),
        9: ([one_third, one_third, one_third, "0." + "0" * 49 + "1"], 1),
        10: (["2", "-0." + "0" * 30 + "1"], 1),
        11: (["-2", "0." + "0" * 30 + "1"], -1),
        12: (["-0.3333333333", "-0.6666666667"], -1),
    }
    rows = [
        count(hour=hour, flow=flow, road_name="two\nlines")
        for hour, (flows, _) in cases_by_hour.items()
        for flow in flows
    ]
    source = SourceFolder(
        spark, write_source_folder(tmp_path / "source", [rows], []), multiline=True
    )
    target_warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    build.build(source, target_warehouse)
    expected = [
        (int(f"20060410{hour}"), total) for hour, (_, total) in cases_by_hour.items()
    ]
    assert_same_rows(
        target_warehouse.read("fact").select("timestamp_id", "sum_all_motor_vehicles"),
        expected,
    )
    assert_same_rows(
        reconcile_with_source(source.counts(), target_warehouse).select(
            "kept_rows", "source_motor"
        ),
        [(15, 1)],
    )


def test_header_validation_accepts_either_code_spelling_but_rejects_reordered_columns(
    spark, tmp_path
):
    source = SourceFolder(spark, write_source_folder(tmp_path, [[count()]], None))
    corrected_header = [
        CODE_COLUMN if name == MISSPELT_CODE_COLUMN else name
        for name in COUNT_FILE_COLUMNS
    ]
    write_csv(
        tmp_path / "mainData1.csv",
        ["\ufeff" + corrected_header[0], *corrected_header[1:]],
        [count()],
    )
    assert_same_rows(source.counts().select("lgvs"), [("10",), ("10",)])
    write_csv(
        tmp_path / "mainData2.csv",
        [*corrected_header[:-3], "all_hgvs", "lgvs", corrected_header[-1]],
        [count()],
    )
    with pytest.raises(Exception, match="another order"):
        source.counts().select("lgvs").collect()


def test_key_checks_detect_orphan_fact_rows(spark, warehouse):
    class WarehouseWithoutMinorRoads(Warehouse):
        def read(self, name):
            df = super().read(name)
            return df.filter("road_type = 'Major'") if name == "dim_road" else df

    checks_df = key_checks(WarehouseWithoutMinorRoads(spark, warehouse.location))
    assert collect_rows(
        checks_df.filter("orphan_facts > 0").select("table_name", "orphan_facts")
    ) == [("dim_road", 2)]


def test_second_export_overwrites_the_first_and_preserves_all_text(
    spark, awkward_dir, tmp_path
):
    archive = Archive(spark, awkward_dir)
    areas_df = archive.areas()
    fact_df = build_local_fact(archive.counts(), archive.reports(), areas_df)
    for _ in range(2):
        exported_df = export.export_fact(fact_df, areas_df, str(tmp_path))
    expected_df = with_region(fact_df, areas_df, "local_authority_name")
    assert_same_rows(exported_df.select(*expected_df.columns), expected_df)
    assert (
        spark.read.csv(
            f"{tmp_path}/flat_fact", header=True, multiLine=True, escape='"'
        ).count()
        == expected_df.count()
    )
    assert (
        next(tmp_path.glob("flat_fact/year=2006/region_ons_code=R1/*.csv"))
        .read_text()
        .startswith("authority_code,")
    )


def test_reconciliation_keeps_hourly_grain_only_where_a_weather_period_ends(
    spark, tmp_path, monkeypatch
):
    counts = [
        count(hour=hour, code=code) for hour in range(7, 19) for code in ("A1", "A2")
    ]
    weather = [
        (1, make_weather_line("A1", "2006-04-10 07:15", "Fog"), date(2006, 5, 1))
    ]
    archive = Archive(spark, write_archive(tmp_path, counts, weather))
    row_counts = {}

    def record_row_count(df, purpose):
        row_counts[purpose] = df.count()
        return df

    monkeypatch.setattr("starmart.plans.quality.audits.materialize", record_row_count)
    report_df = reconcile_with_source(
        archive.counts(), queries.get_or_build_warehouse(archive)
    )
    assert_same_rows(report_df, [("Brenmarch", 2006, 24, 24, 24, 1, 2400, 2400)])
    assert row_counts["kept-sums"] == 3
