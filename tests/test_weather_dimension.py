"""Tests for the weather dimension's validity periods across days, shuffle size and scratch storage."""

from __future__ import annotations

from starmart import schemas
from starmart.plans.warehouse.dimensions import region_dimension, weather_dimension
from starmart.sources.archive import Archive
from starmart.storage.files import HadoopFileSystem
from starmart.storage.scratch import get_scratch_root
from tests.comparison import assert_matches_sql, collect_rows
from tests.samples import areas, frame, lines, make_weather_line, write_archive


def reports(hours):
    days = [
        f"2006-{month:02}-{day:02}" for month in range(1, 13) for day in range(1, 29)
    ]
    return [
        make_weather_line(code, f"{day} {hour:02}:15", "Fog")
        for code in ("A1", "A2")
        for day in days
        for hour in hours
    ]


def build_weather_dimension(spark, raw_lines):
    regions_df = region_dimension(areas(spark)).hint("broadcast")
    return weather_dimension(
        frame(spark, lines(raw_lines), schemas.WEATHER_LINES), regions_df
    )


def test_shuffle_size_does_not_scale_with_reports_per_day(spark, shuffled_bytes):
    sparse_bytes = shuffled_bytes(
        lambda: collect_rows(build_weather_dimension(spark, reports([0, 23])))
    )
    dense_bytes = shuffled_bytes(
        lambda: collect_rows(build_weather_dimension(spark, reports(range(24))))
    )
    assert 0 < dense_bytes < 1.2 * sparse_bytes


def test_unparseable_time_affects_only_adjacent_reports(spark, tmp_path):
    # Synthetic lines with deliberately malformed times.
    malformed_lines = [
        make_weather_line("A1", f"2006-04-{day:02} 07:15", "Fog").replace("07:15", time)
        for day, time in enumerate(
            ["", "0", "09:99", "10h", "1:30", "12.15", "7:15", "noon", "23:60"], 10
        )
    ]
    data_dir = write_archive(
        tmp_path, weather=lines(reports([0, 9, 9, 12, 23]) + malformed_lines)
    )
    archive = Archive(spark, data_dir)
    weather_df = weather_dimension(
        archive.weather_lines(), region_dimension(archive.areas())
    )
    assert_matches_sql(weather_df, "load_dim_weather", data_dir)


def test_scratch_storage_uses_few_bytes_per_parsed_line(spark):
    raw_lines = reports(range(24))
    scratch_root = get_scratch_root(spark)
    size_before = HadoopFileSystem(spark, scratch_root).size(scratch_root)
    assert build_weather_dimension(spark, raw_lines).count() == len(raw_lines)
    assert (
        0
        < HadoopFileSystem(spark, scratch_root).size(scratch_root) - size_before
        < 12 * len(raw_lines)
    )
