"""Tests that archive rows are preserved when read as tables, source files and part files."""

from __future__ import annotations

from pyspark.sql import functions as F

from starmart.sources.archive import Archive
from starmart.storage.files import HadoopFileSystem
from tests import awkward
from tests.comparison import assert_same_rows, collect_rows
from tests.samples import count, lines, make_weather_line, write_archive


def test_restored_source_files_preserve_all_values(spark, awkward_dir):
    source = Archive(spark, awkward_dir).source_folder()
    expected_counts = [
        tuple(None if value in (None, "") else str(value) for value in row[:-1])
        for row in awkward.counts()
    ]
    assert_same_rows(source.counts(), expected_counts)
    assert_same_rows(
        source.weather_lines(), [(text,) for _, text, _ in awkward.weather_lines()]
    )


def test_restored_source_files_are_compressed(spark, tmp_path):
    counts = [count(point=point) for point in range(2000)]
    weather_line = make_weather_line("A1", "2006-04-10 07:00", "Fog")
    archive = Archive(
        spark, write_archive(tmp_path, counts, lines([weather_line] * 2000))
    )
    source = archive.source_folder("traffic_counts", "weather_lines")
    assert source.counts().count() == source.weather_lines().count() == 2000
    assert (
        HadoopFileSystem(spark, source.location).size(source.location)
        < 2000 * len(weather_line) / 5
    )


def test_source_files_are_regenerated_when_table_changes(spark, tmp_path):
    for num_rows in (1, 2):
        archive = Archive(
            spark,
            write_archive(tmp_path, [count(point=point) for point in range(num_rows)]),
        )
        assert archive.source_folder("traffic_counts").counts().count() == num_rows


def test_single_file_table_is_split_into_part_files_without_data_loss(
    spark, awkward_dir
):
    parts_df = spark.read.parquet(
        Archive(spark, awkward_dir).part_files("traffic_counts", at_least=8)
    )
    assert len(parts_df.inputFiles()) >= 8
    assert_same_rows(parts_df, awkward.counts())


def test_duplicate_rows_in_small_file_are_partitioned_evenly(spark, tmp_path):
    duplicates = lines([make_weather_line("A1", "2006-04-10 07:00", "Fog")] * 200_000)
    weather_df = Archive(
        spark, write_archive(tmp_path, weather=duplicates)
    ).weather_lines()
    partition_sizes = [
        size
        for _, size in collect_rows(weather_df.groupBy(F.spark_partition_id()).count())
    ]
    assert len(partition_sizes) >= min(2, spark.sparkContext.defaultParallelism)
    assert sum(partition_sizes) == len(duplicates) and max(partition_sizes) < 1.1 * min(
        partition_sizes
    )
