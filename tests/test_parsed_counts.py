"""Tests for the parsed counts, which are recomputed and materialized on every build attempt."""

from __future__ import annotations

import re
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from starmart.operators.shares import ROWS_PER_TASK_SETTING
from starmart.plans.warehouse import build
from starmart.plans.warehouse.dimensions import region_dimension
from starmart.plans.warehouse.fact import count_terms, fact_rows, read_resolved_fact
from starmart.plans.warehouse.store import Warehouse
from starmart.sources.archive import Archive
from starmart.storage.scratch import get_scratch_root
from tests.comparison import assert_matches_sql, collect_rows
from tests.samples import count, write_archive

MAX_COMPILED_METHOD_BYTES = 8000


def test_parsed_counts_use_zstd_and_are_deleted_when_build_stops(spark, tmp_path):
    archive = Archive(spark, write_archive(tmp_path / "archive", [count()]))
    seen_files = []

    def list_parsed_files():
        return [
            file.name
            for file in Path(urlparse(get_scratch_root(spark)).path).glob(
                "*/count-terms-*/part-*"
            )
        ]

    def should_stop(name):
        seen_files.extend(list_parsed_files())
        return name == "dim_road"

    with pytest.raises(build.BuildStoppedError):
        build.build(archive, Warehouse(spark, f"{tmp_path}/warehouse"), should_stop)
    assert seen_files and all(name.endswith(".zstd.parquet") for name in seen_files)
    assert list_parsed_files() == []


def test_count_parsing_codegen_stays_within_jit_method_size_limit(
    spark, tmp_path, settings, capsys
):
    archive = Archive(spark, write_archive(tmp_path, [count()]))
    counts_df = archive.source_folder("traffic_counts").counts()
    with settings({"spark.sql.adaptive.enabled": "false"}):
        count_terms(counts_df, region_dimension(archive.areas())).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) <= MAX_COMPILED_METHOD_BYTES


def test_rows_per_input_partition_are_bounded_regardless_of_compression(
    spark, tmp_path, settings, monkeypatch
):
    data_dir = write_archive(
        tmp_path / "archive", [count(hour=i % 24) for i in range(2000)]
    )
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    partition_sizes = []

    def fact_rows_spy(terms_df, stored):
        partition_sizes.extend(
            size
            for _, size in collect_rows(
                terms_df.groupBy(F.spark_partition_id()).count()
            )
        )
        return fact_rows(terms_df, stored)

    monkeypatch.setattr(build, "fact_rows", fact_rows_spy)
    with settings(
        {ROWS_PER_TASK_SETTING: "100", "spark.sql.files.minPartitionNum": "1"}
    ):
        build.build(Archive(spark, data_dir), warehouse)
    assert sum(partition_sizes) == 2000 and max(partition_sizes) <= 800
    assert_matches_sql(read_resolved_fact(warehouse), "load_fact", data_dir)
