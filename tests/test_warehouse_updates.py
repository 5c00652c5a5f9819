"""Tests that incremental updates match a full rebuild regardless of ordering, replays and crashes."""

from __future__ import annotations

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from starmart.catalog import get_reference_sql
from starmart.cli import main
from starmart.plans.warehouse import build, store
from starmart.plans.warehouse.fact import read_resolved_fact
from starmart.plans.warehouse.store import ExternalTables, Warehouse
from starmart.sources.archive import Archive
from starmart.storage.table import BY_YEAR
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    connect,
    collect_rows,
    fetch_sql_rows,
)
from tests.samples import count, make_weather_line, write_archive

EARLY = date(2013, 1, 1)
CUT_OVER = date(2014, 1, 1)
LATE = date(2014, 2, 1)
COUNTS = [
    count(flow="0.5", delivered_on=EARLY),
    count(day="2006-07-01", road_category="TA", delivered_on=EARLY),
    *[
        count(day=date(2006, 3, 20) + timedelta(days), hour=0, delivered_on=EARLY)
        for days in range(40)
    ],
    count(flow="0.5", delivered_on=CUT_OVER),
    count(day="2007-01-01", direction="E", road_type="Lane", delivered_on=LATE),
]
REPORTS = [
    *[(f"{date(2006, 1, 3) + timedelta(9 * step)} 06:30", EARLY) for step in range(18)],
    ("2006-04-10 07:15", CUT_OVER),
    ("2006-04-10 07:15", CUT_OVER),
    ("2006-01-14 09:00", CUT_OVER),
    ("2006-04-01 23:59", LATE),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    lines = [
        (line_id, make_weather_line("A1", timestamp, "Fog"), delivered_on)
        for line_id, (timestamp, delivered_on) in enumerate(REPORTS)
    ]
    return Archive(
        spark, write_archive(tmp_path_factory.mktemp("deliveries"), COUNTS, lines)
    )


def get_delivery(archive, delivered_on):
    return [
        df.filter(F.col("delivered_on") == delivered_on)
        for df in (archive.counts(), archive.weather_lines())
    ]


def assert_matches_full_rebuild(tables, data_dir):
    assert_matches_sql(read_resolved_fact(tables), "load_fact", data_dir)
    for name in ("dim_weather", "dim_time"):
        assert_matches_sql(tables.read(name), f"load_{name}", data_dir)
    for name in ("dim_road", "dim_directions"):
        actual, expected = collect_rows(tables.read(name)), fetch_sql_rows(
            data_dir, get_reference_sql(f"load_{name}")
        )
        assert_same_rows([row[:-1] for row in actual], [row[:-1] for row in expected])
        assert sorted(row[-1] for row in actual) == list(range(1, len(actual) + 1))


def diff_full_builds(data_dir):
    connection = connect(data_dir)
    after = {
        row[:6]: row[6:]
        for row in connection.execute(get_reference_sql("load_fact")).fetchall()
    }
    for name in ("traffic_counts", "weather_lines"):
        pre_cutover_sql = f"SELECT * FROM '{data_dir}/{name}.parquet' WHERE delivered_on < '{CUT_OVER}'"
        connection.execute(f"CREATE OR REPLACE VIEW {name} AS {pre_cutover_sql}")
    before = {
        row[:6]: row[6:]
        for row in connection.execute(get_reference_sql("load_fact")).fetchall()
    }
    updated_keys = [
        key for key in before.keys() & after.keys() if before[key] != after[key]
    ]
    return [
        *[
            (*key, "inserted", None, after[key][-1])
            for key in after.keys() - before.keys()
        ],
        *[
            (*key, "deleted", before[key][-1], None)
            for key in before.keys() - after.keys()
        ],
        *[(*key, "updated", before[key][-1], after[key][-1]) for key in updated_keys],
    ]


def test_update_command_populates_empty_warehouse_in_its_existing_format_and_layout(
    spark, archive, tmp_path
):
    warehouse_dir = str(tmp_path / "warehouse")
    state_dir = str(tmp_path / "updates")
    build.build(
        archive.source_folder(delivered_before=EARLY),
        Warehouse(spark, warehouse_dir, "orc", BY_YEAR),
    )
    command = ["update", archive.location, warehouse_dir, state_dir]
    assert main([*command, "--built-before", str(EARLY), "--through", str(EARLY)]) == 0
    assert main(command) == 0
    assert_matches_full_rebuild(
        ExternalTables(spark, warehouse_dir, "orc"), archive.location
    )
