"""Tests for warehouse table compression."""

from __future__ import annotations

import pytest

from starmart.plans.warehouse.store import Warehouse
from tests.comparison import assert_same_rows
from tests.samples import frame


@pytest.mark.parametrize(
    "chosen, codec",
    [({}, "zstd"), ({"spark.sql.parquet.compression.codec": "snappy"}, "snappy")],
)
def test_tables_use_zstd_unless_the_session_configures_a_codec(
    spark, tmp_path, settings, chosen, codec
):
    warehouse = Warehouse(spark, str(tmp_path))
    april_df, may_df = (
        frame(spark, [(5, 2006, month)], "sum_hgvs bigint, year int, month int")
        for month in (4, 5)
    )
    with settings(chosen):
        warehouse.write("fact", april_df)
        warehouse.revise(1, {"fact": may_df})
    assert [path.split(".")[-2] for path in warehouse.read("fact").inputFiles()] == [
        codec,
        codec,
    ]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/fact"), april_df.union(may_df))
