"""Tests that annual flow estimation avoids unnecessary shuffles."""

from __future__ import annotations

from starmart.plans.models import annual_flow
from tests.samples import areas, count, make_counts_df


def test_cells_are_shuffled_once_and_exploded_years_are_not_shuffled(
    spark, tmp_path, written_plans
):
    counts_df = make_counts_df(
        spark, [count(point=1), count(point=2, day="2009-04-10")]
    )
    annual_flow.estimate_annual_flows(counts_df, areas(spark)).write.parquet(
        f"{tmp_path}/flows"
    )
    (cells_plan,), (flows_plan,) = written_plans("cell_sums"), written_plans(
        "daily_flow"
    )
    assert cells_plan.count(" Exchange ") == 1
    assert " Exchange " not in flows_plan.partition("Generate explode(served_years")[0]
    assert spark.read.parquet(f"{tmp_path}/flows").count() == 2 * 4 * 6
