"""Tests that correction detection keeps partition size independent of table size."""

from __future__ import annotations

import re
from datetime import date

import pytest

from starmart.operators.shares import ROWS_PER_TASK_SETTING
from starmart.plans.quality.deliveries import summarise_corrections
from tests.comparison import assert_same_rows
from tests.samples import count, make_counts_df

FIRST = date(2006, 5, 10)
SECOND = date(2006, 6, 10)


@pytest.mark.parametrize("points", [30, 120])
def test_readings_are_shuffled_once_and_partition_count_scales_with_input(
    spark, settings, plan_of, points
):
    deliveries = {FIRST: 100, SECOND: 103}
    rows = [
        count(point=point_id, delivered_on=day, flow=flow)
        for point_id in range(points)
        for day, flow in deliveries.items()
    ]
    with settings({ROWS_PER_TASK_SETTING: "20"}):
        summary_df = summarise_corrections(make_counts_df(spark, rows))
    assert re.findall(
        r"hashpartitioning\(count_point_id.*, (\d+)\)", plan_of(summary_df)
    ) == [str(len(rows) // 20)]
    assert_same_rows(
        summary_df, [(FIRST, points, 0, 0, 0), (SECOND, 0, 0, points, 3 * points)]
    )
