"""Tests for sigma-clipped baselines against a reference implementation using exact fractions."""

from __future__ import annotations

from fractions import Fraction

import pytest

from starmart.plans.traffic.distributions import compute_clipped_baselines
from starmart.plans.traffic.queries import clipped_baseline_flow
from tests.comparison import assert_same_rows, fetch_sql_rows
from tests.samples import count, make_counts_df


def compute_clipped_stats(point_id, flows):
    retained_flows, iterations = flows, 0
    while iterations < 10:
        mean = Fraction(sum(retained_flows), len(retained_flows))
        variance = (
            Fraction(sum(flow * flow for flow in retained_flows), len(retained_flows))
            - mean * mean
        )
        inliers = [
            flow for flow in retained_flows if (flow - mean) ** 2 <= 9 * variance
        ]
        if inliers == retained_flows:
            break
        retained_flows, iterations = inliers, iterations + 1
    return (
        point_id,
        len(flows),
        len(retained_flows),
        iterations,
        sum(retained_flows) / len(retained_flows),
    )


@pytest.mark.parametrize("archive", ["supplied_dir", "awkward_dir"])
def test_baselines_match_python_reference(spark, request, archive):
    data_dir = request.getfixturevalue(archive)
    query = """
        SELECT count_point_id, list(flow) FROM count_rows
        WHERE count_point_id IS NOT NULL AND flow IS NOT NULL GROUP BY ALL
    """
    expected = [
        compute_clipped_stats(*row)
        for row in fetch_sql_rows(data_dir, query, "count_rows")
    ]
    assert_same_rows(clipped_baseline_flow(spark, data_dir), expected)


def test_clipping_keeps_boundary_values_and_stops_after_ten_iterations(spark):
    flows_by_point = {
        1: [0] * 9 + [10],
        2: [999_999_989] * 9 + [999_999_999],
        3: [0] * 10 + [10],
        4: [0] * 20 + [5**power for power in range(13)],
        5: [7],
    }
    expected = [compute_clipped_stats(*item) for item in flows_by_point.items()]
    assert [row[3] for row in expected] == [0, 0, 1, 10, 0]
    counts_df = make_counts_df(
        spark,
        [
            count(point=point, flow=flow)
            for point in flows_by_point
            for flow in flows_by_point[point]
        ],
    )
    assert_same_rows(compute_clipped_baselines(counts_df), expected)
