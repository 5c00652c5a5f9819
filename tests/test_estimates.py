"""Tests that sketches and samples stay within their error bounds on the supplied and edge-case datasets."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starmart.plans.estimates import queries, sampling, sketches
from starmart.sources.archive import Archive
from tests.comparison import assert_same_rows, collect_rows, fetch_sql_rows
from tests.samples import areas, count, make_counts_df


@pytest.fixture(params=["supplied_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def generate_counts(spark, num_rows, **overrides):
    """Generate ``num_rows`` copies of a valid count row, overriding columns with expressions based on ``id``."""
    defaults = {
        name: F.lit(value)
        for name, value in make_counts_df(spark, [count()]).first().asDict().items()
    }
    return spark.range(num_rows, numPartitions=7).withColumns(defaults | overrides)


def test_distinct_points_are_estimated_at_every_grouping_level(spark, data_dir):
    query = """
        SELECT region_name, year, count(*), count(DISTINCT count_point_id)
        FROM count_rows JOIN areas USING (authority_code)
        WHERE count_point_id IS NOT NULL AND year IS NOT NULL GROUP BY CUBE (region_name, year)
    """
    exact_counts = {
        row[:2]: row[2:]
        for row in fetch_sql_rows(data_dir, query, "count_rows", "areas")
    }
    estimates = collect_rows(queries.approx_count_points(spark, data_dir))
    assert len(estimates) == len(exact_counts)
    for level, region, year, row_count, estimate in estimates:
        expected_rows, expected_points = exact_counts[region, year]
        assert level == (
            "_".join(["region"] * bool(region) + ["year"] * bool(year)) or "total"
        )
        assert row_count == expected_rows and abs(estimate - expected_points) <= max(
            2, 0.05 * expected_points
        )


def test_high_cardinality_estimate_is_accurate_and_ignores_duplicates(spark):
    without_duplicates_df, with_duplicates_df = (
        sketches.estimate_distinct_points(
            generate_counts(spark, num_rows, count_point_id=F.col("id") % 100_000),
            areas(spark),
        )
        for num_rows in (100_000, 300_000)
    )
    (estimate,) = {
        row[-1]
        for row in collect_rows(without_duplicates_df)
        + collect_rows(with_duplicates_df)
    }
    assert estimate == pytest.approx(100_000, rel=0.03)


def test_percentiles_are_observed_flows_within_half_percent_rank_error(spark, data_dir):
    query = """
        SELECT region_name, year, list(flow ORDER BY flow) FROM count_rows JOIN areas USING (authority_code)
        WHERE flow IS NOT NULL AND year IS NOT NULL GROUP BY ALL
    """
    flows_by_group = {
        row[:2]: row[2]
        for row in fetch_sql_rows(data_dir, query, "count_rows", "areas")
    }
    estimates = collect_rows(queries.approx_flow_percentiles(spark, data_dir))
    assert len(estimates) == len(flows_by_group)
    for region, year, size, *percentiles in estimates:
        flows = flows_by_group[region, year]
        assert size == len(flows)
        for quantile, estimate in zip((0.5, 0.85, 0.99), percentiles):
            lower_rank = bisect_left(flows, estimate)
            upper_rank = bisect_right(flows, estimate)
            assert (
                lower_rank < upper_rank
                and lower_rank <= (quantile + 0.005) * size
                and upper_rank >= (quantile - 0.005) * size
            )


def assert_frequent_names(estimates, exact_counts):
    total_rows = sum(exact_counts.values())
    assert {
        name
        for name, row_count in exact_counts.items()
        if row_count >= 0.005 * total_rows
    } <= set(estimates)
    for name, estimate in estimates.items():
        assert (
            exact_counts[name] >= 0.004 * total_rows
            and abs(estimate - exact_counts[name]) <= 0.001 * total_rows
        )


def test_finds_most_frequent_roads(spark, data_dir):
    query = "SELECT road_name, count(*) FROM traffic_counts WHERE road_name <> '' GROUP BY ALL"
    estimates = dict(collect_rows(queries.approx_most_counted_roads(spark, data_dir)))
    assert_frequent_names(estimates, dict(fetch_sql_rows(data_dir, query)))


def test_finds_frequent_roads_when_cardinality_exceeds_sketch_capacity(spark, settings):
    bucket = F.col("id") % 1000
    road_name = (
        F.when(bucket < 333, "hot")
        .when(bucket < 338, "just in")
        .when(bucket < 341, "out")
    )
    counts_df = generate_counts(
        spark, 200_000, road_name=road_name.otherwise(F.col("id").cast("string"))
    )
    exact_counts = dict(collect_rows(counts_df.groupBy("road_name").count()))
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_frequent_names(
            dict(collect_rows(sketches.estimate_frequent_roads(counts_df))),
            exact_counts,
        )


def test_samples_five_percent_of_survey_days_per_stratum(spark, data_dir):
    query = """
        SELECT count_point_id, survey_date, road_category, sum(flow) FROM count_rows
        WHERE COLUMNS('count_point_id|survey_date|road_category|flow') IS NOT NULL GROUP BY ALL
    """
    population = set(fetch_sql_rows(data_dir, query, "count_rows"))
    stratum_sizes = Counter((category, day.year) for _, day, category, _ in population)
    sample = collect_rows(queries.sample_survey_days(spark, data_dir))
    sample_sizes = Counter((category, day.year) for _, day, category, *_ in sample)
    assert sample_sizes == {
        stratum: math.ceil(size / 20) for stratum, size in stratum_sizes.items()
    }
    assert len({row[:4] for row in sample} & population) == len(sample)
    for _, day, category, _, size, weight in sample:
        assert (size, weight) == (
            stratum_sizes[category, day.year],
            size / sample_sizes[category, day.year],
        )


def test_sample_depends_on_seed_but_not_on_partitioning(spark, supplied_dir):
    counts_df = Archive(spark, supplied_dir).counts()
    sample = collect_rows(sampling.sample_days(counts_df))
    assert_same_rows(sampling.sample_days(counts_df.repartition(5)), sample)
    assert set(collect_rows(sampling.sample_days(counts_df, seed=1))) != set(sample)


def test_weighted_sample_estimates_total_vehicles_within_ten_percent(
    spark, supplied_dir
):
    larger_dir = supplied_dir.replace("sf0.01", "sf0.1")
    sample_df = sampling.sample_days(Archive(spark, larger_dir).counts())
    sample_size, estimate = sample_df.selectExpr(
        "count(*)", "sum(weight * motor_vehicles)"
    ).first()
    not_null_filter = (
        "COLUMNS(['count_point_id', 'road_category', 'survey_date']) IS NOT NULL"
    )
    ((exact_total,),) = fetch_sql_rows(
        larger_dir,
        f"SELECT sum(flow) FROM count_rows WHERE {not_null_filter}",
        "count_rows",
    )
    assert sample_size >= 1000 and estimate == pytest.approx(exact_total, rel=0.1)
