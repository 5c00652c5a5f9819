"""Tests for analysis parameters, views and ad hoc attribute selection."""

from __future__ import annotations

import pytest

from starmart.plans.analyses import queries, standard, star
from starmart.plans.warehouse.queries import get_or_build_warehouse
from starmart.plans.weather.queries import authority_weather_timeline
from starmart.session import run_concurrently
from starmart.sources.archive import Archive
from tests.comparison import assert_same_rows, collect_rows, fetch_sql_rows


@pytest.fixture(scope="module")
def warehouse(spark, awkward_dir):
    return get_or_build_warehouse(Archive(spark, awkward_dir))


@pytest.mark.parametrize(
    "name, period",
    [
        ("weather", "2006-04"),
        ("road", ""),
        ("road", "' OR 1=1"),
        ("direction", ""),
        ("direction", "x"),
    ],
)
def test_invalid_period_returns_no_rows(warehouse, name, period):
    assert standard.ANALYSES[name].publish(warehouse, period).isEmpty()


def test_republishing_replaces_view_and_accepts_zero_padded_hour(
    spark, warehouse, awkward_dir
):
    analysis = standard.VEHICLES_BY_DIRECTION
    for hour in ("17", "07"):
        analysis.publish(warehouse, hour)
    name = "vehicles_by_region_direction"
    expected = fetch_sql_rows(awkward_dir, f"SELECT * FROM {name} WHERE hour = 7", name)
    assert expected
    assert_same_rows(spark.sql(f"SELECT * FROM {analysis.view_name}"), expected)


def test_month_view_uses_partition_pruning(spark, awkward_dir, plan_of):
    plan = plan_of(queries.trucks_by_road_month_view(spark, awkward_dir))
    assert any(
        "PartitionFilters" in line and "= 2011)" in line and "= 10)" in line
        for line in plan.splitlines()
    )


def test_concurrent_publishes_each_return_the_requested_period(spark, warehouse):
    hours = range(7, 15)
    futures = run_concurrently(
        spark,
        lambda hour: standard.VEHICLES_BY_DIRECTION.publish(warehouse, str(hour)),
        hours,
    )
    assert [future.result().first().hour for future in futures] == list(hours)


def test_dynamic_pivot_has_one_column_per_distinct_direction(spark, awkward_dir):
    cells = fetch_sql_rows(
        awkward_dir,
        "SELECT hour, region_name, direction_of_travel, sum(sum_all_vehicles) FROM star_rows GROUP BY ALL",
        "star_rows",
    )
    totals = {cell[:3]: cell[3] or 0 for cell in cells}
    directions = sorted({cell[2] for cell in cells})
    assert {"E", "e", "N", "N "} <= set(directions)
    expected = [
        (*key, *(totals.get((*key, direction), 0) for direction in directions))
        for key in {cell[:2] for cell in cells}
    ]
    assert_same_rows(queries.analysis_by_found_series(spark, awkward_dir), expected)


def test_default_adhoc_analysis_sums_buses_on_major_roads(spark, awkward_dir):
    result_df = queries.adhoc_star_analysis(spark, awkward_dir)
    assert result_df.columns == ["year", "lŵyn_upper", "brenmarch"]
    assert [field.metadata["label"] for field in result_df.schema[1:]] == [
        ' Lŵyn, "Upper" ',
        "Brenmarch",
    ]
    query = """
        SELECT year, sum(sum_buses_and_coaches) FILTER (region_id = 2),
               sum(sum_buses_and_coaches) FILTER (region_id = 1)
        FROM star_rows WHERE road_type = 'Major' GROUP BY year
    """
    assert_same_rows(result_df, fetch_sql_rows(awkward_dir, query, "star_rows"))


def test_adhoc_analysis_supports_weather_attributes_and_null_filters(
    warehouse, awkward_dir
):
    query = """
        SELECT month, coalesce(condition, 'No value'), sum(sum_lgvs)
        FROM star_rows JOIN load_dim_weather USING (weather_id) WHERE road_type IS NULL GROUP BY ALL
    """
    expected = fetch_sql_rows(awkward_dir, query, "star_rows", "load_dim_weather")
    assert expected
    assert_same_rows(
        star.totals(warehouse, "sum_lgvs", ["month", "condition"], {"road_type": None}),
        expected,
    )


@pytest.mark.parametrize(
    "choice",
    [
        ("sum_boats", "year", "hour"),
        ("sum_lgvs", "colour", "hour"),
        ("sum_lgvs", "hour", "hour"),
    ],
)
def test_rejects_invalid_measure_or_attributes(warehouse, choice):
    with pytest.raises(ValueError):
        star.analyse(warehouse, *choice)


def test_unknown_region_or_authority_returns_no_rows(spark, awkward_dir):
    assert (
        collect_rows(
            queries.region_truck_series_by_road_type(
                spark, awkward_dir, region="brenmarch"
            )
        )
        == []
    )
    assert (
        collect_rows(
            queries.region_motor_series_by_weather(spark, awkward_dir, region="Nowhere")
        )
        == []
    )
    assert (
        collect_rows(authority_weather_timeline(spark, awkward_dir, authority_id="01"))
        == []
    )
