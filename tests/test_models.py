"""Test the models using brute-force references, holdout accuracy and synthetic traffic with known ground truth."""

from __future__ import annotations

import math
from datetime import date
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.plans.models import (
    annual_flow,
    forecast,
    hourly,
    profiles,
    queries,
    road_type,
)
from starmart.plans.models.queries import HOLDOUT_START_DATE
from starmart.plans.traffic.counters import measured_flows
from starmart.schemas import COUNTER_HOURS, SURVEY_HOURS
from starmart.session import run_concurrently
from starmart.sources.archive import Archive
from tests.comparison import assert_same_rows, collect_rows, fetch_sql_rows
from tests.samples import areas, count, make_counts_df, frame


@pytest.fixture(params=["supplied_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def mean_absolute_error(pairs):
    return fmean(abs(actual - predicted) for actual, predicted in pairs)


def with_modified_holdout(counts_df, column, value):
    """Replace the numeric values of `column` with `value` in the holdout year, then repartition."""
    should_replace = (F.col("count_date") >= str(HOLDOUT_START_DATE)) & F.col(
        column
    ).rlike(r"\A[0-9]{1,9}\z")
    return counts_df.withColumn(
        column, F.when(should_replace, value).otherwise(F.col(column))
    ).repartition(3)


def test_seasonal_factors_match_ten_iterations_of_row_level_fitting(spark, data_dir):
    sql = """
        SELECT count_point_id, month(survey_date), isodow(survey_date), hour, flow FROM count_rows
        WHERE count_point_id IS NOT NULL AND counted_at IS NOT NULL AND flow > 0
    """
    *columns, flows = np.array(fetch_sql_rows(data_dir, sql, "count_rows")).T
    levels, level_indices = zip(
        *(np.unique(column, return_inverse=True) for column in columns)
    )
    factors = [np.ones(len(factor_levels)) for factor_levels in levels]
    for _ in range(10):
        for factor, indices in zip(factors, level_indices):
            fitted = math.prod(
                weights[idx] for weights, idx in zip(factors, level_indices)
            )
            factor *= np.bincount(indices, flows) / np.bincount(indices, fitted)
    expected = [
        (factor_name, int(level), int(row_count), float(value / factor[indices].mean()))
        for factor_name, factor_levels, indices, factor in zip(
            ("month", "weekday", "hour"), levels[1:], level_indices[1:], factors[1:]
        )
        for level, row_count, value in zip(factor_levels, np.bincount(indices), factor)
    ]
    assert_same_rows(queries.fit_seasonal_factors(spark, data_dir), expected)


def collect_annual_car_flows(spark, *extra_rows):
    cars_per_hour = {
        (1, "2006-04-10"): 100,
        (1, "2007-04-09"): 110,
        (2, "2006-04-10"): 40,
        (3, "2007-04-09"): 22,
    }
    rows = [
        count(point=point, day=day, hour=hour, direction=direction, cars_and_taxis=cars)
        for (point, day), cars in cars_per_hour.items()
        for direction in "Ns"
        for hour in SURVEY_HOURS
    ]
    flows_df = annual_flow.estimate_annual_flows(
        make_counts_df(spark, [*rows, *extra_rows]), areas(spark)
    )
    cars_df = flows_df.filter("vehicle_class = 'cars_and_taxis'")
    return sorted(
        collect_rows(cars_df.select("count_point_id", "year", "daily_flow", "basis"))
    )


def test_annual_flows_expand_surveys_and_apply_regional_growth(spark):
    # Daily flow is 30x the hourly count: 2 directions * 12 surveyed hours * 1.25 for night traffic.
    assert collect_annual_car_flows(
        spark, count(point=None), count(point=2, day="never", cars_and_taxis=9999)
    ) == [
        *[(1, 2006, 3000.0, "surveyed"), (1, 2007, 3300.0, "surveyed")],
        *[(2, 2006, 1200.0, "surveyed"), (2, 2007, 1320.0, "grown")],
        *[(3, 2006, 600.0, "grown"), (3, 2007, 660.0, "surveyed")],
    ]


def test_annual_flows_are_stable_with_missing_or_unknown_direction(spark):
    dates_by_year = {2006: "2006-04-10", 2007: "2007-04-09"}
    surveys = {
        (1, 2006): "NS",
        (1, 2007): "N",
        (2, 2006): "NS?",
        (3, 2006): "NS",
        (4, 2007): [None],
    }
    rows = [
        count(
            point=point,
            day=dates_by_year[year],
            hour=hour,
            direction=direction,
            cars_and_taxis=100,
        )
        for (point, year), directions in surveys.items()
        for direction in directions
        for hour in SURVEY_HOURS
    ]
    flows_df = annual_flow.estimate_annual_flows(
        make_counts_df(spark, rows), areas(spark), night_factor=0.5
    )
    cars_df = flows_df.filter("vehicle_class = 'cars_and_taxis'").select(
        "count_point_id", "year", "daily_flow"
    )
    assert_same_rows(
        cars_df,
        [
            (point, year, 3600.0 if point < 4 else 1800.0)
            for point in (1, 2, 3, 4)
            for year in dates_by_year
        ],
    )


def test_predictions_are_accurate_for_high_volume_count_point(spark):
    days = [f"{year}-04-{day}" for year in (2012, 2013, 2014) for day in (10, 17)]
    rows = [
        count(day=day, hour=hour, flow=50_000) for day in days for hour in SURVEY_HOURS
    ]
    rows += [
        count(point=2, day=day, hour=hour, flow=200)
        for day in days
        for hour in SURVEY_HOURS
    ]
    predictions_df = hourly.predict_flows(
        make_counts_df(spark, rows), HOLDOUT_START_DATE
    ).select("actual_flow", "predicted_flow")
    assert dict(collect_rows(predictions_df)) == pytest.approx(
        {50_000: 50_000, 200: 200}, rel=0.05
    )


def test_duplicate_row_has_negligible_effect_on_annual_flow(spark):
    assert collect_annual_car_flows(spark, count(cars_and_taxis=100))[0][
        2
    ] == pytest.approx(3000, abs=1)


def test_growth_estimates_approximate_holdout_surveys(spark, supplied_dir):
    archive = Archive(spark, supplied_dir)
    is_holdout = F.col("count_date").startswith("2012") & (F.hash("count_point_id") > 0)

    def collect_2012_car_flows(basis):
        counts_df = (
            archive.counts().filter(~is_holdout)
            if basis == "grown"
            else archive.counts()
        )
        flows_df = annual_flow.estimate_annual_flows(counts_df, archive.areas()).filter(
            F.col("basis") == basis
        )
        cars_df = flows_df.filter("year = 2012 AND vehicle_class = 'cars_and_taxis'")
        return dict(collect_rows(cars_df.select("count_point_id", "daily_flow")))

    surveyed, estimated = (
        future.result()
        for future in run_concurrently(
            spark, collect_2012_car_flows, ["surveyed", "grown"]
        )
    )
    errors = [
        abs(estimated[point] / surveyed[point] - 1)
        for point in surveyed.keys() & estimated.keys()
        if surveyed[point]
    ]
    assert len(errors) >= 30 and np.median(errors) <= 0.15


def test_measured_flows_use_max_valid_value_per_hour(spark):
    day = date(2012, 5, 1)
    cars_by_hour = [
        (7, 10),
        (7, 10),
        (7, 4),
        (8, 20),
        (9, -1),
        (10, None),
        (24, 999),
        (None, 999),
    ]
    rows = [
        (1, day, hour, None, -1, cars, None, None, None, cars)
        for hour, cars in cars_by_hour
    ]
    rows += [
        (point, day, hour, *[5] * 7)
        for point, hour in [(2, 7), (2, 7), (None, 7), (None, 8)]
    ]
    assert_same_rows(
        measured_flows(frame(spark, rows, COUNTER_HOURS), 2),
        [(1, 2012, "cars_and_taxis", 360.0)],
    )


def test_accuracy_is_flow_weighted_and_counts_years_without_estimates(spark):
    key_schema = "count_point_id long, year int, vehicle_class string"
    measured_rows = [
        (point, 2012, "lgvs", flow)
        for point, flow in enumerate([100.0, 300.0, 0.0, 50.0])
    ]
    estimates = {
        0: (150.0, "surveyed"),
        1: (275.0, "surveyed"),
        2: (0.0, "grown"),
        9: (70.0, "grown"),
    }
    estimated_rows = [
        (point, 2012, "lgvs", *estimate) for point, estimate in estimates.items()
    ]
    report_df = annual_flow.evaluate_accuracy(
        frame(spark, estimated_rows, f"{key_schema}, daily_flow double, basis string"),
        frame(spark, measured_rows, f"{key_schema}, measured_flow double"),
    )
    expected = [
        ("surveyed", 2, 25 / 400, 75 / 400, 0.5),
        ("grown", 1, None, None, 1.0),
        (None, 1, None, None, None),
    ]
    assert_same_rows(report_df.drop("vehicle_class"), expected)


def test_annual_car_flows_approximate_independent_counter_measurements(
    spark, supplied_dir
):
    report_df = queries.annual_flow_accuracy(spark, supplied_dir).filter(
        "vehicle_class = 'cars_and_taxis'"
    )
    counter_years, errors = zip(
        *collect_rows(report_df.dropna(subset="basis").select("counter_years", "error"))
    )
    assert sum(counter_years) >= 15 and fmean(errors, weights=counter_years) <= 0.15


def test_annual_flows_cover_each_year_once_on_edge_case_data(spark, awkward_dir):
    flows_df = queries.annual_average_daily_flow(spark, awkward_dir)
    rows = collect_rows(
        flows_df.select("count_point_id", "vehicle_class", "year", "daily_flow")
    )
    series_keys = {row[:2] for row in rows}
    assert series_keys and sorted(row[:3] for row in rows) == sorted(
        (*key, y) for key in series_keys for y in range(2006, 2015)
    )
    assert all(0 <= row[3] < math.inf for row in rows)


def test_clusters_are_compact_converged_and_independent_of_partitioning(
    spark, supplied_dir
):
    sql = """
        SELECT count_point_id, list(mean ORDER BY hour)
        FROM (SELECT count_point_id, hour, avg(flow) AS mean FROM count_rows WHERE hour BETWEEN 7 AND 18 GROUP BY ALL)
        WHERE count_point_id IS NOT NULL GROUP BY ALL HAVING count(mean) = 12 AND sum(mean) > 0 ORDER BY 1
    """
    points, hourly_means = zip(*fetch_sql_rows(supplied_dir, sql, "count_rows"))
    features = np.array(hourly_means) / np.sum(hourly_means, axis=1, keepdims=True)
    result = sorted(collect_rows(queries.cluster_daily_profiles(spark, supplied_dir)))
    clustered_points, labels, distances = map(np.array, zip(*result))
    centroids = np.array(
        [features[labels == cluster].mean(axis=0) for cluster in range(4)]
    )
    centroid_distances = np.linalg.norm(features[:, None] - centroids, axis=2)

    assert tuple(clustered_points) == points
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(points)), labels]
    )
    assert (centroid_distances.argmin(axis=1) == labels).mean() >= 0.98
    assert (distances**2).sum() <= 0.5 * ((features - features.mean(axis=0)) ** 2).sum()
    assert_same_rows(
        profiles.cluster_profiles(Archive(spark, supplied_dir).counts().repartition(5)),
        result,
    )


@pytest.mark.parametrize(
    "peaks, clusters", [([500], 1), ([500] * 30 + [501, 9000, 0], 4)]
)
def test_cluster_count_matches_distinct_profile_count(spark, peaks, clusters):
    rows = [
        count(point=point, hour=hour, flow=peak if hour == 8 else 100)
        for point, peak in enumerate(peaks)
        for hour in SURVEY_HOURS
    ]
    result = collect_rows(
        profiles.cluster_profiles(
            make_counts_df(spark, [*rows, count(point=99), count(point=None)])
        )
    )
    assert len(result) == len(peaks) and {cluster for _, cluster, _ in result} == set(
        range(clusters)
    )
    assert all(distance < 1e-9 for *_, distance in result)


@pytest.mark.parametrize(
    "query, measure, most",
    [
        (queries.predict_hourly_flow, "flow", 0.7),
        (queries.impute_missing_cycles, "pedal_cycles", 0.9),
    ],
)
def test_holdout_predictions_beat_median_baseline(
    spark, supplied_dir, query, measure, most
):
    sql = f"""
        SELECT count_point_id, direction_of_travel, counted_at, avg({measure}) FROM count_rows
        WHERE COLUMNS('count_point_id|direction_of_travel|counted_at') IS NOT NULL GROUP BY ALL
    """
    readings = fetch_sql_rows(supplied_dir, sql, "count_rows")
    labeled_rows = [row for row in readings if row[3] is not None]
    train_rows = {row for row in labeled_rows if row[2].date() < HOLDOUT_START_DATE}
    result = collect_rows(query(spark, supplied_dir))
    assert_same_rows(
        [row[:4] for row in result],
        set(labeled_rows if measure == "flow" else readings) - train_rows,
    )

    holdout_pairs = [row[3:] for row in result if row[3] is not None]
    median = np.median([row[3] for row in train_rows])
    assert mean_absolute_error(holdout_pairs) <= most * mean_absolute_error(
        (actual, median) for actual, _ in holdout_pairs
    )


@pytest.mark.parametrize(
    "model, column",
    [
        (hourly.predict_flows, "all_motor_vehicles"),
        (hourly.impute_cycles, "pedal_cycles"),
    ],
)
def test_estimates_are_finite_and_free_of_holdout_leakage(
    spark, awkward_dir, model, column
):
    counts_df = Archive(spark, awkward_dir).counts()
    baseline, perturbed = (
        [(*row[:3], row[4]) for row in collect_rows(model(df, HOLDOUT_START_DATE))]
        for df in (counts_df, with_modified_holdout(counts_df, column, "12345"))
    )
    assert baseline and all(0 <= row[3] < math.inf for row in baseline)
    assert_same_rows(perturbed, baseline)


def test_predictions_are_null_without_training_data(spark):
    counts_df = make_counts_df(spark, [count(day="2014-06-01")])
    assert collect_rows(
        hourly.predict_flows(counts_df, HOLDOUT_START_DATE).select("predicted_flow")
    ) == [(None,)]
    assert collect_rows(
        road_type.classify_survey_days(counts_df, HOLDOUT_START_DATE)
    ) == [(1, date(2014, 6, 1), "Major", None)]


def test_road_type_classifier_has_high_balanced_accuracy_on_holdout(
    spark, supplied_dir
):
    predictions = collect_rows(queries.classify_road_type(spark, supplied_dir))
    recalls = [
        fmean(
            predicted == label
            for *_, actual, predicted in predictions
            if actual == label
        )
        for label in ("Major", "Minor")
    ]
    assert fmean(recalls) >= 0.85


def test_road_type_is_predicted_from_traffic_regardless_of_label(spark):
    train_rows = [count(point=i, flow=2000 + i) for i in range(10)]
    train_rows += [
        count(point=10 + i, flow=20 + i, road_type="Minor") for i in range(10)
    ]
    test_rows = [
        count(point=21, flow=25, day="2014-06-01"),
        count(point=22, flow=1900, road_type=None, lgvs="n/a"),
        *[count(point=23, flow=30, road_type=label) for label in ("Major", "Minor")],
    ]
    predictions_df = road_type.classify_survey_days(
        make_counts_df(spark, train_rows + test_rows), HOLDOUT_START_DATE
    )
    assert_same_rows(
        predictions_df.drop("survey_date"),
        [(21, "Major", "Minor"), (22, None, "Major"), (23, None, "Minor")],
    )


def test_forecast_error_is_within_tolerance_of_seasonal_naive_baseline(
    spark, supplied_dir
):
    monthly_flows = [
        row[2:]
        for row in collect_rows(queries.forecast_region_flow(spark, supplied_dir))
        if None not in row
    ]
    actual, naive, forecasts = zip(*monthly_flows)
    assert mean_absolute_error(zip(actual, forecasts)) <= 1.1 * mean_absolute_error(
        zip(actual, naive)
    )


def test_forecast_covers_all_months_using_only_prior_years(spark):
    rows = [
        count(flow=90),
        count(flow=110),
        count(flow="n/a"),
        count(day="2014-04-01", flow=9000),
    ]
    counts_df = make_counts_df(spark, [*rows, count(day="2014-04-01", code="B1")])
    actual_and_naive = {4: (9000.0, 100.0)}
    assert_same_rows(
        forecast.forecast_year(counts_df, areas(spark), 2014),
        [
            (
                "Brenmarch",
                date(2014, month, 1),
                *actual_and_naive.get(month, (None, None)),
                100.0,
            )
            for month in range(1, 13)
        ],
    )


def test_accuracy_prefilters_estimates_with_broadcast_semi_join(
    spark, settings, plan_of
):
    key_schema = "count_point_id bigint, year int, vehicle_class string"
    estimates = [(point, 2010, "lgvs", 110.0, "grown") for point in range(50)]
    estimated_df = frame(
        spark, estimates, f"{key_schema}, daily_flow double, basis string"
    )
    measured_df = frame(
        spark,
        [(1, 2010, "lgvs", 100.0), (99, 2010, "lgvs", 5.0)],
        f"{key_schema}, measured_flow double",
    )
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        report_df = annual_flow.evaluate_accuracy(estimated_df, measured_df)
        assert "BroadcastHashJoin LeftSemi" in plan_of(report_df)
    assert_same_rows(
        report_df,
        [("lgvs", "grown", 1, 0.1, 0.1, 1.0), ("lgvs", None, 1, None, None, None)],
    )
