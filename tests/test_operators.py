"""Test the skew-safe operators against naive Python reference implementations."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime, timedelta
from itertools import groupby, pairwise
from random import Random
from statistics import median

import pytest
from pyspark.sql import functions as F

from starmart.operators import frequencies, joins
from starmart.operators.merge import append_new_rows, make_reducer, merge
from starmart.operators.ordering import aggregate_runs, add_row_number
from starmart.operators.pivot import cross_tab
from starmart.plans.weather.periods import compute_report_periods
from starmart.storage.table import BY_YEAR, IdempotencyKey, Table
from tests.comparison import assert_same_rows, get_input_files, collect_rows
from tests.samples import frame, make_reports_df

START = datetime(2011, 9, 1)


def random_timestamps(rng, size, days=120):
    return [START + timedelta(hours=6 * rng.randrange(4 * days)) for _ in range(size)]


def test_row_numbers_are_consecutive_across_partitions(spark, settings):
    values = Random(1).sample(range(-5000, 5000), 500)
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = add_row_number(
            frame(spark, [(value,) for value in [*values, None]], "value int"),
            ["value"],
            "number",
        )
    assert_same_rows(
        numbered_df,
        [(value, number) for number, value in enumerate([None, *sorted(values)], 1)],
    )


def test_runs_span_block_boundaries(spark):
    rng = Random(2)
    series = {
        "steady": "a" * 40,
        "changing": "".join(rng.choice("ab") * rng.randrange(9) for _ in range(30)),
    }
    rows = [
        (key, step, value, 1)
        for key, values in series.items()
        for step, value in enumerate(values)
    ]
    df = frame(spark, rows, "key string, step int, value string, size int")
    runs_df = aggregate_runs(
        df, "key", F.floor(F.col("step") / 3), ["step"], "value", {"size": F.sum}
    )
    expected = [
        (key, run_number, value, len(list(run)))
        for key, values in series.items()
        for run_number, (value, run) in enumerate(groupby(values), 1)
    ]
    assert_same_rows(runs_df, expected)


def test_percentiles_medians_and_modes_are_exact(spark):
    rng = Random(3)
    groups = {
        "wide": [rng.randrange(10**9) for _ in range(200)],
        None: rng.choices(range(4), k=51),
        "one": [7],
    }
    df = frame(
        spark,
        [(key, value) for key in groups for value in groups[key]],
        "key string, value bigint",
    )

    def percentile(values, percent):
        return sorted(values)[math.ceil(len(values) * percent / 100) - 1]

    assert_same_rows(
        frequencies.nearest_rank_percentiles(
            df, ["key"], "value", {"p50": 50, "p99": 99}
        ),
        [
            (key, len(values), percentile(values, 50), percentile(values, 99))
            for key, values in groups.items()
        ],
    )
    medians_df = frequencies.with_median(
        frequencies.histogram(df, "key", "value"), ["key"], "value", "median"
    )
    assert dict(collect_rows(medians_df.select("key", "median"))) == {
        key: median(values) for key, values in groups.items()
    }
    modes = {
        key: Counter(sorted(values)).most_common(1)[0][0]
        for key, values in groups.items()
    }
    assert (
        dict(collect_rows(frequencies.most_frequent(df, ["key"], ["value"]))) == modes
    )


def test_report_periods_split_at_midpoints_of_adjacent_reports(spark):
    rng = Random(4)
    timestamps = [*random_timestamps(rng, 150, days=10), *random_timestamps(rng, 30)]
    reports = [("A1", ts, rng.choice(["Fog", "Rain"])) for ts in timestamps]
    sorted_reports = sorted(
        (ts, condition, line_id)
        for line_id, (_, ts, condition) in enumerate(reports, 1)
    )
    days = [ts.toordinal() for ts, *_ in sorted_reports]
    bounds = [
        sorted_reports[0][0],
        *(datetime.fromordinal(sum(pair) // 2) for pair in pairwise(days)),
        sorted_reports[-1][0],
    ]
    assert_same_rows(
        compute_report_periods(make_reports_df(spark, reports)).select(
            "line_id", "from_date", "to_date"
        ),
        [
            (report[2], *period)
            for report, period in zip(sorted_reports, pairwise(bounds))
        ],
    )


def test_range_join_matches_covering_period(spark):
    rng = Random(5)
    periods = [
        ("a", *period) for period in pairwise(sorted(random_timestamps(rng, 9)))
    ][::2]
    rows = [
        (key, ts)
        for key in ("a", "b", None)
        for ts in [*random_timestamps(rng, 60), *periods[0][1:]]
    ]
    joined_df = joins.join_covering_period(
        frame(spark, rows, "key string, moment timestamp_ntz"),
        frame(
            spark, periods, "key string, from_date timestamp_ntz, to_date timestamp_ntz"
        ),
        "key",
        "moment",
    )

    def find_covering_period(key, ts):
        return next(
            (
                (start, end)
                for period_key, start, end in periods
                if period_key == key and start <= ts < end
            ),
            (None, None),
        )

    assert_same_rows(joined_df, [(*row, *find_covering_period(*row)) for row in rows])


def test_asof_join_matches_latest_event_within_tolerance(spark):
    rng = Random(6)
    events = sorted(set(random_timestamps(rng, 100)))
    rows = [
        (key, START + timedelta(hours=6 * step)) for key in "ab" for step in range(480)
    ]
    joined_df = joins.join_latest_event(
        frame(spark, rows, "key string, moment timestamp_ntz"),
        frame(
            spark,
            [("a", event_ts) for event_ts in events],
            "key string, happened timestamp_ntz",
        ),
        "key",
        "moment",
        "happened",
        within_minutes=24 * 60,
    )

    def find_latest_event(key, ts):
        return max(
            (
                event_ts
                for event_ts in events
                if key == "a" and ts - timedelta(days=1) <= event_ts <= ts
            ),
            default=None,
        )

    assert_same_rows(joined_df, [(*row, find_latest_event(*row)) for row in rows])


@pytest.mark.parametrize("width, is_broadcast", [(10, True), (10_000, False)])
def test_lookup_broadcast_depends_on_uncompressed_size(
    spark, settings, plan_of, width, is_broadcast
):
    lookup_df = spark.range(100).withColumn("text", F.repeat(F.lit("x"), width))
    with settings(
        {
            joins.BROADCAST_LIMIT_SETTING: "500000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    ):
        plan = plan_of(
            spark.range(1000).join(joins.materialize_lookup(lookup_df, "test"), "id")
        )
    assert ("BroadcastHashJoin" in plan) == is_broadcast


def test_skew_join_splits_hot_key_when_lookup_is_too_large_to_broadcast(
    spark, settings, plan_of
):
    skew_join_conf = {
        joins.BROADCAST_LIMIT_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    df = spark.range(100_000, numPartitions=8).withColumn(
        "key", F.greatest(F.col("id") - 90_000, F.lit(0))
    )
    with settings(skew_join_conf):
        joined_df = df.join(
            joins.materialize_lookup(df.groupBy("key").count(), "test"), "key"
        ).agg(F.sum("id"), F.max("count"))
        assert joined_df.collect()[0][1] == 90_001
        assert "skew=true" in plan_of(joined_df)


def test_cross_tab_disambiguates_colliding_column_names(spark, tmp_path):
    column_by_label = {
        None: "none__null",
        "": "none__empty",
        " E": "e__padded__3",
        "E": "e__upper",
        "E ": "e__padded__5",
        "Fog": "fog",
        "a.b`c": "a_b_c",
        "e": "e__lower",
        "key": "key__lower",
    }
    totals = [("x", label, value) for value, label in enumerate(column_by_label, 1)] + [
        (None, "e", 10)
    ]
    df = frame(spark, totals, "key string, label string, value bigint")
    table = cross_tab(df, ["key"], "label", "value", sheet_width=5).store(str(tmp_path))
    wide_df = table.whole()
    assert wide_df.columns == ["key", *column_by_label.values()]
    wide_df.write.parquet(f"{tmp_path}/wide")
    assert [
        column.metadata["label"]
        for column in spark.read.parquet(f"{tmp_path}/wide").schema[1:]
    ] == list(column_by_label)
    assert_same_rows(
        wide_df, [("x", *range(1, 10)), (None, 0, 0, 0, 0, 0, 0, 0, 10, 0)]
    )
    assert_same_rows(table.cells("value").filter("value > 0"), totals)


def test_merge_is_idempotent_and_rewrites_only_affected_partitions(spark, tmp_path):
    table = Table(spark, str(tmp_path), BY_YEAR)
    sum_reducer = make_reducer(["key", "year"], {"value": F.sum})
    schema = "key string, year int, value bigint"
    merge(table, frame(spark, [("a", 2010, 1), (None, 2011, 2)], schema), sum_reducer)
    unaffected_files = get_input_files(table.read([(2010,)]))
    for _ in range(2):
        merge(
            table,
            frame(spark, [(None, 2011, 3), ("b", 2012, 4)], schema),
            sum_reducer,
            IdempotencyKey("feed"),
        )
    assert_same_rows(table.read(), [("a", 2010, 1), (None, 2011, 5), ("b", 2012, 4)])
    assert get_input_files(table.read([(2010,)])) == unaffected_files


def test_append_new_rows_skips_duplicates(spark, tmp_path):
    table = Table(spark, str(tmp_path), BY_YEAR)
    first_batch = [("a", None, 2010), (None, "x", 2011)]
    second_batch = [("a", None, 2010), ("a", "y", 2010), (None, "x", 2011)]
    for batch in (first_batch * 2, second_batch * 2):
        append_new_rows(
            table,
            frame(spark, batch, "key string, value string, year int"),
            look_under=["key"],
        )
    assert_same_rows(table.read(), second_batch)


def test_append_new_rows_writes_without_extra_shuffle(spark, tmp_path, written_plans):
    table = Table(spark, str(tmp_path), ("year", "month"))
    rows = [(f"key {i % 200}", i, 2010, i % 3) for i in range(600)]
    for batch in (rows[:400], rows[200:]):
        append_new_rows(
            table,
            frame(spark, batch * 2, "key string, value int, year int, month int"),
            look_under=["key"],
        )
    assert_same_rows(table.read(), rows)
    assert [
        plan.partition("Union")[0].count(" Exchange ")
        for plan in written_plans("value")
    ] == [1, 1]
    assert len(table.read().inputFiles()) == 6
