"""Test each query against its reference SQL and check its plan for unscalable operators."""

from __future__ import annotations

import re
from functools import partial

import pytest

from starmart import catalog
from starmart.operators.joins import BROADCAST_LIMIT_SETTING
from starmart.session import run_concurrently
from tests.comparison import assert_matches_sql, collect_rows

QUERIES = catalog.get_all_queries()
WITH_SQL = [name for name in QUERIES if catalog.has_sql(name)]

UNSCALABLE_OPERATORS = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
)


@pytest.fixture(scope="module")
def outcomes():
    return {}


@pytest.fixture
def answer(spark, request, outcomes):
    """Return a getter for this case's DataFrame and collected rows. All selected cases of a test run concurrently."""

    def run_query(data_dir, name):
        result_df = QUERIES[name](spark, data_dir)
        return result_df, collect_rows(result_df)

    def get_result(data_dir):
        test_fn = request.function
        if test_fn not in outcomes:
            names = [
                item.callspec.params["name"]
                for item in request.session.items
                if item.function is test_fn
            ]
            outcomes[test_fn] = dict(
                zip(names, run_concurrently(spark, partial(run_query, data_dir), names))
            )
        return outcomes[test_fn][request.node.callspec.params["name"]].result()

    return get_result


@pytest.fixture
def scalable_writes(spark, monkeypatch):
    """Fail on any table or scratch write whose physical plan contains an unscalable operator."""
    dataframe_cls = type(spark.range(0))
    original_write = dataframe_cls.write.fget

    def write_with_plan_check(df):
        assert not UNSCALABLE_OPERATORS.search(
            df._jdf.queryExecution().sparkPlan().toString()
        )
        return original_write(df)

    monkeypatch.setattr(dataframe_cls, "write", property(write_with_plan_check))


@pytest.mark.usefixtures("scalable_writes")
@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_reference_sql_on_edge_case_data(answer, awkward_dir, plan_of, name):
    result_df, rows = answer(awkward_dir)
    assert_matches_sql(result_df, name, awkward_dir, rows)
    assert not UNSCALABLE_OPERATORS.search(plan_of(result_df))


@pytest.mark.thorough
@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_reference_sql_on_supplied_data(answer, supplied_dir, name):
    result_df, rows = answer(supplied_dir)
    assert_matches_sql(result_df, name, supplied_dir, rows)


@pytest.mark.thorough
@pytest.mark.parametrize("name", QUERIES)
def test_handles_empty_input(answer, empty_dir, name):
    result_df, rows = answer(empty_dir)
    if name in WITH_SQL:
        assert_matches_sql(result_df, name, empty_dir, rows)
    elif name == "replace_warehouse":
        assert [row[1:] for row in rows if row[0] != "dim_regions"] == [
            (0, 0, 0, 0)
        ] * 5
    else:
        assert rows == []


@pytest.mark.parametrize(
    "name",
    [
        "load_fact",
        "weather_periods",
        "match_weather_by_period",
        "read_count_files",
        "flow_outliers",
    ],
)
def test_matches_reference_sql_with_broadcast_disabled(
    answer, awkward_dir, settings, plan_of, name
):
    with settings(
        {BROADCAST_LIMIT_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        result_df, rows = answer(awkward_dir)
    assert_matches_sql(result_df, name, awkward_dir, rows)
    assert "BroadcastExchange" not in plan_of(result_df)


@pytest.mark.thorough
@pytest.mark.parametrize("name", WITH_SQL)
def test_does_not_depend_on_session_settings(answer, awkward_dir, settings, name):
    conf_overrides = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.ansi.enabled": "false",
        "spark.sql.caseSensitive": "true",
        "spark.sql.shuffle.partitions": "13",
    }
    with settings(conf_overrides):
        result_df, rows = answer(awkward_dir)
    assert_matches_sql(result_df, name, awkward_dir, rows)


@pytest.mark.parametrize(
    "name", ["authority_weather_timeline", "busiest_authority_hours"]
)
def test_ranked_results_are_sorted_by_rank(spark, awkward_dir, name):
    ranks = [row[0] for row in QUERIES[name](spark, awkward_dir).collect()]
    assert len(ranks) >= 100
    assert ranks == list(range(1, len(ranks) + 1))


def test_scan_uses_column_pruning_and_predicate_pushdown(spark, awkward_dir, plan_of):
    plan = plan_of(QUERIES["rolling_authority_flow"](spark, awkward_dir))
    assert (
        "ReadSchema: struct<count_date:string,local_authoirty_ons_code:string,all_motor_vehicles:string>"
        in plan
    )
    assert re.search(r"PushedFilters: .*IsNotNull\(count_date\)", plan)


def test_every_query_has_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
