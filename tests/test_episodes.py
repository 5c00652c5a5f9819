"""Tests that incremental episode updates match a full recompute and rewrite only affected partitions."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from starmart.storage.table import BY_MONTH, BY_YEAR, IdempotencyKey, Table
from starmart.streaming.episodes import add_to_episodes
from tests.comparison import assert_same_rows
from tests.samples import frame

MAX_GAP = timedelta(hours=6)


def add(table, reports):
    reports_df = frame(
        table.spark, reports, "authority_code string, reported_at timestamp_ntz"
    )
    add_to_episodes(
        table,
        reports_df,
        MAX_GAP // timedelta(minutes=1),
        IdempotencyKey("test", table.version()),
    )
    return table.read().drop(*BY_MONTH)


def compute_expected_episodes(reports):
    episodes = []
    for code, reported_at in sorted(reports):
        if (
            episodes
            and episodes[-1][0] == code
            and reported_at - episodes[-1][2] <= MAX_GAP
        ):
            episodes[-1] = (code, episodes[-1][1], reported_at, episodes[-1][3] + 1)
        else:
            episodes.append((code, reported_at, reported_at, 1))
    return episodes


@pytest.mark.parametrize("layout", [BY_MONTH, BY_YEAR])
def test_out_of_order_batches_match_full_recompute(spark, tmp_path, layout):
    rng = random.Random(7)
    boundaries = [
        datetime(2006, 12, 1),
        datetime(2007, 1, 1),
        datetime(2007, 2, 1),
        datetime(2007, 10, 14),
    ]
    reports = [
        (
            rng.choice("ABC"),
            rng.choice(boundaries) + timedelta(hours=rng.randint(-48, 48)),
        )
        for _ in range(300)
    ]
    table = Table(spark, str(tmp_path), layout)
    for batch in ([], reports[:100], reports[100:200], [], reports[200:]):
        episodes_df = add(table, batch)
    assert_same_rows(episodes_df, compute_expected_episodes(reports))


def test_report_merges_into_episode_started_months_earlier(spark, tmp_path):
    winter_reports = [
        ("A", datetime(2006, 11, 20) + step * MAX_GAP) for step in range(480)
    ]
    table = Table(spark, str(tmp_path), BY_MONTH)
    add(table, winter_reports)
    assert_same_rows(
        add(table, [("A", datetime(2007, 1, 15, 1))]),
        [("A", winter_reports[0][1], winter_reports[-1][1], 481)],
    )


def test_extending_episode_rewrites_only_its_partition(spark, tmp_path):
    initial_reports = [
        (code, datetime(2006, month, day))
        for code in "AB"
        for month in range(1, 13)
        for day in (5, 20)
    ]
    late_reports = [("A", datetime(2006, 3, 5, 6)), ("B", datetime(2006, 8, 12))]
    table = Table(spark, str(tmp_path), BY_MONTH)
    add(table, initial_reports)
    assert_same_rows(
        add(table, late_reports),
        compute_expected_episodes(initial_reports + late_reports),
    )
    assert [folder.partition("/year=")[2] for folder in table.unused_folders()] == [
        "2006/month=3"
    ]
