"""Tests for landing file validation ahead of the loads, using real files."""

from __future__ import annotations

import pytest

from starmart.operators.routing import quarantined, get_routed_table
from starmart.plans.quality.landing import ValidatedSourceFolder
from starmart.sources.landing import read_landing_folder
from tests import awkward
from tests.comparison import assert_matches_sql, assert_same_rows


@pytest.fixture
def landing(tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    for name, lines in awkward.make_landing_files().items():
        (folder / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(folder)


def test_line_numbers_are_preserved_across_file_splits(spark, settings, tmp_path):
    lines = [
        (name, number, f"line {number}")
        for name in ("a b+c.csv", "d.csv")
        for number in range(1, 500)
    ]
    for name in {line[0] for line in lines}:
        (tmp_path / name).write_text(
            "\n".join(text for file_name, _, text in lines if file_name == name)
        )
    with settings({"spark.sql.files.maxPartitionBytes": "1000"}):
        assert_same_rows(read_landing_folder(spark, str(tmp_path)), lines)


def test_accepts_valid_records_and_quarantines_invalid_with_reason(
    spark, landing, awkward_dir, tmp_path
):
    validated_path = str(tmp_path / "checked")
    assert_matches_sql(
        ValidatedSourceFolder(spark, landing, checked_location=validated_path).counts(),
        "read_count_files",
        awkward_dir,
    )
    bad_headers = ["reordered", "headless", "blank_first", "long_header"]
    assert_same_rows(
        quarantined(get_routed_table(spark, validated_path).read())
        .select("file_name", "reason")
        .distinct(),
        [
            ("mainData_plain.csv", "broken_quoting"),
            *[(f"mainData_{name}.csv", "bad_header") for name in bad_headers],
        ],
    )
