"""Tests for validation, repair and delivery audits on small datasets with hand-computed results."""

from __future__ import annotations

from datetime import date, datetime

from starmart.operators.routing import accepted, quarantined, get_routed_table
from starmart.plans.quality import queries
from starmart.plans.weather.queries import weather_coverage_by_authority
from tests.comparison import assert_same_rows
from tests.samples import count, lines, make_weather_line, write_archive

DEFAULT_DELIVERY_DATE = date(2006, 5, 10)


def test_validation_routes_rows_to_accepted_and_quarantined_outputs(spark, tmp_path):
    invalid_row = count(hour="8h", code="Z9")
    raw_lines = [
        make_weather_line("A1", "2006-04-10 07:30", "Fog"),
        make_weather_line("Z9", "2006-04-10 07:30", "Fog"),
        " ",
    ]
    archive_dir = write_archive(
        tmp_path / "archive",
        [count(direction=" n"), invalid_row, invalid_row],
        lines(raw_lines),
    )
    queries.validate_counts(spark, archive_dir, f"{tmp_path}/counts")
    queries.validate_weather_lines(spark, archive_dir, f"{tmp_path}/lines")
    counts_df, reports_df = (
        get_routed_table(spark, f"{tmp_path}/{name}").read()
        for name in ("counts", "lines")
    )
    dimension_values = (
        1,
        " n",
        "N",
        date(2006, 4, 10),
        7,
        "A1",
        "Route 1",
        "PA",
        "Major",
    )
    assert_same_rows(
        accepted(counts_df),
        [
            (
                *dimension_values,
                1,
                2,
                80,
                3,
                10,
                5,
                100,
                DEFAULT_DELIVERY_DATE,
                "R1",
                "Brenmarch",
            )
        ],
    )
    assert_same_rows(quarantined(counts_df), [(*invalid_row, "hour,region")] * 2)
    valid_reports_df = accepted(reports_df).select(
        "line_id", "authority_code", "reported_at", "condition"
    )
    assert_same_rows(valid_reports_df, [(1, "A1", datetime(2006, 4, 10, 7, 30), "Fog")])
    assert_same_rows(
        quarantined(reports_df),
        [(2, "unknown_authority", raw_lines[1]), (3, "blank", " ")],
    )


def test_repair_releases_repairable_rows_once_and_leaves_others_unchanged(
    spark, tmp_path
):
    repairable = [
        count(point=1, code=" a1", day="10/04/2006", hour="7h"),
        count(point=2, cars_and_taxis=" 1,204", flow="1224.00"),
        count(point=3, cars_and_taxis="n/a", lgvs="10.0"),
        count(point=4, flow=None),
    ]
    unrepairable = {
        count(point=5, hour="7h", flow="12", cars_and_taxis="?"): "measure",
        count(point=6, flow="1,00", cars_and_taxis="80.5"): "measure",
        count(point=7, code="x1", hour="24h", pedal_cycles=""): "hour,region,measure",
    }
    archive_dir = write_archive(
        tmp_path / "archive", [count(point=0), *repairable, *unrepairable]
    )
    location = f"{tmp_path}/table"
    report_df = queries.repair_quarantined_counts(spark, archive_dir, location)
    counted_at = datetime(2006, 4, 10, 7)
    assert_same_rows(
        report_df.select(
            "count_point_id",
            *report_df.columns[3:5],
            "cars_and_taxis",
            *report_df.columns[-3:],
        ),
        [
            (1, "A1", counted_at, 80, 100, "date,hour,region", "ok"),
            (2, "A1", counted_at, 1204, 1224, "measure", "ok"),
            (3, "A1", counted_at, 80, 100, "measure", "ok"),
            (4, "A1", counted_at, 80, 100, "measure", "ok"),
            (5, "A1", counted_at, None, 12, "hour,measure", "measure"),
            (6, "A1", counted_at, None, None, "measure", "measure"),
            (7, "x1", None, 80, 100, "hour,region,measure", "hour,region,measure"),
        ],
    )
    assert queries.repair_quarantined_counts(spark, archive_dir, location).count() == 3
    stored_df = get_routed_table(spark, location).read()
    assert_same_rows(
        accepted(stored_df).select("count_point_id"), [(point,) for point in range(5)]
    )
    assert_same_rows(
        quarantined(stored_df), [(*row, reason) for row, reason in unrepairable.items()]
    )


def test_late_rows_and_corrections_are_counted_per_month_and_delivery(spark, tmp_path):
    day_60 = date(2006, 6, 9)
    day_61 = date(2006, 6, 10)
    rows = [
        count(),
        count(hour=8),
        count(delivered_on=day_60),
        count(flow=90, delivered_on=day_61),
    ]
    archive_dir = write_archive(tmp_path, rows)
    assert_same_rows(
        queries.late_deliveries_by_month(spark, archive_dir),
        [(date(2006, 4, 1), 4, 1, day_61, 30, 61)],
    )
    expected = [
        (DEFAULT_DELIVERY_DATE, 2, 0, 0, 0),
        (day_60, 0, 1, 0, 0),
        (day_61, 0, 0, 1, -10),
    ]
    assert_same_rows(queries.corrections_by_delivery(spark, archive_dir), expected)


def test_weather_coverage_uses_only_periods_of_same_authority(spark, tmp_path):
    reports = lines(
        [
            make_weather_line("A1", "2006-04-10 08:00", "Fog"),
            make_weather_line("A1", "2006-04-14 08:00", "Fog"),
        ]
    )
    archive_dir = write_archive(
        tmp_path, [count(hour=7), count(hour=8), count(hour=8, code="A2")], reports
    )
    assert_same_rows(
        weather_coverage_by_authority(spark, archive_dir),
        [("A1", 2006, 2, 1, 0.5), ("A2", 2006, 1, 0, 0.0)],
    )
