"""Tests for column expressions against plain Python, using all short strings over a few edge-case characters."""

from __future__ import annotations

import csv
import re
from datetime import date, datetime
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F

from starmart.functions import csv_lines, numbers, times
from starmart.plans.warehouse import keys
from starmart.sources.weather import TEXT_FIELDS, with_pieces
from tests.comparison import collect_rows
from tests.samples import frame

TEXT = "line_text"


def generate_strings(tokens, max_tokens):
    return sorted(
        {
            "".join(sequence)
            for length in range(max_tokens + 1)
            for sequence in product(tokens, repeat=length)
        }
    )


def texts(spark, values):
    return frame(spark, [(value,) for value in values], f"{TEXT} string")


def evaluate_expression(spark, values, expression):
    return dict(
        collect_rows(texts(spark, values).select(TEXT, expression(F.col(TEXT))))
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_number_parsers_accept_only_valid_formats(spark, settings, ansi):
    values = [
        *generate_strings("019 -+.e\t\x7f٣", 4),
        "999999999",
        "0999999999",
        "1000000000",
        "9" * 30,
        "1.123456789",
    ]
    text_col = F.col(TEXT)
    parse_exprs = [
        numbers.vehicle_count(text_col),
        numbers.parse_integer_part(text_col),
        numbers.parse_fraction_limb(text_col),
    ]
    with settings({"spark.sql.ansi.enabled": ansi}):
        parsed_rows = collect_rows(texts(spark, values).select(text_col, *parse_exprs))
    for value, count, integer_part, fraction in parsed_rows:
        assert count == (
            int(value) if re.fullmatch(" *[0-9]{1,9} *", value) else None
        ), repr(value)
        if re.fullmatch(r" *-?[0-9]{1,9}(\.[0-9]+)? *", value):
            assert integer_part + Decimal(fraction or 0) / 10**9 == Decimal(
                value
            ), repr(value)
        else:
            assert (integer_part, fraction) == (None, None), repr(value)


def test_fractions_are_summed_exactly_before_truncation(spark):
    groups = {
        "tenths": ["0.1"] * 10,
        "negative": ["-1.5", "0.6"],
        "whole": ["2", "n/a"],
        "nothing": ["n/a"],
    }
    terms_df = frame(
        spark,
        [(name, text) for name in groups for text in groups[name]],
        "name string, term string",
    )
    integer_sum = F.sum(numbers.parse_integer_part(F.col("term")))
    fraction_sum = F.sum(numbers.parse_fraction_limb(F.col("term")))
    sums_df = terms_df.groupBy("name").agg(
        F.array(
            *[
                numbers.scale_and_truncate(integer_sum, fraction_sum, factor)
                for factor in (1, 3)
            ]
        )
    )
    assert dict(collect_rows(sums_df)) == {
        "tenths": [1, 3],
        "negative": [0, -2],
        "whole": [2, 6],
        "nothing": [None, None],
    }


def test_date_parsers_accept_only_valid_dates_from_1900_to_2099(spark):
    iso_cases = {"2012-02-29 junk": date(2012, 2, 29), "1900-01-01": date(1900, 1, 1)}
    iso_cases |= dict.fromkeys(
        [
            "2011-02-29",
            "2100-01-01",
            "2006-4-10 0",
            "10/04/2006",
            " 2006-04-10",
            "",
            None,
        ]
    )
    day_first_cases = {"29/02/2012": date(2012, 2, 29)} | dict.fromkeys(
        ["29/02/2011", "1/02/2012", "29/02/2012 ", None]
    )
    assert evaluate_expression(spark, iso_cases, times.leading_iso_date) == iso_cases
    assert (
        evaluate_expression(spark, day_first_cases, times.day_first_date)
        == day_first_cases
    )


def test_timestamp_id_preserves_original_hour_digits(spark):
    expected = {
        "7": 200604107,
        "07": 2006041007,
        "99": 2006041099,
        "8h": None,
        "007": None,
        None: None,
    }
    assert (
        evaluate_expression(
            spark, expected, lambda hour: keys.timestamp_id(F.lit("2006-04-10"), hour)
        )
        == expected
    )


def test_midpoint_day_start_returns_midnight_halfway_between_dates(spark):
    # The session time zone skips midnight on 16 October 2011 (DST transition).
    expected = {
        f"2011-10-{end_day} 00:01": datetime(2011, 10, mid_day)
        for end_day, mid_day in {15: 15, 16: 15, 18: 16}.items()
    }
    start = F.lit("2011-10-15 23:59").cast("timestamp_ntz")
    midpoints = evaluate_expression(
        spark,
        expected,
        lambda end: times.midpoint_day_start(start, end.cast("timestamp_ntz")),
    )
    assert midpoints == expected


def test_parsing_well_formed_lines_matches_csv_module(spark):
    field_pattern = '(?:"(?:[^"]|"")*"|[^",]*)'
    text_col = F.col(TEXT)
    parsed_df = texts(spark, generate_strings('a,"', 7)).select(
        text_col,
        csv_lines.is_well_quoted(text_col),
        csv_lines.field_count(text_col),
        csv_lines.fields(text_col),
    )
    for line, is_valid, field_count, fields in collect_rows(parsed_df):
        assert is_valid == bool(
            re.fullmatch(f"{field_pattern}(?:,{field_pattern})*", line)
        ), line
        if is_valid and line:
            assert fields == next(csv.reader([line])) and field_count == len(
                fields
            ), line


def test_weather_fields_are_extracted_between_first_and_last_delimiters(spark):
    def extract_between(line, prefix, suffix):
        start, end = line.find(prefix), line.rfind(suffix)
        return (
            line[start + len(prefix) : end] if 0 <= start <= end - len(prefix) else None
        )

    delimiters = [("of ", " on"), (" on ", " at"), ("at ", " the"), ("reported: ", "")]
    lines_df = texts(
        spark, generate_strings(["of ", " on", " at", " ", "the", "reported: ", "é"], 5)
    )
    for line, *fields in collect_rows(with_pieces(lines_df).select(TEXT, *TEXT_FIELDS)):
        assert fields == [extract_between(line, *pair) for pair in delimiters], line
