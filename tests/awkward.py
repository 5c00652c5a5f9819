"""Seeded random test data with a high rate of edge cases. The corrupted text is synthetic."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from random import Random

from starmart.schemas import (
    CODE_COLUMN,
    COUNT_FILE_COLUMNS,
    MEASURES,
    MISSPELT_CODE_COLUMN,
)
from tests.samples import count, make_weather_line

# Covers the months used by the views, DST transitions, a leap day, and both sides of the holdout year boundary.
_DAYS = [
    date.fromisoformat(start) + timedelta(days=offset)
    for start in (
        "2006-04-09",
        "2011-10-15",
        "2012-02-27",
        "2012-10-20",
        "2013-12-30",
        "2014-06-01",
    )
    for offset in (0, 1, 2, 5)
]
_CODES = ["A1"] * 6 + ["A2", "A2", "B1", "B1", "B2", "X1", "X2", "X3", "Z9"]
_ROADS = [("PA", "Major")] * 4 + [
    ("MB", "Minor"),
    ("MB", "Minor"),
    ("MB", "Major"),
    ("TM", "Major"),
    ("MCU", "Minor"),
]
_CONDITIONS = [
    "Dry calm",
    "Dry calm",
    "Rain calm",
    "Rain windy",
    "Snow calm",
    "Fog",
    "Not observed",
]

_EDGE_CASE_MEASURES = [
    *(
        None,
        "",
        " ",
        "n/a",
        "-1",
        "-0.5",
        "12.5",
        "0.1",
        "12.",
        ".5",
        "1,204",
        "+5",
        "1e3",
        "5\t",
        "7\n",
        "٣",
    ),
    *(" 12 ", "007", "0", "999999999", "1000000000"),
]
_EDGE_CASE_VALUES = {
    "point": [None, -1, 2**63 - 1],
    "direction": [None, "", "n", "e", " s ", "N ", "NE", "ſ", "c", "\tN"],
    "day": [
        *(
            None,
            "",
            "2006-02-30",
            "10/04/2006",
            "2006-4-10 00:00",
            " 2006-04-10",
            "1899-12-31",
            "2100-01-01",
        ),
        *("2006-04-10", "2006-04-10junk", "2012-02-29T10", "２００６-04-10"),
    ],
    "hour": [
        None,
        "",
        "07",
        "00",
        "0",
        "23",
        "24",
        "99",
        "8h",
        " 7",
        "-1",
        "007",
        "7\n",
    ],
    "code": [None, "", "a1", "A1 "],
    "road_name": [
        None,
        "",
        "route 1",
        'The "Old", Way',
        "Rhôs\\",
        "two\nlines",
        "car\rriage",
        "#1",
        "x" * 2000,
        "🚗",
    ],
    "road_category": [None, "", "pa", "MX", "PA "],
    "road_type": [None, "", "major"],
    **dict.fromkeys(MEASURES, _EDGE_CASE_MEASURES),
}


def counts(min_rows: int = 4000) -> list[tuple]:
    """Generate count rows with duplicates and corrections, skewed so that a third belong to one count point."""
    rng = Random(1)
    rows = []
    while len(rows) < min_rows:
        point_id = rng.choice([1] * 3 + [2, 3, 4, 5, 6, 7])
        point_rng = Random(point_id if rng.random() < 0.7 else rng.random())
        day, (category, road_type) = rng.choice(_DAYS), point_rng.choice(_ROADS)
        row = {
            "point": point_id,
            "direction": rng.choice("NNNSSSEWCJ"),
            "day": f"{day} 00:00:00",
            "hour": rng.choice([0, *range(7, 19)]),
            "code": point_rng.choice(_CODES),
            "road_name": f"Route {point_rng.randrange(3)}",
            "road_category": category,
            "road_type": road_type,
            **{measure: rng.randrange(10 * point_id) for measure in MEASURES},
        }
        row |= {
            name: rng.choice(values)
            for name, values in _EDGE_CASE_VALUES.items()
            if rng.random() < 0.06
        }
        for _ in range(rng.choice([1, 1, 1, 2, 3])):
            correction = (
                {"all_motor_vehicles": rng.randrange(50)} if rng.random() < 0.2 else {}
            )
            delay = timedelta(days=rng.choice([-3, 20, 20, 60, 61, 900, 3000]))
            rows.append(count(**row | correction, delivered_on=day + delay))
    return rows


def weather_lines(min_rows: int = 700) -> list[tuple]:
    """Generate weather rows with shuffled IDs, tied timestamps, reporting gaps and every kind of malformed line."""
    rng = Random(2)
    edge_case_conditions = [
        "",
        " ",
        "fog",
        "FOG ",
        " Rain",
        "ſnow",
        "No value",
        "Brûme",
        "￮",
        "🌧",
        "Fog on the hill at",
    ]
    corruptions = [
        lambda line: line[: rng.randrange(len(line))],
        lambda line: line.replace(":", "h", 1),
        lambda line: line.replace(" at ", " at 7", 1),
        lambda line: line.replace("/", "/1", 1),
        lambda line: line.replace(
            "Roadside mast", rng.choice(["Flat roof", "Mast on top", "Mât"])
        ),
        lambda line: line + " of on at the reported: " * 400,
    ]
    lines = [
        *(
            "",
            "   ",
            "\t",
            "# comment",
            "of on at the reported: ",
            "of  on  at  the reported: x",
        ),
        "Mast of A1 on 30/02/2006 at 07:00 the sensor reported: Fog",
        "Mast of A1 on 10/04/2006 at 24:00 the sensor reported: Fog",
        make_weather_line("B3", "2006-04-10 07:00", "Fog"),
    ]
    while len(lines) < min_rows:
        offset = timedelta(
            hours=rng.choice([0, 1, 7, 7, 13, 17, 19, 23]),
            minutes=rng.choice([0, 0, 1, 59]),
        )
        reported_at = datetime.fromordinal(rng.choice(_DAYS).toordinal()) + offset
        condition = rng.choice(
            _CONDITIONS if rng.random() < 0.85 else edge_case_conditions
        )
        line = make_weather_line(
            rng.choice([*_CODES, "a1", "", "A 1"]), reported_at, condition
        )
        lines += [
            rng.choice(corruptions)(line) if rng.random() < 0.15 else line
        ] * rng.choice([1, 1, 1, 2])
    line_ids = rng.sample(range(-50, 10 * min_rows), len(lines))
    delivery_dates = [date(2013, 12, 31), date(2013, 12, 31), date(2014, 1, 1)]
    return [
        (line_id, line, rng.choice(delivery_dates))
        for line_id, line in zip(line_ids, lines)
    ]


def make_landing_files() -> dict[str, list[str]]:
    """Return the lines of valid and malformed count files, keyed by file name."""
    header = ",".join(COUNT_FILE_COLUMNS)
    row_template = "1,N,2006-04-10 00:00:00,7,A1,{},PA,Major,1,2,80,3,10,5,100"
    road_names = [
        "Route 1",
        '"Hill, Upper"',
        '"The ""Old"" Way"',
        '""',
        '""""',
        " padded ",
        '"open',
        'a"b',
        '"a"b',
        '"a" ',
    ]
    body = [
        *map(row_template.format, road_names),
        row_template.format('"' + 'x""' * 20_000 + '"'),
        "",
        " ",
        "1,N",
        ",",
        header,
    ]
    body += [
        row_template.format("Route 1"),
        row_template.format("Route 1") + ",",
        row_template.format("a,b,c"),
    ]
    return {
        "mainData_plain.csv": [header, *body],
        "mainData.csv": ["﻿" + header, *body[:3]],
        "mainData_quoted.csv": ['"' + header.replace(",", '","') + '"', *body[:3]],
        "mainData_respelt.csv": [
            header.replace(MISSPELT_CODE_COLUMN, CODE_COLUMN),
            *body[:3],
        ],
        "mainData_only_header.csv": [header],
        "mainData_reordered.csv": [",".join(reversed(COUNT_FILE_COLUMNS)), *body],
        "mainData_headless.csv": body,
        "mainData_blank_first.csv": ["", header, body[0]],
        "mainData_long_header.csv": [header + ",", body[0]],
        "mainData_1.csv.tmp": [header, *body],
        "maindata_2.csv": [header, body[0]],
    }


def counter_hours() -> list[tuple]:
    """Generate hourly readings around leap year boundaries, with ties, duplicates, sensor failures and a closed road."""
    rng = Random(4)
    days = [
        date(2011, 12, 31),
        date(2012, 1, 1),
        date(2012, 2, 29),
        date(2012, 12, 31),
        date(2013, 6, 1),
        None,
    ]
    rows = []
    for _ in range(2000):
        point_id = rng.choice([1, 2, 3, None])
        flow = 0 if point_id == 3 else rng.choice([None, -1, 0, 5, 5, 7, 2**31 - 1])
        rows.append(
            (
                point_id,
                rng.choice(days),
                rng.choice([None, -1, *range(25)]),
                *[1] * 6,
                flow,
            )
        )
    return rows
