"""Builders for small test datasets. All places, codes and figures are fictional."""

from __future__ import annotations

import csv
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmart import schemas
from starmart.sources.archive import SCHEMAS
from starmart.sources.areas import build_area_hierarchy
from starmart.sources.weather import sound_reports

REGIONS = [
    ("1", "Brenmarch", "R1"),
    ("2", ' Lŵyn, "Upper" ', "R2"),
    ("3", "Unsettled", "R3"),
]
AUTHORITIES = [
    ("1", "Ashwick", "A1", "R1"),
    ("2", 'Birch, "Old" Town ', "A2", "R1"),
    ("11", None, "B1", "R2"),
    ("12", "Ashwick", "B2", "R2"),
    ("13", "", "B3", "R2"),
    ("20", "Lost Region", "X1", "R9"),
    ("21", "No Region", "X2", None),
    ("22", "Empty Region", "X3", ""),
]

_DEFAULT_COUNT = {
    "count_point_id": 1,
    "direction_of_travel": "N",
    "count_date": "2006-04-10 00:00:00",
    "hour": "7",
    schemas.MISSPELT_CODE_COLUMN: "A1",
    "road_name": "Route 1",
    "road_category": "PA",
    "road_type": "Major",
    "pedal_cycles": "1",
    "two_wheeled_motor_vehicles": "2",
    "cars_and_taxis": "80",
    "buses_and_coaches": "3",
    "lgvs": "10",
    "all_hgvs": "5",
    "all_motor_vehicles": "100",
    "delivered_on": date(2006, 5, 10),
}
_COLUMN_ALIASES = {
    "point": "count_point_id",
    "direction": "direction_of_travel",
    "day": "count_date",
    "code": schemas.MISSPELT_CODE_COLUMN,
    "flow": "all_motor_vehicles",
}


def count(**overrides) -> tuple:
    """Build a traffic count row from valid defaults and overrides, converting text column values to strings."""
    row = _DEFAULT_COUNT | {
        _COLUMN_ALIASES.get(name, name): value for name, value in overrides.items()
    }
    assert len(row) == len(_DEFAULT_COUNT), f"unknown column among {list(overrides)}"
    return tuple(
        (
            str(value)
            if name in schemas.COUNT_TEXT_COLUMNS and value is not None
            else value
        )
        for name, value in row.items()
    )


def make_weather_line(
    authority_code: str, reported_at: str | datetime, condition: str
) -> str:
    """Build a well-formed weather report line."""
    timestamp = datetime.fromisoformat(str(reported_at))
    return f"Roadside mast of {authority_code} on {timestamp:%d/%m/%Y} at {timestamp:%H:%M} the sensor reported: {condition}"


def lines(texts: Iterable[str], first_id: int = 1) -> list[tuple]:
    """Build weather table rows with sequential line IDs in input order."""
    return [
        (line_id, text, date(2006, 5, 1))
        for line_id, text in enumerate(texts, first_id)
    ]


def _to_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from rows and a StructType or DDL schema."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(rows, struct_type), struct_type)


def make_counts_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a traffic counts DataFrame from rows built by :func:`count`."""
    return frame(spark, rows, schemas.TRAFFIC_COUNTS)


def make_reports_df(
    spark: SparkSession, reports: Iterable[tuple], first_id: int = 1
) -> DataFrame:
    """Create a DataFrame of valid weather reports from (authority code, timestamp, condition) tuples."""
    texts = [make_weather_line(*report) for report in reports]
    return sound_reports(frame(spark, lines(texts, first_id), schemas.WEATHER_LINES))


def make_failing_df(df: DataFrame) -> DataFrame:
    """Return a DataFrame with the same schema whose tasks fail when it is evaluated."""
    return df.repartition(1).where(
        F.assert_true(F.rand() + F.spark_partition_id() > 2, "executor lost").isNull()
    )


def areas(spark: SparkSession) -> DataFrame:
    """Build the area hierarchy from :data:`AUTHORITIES` and :data:`REGIONS`."""
    authorities_df = frame(spark, AUTHORITIES, schemas.LOCAL_AUTHORITIES)
    return build_area_hierarchy(
        authorities_df, frame(spark, REGIONS, schemas.TRAFFIC_REGIONS)
    )


def write_archive(
    output_dir: Path,
    counts: Iterable[tuple] = (),
    weather: Iterable[tuple] = (),
    landing_files: Mapping[str, Sequence[str]] | None = None,
    counter_hours: Iterable[tuple] = (),
) -> str:
    """Write an archive of the given rows and lookup tables. Landing line numbers have gaps and do not start at 1."""
    landing_rows = [
        (name, 3 * i + 5, text)
        for name, texts in (landing_files or {}).items()
        for i, text in enumerate(texts)
    ]
    tables = {
        "traffic_counts": counts,
        "weather_lines": weather,
        "landing_lines": reversed(landing_rows),
        "local_authorities": AUTHORITIES,
        "traffic_regions": REGIONS,
        "counter_hours": counter_hours,
    }
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            _to_arrow_table(rows, SCHEMAS[name]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def write_csv(path: Path, header: Sequence[str], rows: Iterable[Sequence]) -> None:
    """Write a CSV file, truncating each row to the number of header columns."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([header, *(row[: len(header)] for row in rows)])


def write_source_folder(
    output_dir: Path,
    count_files: Sequence[Sequence[tuple]],
    weather: Sequence[str] | None,
) -> str:
    """Write source files without Spark. Pass ``weather=None`` to omit the weather file."""
    for file_index, rows in enumerate(count_files):
        write_csv(
            output_dir / f"mainData{file_index}.csv", schemas.COUNT_FILE_COLUMNS, rows
        )
    write_csv(
        output_dir / "authoritiesNorth.csv",
        schemas.LOCAL_AUTHORITIES.names,
        AUTHORITIES[3:],
    )
    write_csv(
        output_dir / "authoritiesSouth.csv",
        schemas.LOCAL_AUTHORITIES.names,
        AUTHORITIES[:3],
    )
    write_csv(output_dir / "regions.csv", schemas.TRAFFIC_REGIONS.names, REGIONS)
    if weather is not None:
        (output_dir / "weather.txt").write_text(
            "".join(f"{text}\n" for text in weather), encoding="utf-8"
        )
    return str(output_dir)
