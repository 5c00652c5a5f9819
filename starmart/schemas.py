"""Column names and explicit schemas for the raw inputs."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

MOTOR_CLASSES = (
    "two_wheeled_motor_vehicles",
    "cars_and_taxis",
    "buses_and_coaches",
    "lgvs",
    "all_hgvs",
)
VEHICLE_CLASSES = ("pedal_cycles", *MOTOR_CLASSES)
MEASURES = (*VEHICLE_CLASSES, "all_motor_vehicles")

# Maps each measure to its sum column in the fact tables.
SUM_COLUMNS = {measure: f"sum_{measure}" for measure in MEASURES} | {
    "all_hgvs": "sum_hgvs"
}

# The authority code column name is misspelt in the count files.
CODE_COLUMN = "local_authority_ons_code"
MISSPELT_CODE_COLUMN = "local_authoirty_ons_code"

COUNT_TEXT_COLUMNS = (
    "direction_of_travel",
    "count_date",
    "hour",
    MISSPELT_CODE_COLUMN,
    "road_name",
    "road_category",
    "road_type",
    *MEASURES,
)
COUNT_FILE_COLUMNS = ("count_point_id", *COUNT_TEXT_COLUMNS)

# Direction-of-travel codes and their labels.
DIRECTIONS = {
    "N": "north",
    "S": "south",
    "E": "east",
    "W": "west",
    "C": "combined",
    "J": "junction",
}

# The hours of a standard survey day.
SURVEY_HOURS = range(7, 19)

# Allowed lateness: a count delivered more than this many days after its count date is late.
OPEN_DAYS = 60


def _string_fields(*names: str) -> list[StructField]:
    return [StructField(name, StringType()) for name in names]


_DELIVERED_ON = StructField("delivered_on", DateType())

TRAFFIC_COUNTS = StructType(
    [
        StructField("count_point_id", LongType()),
        *_string_fields(*COUNT_TEXT_COLUMNS),
        _DELIVERED_ON,
    ]
)
WEATHER_LINES = StructType(
    [StructField("line_id", LongType()), *_string_fields("line_text"), _DELIVERED_ON]
)
LANDING_LINES = StructType(
    [
        *_string_fields("file_name"),
        StructField("line_no", LongType()),
        *_string_fields("line_text"),
    ]
)
LOCAL_AUTHORITIES = StructType(
    _string_fields(
        "local_authority_id", "local_authority_name", CODE_COLUMN, "region_ons_code"
    )
)
TRAFFIC_REGIONS = StructType(
    _string_fields("region_id", "region_name", "region_ons_code")
)
COUNTER_HOURS = StructType(
    [
        StructField("count_point_id", LongType()),
        StructField("count_date", DateType()),
        *(StructField(name, IntegerType()) for name in ("hour", *MEASURES)),
    ]
)
