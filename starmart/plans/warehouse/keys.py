"""Concatenated keys for the time and weather dimensions.

``timestamp_id`` is ``yyyyMMdd`` followed by the raw hour string, so ``7`` and ``07`` produce different
ids. ``weather_id`` is ``yyyyMMdd``, the first two characters of the time, and ``region_auth_id``. The
two are never joined directly; :func:`clock_hour` provides a common join key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.numbers import integer_divide
from starmart.functions.times import to_date_key, leading_iso_date

_HOUR_PATTERN = r"\A[0-9]{1,2}\z"
_MIN_TEN_DIGIT_ID = 10**9
_DAY_LENGTH = len("yyyyMMdd")
_SLOT_LENGTH = len("yyyyMMddHH")


def timestamp_id(date_text: Column, hour_text: Column) -> Column:
    """Build the time key. Null unless the date parses and the hour is one or two digits; 24 to 99 are accepted."""
    is_valid = leading_iso_date(date_text).isNotNull() & hour_text.rlike(_HOUR_PATTERN)
    digits = F.concat(F.replace(F.substring(date_text, 1, 10), F.lit("-")), hour_text)
    return F.when(is_valid, digits.try_cast("bigint"))


def extract_time_fields(time_id: Column) -> dict[str, Column]:
    """Extract ``year``, ``month``, ``day`` and ``hour`` from a ``timestamp_id``."""
    hour_key = extract_clock_hour(time_id)
    fields = {
        "year": integer_divide(hour_key, 10**6),
        "month": integer_divide(hour_key, 10**4) % 100,
        "day": integer_divide(hour_key, 100) % 100,
        "hour": hour_key % 100,
    }
    return {name: value.cast("int") for name, value in fields.items()}


def clock_hour(timestamp: Column) -> Column:
    """Convert a timestamp to a ``yyyyMMddHH`` integer."""
    return to_date_key(timestamp).cast("bigint") * 100 + F.hour(timestamp)


def extract_clock_hour(time_id: Column) -> Column:
    """Normalize a ``timestamp_id`` to ``yyyyMMddHH`` by zero-padding its hour."""
    return F.when(
        time_id < _MIN_TEN_DIGIT_ID, integer_divide(time_id, 10) * 100 + time_id % 10
    ).otherwise(time_id)


def weather_slot(report_date: Column, time_text: Column) -> Column:
    """Build the date and hour prefix of a ``weather_id``, even if the time is unparseable."""
    return F.concat(
        to_date_key(report_date).cast("string"), F.substring(time_text, 1, 2)
    )


def extract_slot_day(slot: Column) -> Column:
    """Extract the date prefix of a :func:`weather_slot`. It sorts after all slots of earlier days."""
    return F.substring(slot, 1, _DAY_LENGTH)


def weather_id(slot: Column, region_auth_id: Column) -> Column:
    """Build the weather key, or null if either part is null. An authority's reports in the same hour share an id."""
    return F.concat(slot, region_auth_id.cast("string"))


def extract_authority_id(weather_key: Column) -> Column:
    """Extract ``region_auth_id`` from a ``weather_id``. The report must have a parseable time."""
    return F.substr(weather_key, F.lit(_SLOT_LENGTH + 1)).try_cast("int")
