"""Column expressions for wall-clock dates and times.

Timestamps are ``timestamp_ntz`` and are never converted to zoned timestamps (as ``date_trunc``,
``date_format`` or ``unix_timestamp`` would do), so results are independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.numbers import integer_divide

# Accepted formats: yyyy-MM-dd and dd/MM/yyyy (years 1900 to 2099), H or HH, and HH:mm.
_YEAR_PATTERN = "(?:19|20)[0-9]{2}"
_ISO_DATE_PREFIX_PATTERN = rf"\A{_YEAR_PATTERN}-[0-9]{{2}}-[0-9]{{2}}"
_DAY_FIRST_DATE_PATTERN = rf"\A[0-9]{{2}}/[0-9]{{2}}/{_YEAR_PATTERN}\z"
_VALID_HOUR_STRINGS = sorted(
    {hour_string for hour in range(24) for hour_string in (f"{hour}", f"{hour:02}")}
)
_TIME_OF_DAY_PATTERN = r"\A(?:[01][0-9]|2[0-3]):[0-5][0-9]\z"

MINUTES_PER_DAY = 1440


def leading_iso_date(text: Column) -> Column:
    """Parse a leading ``yyyy-MM-dd`` date; return null if it is missing or invalid."""
    return F.when(
        text.rlike(_ISO_DATE_PREFIX_PATTERN), F.substring(text, 1, 10).try_cast("date")
    )


def day_first_date(text: Column) -> Column:
    """Parse a valid date in strict ``dd/MM/yyyy`` format; return null for any other input."""
    iso_date = F.concat_ws(
        "-", F.substring(text, 7, 4), F.substring(text, 4, 2), F.substring(text, 1, 2)
    )
    return F.when(text.rlike(_DAY_FIRST_DATE_PATTERN), iso_date.try_cast("date"))


def hour_of_day(text: Column) -> Column:
    """Parse a one- or two-digit hour (0 to 23) as an int; return null for any other input."""
    return F.when(text.isin(_VALID_HOUR_STRINGS), text.try_cast("int"))


def minute_of_day(text: Column) -> Column:
    """Parse a strict ``HH:mm`` time as minutes since midnight; return null for any other input."""
    hours, minutes = (F.substring(text, start, 2).try_cast("int") for start in (1, 4))
    return F.when(text.rlike(_TIME_OF_DAY_PATTERN), hours * 60 + minutes)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a zoned timestamp, such as a file modification time."""
    return F.date_from_unix_date(
        integer_divide(F.unix_seconds(timestamp), MINUTES_PER_DAY * 60).cast("int")
    )


def day_start(date_col: Column) -> Column:
    """Truncate a date or timestamp to midnight, as a ``timestamp_ntz``."""
    return date_col.cast("date").cast("timestamp_ntz")


def add_minutes(timestamp: Column, minutes: Column | int) -> Column:
    """Add the given number of minutes to a timestamp."""
    return timestamp + F.lit(minutes).cast("interval minute")


def at_hour(date_col: Column, hour: Column) -> Column:
    """Build a timestamp from a date and an hour of the day."""
    return add_minutes(day_start(date_col), hour * 60)


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return at_hour(timestamp, F.hour(timestamp))


def minutes_between(start: Column, end: Column) -> Column:
    """Return the number of whole minutes from ``start`` to ``end``, as a bigint."""
    return (end - start).cast("interval minute").cast("bigint")


def day_bucket(date_col: Column, bucket_days: int) -> Column:
    """Return the bucket index of a date or timestamp, using fixed buckets of ``bucket_days`` days."""
    return F.floor(F.unix_date(date_col.cast("date")) / bucket_days)


def midpoint_day_start(start: Column, end: Column) -> Column:
    """Return midnight on the date halfway from ``start`` to ``end``, truncating the offset to whole days."""
    start_date = start.cast("date")
    end_date = end.cast("date")
    return day_start(
        F.date_add(
            start_date, integer_divide(F.datediff(end_date, start_date), 2).cast("int")
        )
    )


def to_date_key(date_col: Column) -> Column:
    """Convert a date or timestamp to an integer ``yyyyMMdd`` date key."""
    return F.year(date_col) * 10000 + F.month(date_col) * 100 + F.dayofmonth(date_col)


def month_start(date_col: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(date_col.cast("date"), "month")


def months_spanned(start: Column, end: Column) -> Column:
    """Return an array of month start dates, from the month of ``start`` through the month of ``end``."""
    month_diff = (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)
    return F.transform(
        F.sequence(F.lit(0), month_diff),
        lambda offset: F.add_months(month_start(start), offset),
    )


def month_label(year: Column, month: Column) -> Column:
    """Format the month label used by analyses, without zero padding: ``2006-4``."""
    return F.concat(year.cast("string"), F.lit("-"), month.cast("string"))


def iso_weekday(date_col: Column) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(date_col) + 1


def year_and_month(date_col: Column | str) -> dict[str, Column]:
    """Return the ``year`` and ``month`` partition columns for stored tables."""
    return {"year": F.year(date_col), "month": F.month(date_col)}
