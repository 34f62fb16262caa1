"""Date and time arithmetic that is independent of the session time zone.

`date_trunc`, `unix_timestamp` and `timestampdiff` convert through the session time zone, so they shift
or lose the hour skipped by daylight saving time. These functions use offsets from a fixed origin instead.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, date_sub, floor, hour, lit, weekday, when

from faretide.schemas import TIMESTAMP_NTZ

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 60 * SECONDS_PER_MINUTE
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
SECONDS_PER_WEEK = 7 * SECONDS_PER_DAY
HOURS_PER_WEEK = SECONDS_PER_WEEK // SECONDS_PER_HOUR

# A Monday preceding all valid timestamps, so offsets are never negative and weeks start on Monday.
ORIGIN = date(1, 1, 1)


def timestamp_literal(value: date) -> Column:
    """Convert a date or naive datetime to a `TIMESTAMP_NTZ` literal."""
    return lit(value.isoformat()).cast(TIMESTAMP_NTZ)


def seconds_since_origin(time: Column) -> Column:
    """Return the number of whole seconds since `ORIGIN`."""
    return (time - timestamp_literal(ORIGIN)).cast("long")


def fractional_seconds_since_origin(time: Column) -> Column:
    """Return the seconds since `ORIGIN` with microsecond precision."""
    return (time - timestamp_literal(ORIGIN)).cast("decimal(18,6)")


def hour_number(time: Column) -> Column:
    """Return the number of whole hours since `ORIGIN`. Consecutive clock hours have consecutive numbers."""
    return floor(seconds_since_origin(time) / SECONDS_PER_HOUR)


def date_to_hour_number(day: date) -> int:
    """Return the `hour_number` of midnight at the start of `day`."""
    return (day - ORIGIN).days * 24


def hour_number_to_timestamp(number: Column) -> Column:
    """Convert an `hour_number` to the timestamp at the start of that hour."""
    return timestamp_literal(ORIGIN) + number.cast("interval hour")


def hour_start(time: Column) -> Column:
    """Truncate `time` to the hour."""
    return hour_number_to_timestamp(hour_number(time))


def hour_of_day(time: Column) -> Column:
    """Return the hour of the day (0 to 23)."""
    return hour(time).cast("long")


def day_type(time: Column) -> Column:
    """Return `Weekend` for Saturday and Sunday, otherwise `Weekday`."""
    return when(weekday(time.cast("date")) >= 5, "Weekend").otherwise("Weekday")


def week_start(time: Column) -> Column:
    """Return the Monday of the week containing `time`."""
    day = time.cast("date")
    return date_sub(day, weekday(day))


def request_date() -> Column:
    """Derive the `request_date` column from `request_timestamp`."""
    return col("request_timestamp").cast("date").alias("request_date")


def request_hour() -> Column:
    """Derive the `hour_of_day` column from `request_timestamp`."""
    return hour_of_day(col("request_timestamp")).alias("hour_of_day")


def request_day_type() -> Column:
    """Derive the `day_type` column from `request_timestamp`."""
    return day_type(col("request_timestamp")).alias("day_type")
