"""Date and time arithmetic on timezone-naive timestamps.

Spark's `date_trunc` and `unix_seconds` interpret these timestamps in the session time zone, which
shifts them around daylight-saving transitions. These expressions are independent of the time zone.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_sub,
    extract,
    floor,
    hour,
    lit,
    make_dt_interval,
    to_date,
    trunc,
    unix_date,
    weekday,
    weekofyear,
)

SECONDS_PER_DAY = 86_400


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday on or before the timestamp's date."""
    day = to_date(timestamp)
    return date_sub(day, weekday(day))


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(to_date(timestamp), "month")


def hour_start(timestamp: Column) -> Column:
    """Truncate the timestamp to the hour."""
    return start_of_day(timestamp) + make_dt_interval(hours=hour(timestamp))


def start_of_day(timestamp: Column | str) -> Column:
    """Truncate the timestamp to midnight."""
    return to_date(timestamp).cast("timestamp_ntz")


def year_and_week(timestamp: Column | str, iso_year: bool = False) -> list[Column]:
    """Return `year` and `week` columns, where `week` is the ISO week number.

    By default `year` is the calendar year, so 2025-12-30 falls in week 1 of 2025. With
    `iso_year` it is the ISO week-numbering year, in this case 2026.
    """
    day = to_date(timestamp)
    year = extract(lit("YEAROFWEEK"), day) if iso_year else F.year(day)
    return [year.alias("year"), weekofyear(day).alias("week")]


def epoch_seconds(timestamp: Column) -> Column:
    """Return whole seconds since 1970-01-01 00:00, without time zone conversion."""
    days = unix_date(to_date(timestamp)).cast("long")
    return days * SECONDS_PER_DAY + (timestamp - start_of_day(timestamp)).cast("long")


def time_bucket(timestamp: Column, width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket that contains the timestamp."""
    return floor(epoch_seconds(timestamp) / int(width.total_seconds()))
