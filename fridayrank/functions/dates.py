"""Date and timestamp expressions that are independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_add,
    date_format,
    date_from_unix_date,
    date_sub,
    dayofmonth,
    floor,
    lit,
    make_date,
    next_day,
    pmod,
    raise_error,
    timestamp_seconds,
    unix_seconds,
    weekday,
    when,
)

FRIDAY = 4
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def parse_yyyymmdd(number: Column) -> Column:
    """Parse an integer such as 20210604 as a date. Invalid non-null values raise an error."""
    year = floor(number / 10000).cast("int")
    month = (floor(number / 100) % 100).cast("int")
    parsed = when(year.between(1, 9999), make_date(year, month, number % 100))
    error_message = concat(lit("Not a yyyyMMdd date: "), number.cast("string"))
    return when(number.isNotNull(), coalesce(parsed, raise_error(error_message)))


def to_yyyymmdd(day: Column) -> Column:
    """Convert a date to an integer such as 20210604."""
    return F.year(day) * 10000 + F.month(day) * 100 + dayofmonth(day)


def format_date(day: Column, pattern: str) -> Column:
    """Format a date as a string using a pattern such as ``yyyy-MM-dd``."""
    return date_format(day, pattern)


def weekday_index(day: Column) -> Column:
    """Return the day of the week, from 0 (Monday) to 6 (Sunday)."""
    return weekday(day)


def is_friday(day: Column) -> Column:
    """Return whether the date is a Friday."""
    return weekday_index(day) == FRIDAY


def last_friday(day: Column) -> Column:
    """Return the latest Friday on or before the date."""
    return next_day(date_sub(day, 7), "FRI")


def next_friday(day: Column) -> Column:
    """Return the earliest Friday on or after the date."""
    return next_day(date_sub(day, 1), "FRI")


def last_sunday(day: Column) -> Column:
    """Return the Sunday that starts the search-interest week containing the date."""
    return next_day(date_sub(day, 7), "SUN")


def get_live_friday(run_date: date) -> Column:
    """Return the Friday that a run on ``run_date`` generates predictions for."""
    return last_friday(lit(run_date))


def week_to_friday(week_start: Column) -> Column:
    """Return the Friday of a week that starts on Sunday."""
    return date_add(week_start, 5)


def utc_date(moment: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(moment) / SECONDS_PER_DAY).cast("int")
    )


def truncate_to_utc_hour(moment: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    epoch_seconds = unix_seconds(moment)
    return timestamp_seconds(epoch_seconds - pmod(epoch_seconds, lit(SECONDS_PER_HOUR)))
