"""Helpers for sync dates, birth dates and time buckets, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Format of the history table's date_updated column.
SYNC_DATE_FORMAT = "MM/dd/yyyy"

_YEAR_PATTERN = r"(?!0000)[0-9]{4}"


def sync_stamp(day: Column) -> Column:
    """Format a date as it is stored in the history table."""
    return F.date_format(day, SYNC_DATE_FORMAT)


def sync_date(stamp: Column) -> Column:
    """Parse a strict MM/DD/YYYY string as a date, returning null if it is invalid."""
    matches_format = stamp.rlike(rf"\A[0-9]{{2}}/[0-9]{{2}}/{_YEAR_PATTERN}\z")
    month = stamp.substr(1, 2)
    day = stamp.substr(4, 2)
    year = stamp.substr(7, 4)
    return F.when(matches_format, F.concat_ws("-", year, month, day).try_cast("date"))


def date_prefix(date_time: Column) -> Column:
    """Return the date part of a datetime string, unvalidated to preserve the contact's input."""
    return F.substring(date_time, 1, 10)


def iso_date(text: Column) -> Column:
    """Parse a strict YYYY-MM-DD string as a date, returning null if it is invalid."""
    return F.when(
        text.rlike(rf"\A{_YEAR_PATTERN}-[0-9]{{2}}-[0-9]{{2}}\z"), text.try_cast("date")
    )


def age_in_years(birth_date: Column, day: Column) -> Column:
    """Return the age as of ``day``. In non-leap years, a 29 February birthday falls on 1 March."""

    def month_day_key(date: Column) -> Column:
        return F.month(date) * 100 + F.dayofmonth(date)

    return (
        F.year(day)
        - F.year(birth_date)
        - (month_day_key(day) < month_day_key(birth_date)).cast("int")
    )


def start_of_day(day: Column) -> Column:
    """Return midnight of the given date as a ``timestamp_ntz``."""
    return day.cast("timestamp_ntz")


def time_bucket(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the chronological index of the fixed-width time bucket containing the timestamp."""
    elapsed_seconds = (timestamp - F.lit("0001-01-01").cast("timestamp_ntz")).cast(
        "bigint"
    )
    return F.floor(elapsed_seconds / bucket_seconds)
