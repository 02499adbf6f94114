"""Date and timestamp helpers. Results are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    date_from_unix_date,
    dayofmonth,
    elt,
    expr,
    floor,
    from_utc_timestamp,
    last_day,
    lit,
    make_dt_interval,
    month,
    trunc,
    try_divide,
    unix_micros,
    unix_seconds,
    weekday,
    when,
    year,
)

HOME_ZONE = "America/Chicago"
DAYS_PER_MONTH = 30.4375
WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

_SECONDS_PER_DAY = 86_400
_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_iso_date(text: Column) -> Column:
    """Parse a strict YYYY-MM-DD string as a date, returning null if it is invalid."""
    return when(text.rlike(_ISO_DATE), text.try_cast("date"))


def month_start(date_col: Column | str) -> Column:
    """Return the first day of the month."""
    return trunc(date_col, "month")


def week_start(date_col: Column | str) -> Column:
    """Return the Monday on or before ``date_col``."""
    return trunc(date_col, "week")


def year_month(date_col: Column | str) -> Column:
    """Format a date as YYYY-MM."""
    return date_format(date_col, "yyyy-MM")


def weekday_name(date_col: Column | str) -> Column:
    """Return the English weekday name, right-padded with spaces to the length of the longest name."""
    width = max(map(len, WEEKDAYS))
    return elt(weekday(date_col) + 1, *(lit(name.ljust(width)) for name in WEEKDAYS))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def to_local_timestamp(timestamp: Column | str, timezone: str = HOME_ZONE) -> Column:
    """Convert a timestamp to local time in ``timezone``, as a TIMESTAMP_NTZ.

    A cast would use the session time zone, so the shifted timestamp is rebuilt as an offset from the epoch instead.
    """
    epoch_offset = unix_micros(from_utc_timestamp(timestamp, timezone)) * expr(
        "INTERVAL 1 MICROSECOND"
    )
    return expr("TIMESTAMP_NTZ '1970-01-01'") + epoch_offset


def fractional_months_between(end_date: Column, start_date: Column) -> Column:
    """Return the whole calendar months between two dates, plus the remaining days as a fraction of an average month.

    Remaining days are based on the length of the start month, so April 30 to June 1 is one month
    and one day. Spark's ``months_between`` assumes 31-day months instead.
    """
    months = (
        (year(end_date) - year(start_date)) * 12 + month(end_date) - month(start_date)
    )
    days = dayofmonth(end_date) - dayofmonth(start_date)
    borrow = (days < 0).cast("int")
    return (
        months
        - borrow
        + (days + borrow * dayofmonth(last_day(start_date))) / DAYS_PER_MONTH
    )


def add_mean_days(date_col: Column, total_days: Column, count: Column) -> Column:
    """Add ``total_days / count`` days to midnight of a date, to the nearest microsecond; null if count is 0 or null."""
    return date_col.cast("timestamp_ntz") + try_divide(
        make_dt_interval(total_days.cast("int")), count
    )
