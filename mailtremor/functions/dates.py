"""UTC date expressions that are independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    date_from_unix_date,
    floor,
    lit,
    make_date,
    substring,
    timestamp_seconds,
    unix_date,
    unix_seconds,
)

# English month names in calendar order.
MONTH_NAMES = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)

_SECONDS_PER_DAY = 86_400
_MONTH_FORMAT = "yyyy-MM"


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(date: Column | str) -> Column:
    """Return the timestamp of midnight UTC at the start of a date."""
    return timestamp_seconds(unix_date(date).cast("long") * _SECONDS_PER_DAY)


def month_key(date: Column | str) -> Column:
    """Format a date as a 'yyyy-MM' month key, which sorts chronologically."""
    return date_format(date, _MONTH_FORMAT)


def month_start(month: Column | str) -> Column:
    """Return the first day of a 'yyyy-MM' month."""
    return make_date(year_of(month), month_of_year(month), lit(1))


def year_of(month: Column | str) -> Column:
    """Return the year of a 'yyyy-MM' month."""
    return substring(month, 1, 4).cast("int")


def month_of_year(month: Column | str) -> Column:
    """Return the month number (1-12) of a 'yyyy-MM' month."""
    return substring(month, 6, 2).cast("int")


def month_index(month: Column | str) -> Column:
    """Return a sequential index for a 'yyyy-MM' month; consecutive months differ by one."""
    return year_of(month) * 12 + month_of_year(month)


def in_years(timestamp: Column, years: range) -> Column:
    """Check whether a timestamp is in the given UTC years, using bounds that allow Parquet predicate pushdown."""
    return _in_time_range(
        timestamp,
        datetime(years.start, 1, 1, tzinfo=UTC),
        datetime(years.stop, 1, 1, tzinfo=UTC),
    )


def in_month(timestamp: Column, month: str) -> Column:
    """Check whether a timestamp is in a UTC month ('yyyy-MM'), using bounds that allow Parquet predicate pushdown."""
    start = datetime.strptime(month, "%Y-%m").replace(tzinfo=UTC)
    return _in_time_range(timestamp, start, (start + timedelta(days=31)).replace(day=1))


def _in_time_range(timestamp: Column, start: datetime, end: datetime) -> Column:
    return (timestamp >= lit(start)) & (timestamp < lit(end))
