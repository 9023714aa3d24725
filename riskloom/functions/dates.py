"""Date arithmetic. Timestamps are interpreted in UTC, regardless of the session time zone.

A *period* is a month encoded as the integer yyyymm.
"""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    last_day,
    lit,
    make_date,
    pmod,
    substring,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

from riskloom.functions.numbers import ColumnOrName, column

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def utc_start_of_day(day: date) -> Column:
    """Return a timestamp literal for midnight UTC on the given date."""
    return lit(datetime.combine(day, time(), UTC))


def utc_date(timestamp: ColumnOrName) -> Column:
    """Extract the UTC date from a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Extract the UTC hour (0 to 23) from a timestamp."""
    return pmod(floor(unix_seconds(timestamp) / SECONDS_PER_HOUR), lit(24)).cast("int")


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the UTC hour."""
    seconds = unix_seconds(timestamp)
    return timestamp_seconds(floor(seconds / SECONDS_PER_HOUR) * SECONDS_PER_HOUR)


def in_utc_range(
    timestamp: ColumnOrName, first: str, last: str | None = None
) -> Column:
    """Check whether a timestamp is in a UTC year, month or day, or an inclusive range of them.

    Bounds are formatted as '2024', '2024-03' or '2024-03-05'. The result is a plain range predicate
    on the column, so it can be pushed down to the scan.
    """
    start, last_start = (
        date.fromisoformat(f"{bound}-01-01"[:10]) for bound in (first, last or first)
    )
    months = {len("yyyy"): 12, len("yyyy-MM"): 1}.get(len(last or first))
    end = (
        first_of_month(last_start, months) if months else last_start + timedelta(days=1)
    )
    return (column(timestamp) >= utc_start_of_day(start)) & (
        column(timestamp) < utc_start_of_day(end)
    )


def full_days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count elapsed 24-hour days, rounded down. ``datediff`` counts date boundaries instead."""
    micros_per_day = lit(SECONDS_PER_DAY * 1_000_000)
    elapsed = unix_micros(end) - unix_micros(start)
    return ((elapsed - pmod(elapsed, micros_per_day)) / micros_per_day).cast("int")


def format_year_month(day: ColumnOrName) -> Column:
    """Format a date as yyyy-MM."""
    return substring(column(day).cast("string"), 1, 7)


def to_period(day: ColumnOrName) -> Column:
    """Convert a date to a yyyymm period."""
    return F.year(day) * 100 + F.month(day)


def period_to_month_index(period: ColumnOrName) -> Column:
    """Convert a period to months since January of year 0, so consecutive periods differ by one."""
    period = column(period)
    return floor(period / 100).cast("int") * 12 + period % 100 - 1


def shift_period(period: ColumnOrName, months: Column | int) -> Column:
    """Add ``months`` to a period."""
    month_index = period_to_month_index(period) + months
    return floor(month_index / 12).cast("int") * 100 + month_index % 12 + 1


def months_since(day: ColumnOrName, period: ColumnOrName) -> Column:
    """Count the calendar months from a date's month to a period."""
    return period_to_month_index(period) - (F.year(day) * 12 + F.month(day) - 1)


def period_end(period: ColumnOrName) -> Column:
    """Return the last day of a period."""
    period = column(period)
    return last_day(make_date(floor(period / 100).cast("int"), period % 100, lit(1)))


def first_of_month(day: date, month_offset: int = 0) -> date:
    """Return the first day of a date's month, shifted by ``month_offset`` months."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)


def get_period_for_date(day: date, month_offset: int = 0) -> int:
    """Return a date's period, shifted by ``month_offset`` months."""
    month_start = first_of_month(day, month_offset)
    return month_start.year * 100 + month_start.month


def last_closed_period(as_of: date) -> int:
    """Return the period before ``as_of``, the latest with month-end balances available."""
    return get_period_for_date(as_of, -1)
