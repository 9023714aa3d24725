"""Strict parsers for numeric and timestamp strings. Malformed input becomes null.

Spark's casts accept far more formats than the source systems are meant to send ('1e5', 'NaN',
'2024-6'), so each parser validates the exact format first.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    concat_ws,
    length,
    lit,
    substring,
    substring_index,
    timestamp_seconds,
    unix_date,
    when,
)

from riskloom.functions.dates import SECONDS_PER_DAY, SECONDS_PER_HOUR
from riskloom.functions.numbers import ColumnOrName, column

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

NUMBER_PATTERN = r" *-?[0-9]+(?:\.[0-9]+)? *"
YEAR_PATTERN = r"(?!0000)[0-9]{4}"
TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
TIMEZONE_PATTERN = r"(?:Z|[+-][0-9]{2}:[0-9]{2})"
DAY_FIRST_DATE_PATTERN = rf"[0-9]{{1,2}}/[0-9]{{1,2}}/{YEAR_PATTERN}"
ISO_TIMESTAMP_PATTERN = rf"{YEAR_PATTERN}-[0-9]{{2}}-[0-9]{{2}}[T ]{TIME_PATTERN}(?:\.[0-9]{{3}})?{TIMEZONE_PATTERN}?"


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire string matches a regex."""
    return column(text).rlike(rf"\A(?:{pattern})\z")


def strip(text: ColumnOrName) -> Column:
    """Trim leading and trailing whitespace, including tabs and non-breaking spaces."""
    return btrim(text, lit(WHITE_SPACE))


def parse_number(text: ColumnOrName) -> Column:
    """Parse a plain decimal number, optionally negative or space-padded, as a double."""
    return when(matches(text, NUMBER_PATTERN), column(text).try_cast("double"))


def parse_iso_timestamp(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss[.SSS][zone]`` as a timestamp. The zone defaults to UTC."""
    text = column(text)
    is_naive = length(text).isin(
        len("yyyy-MM-dd HH:mm:ss"), len("yyyy-MM-dd HH:mm:ss.SSS")
    )
    text_with_zone = when(is_naive, concat(text, lit("Z"))).otherwise(text)
    return when(
        matches(text, ISO_TIMESTAMP_PATTERN), text_with_zone.try_cast("timestamp")
    )


def parse_day_first_timestamp(date_col: ColumnOrName, time_col: ColumnOrName) -> Column:
    """Parse a valid ``d/M/yyyy`` date and an ``HH:mm:ss`` time as a UTC timestamp."""
    hours, minutes, seconds = (
        substring(time_col, pos, 2).try_cast("int") for pos in (1, 4, 7)
    )
    # Reordering and casting the string is over twice as fast as parsing with a date pattern.
    month = substring_index(substring_index(date_col, "/", 2), "/", -1)
    year_first = concat_ws(
        "-",
        substring_index(date_col, "/", -1),
        month,
        substring_index(date_col, "/", 1),
    )
    epoch_days = unix_date(year_first.try_cast("date")).cast("long")
    epoch_seconds = (
        epoch_days * SECONDS_PER_DAY + hours * SECONDS_PER_HOUR + minutes * 60 + seconds
    )
    well_formed = matches(date_col, DAY_FIRST_DATE_PATTERN) & matches(
        time_col, TIME_PATTERN
    )
    return when(well_formed, timestamp_seconds(epoch_seconds))
