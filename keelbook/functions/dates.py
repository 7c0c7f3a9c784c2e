"""Date and local timestamp expressions, all independent of the session time zone."""

from __future__ import annotations

from datetime import date
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    col,
    date_from_unix_date,
    expr,
    lit,
    month,
    regexp_extract,
    substring_index,
    to_date,
    unix_date,
    when,
    year,
)

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9]|(?!:))"

_EPOCH = date(1970, 1, 1)
_MIN_EPOCH_DAY = (date.min - _EPOCH).days
_MAX_EPOCH_DAY = (date.max - _EPOCH).days


def _extract_prefix(name: str, pattern: str) -> Column:
    return regexp_extract(name, rf"(?U)^\s*+({pattern})", 1)


def iso_date(name: str) -> Column:
    """Parse a string containing only a valid `yyyy-MM-dd` date; return null otherwise."""
    return _extract_prefix(name, rf"{_DATE_PATTERN}(?=\s*+\z)").try_cast("date")


@cache
def event_date(name: str) -> Column:
    """Parse the leading `yyyy-MM-dd` date, ignoring any trailing text."""
    return _extract_prefix(name, _DATE_PATTERN).try_cast("date")


def parse_event_time(name: str) -> Column:
    """Parse `yyyy-MM-dd[( |T)HH:mm[:ss]]` as a local timestamp; the time defaults to midnight.

    Fractional seconds and time zone suffixes are ignored: port events stay in port-local time.
    """
    return _extract_prefix(
        name, rf"{_DATE_PATTERN}(?:(?=\s*+\z)|[ T]{_TIME_PATTERN})"
    ).try_cast("timestamp_ntz")


def local_epoch_seconds(name: str) -> Column:
    """Convert a local timestamp to epoch seconds without time zone conversion."""
    return (col(name) - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")).cast("bigint")


def month_label(date_col: Column | str) -> Column:
    """Format a date as `yyyy-MM`."""
    return substring_index(to_date(date_col).cast("string"), "-", 2)


def year_label(date_col: Column | str) -> Column:
    """Format a date as `yyyy`."""
    return substring_index(to_date(date_col).cast("string"), "-", 1)


def month_number(date_col: Column | str) -> Column:
    """Convert a date to a month index, where consecutive months differ by one."""
    return year(date_col) * 12 + month(date_col) - 1


def month_start(month_index: Column) -> Column:
    """Return the first day of the month for an index from `month_number`."""
    return add_months(
        lit(_EPOCH.isoformat()).cast("date"), month_index - _EPOCH.year * 12
    )


def ballast_start_day() -> Column:
    """Return the ballast leg's start as an epoch day: load date minus whole ballast days."""
    whole_days = col("ballast_days") - col("ballast_days") % 1
    return (unix_date("actual_load_date") - whole_days).try_cast("bigint")


@cache
def ballast_start() -> Column:
    """Return the start date of a voyage's ballast leg, or null outside the years 1 to 9999."""
    day = ballast_start_day()
    return when(
        day.between(_MIN_EPOCH_DAY, _MAX_EPOCH_DAY),
        date_from_unix_date(day.try_cast("int")),
    )
