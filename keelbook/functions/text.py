"""Expressions for handling whitespace, null markers and flags in string columns."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, lit, upper, when

# Every character with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Manually entered placeholders for missing values, matched case-insensitively.
NULL_MARKERS = ("na", "n/a", "null", "none")

# Ship-to-ship transfer: the location used when a discharge or port call has no port.
STS = "STS"

_BLANK_PATTERN = r"(?U)^\s*+\z"
_MISSING_PATTERN = rf"(?iU)^\s*+(?:{'|'.join(NULL_MARKERS)})?\s*+\z"


def quote_identifier(name: str) -> str:
    """Quote a column name as an SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def boundary_chars_in_range_sql(name: str, first: str, last: str) -> str:
    """Build a cheap SQL check that a string starts and ends in given ASCII ranges, e.g. `0-9`."""
    col_sql = quote_identifier(name)
    last_byte = f"substring(CAST({quote_identifier(name)} AS BINARY), -1)"
    return (
        f"{col_sql} >= '{first[0]}' AND {col_sql} < '{chr(ord(first[-1]) + 1)}'"
        f" AND {last_byte} >= X'{ord(last[0]):X}' AND {last_byte} <= X'{ord(last[-1]):X}'"
    )


def trim_to_null(name: str) -> Column:
    """Trim surrounding whitespace, returning null if the result is empty.

    Nearly all values start and end in printable ASCII and skip the much slower Unicode trim.
    """
    col_sql = quote_identifier(name)
    is_trimmed = boundary_chars_in_range_sql(name, first="!-}", last="!-~")
    return expr(
        f"IF({is_trimmed}, {col_sql}, nullif(btrim({col_sql}, '{WHITESPACE}'), ''))"
    )


def is_blank(name: str) -> Column:
    """Check whether the column is null, empty or only whitespace."""
    return coalesce(col(name).rlike(_BLANK_PATTERN), lit(True))


@cache
def is_missing(name: str) -> Column:
    """Check whether the column is blank or one of `NULL_MARKERS`."""
    return coalesce(col(name).rlike(_MISSING_PATTERN), lit(True))


@cache
def sts_if_missing(name: str) -> Column:
    """Replace missing values with `STS`, leaving other values unchanged."""
    return when(is_missing(name), STS).otherwise(col(name))


def is_sts(name: str) -> Column:
    """Check whether a trimmed port name is `STS`, ignoring case."""
    return upper(name) == STS


@cache
def is_flagged(name: str) -> Column:
    """Check whether a trimmed flag is set. Only an uppercase `Y` counts; null is false."""
    return col(name).eqNullSafe("Y")
