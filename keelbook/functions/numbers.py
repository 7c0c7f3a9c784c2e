"""Numeric parsing and aggregation expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

from keelbook.functions.text import boundary_chars_in_range_sql, quote_identifier

# A plain decimal with an optional exponent. Spark's own cast would also accept `12d` or `0x1p3`.
_NUMBER_PATTERN = (
    r"(?U)^\s*+([+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+)\s*+\z"
)


def _null_unless_finite(number_sql: str) -> Column:
    """Replace NaN and infinity with null, evaluating the expression only once.

    Modulo infinity leaves finite values unchanged and turns the rest into NaN.
    """
    return expr(
        f"nanvl({number_sql} % CAST('Infinity' AS DOUBLE), CAST(NULL AS DOUBLE))"
    )


def finite_or_null(name: str) -> Column:
    """Replace NaN and infinity in a double column with null."""
    return _null_unless_finite(quote_identifier(name))


def parse_number(name: str) -> Column:
    """Parse a string as a double, ignoring commas and padding; return null if it is invalid.

    Most values start with a non-zero digit and end with a digit. The cast is strict enough for
    these, so they skip regex validation.
    """
    text_sql = f"replace({quote_identifier(name)}, ',')"
    is_plain = boundary_chars_in_range_sql(name, first="1-9", last="0-9")
    validated_sql = f"nullif(regexp_extract({text_sql}, r'{_NUMBER_PATTERN}', 1), '')"
    return _null_unless_finite(
        f"TRY_CAST(IF({is_plain}, {text_sql}, {validated_sql}) AS DOUBLE)"
    )


def or_zero(amount: Column | str) -> Column:
    """Replace a null amount with zero."""
    if isinstance(amount, str):
        return expr(f"coalesce({quote_identifier(amount)}, 0)")
    return coalesce(amount, lit(0))


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Sum `amount`, optionally filtered by `where`; return zero if there are no non-null values."""
    amount = col(amount) if isinstance(amount, str) else amount
    return or_zero(F.sum(amount if where is None else when(where, amount)))
