"""Parse raw text into typed tables and profile their missing values."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, expr, lit, struct

from keelbook.functions.dates import event_date, parse_event_time
from keelbook.functions.numbers import finite_or_null, parse_number
from keelbook.functions.text import is_blank, is_missing, quote_identifier, trim_to_null
from keelbook.operators.keyed import union_by_name
from keelbook.schemas import Dataset

# A statement's time can be unparseable while its date is valid, so dates get their own columns.
STATEMENT_DATES = {"nor_date": "nor_tendered", "commencement_date": "commencement"}


def typed(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Trim strings, parse the dataset's numbers and timestamps, and null out NaN and infinity.

    Blank and unparseable values become null. No rows are dropped.
    """
    return df.select(
        *[_typed_column(name, dtype, dataset) for name, dtype in df.dtypes]
    )


@cache
def _typed_column(name: str, kind: str, dataset: Dataset) -> Column:
    if kind == "double":
        return finite_or_null(name).alias(name)
    if kind != "string":
        return col(name)
    if name in dataset.numbers:
        return parse_number(name).alias(name)
    if name in dataset.times:
        return parse_event_time(name).alias(name)
    return trim_to_null(name).alias(name)


def with_event_dates(statements: DataFrame) -> DataFrame:
    """Add the NOR and commencement dates to raw, untyped laytime statements."""
    return statements.withColumns(
        {name: event_date(event_col) for name, event_col in STATEMENT_DATES.items()}
    )


def parse_numeric_columns(raw_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Parse the dataset's hand-entered numeric columns and count parse failures per `row_no`.

    Missing values are not counted as parse failures.
    """
    failure_count = sum(
        (parse_number(name).isNull() & ~is_missing(name)).cast("int")
        for name in dataset.numbers
    )
    numeric_cols = [parse_number(name).alias(name) for name in dataset.numbers]
    return raw_df.select(
        "row_no", *numeric_cols, failure_count.alias("unreadable_cells")
    )


def _profile_columns(
    table: str, df: DataFrame, metrics: Mapping[str, Column]
) -> DataFrame:
    """Return one profile row per column in a single pass, given an aggregate struct for each."""
    totals = df.agg(
        lit(table).alias("table_name"),
        count("*").alias("row_count"),
        *[metric.alias(name) for name, metric in metrics.items()],
    )
    profile = totals.unpivot(
        ["table_name", "row_count"], list(metrics), "column_name", "counts"
    )
    return profile.select("table_name", "column_name", "row_count", "counts.*")


def _null_count(name: str) -> Column:
    return expr(f"count(*) - count({quote_identifier(name)}) AS null_count")


def profile_nulls(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count and the null count of each of its columns."""
    return union_by_name(
        _profile_columns(
            table, df, {name: struct(_null_count(name)) for name in df.columns}
        )
        for table, df in tables.items()
    )


def profile_missing_text(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count nulls, blanks and placeholders such as `n/a` in each string column of raw tables."""

    def count_missing(name: str) -> Column:
        return struct(
            _null_count(name),
            count_if(is_blank(name)).alias("null_or_blank"),
            count_if(is_missing(name)).alias("missing_count"),
        )

    profile = union_by_name(
        _profile_columns(
            table,
            df,
            {
                name: count_missing(name)
                for name, dtype in df.dtypes
                if dtype == "string"
            },
        )
        for table, df in tables.items()
    )
    return profile.select(
        "table_name",
        "column_name",
        "row_count",
        "null_count",
        (col("null_or_blank") - col("null_count")).alias("blank_count"),
        (col("missing_count") - col("null_or_blank")).alias("token_count"),
        "missing_count",
    )
