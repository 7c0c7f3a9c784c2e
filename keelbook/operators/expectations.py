"""User-defined data quality checks: exact equality, approximate equality and boolean conditions."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from keelbook.session import run_concurrently

TOLERANCE = 0.0001

_RESULT_SCHEMA = pa.schema(
    {
        "check_name": pa.string(),
        "test": pa.string(),
        "observed": pa.float64(),
        "expected": pa.float64(),
        "passed": pa.bool_(),
    }
)


class Metric(NamedTuple):
    """An SQL aggregate over all rows of a named table, such as `count(*)` or `max(price) < 900`."""

    table: str
    sql: str

    @classmethod
    def total(cls, table: str, column: str) -> Metric:
        """Build a metric for the sum of a column's finite values, or null if there are none.

        Uses decimal arithmetic where the values fit, so the result does not depend on row order.
        """
        finite_sql = _finite_or_null_sql(column)
        decimal_sum_sql = f"DOUBLE(try_sum(TRY_CAST({finite_sql} AS DECIMAL(38, 10))))"
        return cls(
            table,
            f"coalesce(IF(max(abs({finite_sql})) < 1e20, {decimal_sum_sql}, NULL), sum({finite_sql}))",
        )

    @classmethod
    def mean(cls, table: str, column: str) -> Metric:
        """Build a metric for the mean of a column's finite values, or null if there are none."""
        return cls(
            table,
            f"try_divide({cls.total(table, column).sql}, count({_finite_or_null_sql(column)}))",
        )

    def times(self, factor: float) -> Metric:
        return Metric(self.table, f"({self.sql}) * DOUBLE({factor})")


@dataclass(frozen=True)
class Expectation:
    """A named check on a metric. `test` is `equals`, `near`, or `holds` for a boolean metric."""

    name: str
    test: str
    observed: Metric
    expected: Metric | float | None = 1

    def __post_init__(self):
        if self.test not in ("equals", "near", "holds"):
            raise ValueError(f"{self.name} has the unknown test {self.test!r}")

    @classmethod
    def from_dict(cls, config: Mapping) -> Expectation:
        """Build from parsed JSON keyed by field name, where a metric is `{"table": ..., "sql": ...}`."""
        metrics = {
            key: Metric(**value)
            for key, value in config.items()
            if isinstance(value, dict)
        }
        return cls(**{**config, **metrics})


def evaluate_expectations(
    spark: SparkSession,
    table_loaders: Mapping[str, Callable[[], DataFrame]],
    expectations: Sequence[Expectation],
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Return one result row per expectation. A null operand fails, and `tolerance` is inclusive.

    Each table's metrics are computed in a single pass, and tables are processed concurrently.
    """
    operands = [
        operand
        for check in expectations
        for operand in (check.observed, check.expected)
    ]
    metrics = sorted({operand for operand in operands if isinstance(operand, Metric)})
    table_names = {metric.table for metric in metrics}
    if unknown_tables := table_names - table_loaders.keys():
        raise ValueError(f"there is no table named {', '.join(sorted(unknown_tables))}")
    tables = {name: table_loaders[name]() for name in table_names}

    def compute_metrics(table: str) -> dict[Metric, float | None]:
        table_metrics = [metric for metric in metrics if metric.table == table]
        aggregates = [expr(metric.sql).cast("double") for metric in table_metrics]
        return dict(zip(table_metrics, tables[table].agg(*aggregates).first()))

    table_results = run_concurrently(
        spark, {table: partial(compute_metrics, table) for table in tables}
    )
    metric_values = {
        metric: value
        for values in table_results.values()
        for metric, value in values.items()
    }

    def evaluate(expectation: Expectation) -> dict:
        observed = metric_values[expectation.observed]
        expected = metric_values.get(expectation.expected, expectation.expected)
        if expectation.test == "holds":
            observed, expected = float(bool(observed)), 1.0
        passed = _within_tolerance(
            observed, expected, tolerance if expectation.test == "near" else 0
        )
        row = expectation.name, expectation.test, observed, expected, passed
        return dict(zip(_RESULT_SCHEMA.names, row))

    return spark.createDataFrame(
        pa.Table.from_pylist(list(map(evaluate, expectations)), _RESULT_SCHEMA)
    )


def _finite_or_null_sql(column: str) -> str:
    return f"IF(abs({column}) < DOUBLE('Infinity'), {column}, NULL)"


def _within_tolerance(
    observed: float | None, expected: float | None, tolerance: float
) -> bool:
    """Compare values by their decimal representations, so 0.3001 is within 0.0001 of 0.3."""
    if observed is None or expected is None or not math.isfinite(observed - expected):
        return False
    return abs(Decimal(str(observed)) - Decimal(str(expected))) <= Decimal(
        str(tolerance)
    )
