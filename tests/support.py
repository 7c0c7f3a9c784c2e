"""Helpers for building test tables and comparing results with expected rows or DuckDB output."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from keelbook.operators.staging import typed
from keelbook.schemas import SOURCES, Dataset
from keelbook.session import build_session

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "binary": pa.binary(),
}


def start_spark(checkpoint_dir: Path) -> SparkSession:
    """Start a local session in a DST time zone. Results must not depend on the time zone."""
    settings = {
        "spark.checkpoint.dir": str(checkpoint_dir),
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
    }
    spark = build_session("local[*]", settings)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def sample_folder(size: str) -> str:
    """Return the path to the sample tables of the given size."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / size)


def arrow_table(dataset: Dataset, rows: Iterable[Mapping]) -> pa.Table:
    """Build a table with the dataset's schema. Omitted columns are null; `row_no` starts at 1."""
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in dataset.columns.items()]
    )
    return pa.Table.from_pylist(
        [{"row_no": n, **row} for n, row in enumerate(rows, 1)], schema
    )


def make_raw_df(
    spark: SparkSession, dataset: Dataset, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(arrow_table(dataset, rows))


def make_typed_df(
    spark: SparkSession, dataset: Dataset, rows: Iterable[Mapping]
) -> DataFrame:
    return typed(make_raw_df(spark, dataset, rows), dataset)


def write_sources(folder: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write every source dataset as Parquet, using empty tables for omitted datasets."""
    folder.mkdir(parents=True, exist_ok=True)
    for dataset in SOURCES:
        table = arrow_table(dataset, tables.get(dataset.name, []))
        pq.write_table(table, folder / f"{dataset.name}.parquet")
    return str(folder)


def read_sources(folder: str) -> dict[str, list[dict]]:
    return {
        dataset.name: pq.read_table(f"{folder}/{dataset.name}.parquet").to_pylist()
        for dataset in SOURCES
    }


def run_sql(folder: str, sql: str) -> list[dict]:
    """Run DuckDB SQL over the tables of a source folder."""
    with duckdb.connect() as conn:
        for dataset in SOURCES:
            conn.read_parquet(f"{folder}/{dataset.name}.parquet").create_view(
                dataset.name
            )
        result = conn.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def collect_dicts(df: DataFrame) -> list[dict]:
    return [row.asDict() for row in df.collect()]


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only the given columns."""
    return _sort_rows(map(tuple, df.select(*columns or df.columns).collect()))


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort by non-float values first, so that floating-point error cannot reorder rows."""

    def sort_key(row: tuple) -> tuple:
        exact = [
            (0, 0) if isinstance(v, float) else (-1, 0) if v is None else (1, v)
            for v in row
        ]
        comparable = [
            (rank, repr(v) if isinstance(v, list) else v) for rank, v in exact
        ]
        return comparable, [
            float(f"{v:.7g}") for v in row if isinstance(v, float) and v == v
        ]

    return sorted(rows, key=sort_key)


def _values_equal(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-6)
    return actual == expected


def assert_rows_equal(
    actual: DataFrame, expected: Sequence[Mapping] | Sequence[tuple]
) -> None:
    """Assert that rows match in any order, tolerating float error caused by summation order."""
    columns = actual.columns
    if expected and isinstance(expected[0], Mapping):
        assert sorted(columns) == sorted(expected[0])
        expected = [tuple(row[name] for name in columns) for row in expected]
    actual_rows = collect_tuples(actual)
    expected_rows = _sort_rows(expected)
    for got, want in zip(actual_rows, expected_rows):
        assert all(map(_values_equal, got, want)) and len(got) == len(
            want
        ), f"{columns}\n{got}\n{want}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
