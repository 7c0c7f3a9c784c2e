"""Helpers for running vectorised UDFs over a text column in size-bounded slices."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import pairwise
from typing import Iterator, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from keelbook.shipping import ship_library

Kept = TypeVar("Kept")

SLICE_BYTES = 2 << 20

_worker_cache: dict = {}


def get_or_build_cached(build: Callable[[str], Kept], definition: str) -> Kept:
    """Return `build(definition)`, caching only the most recent result per worker process."""
    if (build, definition) not in _worker_cache:
        clear_worker_cache()
        _worker_cache[build, definition] = build(definition)
    return _worker_cache[build, definition]


def clear_worker_cache() -> None:
    """Free objects cached by earlier tasks, since Spark reuses Python workers across jobs."""
    _worker_cache.clear()


def whole_text(column: str = "text") -> Column:
    """Sanitise a text column for Python UDFs: convert null to empty and replace invalid UTF-8."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def slice_bounds(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Return row ranges of about `SLICE_BYTES` each. Oversized texts are never split."""
    sizes = pc.binary_length(texts).to_numpy()
    slice_ids = (np.cumsum(sizes) - sizes) // SLICE_BYTES
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
    return pairwise([*starts.tolist(), len(texts)])


def apply_text_udf(
    spark: SparkSession,
    func: Callable[..., Sequence],
    schema: str,
    text_col: str = "text",
    *extra_cols: Column,
) -> Column:
    """Apply `func` to `text_col` as an Arrow UDF, returning a struct with the DDL `schema`.

    `func` receives an Arrow array of texts, plus one array for each of `extra_cols`. It must
    return one array or list per schema field, with a value for every text.
    """
    ship_library(spark)
    result_type = DataType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(result_type))

    @arrow_udf(result_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        clear_worker_cache()
        for batch in batches:
            columns = batch.flatten()
            for start, end in slice_bounds(columns[0]):
                values = func(*(column[start:end] for column in columns))
                arrays = [
                    pa.array(data, field.type)
                    for data, field in zip(values, arrow_fields)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    return process_batches(struct(whole_text(text_col), *extra_cols))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array where row i is `values[offsets[i]:offsets[i + 1]]`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
