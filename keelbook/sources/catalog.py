"""Locate and read the raw datasets in a source folder."""

from __future__ import annotations

import threading
from collections.abc import Callable
from functools import partial
from typing import Any, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, to_json, xxhash64

from keelbook import schemas
from keelbook.operators.keyed import union_by_name
from keelbook.operators.ordering import number_file_rows
from keelbook.schemas import Dataset
from keelbook.session import apply_query_settings
from keelbook.sources.deliveries import read_deliveries
from keelbook.sources.exports import (
    BROKER_LOG,
    EXTRACTS,
    TRACKER_WORKBOOK,
    read_extract,
)
from keelbook.sources.folders import exists, parquet_columns
from keelbook.sources.workbooks import SHEETS, Workbooks

Opened = TypeVar("Opened")

INBOX_FOLDER = "inbox"

_EXPORT_NAMES = {
    **EXTRACTS,
    **{sheet.dataset: TRACKER_WORKBOOK for sheet in SHEETS},
    schemas.BROKER_LINES: BROKER_LOG,
    schemas.INBOX_FILES: INBOX_FOLDER,
}


class Sources:
    """Catalog of the raw datasets in a source folder, each read with its declared schema.

    A dataset is read from `<name>.parquet` (a file or folder) if it exists. Otherwise it falls
    back to the source system's export: a CSV extract, the broker log, a sheet of the tracker
    workbook, or the inbox folder. A table or extract that is missing a declared column raises an
    error. `rejected` holds the malformed records of each extract loaded so far.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = apply_query_settings(spark)
        self.folder = folder
        self.rejected: dict[str, DataFrame] = {}
        self._opened: dict[str, Any] = {}
        self._locks: dict[str, threading.Lock] = {}

    def __getitem__(self, dataset: Dataset) -> DataFrame:
        return self._once(dataset.name, partial(self._open, dataset))

    def _once(self, name: str, loader: Callable[[], Opened]) -> Opened:
        """Memoize `loader` by name. Exports load eagerly, so concurrent callers share one load."""
        with self._locks.setdefault(name, threading.Lock()):
            if name not in self._opened:
                self._opened[name] = loader()
            return self._opened[name]

    def path(self, dataset: Dataset) -> str:
        """Return the file or folder that the dataset is read from."""
        table_path = f"{self.folder}/{dataset.name}.parquet"
        return (
            table_path
            if exists(self.spark, table_path)
            else f"{self.folder}/{_EXPORT_NAMES[dataset]}"
        )

    def fingerprint(self, *datasets: Dataset) -> str:
        """Return a hash of the datasets' rows, independent of row order and file layout."""
        hashes = union_by_name(
            self[ds].select(xxhash64(lit(ds.name), to_json(struct("*"))).alias("row"))
            for ds in datasets
        )
        hash_sum = hashes.agg(F.sum(col("row").cast("decimal(38, 0)"))).first()[0]
        return f"{int(hash_sum or 0) % 2**64:016x}"

    def _open(self, dataset: Dataset) -> DataFrame:
        path = self.path(dataset)
        if path.endswith(".parquet"):
            return read_table(self.spark, path, dataset)
        if dataset == schemas.INBOX_FILES:
            return read_deliveries(self.spark, path)
        if dataset == schemas.BROKER_LINES:
            return read_lines(self.spark, path)
        for sheet in SHEETS:
            if dataset == sheet.dataset:
                tracker = self._once(TRACKER_WORKBOOK, self._open_tracker)
                return tracker.text_table(sheet).drop("file_no")
        df, self.rejected[dataset.name] = read_extract(self.spark, path, dataset)
        return df

    def _open_tracker(self) -> Workbooks:
        """Load the master tracker. Unlike a delivered copy, it must contain every sheet."""
        path = f"{self.folder}/{TRACKER_WORKBOOK}"
        files = self.spark.read.format("binaryFile").load(path)
        tracker = Workbooks(
            files.selectExpr(
                "1L AS file_no", "path AS file_name", "content AS file_bytes"
            )
        )
        outcomes = {
            row.sheet: row.outcome for row in tracker.headers().take(len(SHEETS))
        }
        if set(outcomes.values()) != {"ok"}:
            raise ValueError(
                f"cannot load the tracker {path}: {outcomes or 'the file is empty'}"
            )
        return tracker


def read_table(spark: SparkSession, path: str, dataset: Dataset) -> DataFrame:
    """Read a Parquet source, raising on missing columns that Spark would fill with nulls."""
    file_columns = parquet_columns(spark, path)
    if file_columns and (
        missing := [name for name in dataset.columns if name not in file_columns]
    ):
        raise ValueError(f"cannot load {path}: it lacks {', '.join(missing)}")
    return spark.read.schema(dataset.schema).parquet(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text log from a file or a folder of part files, preserving blank lines.

    `byte_offset` is only used for ordering, so it is populated with the line number.
    """
    lines = spark.read.text(path, lineSep="\n").select(col("value").alias("raw_line"))
    return number_file_rows(lines, "byte_offset")
