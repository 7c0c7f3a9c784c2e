"""Write Parquet, CSV and JSON Lines outputs, and read them back."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from keelbook.schemas import BROKER_LINES, CLEANED_SCHEMAS

log = logging.getLogger(__name__)

_CSV_DIALECT = {"header": True, "escape": '"', "lineSep": "\n", "encoding": "UTF-8"}

# Spark's reader turns `""` into null unless `nullValue` is set to something else. This sentinel
# uses Unicode noncharacters and is never written; nulls are written as empty, unquoted fields.
_NULL_SENTINEL = "\ufdd0null\ufdd1"

# A multiline CSV file is not splittable and is read by a single task, so keep each one small.
_ROWS_PER_CSV_FILE = 1_000_000


def write_parquet(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads from it."""
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_csv(rows: DataFrame, path: str) -> None:
    """Write a new folder of CSV files with a header.

    Preserves whitespace, quotes, line breaks and the distinction between empty strings and nulls.
    """
    rows.write.options(
        **_CSV_DIALECT,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=_ROWS_PER_CSV_FILE,
    ).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a folder written by `write_csv`, failing if a header does not match the schema."""
    reader = spark.read.schema(schema).options(**_CSV_DIALECT)
    return reader.csv(
        path, multiLine=True, nullValue=_NULL_SENTINEL, enforceSchema=False
    )


def write_cleaned(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a dataset to the cleaned layer with its declared schema, and read it back.

    Broker log lines are written unchanged and stay in order across part files.
    """
    path = f"{folder}/{name}"
    if name == BROKER_LINES.name:
        rows.orderBy("byte_offset").select("raw_line").write.text(path, lineSep="\n")
    else:
        write_csv(rows.to(StructType.fromDDL(CLEANED_SCHEMAS[name])), path)
    return read_cleaned(rows.sparkSession, folder, name)


def read_cleaned(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a dataset from a release of the cleaned layer."""
    if name == BROKER_LINES.name:
        return spark.read.text(f"{folder}/{name}", lineSep="\n").toDF("raw_line")
    return read_csv(spark, f"{folder}/{name}", CLEANED_SCHEMAS[name])


def quarantine_rows(rows: DataFrame, path: str, description: str) -> int:
    """Quarantine rows for manual review, log their location, and return the row count."""
    count = write_parquet(rows, path).count()
    if count:
        log.warning("%d %s: see %s", count, description, path)
    return count
