"""Read files delivered by port agents and the chartering desk, and parse their port bills.

A deliveries DataFrame has `file_no`, `file_name` and `file_bytes`. A higher number means a later
delivery. The number is the only way to tell which delivery supersedes another, so a file without
a unique number gets a null `file_no` and is reported by name instead of being parsed.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    isnull,
    lit,
    regexp_extract,
    regexp_replace,
    when,
)

from keelbook.functions.dates import iso_date
from keelbook.functions.text import is_blank
from keelbook.operators.keyed import lookup_join, union_by_name, drop_nulls
from keelbook.operators.staging import typed
from keelbook.schemas import INBOX_FILES, PORT_COSTS
from keelbook.session import checkpoint
from keelbook.sources import text_files
from keelbook.sources.listing import FileListing

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
UNNUMBERED = "no_number_of_its_own"

_BILL_COLUMNS = (*PORT_COSTS.columns, "agent_note")
_REQUIRED_BILL_COLUMNS = ("port_call_id", "voyage_id", "port_type", "currency")


class DeliveredBills(NamedTuple):
    """Typed bills parsed from CSV deliveries, and the rejected records."""

    bills: DataFrame
    rejected: DataFrame


def delivery_number() -> Column:
    """Extract the first number in `file_name`. A date such as `2024-03-01` becomes 20240301."""
    digits = regexp_extract(
        "file_name", "[0-9]{4}-[0-9]{2}-[0-9]{2}|^-?[0-9]+|[0-9]+", 0
    )
    return regexp_replace(digits, "(?<=.)-", "").try_cast("bigint")


def as_deliveries(files: DataFrame, listing: FileListing) -> DataFrame:
    """Add `file_no` to `file_name` and `file_bytes` rows; null if not unique in the listing."""
    file_count = count("*").over(Window.partitionBy(delivery_number()))
    numbers = listing.files.select(
        "file_name", when(file_count == 1, delivery_number()).alias("file_no")
    )
    return lookup_join(files, drop_nulls(numbers, "file_no"), "file_name").select(
        *INBOX_FILES.columns
    )


def empty_files(listing: FileListing) -> DataFrame:
    """Return `file_name` and `file_bytes` for the zero-byte files that Spark's readers skip."""
    return listing.empty_files().select("file_name", lit(b"").alias("file_bytes"))


def read_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Read the CSV files and workbooks in a folder. Each file type is numbered independently."""

    def read_matching(pattern: str) -> DataFrame:
        listing = FileListing(spark, folder, pattern)
        non_empty_files = listing.contents().join(listing.files, "file_key")
        return as_deliveries(
            union_by_name([non_empty_files, empty_files(listing)]), listing
        )

    return union_by_name(map(read_matching, ["*.csv", "*.xlsx"]))


def filter_by_suffix(deliveries: DataFrame, suffix: str) -> DataFrame:
    """Return `file_no` and `file_bytes` for numbered deliveries with the given suffix."""
    numbered = drop_nulls(deliveries, "file_no")
    return numbered.filter(col("file_name").endswith(suffix)).select(
        "file_no", "file_bytes"
    )


def unnumbered_files(deliveries: DataFrame, suffix: str) -> DataFrame:
    """Return the names of deliveries with the given suffix and no `file_no` to order them by."""
    return deliveries.filter(
        isnull("file_no") & col("file_name").endswith(suffix)
    ).select("file_name")


def with_file_names(df: DataFrame, deliveries: DataFrame, suffix: str) -> DataFrame:
    """Add `file_name` by joining on `file_no` to the deliveries with the given suffix."""
    names = deliveries.filter(col("file_name").endswith(suffix)).select(
        "file_no", "file_name"
    )
    return lookup_join(df, names, "file_no")


def parse_delivered_bills(deliveries: DataFrame) -> DeliveredBills:
    """Parse the port bills in `.csv` deliveries, mapping columns by each file's header.

    A record is rejected, but keeps its number, if its field count differs from the header's or
    its call ID, voyage, port type or currency is blank. An entire file is rejected if it is not
    valid UTF-8, has no header or has no delivery number.
    """
    files = filter_by_suffix(deliveries, ".csv").withColumnRenamed(
        "file_no", "file_key"
    )
    records = checkpoint(
        text_files.parse_csv_records(text_files.split_into_chunks(files))
    )
    rejection_reason = when(~col("is_whole"), "wrong_field_count").when(
        greatest(*map(is_blank, _REQUIRED_BILL_COLUMNS)), "blank_required_field"
    )
    validated = text_files.bind_columns(
        records, text_files.headers(records), _BILL_COLUMNS
    )
    validated = validated.withColumn("problem", rejection_reason)
    bills = (
        validated.filter(isnull("problem"))
        .select(col("file_key").alias("file_no"), "record_no", *_BILL_COLUMNS)
        .withColumn("call_date", iso_date("call_date"))
    )
    headers_and_errors = records.filter("record_no IS NULL OR record_no = 0")
    errors = union_by_name(
        [
            drop_nulls(validated, "problem"),
            records.filter(isnull("record_no")).withColumn(
                "problem", lit("undecodable_file")
            ),
            files.join(headers_and_errors, "file_key", "left_anti").withColumn(
                "problem", lit("empty_file")
            ),
        ]
    ).select(col("file_key").alias("file_no"), "record_no", "problem", "fields")
    unnumbered = unnumbered_files(deliveries, ".csv").withColumn(
        "problem", lit(UNNUMBERED)
    )
    rejected = union_by_name([with_file_names(errors, deliveries, ".csv"), unnumbered])
    return DeliveredBills(typed(bills, PORT_COSTS), rejected)
