"""Read raw source system exports: seven ERP extracts, the broker log and the master tracker.

An exports folder has one subfolder per export, named by export number. A redelivered file is
stored next to the original with a higher delivery number as its prefix, as in `17_voyages.csv`;
an unprefixed name counts as delivery 0. All exports are read together in a few shared Spark jobs.
"""

from __future__ import annotations

from dataclasses import replace
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_except,
    bool_and,
    coalesce,
    col,
    collect_list,
    explode,
    isnull,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    when,
)

from keelbook import schemas
from keelbook.functions.dates import iso_date
from keelbook.functions.mapping import translate
from keelbook.functions.numbers import parse_number
from keelbook.operators import messages
from keelbook.operators.keyed import (
    last_per_key,
    lookup_join_checkpointed,
    union_by_name,
)
from keelbook.operators.ordering import number_rows
from keelbook.operators.staging import typed
from keelbook.schemas import Dataset
from keelbook.session import checkpoint, run_concurrently, apply_query_settings
from keelbook.sources import text_files
from keelbook.sources.listing import FileListing
from keelbook.sources.workbooks import SHEETS, Workbooks

# Export file names used by the source systems.
FLAT_RATES_EXPORT = "worldscale_flat_rates.csv"
BROKER_LOG = "broker_messages.jsonl"
TRACKER_WORKBOOK = "excel_tracker.xlsx"
EXTRACTS = {
    schemas.VESSELS: "vessels.csv",
    schemas.VOYAGES: "voyages.csv",
    schemas.FLAT_RATES: FLAT_RATES_EXPORT,
    schemas.FREIGHT_INVOICES: "freight_invoices.csv",
    schemas.PORT_COSTS: "port_costs.csv",
    schemas.BUNKER_STEMS: "bunker_stems.csv",
    schemas.LAYTIME_STATEMENTS: "laytime_statements.csv",
}
EXPECTED_FILES = (*EXTRACTS.values(), BROKER_LOG, TRACKER_WORKBOOK)

_DELIVERY_PREFIX = "^(-?[0-9]+)_"
# Header aliases mapped to column names when reading a single extract.
_SYNONYMS = {"month": "rate_month"}


class Extract(NamedTuple):
    """An extract's rows in the dataset's schema, and its records with the wrong field count."""

    rows: DataFrame
    rejected: DataFrame


def read_extract(spark: SparkSession, path: str, dataset: Dataset) -> Extract:
    """Read one ERP extract from a CSV file or folder of part files, mapping columns by header.

    Strings are left unchanged, and unparseable dates and numbers become null. `row_no` numbers the
    records in file order. Raises `ValueError` if a part file is empty, not UTF-8 or missing a
    column, because its amounts would otherwise count as zero.
    """
    listing = FileListing(spark, path)
    records = checkpoint(text_files.parse_csv_records(listing.pieces()))
    headers = text_files.headers(records, _SYNONYMS)
    missing = array_except(lit(_columns(dataset)), coalesce("labels", array()))
    file_checks = listing.files.join(headers, "file_key", "left").withColumn(
        "missing", missing
    )
    if invalid := file_checks.filter(size("missing") > 0).orderBy("file_key").first():
        error = (
            f"lacks {', '.join(invalid.missing)}"
            if invalid.labels
            else "is empty or not UTF-8"
        )
        raise ValueError(f"cannot load {path}: {invalid.file_name} {error}")

    parsed = text_files.bind_columns(records, headers, _columns(dataset))
    if listing.files.count() > 1:
        parsed = number_rows(parsed, ["file_key", "record_no"], "row_no")
    else:
        parsed = parsed.withColumn("row_no", col("record_no"))
    valid_df = parsed.filter("is_whole").withColumns(_values(dataset))
    casts = [
        col(name).try_cast(dtype).alias(name) for name, dtype in dataset.columns.items()
    ]
    return Extract(
        valid_df.select(*casts),
        parsed.filter("NOT is_whole").select("row_no", "fields"),
    )


class Exports:
    """Reader that scans a folder of exports once for both validation and loading."""

    def __init__(self, spark: SparkSession, folder: str):
        listing = FileListing(apply_query_settings(spark), folder)
        delivery_no = regexp_extract("file_name", _DELIVERY_PREFIX, 1).try_cast(
            "bigint"
        )
        export_files = listing.files.select(
            "file_key",
            col("folder_name").try_cast("bigint").alias("export_no"),
            coalesce(delivery_no, lit(0)).alias("file_no"),
            regexp_replace("file_name", _DELIVERY_PREFIX, "").alias("file_name"),
        ).filter("export_no IS NOT NULL")
        self._empty = listing.empty_files()
        self._numbers = export_files.select("export_no").distinct()
        expected = export_files.filter(col("file_name").isin(*EXPECTED_FILES))
        self._files = checkpoint(
            last_per_key(expected, ["export_no", "file_name"], "file_no")
        )

        def keep_latest(df: DataFrame) -> DataFrame:
            return lookup_join_checkpointed(
                df, self._files.select("file_key"), "file_key", "left_semi"
            )

        def read_trackers() -> Workbooks:
            files = keep_latest(listing.contents(".xlsx")).withColumnRenamed(
                "file_key", "file_no"
            )
            return Workbooks(files.withColumn("file_name", lit(TRACKER_WORKBOOK)))

        csv_chunks = listing.pieces(".csv")
        log_chunks = listing.pieces(".jsonl")

        def read_records() -> tuple[DataFrame, DataFrame]:
            records = checkpoint(text_files.parse_csv_records(keep_latest(csv_chunks)))
            return records, checkpoint(
                records.filter("record_no IS NULL OR record_no = 0")
            )

        readers = {
            "records": read_records,
            "lines": lambda: text_files.parse_log_lines(keep_latest(log_chunks)),
            "trackers": read_trackers,
        }
        parsed, self._lines, self._trackers = run_concurrently(spark, readers).values()
        self._records, headers_and_errors = parsed
        self._headers = text_files.headers(headers_and_errors)
        self._undecodable = headers_and_errors.filter("record_no IS NULL")

    @cached_property
    def checks(self) -> DataFrame:
        """Return `file_no`, `outcome`, `missing` and `accepted` per export and expected file.

        The outcome is `absent`, `unreadable`, `incomplete` (`missing` lists the columns or sheets)
        or `ok`. An export is accepted only if all its files are `ok`.
        """
        sheets = self._trackers.headers().withColumnRenamed("file_no", "file_key")
        valid_sheets = sheets.filter("outcome = 'ok'").groupBy("file_key")
        label_dfs = [
            self._headers,
            valid_sheets.agg(collect_list("sheet").alias("labels")),
        ]
        error_dfs = [
            self._empty,
            self._undecodable,
            self._lines.filter("line_no IS NULL"),
            sheets.filter("outcome = 'unreadable'"),
        ]
        unreadable = (
            union_by_name(error_dfs)
            .selectExpr("file_key", "true AS unreadable")
            .distinct()
        )

        required_by_file = {
            name: _columns(dataset) for dataset, name in EXTRACTS.items()
        }
        required_by_file[TRACKER_WORKBOOK] = [sheet.name for sheet in SHEETS]
        required = translate(col("file_name"), required_by_file)
        empty_array = array().cast("array<string>")
        missing = sort_array(array_except(required, coalesce("labels", empty_array)))
        file_error = when(isnull("file_no"), "absent").when(
            col("unreadable"), "unreadable"
        )
        outcome = file_error.when(size("missing") > 0, "incomplete").otherwise("ok")
        all_ok = bool_and(col("outcome") == "ok").over(Window.partitionBy("export_no"))
        return checkpoint(
            self._numbers.withColumn("file_name", explode(lit(list(EXPECTED_FILES))))
            .join(self._files, ["export_no", "file_name"], "left")
            .join(union_by_name(label_dfs), "file_key", "left")
            .join(unreadable, "file_key", "left")
            .withColumn(
                "missing", coalesce(when(file_error.isNull(), missing), empty_array)
            )
            .withColumn("outcome", outcome)
            .withColumn("accepted", all_ok)
            .select(
                "export_no", "file_name", "file_no", "outcome", "missing", "accepted"
            )
        )

    def load(self, dataset: Dataset) -> Extract:
        """Load a dataset's typed rows from the accepted exports, keyed by `export_no` and `row_no`.

        Event times remain strings, since an unparseable timestamp can still contain a valid date.
        Rejected records have `export_no`, `file_name`, `row_no` and `fields`.
        """
        if dataset in EXTRACTS:
            file_name = EXTRACTS[dataset]
            columns = _columns(dataset)
            headers = self._of_accepted(self._headers, file_name)
            df = text_files.bind_columns(self._records, headers, columns)
            df = df.withColumns({**_values(dataset), "row_no": col("record_no")})
        elif dataset == schemas.BROKER_LINES:
            file_name = BROKER_LOG
            columns = list(messages.MESSAGE_KEYS)
            df = messages.parse_lines(self._lines).withColumn(
                "fields", array("raw_line")
            )
            df = df.withColumnsRenamed({"line_no": "row_no", "is_message": "is_whole"})
        else:
            file_name = TRACKER_WORKBOOK
            columns = _columns(dataset)
            sheet = next(sheet for sheet in SHEETS if sheet.dataset == dataset)
            df = self._trackers.text_table(sheet).withColumnRenamed(
                "file_no", "file_key"
            )
            df = df.withColumns({"is_whole": lit(True), "fields": array(*columns)})
        df = self._of_accepted(df, file_name).withColumn("file_name", lit(file_name))
        valid_df = df.filter("is_whole").select("export_no", "row_no", *columns)
        return Extract(
            typed(valid_df, replace(dataset, times=())),
            df.filter("NOT is_whole").select(
                "export_no", "file_name", "row_no", "fields"
            ),
        )

    @cached_property
    def _accepted_files(self) -> DataFrame:
        return checkpoint(
            self._files.join(self.checks.filter("accepted"), "export_no", "left_semi")
        )

    def _of_accepted(self, df: DataFrame, file_name: str) -> DataFrame:
        files = self._accepted_files.filter(col("file_name") == file_name)
        return lookup_join_checkpointed(
            df, files.select("file_key", "export_no"), "file_key", "inner"
        )


def _columns(dataset: Dataset) -> list[str]:
    return [name for name in dataset.columns if name != "row_no"]


def _values(dataset: Dataset) -> dict[str, Column]:
    """Build expressions that parse fields as dates, doubles or strings. Empty fields are null."""
    parsers = {"date": iso_date, "string": lambda name: nullif(name, lit(""))}
    return {
        name: parsers.get(dataset.columns[name], parse_number)(name)
        for name in _columns(dataset)
    }
