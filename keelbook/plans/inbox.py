"""Ingest inbox files: agents' CSV bills and the chartering desk's tracker workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from keelbook import schemas
from keelbook.session import run_concurrently
from keelbook.sources import workbooks
from keelbook.sources.catalog import Sources
from keelbook.sources.deliveries import parse_delivered_bills
from keelbook.sources.folders import new_release
from keelbook.sources.sinks import quarantine_rows, write_parquet


def _load_workbooks(spark: SparkSession, source: str) -> workbooks.Workbooks:
    return workbooks.Workbooks(Sources(spark, source)[schemas.INBOX_FILES])


def accepted_bills(deliveries: DataFrame, target: str | None) -> DataFrame:
    """Parse delivered files, quarantine invalid files and records, and return the valid bills."""
    bills, rejected = parse_delivered_bills(deliveries)
    with new_release(deliveries.sparkSession, target, "rejected_records") as folder:
        quarantine_rows(rejected, folder, "delivered records were rejected")
    return bills


def scan_csv_extracts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Read the delivered port-cost files into one typed table, quarantining invalid records."""
    return accepted_bills(Sources(spark, source)[schemas.INBOX_FILES], target)


def scan_workbook_rows(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Parse the inbox workbooks into one table of sheet rows, reporting unreadable files."""
    inbox_workbooks = _load_workbooks(spark, source)
    with new_release(spark, target, "unreadable_workbooks") as folder:
        quarantine_rows(
            inbox_workbooks.unreadable(), folder, "workbooks are unreadable"
        )
    return inbox_workbooks.rows()


def locate_sheet_headers(spark: SparkSession, source: str) -> DataFrame:
    """Locate each tracker sheet's header in each inbox workbook, or report the failure reason."""
    return _load_workbooks(spark, source).headers()


def _stage_sheet(
    spark: SparkSession, source: str, target: str | None, sheet: workbooks.Sheet
) -> DataFrame:
    inbox_workbooks = _load_workbooks(spark, source)

    def report_skipped(folder: str) -> int:
        skipped = inbox_workbooks.headers((sheet,)).filter(col("outcome") != "ok")
        return quarantine_rows(
            skipped.select("file_no", "outcome"),
            f"{folder}/skipped_files",
            f"workbooks have no usable sheet {sheet.name}",
        )

    with new_release(spark, target, f"delivered_{sheet.dataset.name}") as folder:
        steps = {
            "rows": lambda: write_parquet(
                inbox_workbooks.table(sheet), f"{folder}/rows"
            ),
            "skipped": lambda: report_skipped(folder),
        }
        return run_concurrently(spark, steps)["rows"]


def scan_open_positions(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Stage fixtures from all inbox workbooks, reporting files that lack the sheet."""
    return _stage_sheet(spark, source, target, workbooks.OPEN_POSITIONS)


def scan_demurrage_claims(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Stage demurrage claims from all inbox workbooks, reporting files that lack the sheet."""
    return _stage_sheet(spark, source, target, workbooks.DEMURRAGE_CLAIMS)


def scan_bunker_budget(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Stage bunker budgets from all inbox workbooks, reporting files that lack the sheet."""
    return _stage_sheet(spark, source, target, workbooks.BUNKER_BUDGET)
