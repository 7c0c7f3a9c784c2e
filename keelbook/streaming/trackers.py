"""Streaming ingestion of the chartering desk's tracker workbooks from the inbox."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from keelbook.operators.keyed import anti_join, union_by_name, drop_nulls
from keelbook.session import run_concurrently
from keelbook.sources.deliveries import as_deliveries, empty_files
from keelbook.sources.listing import FileListing
from keelbook.sources.tables import AppendTable, RollupTable
from keelbook.sources.workbooks import OPEN_POSITIONS, Workbooks
from keelbook.streaming.job import LandingZone, StreamJob

_WORKBOOK_GLOB = "*.xlsx"


def _get_latest_entries(entries: DataFrame) -> DataFrame:
    """Return the version count, latest status and latest estimate for each voyage.

    Both structs start with the file and row number, so `max` selects the latest entry.
    """
    return entries.groupBy("voy_ref").agg(
        F.sum("versions").alias("versions"),
        F.max("latest").alias("latest"),
        F.max("estimated").alias("estimated"),
    )


class TrackerWorkbooks(StreamJob):
    """Maintain each voyage's latest status and earnings estimate as workbooks arrive.

    Latest means the highest delivery number, regardless of arrival order. Files that are empty,
    corrupt or lack a unique delivery number are quarantined by name without failing the stream.
    """

    @cached_property
    def positions(self) -> RollupTable:
        schema = """
            voy_ref string, versions bigint,
            latest struct<file_no: bigint, row_no: bigint, status: string>,
            estimated struct<file_no: bigint, row_no: bigint, est_tce_usd_day: double>"""
        return RollupTable(
            self.spark,
            f"{self.target}/positions",
            schema,
            ["voy_ref"],
            _get_latest_entries,
        )

    @cached_property
    def quarantine(self) -> AppendTable:
        """Quarantine table for files that cannot be read as workbooks."""
        path = f"{self.target}/unreadable_workbooks"
        return AppendTable(
            self.spark, path, "file_no bigint, error string, file_name string"
        )

    def arrivals(self, landing: LandingZone) -> DataFrame:
        self._inbox = landing.inbox
        return landing.deliveries(_WORKBOOK_GLOB)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        listing = FileListing(self.spark, self._inbox, _WORKBOOK_GLOB)
        new_empty_files_df = anti_join(
            empty_files(listing), self.quarantine.read(batch_id - 1), "file_name"
        )
        workbooks = Workbooks(
            as_deliveries(union_by_name([batch_df, new_empty_files_df]), listing)
        )
        estimate = col("est_tce_usd_day")
        entries_df = drop_nulls(workbooks.table(OPEN_POSITIONS), "voy_ref").withColumns(
            {
                "versions": lit(1),
                "latest": struct("file_no", "row_no", "status"),
                "estimated": when(
                    estimate.isNotNull(), struct("file_no", "row_no", estimate)
                ),
            }
        )
        commits = {
            "good": lambda: self.positions.upsert(entries_df, batch_id),
            "bad": lambda: self.quarantine.commit(workbooks.unreadable(), batch_id),
        }
        run_concurrently(self.spark, commits)

    def result(self) -> DataFrame:
        return self.positions.read().select(
            "voy_ref",
            "versions",
            "latest.file_no",
            "latest.status",
            "estimated.est_tce_usd_day",
        )
