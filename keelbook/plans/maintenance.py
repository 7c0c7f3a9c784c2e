"""Incremental updates to stored tables between full loads. All jobs are safe to rerun.

The bills and P&L tables are initialised from ERP extracts, then updated from the inbox. Each path
includes a fingerprint of the initial inputs, so changed extracts or rates create a new table and
replay the whole inbox. A table therefore never mixes data from different source snapshots.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, xxhash64

from keelbook import schemas
from keelbook.operators import accounts, corrections, costs, dimensions
from keelbook.operators.keyed import (
    salted_semi_join,
    anti_join,
    lookup_join_checkpointed,
)
from keelbook.plans.books import VoyageAccounts, Inputs
from keelbook.plans.inbox import accepted_bills
from keelbook.session import checkpoint, run_concurrently, scratch_folder
from keelbook.settings import DEFAULTS, Settings
from keelbook.sources.tables import AppendTable, RollupTable, UpsertTable

BILL_SCHEMA = f"{schemas.PORT_COSTS.typed_schema}, outcome string, file_no bigint, record_no bigint"
PNL_SCHEMA = """
    voyage_id string, imo_number string, cp_date date, gross_freight_usd double,
    bunker_cost_usd double, port_cost_usd double, canal_transit_usd double,
    demurrage_cost_usd double, total_cost_usd double, net_result_usd double, total_days double,
    tce_usd double"""
CHARTERER_SCHEMA = (
    "charterer_id int, charterer_name string, first_cp_date date, last_cp_date date"
)

# Baseline table version: the ERP extract before any corrections.
_UNCORRECTED_FILE_NO = 0

# Source datasets for the P&L, other than the bills.
_OTHER_PNL_SOURCES = (
    schemas.VOYAGES,
    schemas.FREIGHT_INVOICES,
    schemas.LAYTIME_STATEMENTS,
    schemas.DEMURRAGE_CLAIMS,
    schemas.BUNKER_STEMS,
)


def _bills_folder(inputs: Inputs, target: str) -> str:
    return f"{target}/bills-{inputs.raw.fingerprint(schemas.PORT_COSTS)}"


def _pnl_name(inputs: Inputs) -> str:
    rates = (
        sorted(inputs.settings.usd_rates.items()),
        inputs.settings.claim_recovery_rate,
    )
    return f"pnl-{inputs.raw.fingerprint(*_OTHER_PNL_SOURCES)}-{zlib.crc32(repr(rates).encode()):08x}"


def _apply_bill_corrections(inputs: Inputs, folder: str) -> UpsertTable:
    """Initialise the bills table from the ERP extract if needed, then upsert new inbox files.

    Files are marked as applied last. If the job stops before then, reapplying them is idempotent.
    """
    spark = inputs.spark
    inbox = inputs.raw[schemas.INBOX_FILES]
    table = UpsertTable(spark, f"{folder}/port_bills", BILL_SCHEMA, ["port_call_id"])
    applied_files = AppendTable(spark, f"{folder}/applied_files", "file_key bigint")
    extract = inputs.typed(schemas.PORT_COSTS).withColumns(
        {"outcome": lit("kept"), "file_no": lit(None), "record_no": lit(None)}
    )
    table.upsert(extract, _UNCORRECTED_FILE_NO)

    files = inbox.filter(col("file_name").endswith(".csv"))
    files = files.withColumn("file_key", xxhash64("file_no", "file_name"))
    new_keys = checkpoint(
        anti_join(files.select("file_key"), applied_files.read(), "file_key")
    )
    if not new_keys.isEmpty():
        new_bills = accepted_bills(
            lookup_join_checkpointed(files, new_keys, "file_key", "left_semi"), folder
        )
        table.upsert(
            corrections.get_bill_upserts(table.read(), new_bills), table.version + 1
        )
        applied_files.commit(new_keys, table.version)
    return table


def merge_port_cost_corrections(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert late-arriving and corrected bills from the inbox into the stored port-cost table.

    Returns the stored bills, each `kept` from the extract, or `updated` or `inserted` by a file.
    """
    inputs = Inputs(spark, source, settings)
    folder = _bills_folder(inputs, target or scratch_folder(spark))
    return _apply_bill_corrections(inputs, folder).read().drop("record_no")


def refresh_pnl_incremental(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Incrementally refresh the stored voyage P&L with corrected bills and return the restatement.

    The P&L version tracks the bills version it reflects. Only voyages whose bills changed since
    that version are revalidated and recomputed; the result is compared with the uncorrected P&L.
    """
    inputs = Inputs(spark, source, settings)
    folder = _bills_folder(inputs, target or scratch_folder(spark))
    pnl = UpsertTable(spark, f"{folder}/{_pnl_name(inputs)}", PNL_SCHEMA, ["voyage_id"])
    steps = {
        "pnl": lambda: pnl.upsert(VoyageAccounts(inputs).results, _UNCORRECTED_FILE_NO),
        "bills": lambda: _apply_bill_corrections(inputs, folder),
    }
    bills = run_concurrently(spark, steps)["bills"]
    if pnl.version < bills.version:
        _restate_pnl(pnl, bills, inputs)
    return accounts.compare_pnl_snapshots(
        pnl.read(_UNCORRECTED_FILE_NO), pnl.read(), settings.gates.tolerance_usd
    )


def _restate_pnl(pnl: UpsertTable, bills: UpsertTable, inputs: Inputs) -> None:
    affected_ids = checkpoint(
        corrections.affected_voyages(
            bills.read(pnl.version), bills.written_after(pnl.version)
        )
    )
    sources = (
        (inputs.voyages, "row_no"),
        (inputs.invoices, "row_no"),
        (inputs.statements, "row_no"),
        (costs.bills_in_usd(bills.read(), inputs.settings.usd_rates), "port_call_id"),
        (inputs.stems, "stem_id"),
    )
    recomputed = accounts.voyage_accounts(
        *[
            salted_semi_join(df, affected_ids, "voyage_id", salt_by=id_col)
            for df, id_col in sources
        ]
    )
    pnl.upsert(
        accounts.with_results(accounts.accepted(recomputed)),
        bills.version,
        delete=affected_ids,
    )


def open_charterer_dimension(spark: SparkSession, target: str) -> RollupTable:
    """Open the charterer dimension table stored under `target`."""
    path = f"{target}/charterers"
    merge_fn = dimensions.merge_charterers
    return RollupTable(spark, path, CHARTERER_SCHEMA, ["charterer_name"], merge_fn)


def load_charterers(table: RollupTable, voyages: DataFrame) -> None:
    """Upsert charterers from a batch of voyages into the stored charterer dimension."""
    table.upsert(
        dimensions.build_charterer_upserts(table.read(), voyages), table.version + 1
    )


def upsert_charterer_dimension(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert the charterer dimension one charter year at a time, keeping surrogate keys stable.

    Undated voyages load last. One scan of the voyages finds each charterer's date range per year.
    """
    table = open_charterer_dimension(spark, target or scratch_folder(spark))
    date_bounds = checkpoint(
        Inputs(spark, source, settings)
        .voyages.groupBy(F.year("cp_date").alias("year"), "charterer")
        .agg(explode(array(F.min("cp_date"), F.max("cp_date"))).alias("cp_date"))
    )
    years = [row.year for row in date_bounds.select("year").distinct().collect()]
    for year in sorted(years, key=lambda year: (year is None, year)):
        load_charterers(table, date_bounds.filter(col("year").eqNullSafe(year)))
    return table.read()
