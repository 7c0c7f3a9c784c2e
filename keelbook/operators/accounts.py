"""Voyage accounts: per-voyage aggregation of booked amounts, validation and P&L."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, try_divide, when

from keelbook.functions.numbers import or_zero, total
from keelbook.functions.text import is_flagged
from keelbook.operators.costs import bunker_by_voyage, port_costs_by_voyage
from keelbook.operators.keyed import drop_nulls
from keelbook.schemas import VOYAGES

# Fields that must be non-null to split a voyage into legs.
REQUIRED_FIELDS = (
    "voyage_id",
    "imo_number",
    "charterer",
    "cargo_grade",
    "load_port",
    "ballast_origin",
    "actual_load_date",
    "actual_discharge_date",
    "laden_days",
    "ballast_days",
)

# Amount columns of an account. Nulls are filled with zero for accepted voyages.
AMOUNTS = (
    "gross_freight_usd",
    "ws_points",
    "flat_rate_usd_per_mt",
    "bunker_cost_usd",
    "load_fees_usd",
    "load_canal_usd",
    "discharge_fees_usd",
    "discharge_canal_usd",
    "demurrage_cost_usd",
)

PNL_COLUMNS = (
    "voyage_id",
    "imo_number",
    "cp_date",
    "gross_freight_usd",
    "bunker_cost_usd",
    "port_cost_usd",
    "canal_transit_usd",
    "demurrage_cost_usd",
    "total_cost_usd",
    "net_result_usd",
    "total_days",
    "tce_usd",
)

ACCEPTED = "accepted"


def voyage_accounts(
    voyages: DataFrame,
    invoices: DataFrame,
    statements: DataFrame,
    usd_bills: DataFrame,
    stems: DataFrame,
) -> DataFrame:
    """Add a validation `verdict` to every voyage row and booked amounts to each ID's first row.

    Each source is aggregated to one row per voyage before the join, so it is shuffled once, partial
    aggregation reduces hot keys, and stems and bills cannot cause join fan-out. The wide voyage
    rows are joined last, on the unique `row_no`, so filters on them are pushed down to the scan.
    """
    voyages_with_id = drop_nulls(voyages, "voyage_id")
    accounts = voyages_with_id.groupBy("voyage_id").agg(F.min("row_no").alias("row_no"))
    for totals in (
        _aggregate_freight(invoices),
        _aggregate_settlements(statements),
        port_costs_by_voyage(usd_bills),
        bunker_by_voyage(stems),
    ):
        accounts = accounts.join(totals, "voyage_id", "left")
    return (
        voyages.join(
            accounts.withColumnRenamed("voyage_id", "account"), "row_no", "left"
        )
        .withColumn("verdict", _validation_verdict())
        .drop("account", "invoices", "statements", "unconverted_bills", "stems")
    )


def _aggregate_freight(invoices: DataFrame) -> DataFrame:
    """Aggregate invoices by voyage. Accepted voyages have exactly one, so `max` picks its value."""
    return invoices.groupBy("voyage_id").agg(
        count("*").alias("invoices"),
        F.max("gross_freight_usd").alias("gross_freight_usd"),
        F.max("worldscale_points").alias("ws_points"),
        F.max("flat_rate_usd_per_mt").alias("flat_rate_usd_per_mt"),
    )


def _aggregate_settlements(statements: DataFrame) -> DataFrame:
    """Aggregate laytime cost by voyage: despatch paid is positive, demurrage earned is negative.

    The sign comes from `net_hours`, because the sign of the stated amount is unreliable.
    """
    amount = F.abs("amount_usd")
    hours = col("net_hours")
    return statements.groupBy("voyage_id").agg(
        count("*").alias("statements"),
        F.max(when(hours < 0, amount).when(hours >= 0, 0 - amount)).alias(
            "demurrage_cost_usd"
        ),
        F.max("nor_date").alias("nor_date"),
        F.max(is_flagged("disputed")).alias("disputed"),
    )


@cache
def _validation_verdict() -> Column:
    def any_null(*names: str) -> Column:
        return expr(" OR ".join(f"{name} IS NULL" for name in names))

    return (
        when(any_null("account") & ~any_null("voyage_id"), "repeated_id")
        .when(any_null(*REQUIRED_FIELDS), "incomplete")
        .when(total_days() == 0, "zero_days")
        .when(any_null("gross_freight_usd") | (col("invoices") > 1), "invoice")
        .when(
            any_null("demurrage_cost_usd", "nor_date") | (col("statements") > 1),
            "laytime",
        )
        .when(col("unconverted_bills") > 0, "currency")
        .otherwise(ACCEPTED)
    )


@cache
def total_days() -> Column:
    """Return the sum of a voyage's laden and ballast days."""
    return col("laden_days") + col("ballast_days")


def rejected(accounts: DataFrame) -> DataFrame:
    """Return the voyage rows that failed validation for the mart, with their verdicts."""
    return accounts.filter(col("verdict") != ACCEPTED).select(
        *VOYAGES.columns, "verdict"
    )


def totals_by_verdict(accounts: DataFrame) -> DataFrame:
    """Aggregate row count, freight and fuel cost by verdict, using a voyage's highest invoice."""
    return accounts.groupBy("verdict").agg(
        count("*").alias("voyage_rows"),
        total("gross_freight_usd").alias("gross_freight_usd"),
        total("bunker_cost_usd").alias("bunker_cost_usd"),
    )


def accepted(accounts: DataFrame) -> DataFrame:
    """Return the accounts valid for the mart, with null amounts as zero and flags as booleans."""
    valid_df = accounts.filter(col("verdict") == ACCEPTED)
    return valid_df.drop(
        "verdict", "vessel_name", "laycan_start", "laycan_end"
    ).withColumns(
        {
            "sts_transfer": is_flagged("sts_transfer"),
            **{name: or_zero(name) for name in AMOUNTS},
        }
    )


def with_estimates(accounts: DataFrame, estimates: DataFrame) -> DataFrame:
    """Add the desk's latest earnings estimate as `est_tce`."""
    by_voyage = estimates.selectExpr(
        "voy_ref AS voyage_id", "est_tce_usd_day AS est_tce"
    )
    return accounts.join(by_voyage, "voyage_id", "left")


def with_results(accounts: DataFrame) -> DataFrame:
    """Add the cost, net result and time charter equivalent (TCE) of accepted voyages.

    TCE is the net result per day over the whole voyage, not the mean of the two legs' rates.
    """
    port_cost = col("load_fees_usd") + col("discharge_fees_usd")
    canal_cost = col("load_canal_usd") + col("discharge_canal_usd")
    total_cost = (
        col("bunker_cost_usd") + port_cost + canal_cost + col("demurrage_cost_usd")
    )
    net_result = col("gross_freight_usd") - total_cost
    return accounts.withColumns(
        {
            "port_cost_usd": port_cost,
            "canal_transit_usd": canal_cost,
            "total_cost_usd": total_cost,
            "net_result_usd": net_result,
            "total_days": total_days(),
            "tce_usd": try_divide(net_result, total_days()),
        }
    )


def compare_pnl_snapshots(
    before: DataFrame, after: DataFrame, tolerance_usd: float
) -> DataFrame:
    """Diff two P&L snapshots, marking each voyage `added`, `removed`, `restated` or `unchanged`."""
    old = before.selectExpr("voyage_id", "net_result_usd AS net_before_usd")
    new = after.selectExpr(
        "voyage_id", "net_result_usd AS net_after_usd", "tce_usd AS tce_after_usd"
    )
    net_before = col("net_before_usd")
    net_after = col("net_after_usd")
    outcome = (
        when(net_before.isNull(), "added")
        .when(net_after.isNull(), "removed")
        .when(F.abs(net_after - net_before) > tolerance_usd, "restated")
        .otherwise("unchanged")
    )
    return old.join(new, "voyage_id", "full").select(
        "voyage_id", outcome.alias("outcome"), net_before, net_after, "tce_after_usd"
    )
