"""Standalone jobs for each pipeline step from the sources to voyage P&L and legs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from keelbook.operators import accounts, legs
from keelbook.plans.books import VoyageAccounts
from keelbook.plans.mart import open_accounts
from keelbook.session import checkpoint, run_concurrently, scratch_folder
from keelbook.settings import DEFAULTS, Settings
from keelbook.sources.folders import new_release
from keelbook.sources.sinks import quarantine_rows, write_parquet

_LEG_DIMENSIONS = ("dim_charterer", "dim_cargo", "dim_port")


def _prepare_leg_inputs(
    voyage_accounts: VoyageAccounts, columns: tuple[str, ...], *extra_tables: str
) -> list[DataFrame]:
    """Return the accepted voyages (materialized with `columns`), `extra_tables` and dimensions.

    `extra_tables` names attributes of `voyage_accounts`. The dimensions are written to Parquet so
    that Spark has size statistics when it plans the lookup joins.
    """
    folder = scratch_folder(voyage_accounts.inputs.spark)

    def write_dimension(name: str) -> DataFrame:
        return write_parquet(getattr(voyage_accounts, name), f"{folder}/{name}")

    steps = {
        "voyages": lambda: legs.number_voyages(
            voyage_accounts.accepted.select("row_no", *columns)
        ),
        **{name: partial(getattr, voyage_accounts, name) for name in extra_tables},
        **{name: partial(write_dimension, name) for name in _LEG_DIMENSIONS},
    }
    return list(run_concurrently(voyage_accounts.inputs.spark, steps).values())


def screen_voyages(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Validate voyage rows for the mart and quarantine invalid rows with a rejection reason.

    The verdict is the first that applies: `repeated_id`, `incomplete`, `zero_days`, `invoice` or
    `laytime` (not exactly one usable document), `currency` (a bill with no FX rate), `accepted`.
    """
    voyage_accounts = VoyageAccounts.open(spark, source, settings)
    screened_df = checkpoint(
        voyage_accounts.accounts.select(
            *voyage_accounts.inputs.voyages.columns, "verdict"
        )
    )
    with new_release(spark, target, "rejected_voyages") as folder:
        quarantine_rows(
            accounts.rejected(screened_df), folder, "voyage rows were rejected"
        )
    return screened_df.select("row_no", "voyage_id", "verdict")


def screening_impact(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the freight and bunker costs excluded from the mart, by rejection reason."""
    return accounts.totals_by_verdict(
        VoyageAccounts.open(spark, source, settings).accounts
    )


def assemble_voyage_inputs(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join each accepted voyage's freight, costs, demurrage and estimate into one wide row."""
    voyage_accounts = VoyageAccounts.open(spark, source, settings)
    voyage_columns = (
        "voyage_id",
        "laden_days",
        "ballast_days",
        "sts_transfer",
        "disputed",
    )
    enriched_df = accounts.with_estimates(
        voyage_accounts.accepted, voyage_accounts.estimates
    )
    return enriched_df.select(*voyage_columns, *accounts.AMOUNTS, "est_tce")


def voyage_pnl(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the revenue, cost, net result and daily earnings of each accepted voyage."""
    return VoyageAccounts.open(spark, source, settings).results.select(
        *accounts.PNL_COLUMNS
    )


def split_legs(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Expand each accepted voyage into two legs with ids, dates and dimension keys."""
    voyage_accounts = VoyageAccounts.open(spark, source, settings)
    legs_df = legs.build_keyed_legs(
        *_prepare_leg_inputs(voyage_accounts, legs.ROUTE_INPUTS)
    )
    foreign_keys = ("charterer_id", "cargo_id", "origin_port_id", "destination_port_id")
    return legs_df.select(
        "leg_id",
        "voyage_id",
        "leg_type",
        *foreign_keys,
        "start_date",
        "end_date",
        "leg_days",
    )


def leg_tce(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Allocate each voyage's freight and costs to its two legs and compute each leg's TCE."""
    legs_df = VoyageAccounts.open(spark, source, settings).legs
    return legs_df.select("voyage_id", "leg_days", *legs.LEG_AMOUNTS, "tce")


def fact_voyage_leg(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the voyage leg fact table. The n-th accepted voyage gets leg ids 2n - 1 and 2n."""
    voyage_accounts = VoyageAccounts.open(spark, source, settings)
    columns = (*legs.FACT_INPUTS, *accounts.AMOUNTS)
    return legs.build_fact_table(
        *_prepare_leg_inputs(voyage_accounts, columns, "estimates")
    )


def rollup_legs(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate leg days, freight and costs to voyage level, from a mart or raw sources."""
    return legs.rollup_to_voyages(open_accounts(spark, source, settings).legs)
