"""Data quality gates, row-level integrity checks, and reconciliation of legs to the sources.

Each gate returns all its check results and logs whether it passed. `gates.failed_checks` derives
that outcome from the results, and the CLI maps it to the exit status. Given the folder of a
published `mart`, checks read its stored legs instead of recomputing them, which detects drift
from the sources.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from keelbook import schemas
from keelbook.operators import gates, integrity, reconciliation
from keelbook.operators.expectations import (
    TOLERANCE,
    Expectation,
    Metric,
    evaluate_expectations,
)
from keelbook.plans.books import VoyageAccounts, Inputs
from keelbook.plans.mart import Mart, write_draft_mart, validate_mart
from keelbook.session import scratch_folder
from keelbook.settings import DEFAULTS, Settings

# Default expectations, used unless the caller supplies their own.
STANDING_EXPECTATIONS = (
    Expectation("vessel_rows", "equals", Metric("vessels", "count(*)"), 20),
    Expectation("flat_rate_rows", "equals", Metric("flat_rates", "count(*)"), 606),
    Expectation(
        "leg_rows",
        "equals",
        Metric("leg_tce", "count(*)"),
        Metric("voyage_pnl", "count(*)").times(2),
    ),
    Expectation(
        "freight_total",
        "near",
        Metric.total("voyage_pnl", "gross_freight_usd"),
        Metric.total("freight_invoices", "gross_freight_usd"),
    ),
    Expectation(
        "mean_leg_fuel",
        "near",
        Metric.mean("leg_tce", "bunker_cost_usd"),
        Metric.mean("voyage_pnl", "bunker_cost_usd").times(0.5),
    ),
    Expectation("has_claims", "holds", Metric("demurrage_claims", "count(*) > 0")),
    Expectation(
        "no_negative_freight",
        "holds",
        Metric("freight_invoices", "count_if(gross_freight_usd < 0) = 0"),
    ),
    Expectation(
        "dates_in_order",
        "holds",
        Metric("voyages", "count_if(actual_discharge_date < actual_load_date) = 0"),
    ),
)


def check_expectations(
    spark: SparkSession,
    source: str,
    expectations: Sequence[Expectation] = STANDING_EXPECTATIONS,
    tolerance: float = TOLERANCE,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Check named metrics against expected values, other metrics or conditions.

    A metric may read any source dataset (typed but not cleaned), `voyage_pnl` or `leg_tce`.
    """
    voyage_accounts = VoyageAccounts.open(spark, source, settings)
    loaders = {
        dataset.name: partial(voyage_accounts.inputs.typed, dataset)
        for dataset in schemas.SOURCES
    }
    loaders |= {
        "voyage_pnl": lambda: voyage_accounts.results,
        "leg_tce": lambda: voyage_accounts.legs,
    }
    return gates.decide(
        "expectation", evaluate_expectations(spark, loaders, expectations, tolerance)
    ).checks


def check_cleaned_layer(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check the cleaned layer for blank ports or amounts and excess unreferenced tracker rows."""
    inputs = Inputs(spark, source, settings)
    cleaned_tables = {
        "voyages": inputs.cleaned_voyages,
        "port_costs": inputs.cleaned_bills,
        "laytime_statements": inputs.cleaned_statements,
        "open_positions": inputs.referenced_positions,
    }
    return gates.cleaning_gate(cleaned_tables, settings.gates).checks


def check_staging(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check staging row counts and detect voyages with duplicate invoices or statements."""
    inputs = Inputs(spark, source, settings)
    datasets = (
        schemas.FLAT_RATES,
        schemas.DEMURRAGE_CLAIMS,
        schemas.BUNKER_BUDGET,
        schemas.FREIGHT_INVOICES,
        schemas.LAYTIME_STATEMENTS,
    )
    tables = {dataset.name: inputs.typed(dataset) for dataset in datasets}
    tables[schemas.BROKER_LINES.name] = inputs.messages
    return gates.staging_gate(tables, settings.gates).checks


def check_mart(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    mart: str | None = None,
) -> DataFrame:
    """Run the pre-publish quality gate on a published mart, or on one built in a scratch folder."""
    voyage_accounts = VoyageAccounts.open(spark, source, settings)
    mart_to_check = (
        Mart.required(spark, mart)
        if mart
        else write_draft_mart(voyage_accounts, scratch_folder(spark))
    )
    return validate_mart(mart_to_check.tables, voyage_accounts).checks


def check_one_per_voyage(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the voyages that have more than one invoice or laytime statement."""
    inputs = Inputs(spark, source, settings)
    return integrity.repeated_documents(inputs.invoices, inputs.stated_laytime)


def check_references(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List missing invoices, statements, bunker stems, vessels, voyages, claims and rates."""
    inputs = Inputs(spark, source, settings)
    documents = (inputs.invoices, inputs.stated_laytime, inputs.stems, inputs.usd_bills)
    return integrity.broken_references(
        inputs.voyages, inputs.vessels, *documents, inputs.latest_claims
    )


def check_constraints(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the vessels and voyages that would violate the mart's key and not-null constraints."""
    inputs = Inputs(spark, source, settings)
    return integrity.source_violations(inputs.vessels, inputs.voyages, inputs.stems)


def check_mart_constraints(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the mart rows that violate a key, not-null or foreign key constraint.

    Parquet enforces none of these. Checks the mart published in `source` or, given raw sources,
    one built from them.
    """
    mart = Mart.published(spark, source)
    mart = mart or write_draft_mart(
        VoyageAccounts.open(spark, source, settings), scratch_folder(spark)
    )
    return integrity.mart_violations(mart.tables)


def check_source_agreement(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find invoices, statements and stems whose vessel or charterer does not match their voyage."""
    inputs = Inputs(spark, source, settings)
    documents = (inputs.invoices, inputs.stated_laytime, inputs.stems)
    return integrity.contradictions(inputs.voyages, *documents)


def _load_legs(voyage_accounts: VoyageAccounts, mart: str | None) -> DataFrame:
    return (
        Mart.required(voyage_accounts.inputs.spark, mart) if mart else voyage_accounts
    ).legs


def reconcile_freight(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    mart: str | None = None,
) -> DataFrame:
    """Reconcile leg freight to the invoices and report revenue missing from the mart."""
    voyage_accounts = VoyageAccounts.open(spark, source, settings)
    tolerance = settings.gates.tolerance_usd
    return reconciliation.freight(
        voyage_accounts.inputs.invoices, _load_legs(voyage_accounts, mart), tolerance
    )


def reconcile_bunkers(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    mart: str | None = None,
) -> DataFrame:
    """Reconcile leg bunker costs to the stems and report costs missing from the mart."""
    voyage_accounts = VoyageAccounts.open(spark, source, settings)
    tolerance = settings.gates.tolerance_usd
    return reconciliation.bunkers(
        voyage_accounts.inputs.stems, _load_legs(voyage_accounts, mart), tolerance
    )


def reconcile_port_costs(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    mart: str | None = None,
) -> DataFrame:
    """Reconcile leg port and canal costs to the bills and report costs not allocated to a leg."""
    voyage_accounts = VoyageAccounts.open(spark, source, settings)
    tolerance = settings.gates.tolerance_usd
    return reconciliation.port_costs(
        voyage_accounts.inputs.usd_bills, _load_legs(voyage_accounts, mart), tolerance
    )
