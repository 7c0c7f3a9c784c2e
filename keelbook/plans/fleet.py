"""Fleet utilisation and earnings analyses not covered by the dashboard.

Accruals, estimate errors, quantiles and voyage sequences can also read a published mart.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from keelbook.operators import accounts, fleet, network, reports
from keelbook.operators.reports import Selection
from keelbook.plans.books import VoyageAccounts, Inputs
from keelbook.plans.dashboard import REPORTING_PERIOD
from keelbook.plans.mart import open_accounts
from keelbook.settings import DEFAULTS, Settings


def monthly_accrual(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Accrue each vessel's freight and costs to the months in which its legs were sailed."""
    return fleet.monthly_accrual(open_accounts(spark, source, settings).legs)


def vessel_utilisation(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each vessel's employed, idle and double-booked days."""
    return fleet.utilisation(Inputs(spark, source, settings).voyages)


def fx_sensitivity(
    spark: SparkSession,
    source: str,
    shifts_pct: Sequence[int] = (-10, 10),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the sensitivity of the fleet's net result to shifts in each static exchange rate."""
    voyage_accounts = VoyageAccounts.open(spark, source, settings)
    currencies = [code.upper() for code in settings.usd_rates if code.upper() != "USD"]
    return fleet.fx_sensitivity(
        voyage_accounts.results,
        voyage_accounts.inputs.usd_bills,
        currencies,
        shifts_pct,
    )


def estimate_vs_actual_tce(
    spark: SparkSession,
    source: str,
    selection: Selection = REPORTING_PERIOD,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the error between the desk's estimates and actual TCE by charter month."""
    voyage_accounts = open_accounts(spark, source, settings)
    voyages = selection.of(voyage_accounts.named_voyages)
    return reports.estimate_errors(
        accounts.with_estimates(voyages, voyage_accounts.estimates)
    )


def approx_tce_quantiles(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute approximate TCE quantiles per cargo grade to complement the dashboard's means."""
    return reports.tce_quantiles(open_accounts(spark, source, settings).results)


def port_rank(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank ports by PageRank over the graph of the fleet's laden and ballast movements."""
    return network.compute_port_pagerank(
        network.count_port_movements(Inputs(spark, source, settings).voyages)
    )


def best_voyage_sequences(
    spark: SparkSession,
    source: str,
    selection: Selection = REPORTING_PERIOD,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find the highest-value sequence of up to six voyages starting from each port."""
    voyages = selection.of(open_accounts(spark, source, settings).named_voyages)
    return network.compute_best_sequences(network.compute_lane_values(voyages))
