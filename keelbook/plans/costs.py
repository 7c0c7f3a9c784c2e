"""Reports and audits of port and bunker costs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keelbook import schemas
from keelbook.operators import bunkers, costs, port_bills
from keelbook.plans.books import Inputs
from keelbook.settings import DEFAULTS, Settings
from keelbook.sources.folders import new_release
from keelbook.sources.sinks import quarantine_rows


def port_call_costs_usd(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Convert port bills to USD and report those whose currency has no exchange rate."""
    bills = Inputs(spark, source, settings).usd_bills
    with new_release(spark, target, "unconverted_bills") as folder:
        unconverted = bills.filter("usd_rate IS NULL").select(
            *schemas.PORT_COSTS.columns
        )
        quarantine_rows(unconverted, folder, "bills are in an unsupported currency")
    port_call_columns = ("port_call_id", "voyage_id", "port", "side", "call_date")
    return bills.select(*port_call_columns, "currency", "fees_usd", "canal_usd")


def port_costs_by_side(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum port fees and canal costs in USD by voyage and port call type."""
    return costs.port_costs_by_side(Inputs(spark, source, settings).usd_bills)


def duplicate_port_bills(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find duplicate port bills, regardless of ID, and compute the excess cost."""
    return port_bills.find_duplicate_bills(Inputs(spark, source, settings).usd_bills)


def port_cost_outliers(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag bills above 3x or below 1/3 of their port's median as possible currency errors."""
    return port_bills.find_fee_outliers(Inputs(spark, source, settings).usd_bills)


def approx_port_voyages(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Approximate the distinct count of voyages billed by each port, per year and overall."""
    return port_bills.approx_voyages_billed(Inputs(spark, source, settings).bills)


def bunker_by_voyage(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each voyage's total bunker cost and one of its fuel grades."""
    return costs.bunker_by_voyage(Inputs(spark, source, settings).stems)


def bunker_price_benchmark(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Benchmark each stem against fleet prices for its grade and port over the prior 30 days."""
    return bunkers.price_benchmark(Inputs(spark, source, settings).stems)


def bunker_budget_variance(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Decompose the bunker budget-to-actual variance into quantity and price effects."""
    inputs = Inputs(spark, source, settings)
    return bunkers.budget_variance(inputs.typed(schemas.BUNKER_BUDGET), inputs.stems)
