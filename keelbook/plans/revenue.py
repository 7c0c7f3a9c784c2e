"""Revenue audits for under-billed, mispriced or uncollected freight and demurrage."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from keelbook import schemas
from keelbook.operators import claims, invoicing
from keelbook.plans.books import Inputs
from keelbook.plans.dashboard import REPORTING_PERIOD
from keelbook.settings import DEFAULTS, Settings


def freight_leakage(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find invoices whose total does not match their quantity, flat rate and Worldscale points."""
    invoices = Inputs(spark, source, settings).invoices
    return invoicing.freight_leakage(invoices, settings.gates.tolerance_usd)


def flat_rate_audit(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check each invoice's flat rate against the published rate as of the charter party date."""
    inputs = Inputs(spark, source, settings)
    raw_voyages = inputs.typed(schemas.VOYAGES)
    return invoicing.flat_rate_audit(
        inputs.invoices, raw_voyages, inputs.typed(schemas.FLAT_RATES)
    )


def demurrage_leakage(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report demurrage accrued from hours in port but not settled, per charterer."""
    statements = Inputs(spark, source, settings).statements
    return claims.demurrage_leakage(statements, settings.gates.tolerance_usd)


def receivables_ageing(
    spark: SparkSession,
    source: str,
    start: date = REPORTING_PERIOD.start,
    end: date = REPORTING_PERIOD.end,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Report ageing of unpaid freight by charterer at each month end in the reporting period."""
    return invoicing.receivables_ageing(
        Inputs(spark, source, settings).invoices, start, end
    )
