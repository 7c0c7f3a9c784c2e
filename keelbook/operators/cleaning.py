"""Cleaning rules for the raw ERP extracts. Values not covered by a rule pass through unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from keelbook.functions.numbers import parse_number
from keelbook.functions.text import sts_if_missing, trim_to_null
from keelbook.operators.keyed import lookup_join

DISCHARGE_FIELDS = ("discharge_port", "discharge_country", "discharge_region")


def clean_voyages(voyages: DataFrame) -> DataFrame:
    """Mark each missing discharge port, country and region as a ship-to-ship transfer."""
    return voyages.withColumns(
        {name: sts_if_missing(name) for name in DISCHARGE_FIELDS}
    )


def clean_port_costs(bills: DataFrame) -> DataFrame:
    """Mark bills without a port as ship-to-ship transfers."""
    return bills.withColumn("port", sts_if_missing("port"))


def clean_laytime(statements: DataFrame, latest_claims: DataFrame) -> DataFrame:
    """Parse each settlement amount, falling back to the voyage's latest claim if unparseable.

    `amount_source` records where the amount came from: `statement`, `claim` or `unresolved`.
    """
    parsed = statements.withColumns(
        {"voy_ref": trim_to_null("voyage_id"), "amount_usd": parse_number("amount_usd")}
    )
    source = (
        when(col("amount_usd").isNotNull(), "statement")
        .when(col("value_usd").isNotNull(), "claim")
        .otherwise("unresolved")
    )
    amount = coalesce("amount_usd", F.round("value_usd", 2))
    return (
        lookup_join(parsed, latest_claims.select("voy_ref", "value_usd"), "voy_ref")
        .withColumns({"amount_source": source, "amount_usd": amount})
        .drop("voy_ref", "value_usd")
    )
