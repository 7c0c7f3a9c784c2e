"""Port and fuel costs in US dollars, per bill and per voyage."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lower, upper

from keelbook.functions.mapping import translate
from keelbook.functions.numbers import or_zero, total
from keelbook.operators.keyed import drop_nulls
from keelbook.schemas import PORT_FEES

# Port call types that are charged to a voyage. Other bills are excluded from its accounts.
VOYAGE_SIDES = ("load", "discharge")


def bills_in_usd(bills: DataFrame, usd_rates: Mapping[str, float]) -> DataFrame:
    """Add each bill's `side`, `usd_rate`, `fees_usd` and `canal_usd`; upper-case its currency.

    Null amounts count as zero. If a currency has no exchange rate, the rate and both totals are null.
    """
    rates = {currency.upper(): float(rate) for currency, rate in usd_rates.items()}
    total_fees = sum(map(or_zero, PORT_FEES))
    return (
        bills.withColumns({"side": lower("port_type"), "currency": upper("currency")})
        .withColumn("usd_rate", translate(col("currency"), rates))
        .withColumns(
            {
                "fees_usd": total_fees * col("usd_rate"),
                "canal_usd": or_zero("canal_transit") * col("usd_rate"),
            }
        )
    )


def port_costs_by_side(usd_bills: DataFrame) -> DataFrame:
    """Aggregate fees and canal costs by voyage and port call type."""
    return (
        drop_nulls(usd_bills, "voyage_id", "side")
        .groupBy("voyage_id", "side")
        .agg(
            count("*").alias("bills"),
            count_if(col("usd_rate").isNull()).alias("unconverted_bills"),
            total("fees_usd").alias("fees_usd"),
            total("canal_usd").alias("canal_usd"),
        )
    )


def port_costs_by_voyage(usd_bills: DataFrame) -> DataFrame:
    """Pivot costs to one row per voyage, with columns such as `load_fees_usd` and `discharge_canal_usd`."""
    return usd_bills.groupBy("voyage_id").agg(
        count_if(col("usd_rate").isNull()).alias("unconverted_bills"),
        *[
            total(amount_col, where=col("side") == side).alias(f"{side}_{amount_col}")
            for side in VOYAGE_SIDES
            for amount_col in ("fees_usd", "canal_usd")
        ],
    )


def bunker_by_voyage(stems: DataFrame) -> DataFrame:
    """Return each voyage's stem count, total fuel cost and alphabetically first fuel grade."""
    return (
        drop_nulls(stems, "voyage_id")
        .groupBy("voyage_id")
        .agg(
            count("*").alias("stems"),
            total("total_cost_usd").alias("bunker_cost_usd"),
            F.min("grade").alias("bunker_grade"),
        )
    )
