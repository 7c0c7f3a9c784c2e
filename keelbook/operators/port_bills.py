"""Audits and aggregations of port agents' bills."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    try_divide,
)

from keelbook.functions.dates import month_label, year_label
from keelbook.functions.numbers import or_zero
from keelbook.operators.keyed import lookup_join, drop_nulls
from keelbook.operators.ordering import running_aggregates
from keelbook.schemas import PORT_COSTS
from keelbook.session import checkpoint

# 2**14 buckets per HyperLogLog sketch give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def find_duplicate_bills(usd_bills: DataFrame) -> DataFrame:
    """Return groups of duplicate bills and the excess amount billed for each group.

    Duplicates have the same voyage, port, side, currency and amounts.
    """
    call_keys = ("voyage_id", "port", "side", "currency")
    amounts = [or_zero(amount).alias(amount) for amount in PORT_COSTS.numbers]
    return (
        drop_nulls(usd_bills, "voyage_id")
        .groupBy(*call_keys, *amounts, "port_call_id")
        .agg(
            count("*").alias("bills"),
            F.max(col("fees_usd") + col("canal_usd")).alias("bill_usd"),
        )
        .groupBy(*call_keys, *PORT_COSTS.numbers)
        .agg(
            F.min("port_call_id").alias("first_call_id"),
            F.sum("bills").alias("bills"),
            count("port_call_id").alias("call_ids"),
            F.max("bill_usd").alias("bill_usd"),
        )
        .filter((col("bills") > 1) & (col("bill_usd") > 0))
        .withColumn("excess_usd", col("bill_usd") * (col("bills") - 1))
        .drop(*PORT_COSTS.numbers)
    )


def exact_medians(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Compute the exact `median` of a non-null column per key, without collecting a key's values.

    Spark's built-in exact median holds an entire group in one task. This ranks the distinct values
    across tasks instead and keeps the one or two that cover the middle rank.
    """
    counts = df.groupBy(key_col, value_col).agg(
        count("*").alias("ties"), count("*").alias("rank")
    )
    ranked = running_aggregates(counts, [key_col], [value_col], {"rank": F.sum})
    midpoints = df.groupBy(key_col).agg((count("*") / 2).alias("half"))
    covers_midpoint = col("half").between(col("rank") - col("ties"), col("rank"))
    middle_values = lookup_join(
        ranked, midpoints, key_col, "inner", where=covers_midpoint
    )
    return middle_values.groupBy(key_col).agg(avg(value_col).alias("median"))


def find_fee_outliers(usd_bills: DataFrame, factor: float = 3.0) -> DataFrame:
    """Return bills whose fees are more than `factor` times above or below their port's median."""
    columns = ("port_call_id", "voyage_id", "port", "currency", "fees_usd")
    bills = checkpoint(usd_bills.select(*columns)).filter(col("fees_usd") > 0)
    medians = exact_medians(bills, "port", "fees_usd").withColumnRenamed(
        "median", "median_usd"
    )
    return (
        lookup_join(bills, medians, "port", "inner")
        .withColumn("ratio", try_divide("fees_usd", "median_usd"))
        .filter(~col("ratio").between(1 / factor, factor))
    )


def monthly_spend(usd_bills: DataFrame) -> DataFrame:
    """Aggregate bill count, fees and canal cost by port and month.

    Bills without a call date or an exchange rate are excluded.
    """
    return (
        drop_nulls(usd_bills, "call_date", "usd_rate")
        .groupBy("port", month_label("call_date").alias("call_month"))
        .agg(
            count("*").alias("bills"),
            F.sum("fees_usd").alias("fees_usd"),
            F.sum("canal_usd").alias("canal_usd"),
        )
    )


def approx_voyages_billed(bills: DataFrame) -> DataFrame:
    """Estimate the number of distinct voyages each port billed, per year and overall (`all`).

    The yearly HyperLogLog sketches are merged for the total, so the bills are scanned once.
    """
    yearly_sketches = (
        drop_nulls(bills, "voyage_id")
        .groupBy("port", year_label("call_date").alias("year"))
        .agg(
            count("*").alias("bills"),
            hll_sketch_agg("voyage_id", _HLL_LG_CONFIG_K).alias("ids"),
        )
    )
    return (
        yearly_sketches.withColumn(
            "period", explode(array_compact(array("year", lit("all"))))
        )
        .groupBy("port", "period")
        .agg(
            F.sum("bills").alias("bills"),
            hll_sketch_estimate(hll_union_agg("ids")).alias("approx_voyages"),
        )
    )
