"""Demurrage claims: valuation, counterparty exposure, recovery rates and revenue leakage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lower,
    try_divide,
    when,
)

from keelbook.functions.numbers import total
from keelbook.operators.keyed import last_per_key, drop_nulls


def _is_settled() -> Column:
    return col("basis").isin("agreed_amount", "agreed_status")


def value_claims(claims: DataFrame, recovery_rate: float) -> DataFrame:
    """Add each claim's `value_usd` and the `basis` of that value.

    In order of precedence, use the agreed amount (even if zero), the full claimed amount if the
    status is agreed, or the claimed amount multiplied by `recovery_rate`.
    """
    agreed = col("agreed_usd")
    claimed = col("claimed_usd")
    has_agreed_status = lower("status") == "agreed"
    value = coalesce(agreed, when(has_agreed_status, claimed), claimed * recovery_rate)
    basis = (
        when(agreed.isNotNull(), "agreed_amount")
        .when(claimed.isNull(), "no_amount")
        .when(has_agreed_status, "agreed_status")
        .otherwise("expected_recovery")
    )
    return claims.withColumns({"value_usd": value, "basis": basis})


def latest_claims(claims: DataFrame, recovery_rate: float) -> DataFrame:
    """Value each voyage's latest claim, which supersedes earlier rows even if it has no amount."""
    return value_claims(last_per_key(claims, "voy_ref"), recovery_rate)


def exposure_by_counterparty(current_claims: DataFrame) -> DataFrame:
    """Aggregate the agreed and expected value of current claims by counterparty."""
    return (
        drop_nulls(current_claims, "counterparty")
        .groupBy("counterparty")
        .agg(
            count("*").alias("claims"),
            count_if(col("value_usd").isNull()).alias("unvalued_claims"),
            total("value_usd", where=_is_settled()).alias("agreed_usd"),
            total("value_usd", where=~_is_settled()).alias("expected_usd"),
        )
    )


def recovery_by_counterparty(current_claims: DataFrame) -> DataFrame:
    """Compute each counterparty's recovery rate on settled claims and its open claim totals."""
    settled = _is_settled()
    recovery_rate = try_divide(
        total("value_usd", settled), total("claimed_usd", settled)
    )
    return (
        drop_nulls(current_claims, "counterparty")
        .filter(col("claimed_usd") > 0)
        .groupBy("counterparty")
        .agg(
            count_if(settled).alias("settled_claims"),
            count_if(~settled).alias("open_claims"),
            recovery_rate.alias("recovery_rate"),
            total("claimed_usd", where=~settled).alias("open_claimed_usd"),
            F.max(when(~settled, col("days_outstanding"))).alias("oldest_open_days"),
        )
    )


def demurrage_leakage(statements: DataFrame, tolerance_usd: float) -> DataFrame:
    """Compute the shortfall between earned and settled demurrage for each charterer."""
    extra_hours = col("used_hours") - col("allowed_hours")
    overruns = (
        drop_nulls(statements, "charterer", "amount_usd", "demurrage_rate_usd_day")
        .filter(extra_hours > 0)
        .select(
            "charterer",
            (extra_hours / 24 * col("demurrage_rate_usd_day")).alias("earned"),
            F.abs("amount_usd").alias("settled"),
        )
    )
    shortfall = col("earned") - col("settled")
    return overruns.groupBy("charterer").agg(
        count("*").alias("statements"),
        F.sum("earned").alias("earned_usd"),
        F.sum("settled").alias("settled_usd"),
        count_if(shortfall > tolerance_usd).alias("short_statements"),
        total(shortfall, where=shortfall > tolerance_usd).alias("shortfall_usd"),
    )
