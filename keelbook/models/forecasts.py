"""Forecasts of claim recovery, voyage earnings and laytime disputes.

Each model trains on rows dated before a cutoff and scores rows dated on or after it, so its
output also serves as an out-of-time holdout evaluation.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, ln, log1p, lower, try_divide, when

from keelbook.functions.text import is_flagged
from keelbook.models.regression import FeatureSpec, RidgeRegression
from keelbook.operators.keyed import first_per_key, lookup_join
from keelbook.session import checkpoint


def _split_by_cutoff(
    df: DataFrame, date_col: str, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Split into rows before the cutoff and rows on or after it, dropping null dates."""
    df = checkpoint(df)
    return df.filter(col(date_col) < cutoff), df.filter(col(date_col) >= cutoff)


def _positive_or_null(name: str) -> Column:
    return when(col(name) > 0, col(name))


def predict_claim_recovery(
    latest_claims: DataFrame, voyages: DataFrame, cutoff: date, default_rate: float
) -> DataFrame:
    """Predict each claim's recovery rate from its counterparty, type and amount."""
    charters = voyages.selectExpr("voyage_id AS voy_ref", "row_no", "cp_date")
    claims = (
        latest_claims.filter(col("claimed_usd") > 0)
        .join(first_per_key(charters, "voy_ref").drop("row_no"), "voy_ref")
        .withColumn("actual_share", try_divide("agreed_usd", "claimed_usd"))
        .select(
            "voy_ref",
            "cp_date",
            "counterparty",
            "claim_type",
            "claimed_usd",
            "actual_share",
        )
    )
    train_df, test_df = _split_by_cutoff(claims, "cp_date", cutoff)

    def clip_share(name: str) -> Column:
        share = col(name)
        return when(share < 0, 0.0).when(share > 1, 1.0).otherwise(share).alias(name)

    features = FeatureSpec(
        numbers={"log_claimed": ln("claimed_usd")},
        categories={"payer": lower("counterparty"), "kind": lower("claim_type")},
        fold_by="cp_date",
    )
    model = RidgeRegression(
        train_df, clip_share("actual_share"), features, False, fallback=default_rate
    )
    return model.predict(test_df, "predicted_share", decimals=6).select(
        "voy_ref", "claimed_usd", "actual_share", clip_share("predicted_share")
    )


def voyage_tce(voyages: DataFrame, cutoff: date) -> DataFrame:
    """Predict daily earnings (TCE) from the charter terms alone.

    Freight is tonnes times flat rate times Worldscale points. The flat rate is also a proxy for
    distance, and therefore for the number of days that freight and fixed costs are spread over.
    """
    category_cols = ("vessel_type", "load_port", "discharge_port")
    input_cols = (
        "cargo_qty_mt",
        "ws_points",
        "flat_rate_usd_per_mt",
        "scrubber_fitted",
        *category_cols,
    )
    train_df, test_df = _split_by_cutoff(
        voyages.select("voyage_id", "cp_date", "tce_usd", *input_cols),
        "cp_date",
        cutoff,
    )
    tonnes = col("tonnes")
    points = col("points")
    flat_rate = col("flat")
    features = FeatureSpec(
        numbers={
            "tonnes": _positive_or_null("cargo_qty_mt") / 1e5,
            "points": _positive_or_null("ws_points") / 100,
            "flat": _positive_or_null("flat_rate_usd_per_mt"),
            "scrubber": col("scrubber_fitted"),
        },
        derived=[
            tonnes * points,
            tonnes * points * log1p(flat_rate),
            1 / (1 + flat_rate),
            tonnes / (1 + flat_rate),
        ],
        categories={name: lower(name) for name in category_cols},
        fold_by="cp_date",
    )
    model = RidgeRegression(
        train_df, col("tce_usd"), features, binary=False, fallback=0.0
    )
    predictions = model.predict(test_df, "predicted_tce_usd", decimals=2)
    return predictions.select("voyage_id", "tce_usd", "predicted_tce_usd")


def disputes(statements: DataFrame, voyages: DataFrame, cutoff: date) -> DataFrame:
    """Predict each statement's dispute probability from overrun, amount, STS flag and charterer."""
    transfers = first_per_key(
        voyages.select("voyage_id", "row_no", "sts_transfer"), "voyage_id"
    )
    hours_over = coalesce("net_hours", col("used_hours") - col("allowed_hours"))
    enriched = lookup_join(statements, transfers.drop("row_no"), "voyage_id").select(
        "row_no",
        "nor_date",
        is_flagged("disputed").alias("disputed"),
        hours_over.alias("hours_over"),
        "amount_usd",
        "sts_transfer",
        coalesce("charterer", "counterparty").alias("charterer"),
    )
    train_df, test_df = _split_by_cutoff(enriched, "nor_date", cutoff)
    hours = col("hours_over")
    features = FeatureSpec(
        numbers={
            "days_over": when(hours <= 0, 0).otherwise(hours / 24),
            "overran": hours > 0,
            "log_amount": log1p(F.abs("amount_usd")),
            "at_sea": is_flagged("sts_transfer"),
        },
        categories={"charterer": lower("charterer")},
        fold_by="nor_date",
    )
    model = RidgeRegression(
        train_df, col("disputed"), features, binary=True, fallback=0.5
    )
    predictions = model.predict(test_df, "dispute_probability", decimals=6)
    return predictions.select("row_no", "disputed", "dispute_probability")
