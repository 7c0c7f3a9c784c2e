"""Jobs for the chartering desk's tracker: vessel names, voyage references, estimates and claims."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keelbook.operators import claims, matching, tracker
from keelbook.plans.books import VoyageAccounts, Inputs
from keelbook.settings import DEFAULTS, Settings


def canonicalize_vessel_names(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Normalize the tracker's manually entered vessel names and resolve them to IMO numbers."""
    inputs = Inputs(spark, source, settings)
    return tracker.resolve_imo(
        inputs.positions.select("row_no", "vessel"), inputs.vessels
    )


def match_tracker_voyages(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Match tracker rows without a voyage reference to their highest-scoring voyage."""
    return Inputs(spark, source, settings).matches


def tracker_near_misses(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Suggest a voyage for tracker rows just below the match threshold, for manual review."""
    inputs = Inputs(spark, source, settings)
    return tracker.find_near_misses(inputs.positions, inputs.voyages, settings.match)


def evaluate_tracker_matching(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure the accuracy of the matching rule on the rows whose true voyage is known."""
    inputs = Inputs(spark, source, settings)
    return matching.evaluate_match_accuracy(
        inputs.positions, inputs.voyages, settings.match
    )


def latest_estimated_tce(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the latest TCE estimate per voyage reference, including those filled by matching."""
    return VoyageAccounts.open(spark, source, settings).estimates


def value_latest_claims(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Value each voyage's latest demurrage claim at its agreed amount or expected recovery."""
    return Inputs(spark, source, settings).latest_claims.select(
        "voy_ref",
        "row_no",
        "counterparty",
        "claimed_usd",
        "agreed_usd",
        "value_usd",
        "basis",
    )


def claims_recovery(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the claim recovery rate and open claims for each counterparty."""
    return claims.recovery_by_counterparty(
        Inputs(spark, source, settings).latest_claims
    )
