"""The mart's five dimension tables, each built independently from the sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keelbook.plans.books import VoyageAccounts
from keelbook.settings import DEFAULTS, Settings


def dim_vessel(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the vessel dimension from the latest record for each IMO number."""
    return VoyageAccounts.open(spark, source, settings).dim_vessel


def dim_charterer(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the charterer dimension from all voyages, with surrogate keys in name order."""
    return VoyageAccounts.open(spark, source, settings).dim_charterer


def dim_cargo(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the cargo grade dimension from all voyages, with surrogate keys in name order."""
    return VoyageAccounts.open(spark, source, settings).dim_cargo


def dim_port(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the port dimension from voyages, stems, bills and the tracker, with surrogate keys."""
    return VoyageAccounts.open(spark, source, settings).dim_port


def dim_date(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the date dimension from all dates in the sources, with calendar attributes."""
    return VoyageAccounts.open(spark, source, settings).dim_date
