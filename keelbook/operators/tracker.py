"""Clean the chartering desk's fixture tracker using ERP records."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from keelbook.functions.text import sts_if_missing
from keelbook.functions.vessel_names import canonical_vessel_name
from keelbook.operators.keyed import (
    first_per_key,
    last_per_key,
    lookup_join,
    drop_nulls,
)
from keelbook.operators.matching import best_matches
from keelbook.settings import FleetNaming, MatchRule


def standardise_positions(positions: DataFrame, fleet_naming: FleetNaming) -> DataFrame:
    """Standardise vessel names, keeping `vessel_raw`; default missing discharge ports to `STS`."""
    return positions.withColumns(
        {
            "vessel_raw": col("vessel"),
            "vessel": canonical_vessel_name("vessel", fleet_naming),
            "disch_port": sts_if_missing("disch_port"),
        }
    )


def resolve_imo(positions: DataFrame, vessels: DataFrame) -> DataFrame:
    """Add the IMO number from the latest vessel record matching the canonical name."""
    imo_lookup = vessels.select(
        "row_no", col("vessel_name").alias("vessel"), "imo_number"
    )
    return lookup_join(
        positions, last_per_key(imo_lookup, "vessel").drop("row_no"), "vessel"
    )


def match_unreferenced(
    positions: DataFrame, voyages: DataFrame, rule: MatchRule
) -> DataFrame:
    """Match rows with a null `voy_ref` to voyages. Rows with any value, even `n/a`, are skipped."""
    return best_matches(positions.filter(col("voy_ref").isNull()), voyages, rule)


def find_near_misses(
    positions: DataFrame, voyages: DataFrame, rule: MatchRule, margin: int = 15
) -> DataFrame:
    """Return unreferenced rows' best matches that miss the threshold by at most `margin` points."""
    relaxed_rule = replace(rule, threshold=rule.threshold - margin)
    return match_unreferenced(positions, voyages, relaxed_rule).filter(
        col("score") < rule.threshold
    )


def recover_references(positions: DataFrame, matches: DataFrame) -> DataFrame:
    """Fill null voyage references with the matched voyage IDs."""
    return (
        positions.join(matches.select("row_no", "voyage_id"), "row_no", "left")
        .withColumn("voy_ref", coalesce("voy_ref", "voyage_id"))
        .drop("voyage_id")
    )


def fill_missing_values(
    positions: DataFrame, voyages: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Fill null grades and quantities from the voyage, and null rates from its latest invoice."""
    cargoes = voyages.select("voyage_id", "row_no", "cargo_grade", "cargo_qty_mt")
    rates = invoices.select("voyage_id", "row_no", "worldscale_points")
    voyage_terms = (
        first_per_key(cargoes, "voyage_id")
        .join(last_per_key(rates, "voyage_id"), "voyage_id", "left")
        .drop("row_no")
        .withColumnRenamed("voyage_id", "voy_ref")
    )
    fallbacks = {
        "grade": "cargo_grade",
        "qty_mt": "cargo_qty_mt",
        "ws_rate": "worldscale_points",
    }
    return (
        lookup_join(positions, voyage_terms, "voy_ref")
        .withColumns(
            {name: coalesce(name, fallback) for name, fallback in fallbacks.items()}
        )
        .select(*positions.columns)
    )


def get_latest_estimates(positions: DataFrame) -> DataFrame:
    """Return the latest non-null TCE estimate for each voyage reference."""
    estimates = positions.select("voy_ref", "row_no", "est_tce_usd_day")
    return last_per_key(drop_nulls(estimates, "est_tce_usd_day"), "voy_ref")
