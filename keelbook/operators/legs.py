"""The voyage-leg fact table: a laden leg and its preceding ballast leg for each accepted voyage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode,
    lit,
    regexp_replace,
    struct,
    try_divide,
    when,
)

from keelbook.functions.dates import ballast_start
from keelbook.functions.numbers import or_zero, total
from keelbook.operators import dimensions
from keelbook.operators.accounts import total_days, with_estimates
from keelbook.operators.keyed import lookup_join
from keelbook.operators.ordering import number_rows

LADEN, BALLAST = "Laden", "Ballast"
LEG_SUFFIX = r"-[LB]\z"

LEG_AMOUNTS = (
    "allocated_freight_usd",
    "bunker_cost_usd",
    "port_cost_usd",
    "canal_transit_usd",
    "demurrage_cost_usd",
)

# Account columns required by `build_keyed_legs`, and by `build_fact_table` in addition to the amounts.
ROUTE_INPUTS = (
    "voyage_id",
    "charterer",
    "cargo_grade",
    "ballast_origin",
    *(
        f"{side}_{suffix}"
        for side in ("load", "discharge")
        for suffix in ("port", "country", "region")
    ),
    "actual_load_date",
    "actual_discharge_date",
    "laden_days",
    "ballast_days",
)
FACT_INPUTS = (
    *ROUTE_INPUTS,
    "imo_number",
    "sts_transfer",
    "disputed",
    "bunker_grade",
    "nor_date",
)

FACT_COLUMNS = (
    "leg_id",
    "voyage_id",
    "imo_number",
    "charterer_id",
    "cargo_id",
    "origin_port_id",
    "destination_port_id",
    "start_date",
    "end_date",
    "leg_type",
    "sts_transfer",
    "disputed",
    "leg_days",
    "bunker_grade",
    "ws_points",
    "flat_rate_usd_per_mt",
    *LEG_AMOUNTS,
    "tce",
    "est_tce",
)


def _by_leg_type(laden: Column | str, ballast: Column | str) -> Column:
    laden, ballast = (
        col(column) if isinstance(column, str) else column
        for column in (laden, ballast)
    )
    return when(col("leg_type") == LADEN, laden).otherwise(ballast)


def leg_cost() -> Column:
    """Return a leg's total cost: demurrage, fuel, port fees and canal dues."""
    subtotal = or_zero("demurrage_cost_usd") + col("bunker_cost_usd")
    return subtotal + col("port_cost_usd") + col("canal_transit_usd")


def voyage_id_from_leg() -> Column:
    """Return the parent voyage id by stripping the leg suffix from `voyage_id`."""
    return regexp_replace("voyage_id", LEG_SUFFIX, "")


def explode_legs(accounts: DataFrame) -> DataFrame:
    """Explode each accepted account into two legs, each with its type, id, dates and days."""
    return accounts.withColumn("leg_type", explode(lit([LADEN, BALLAST]))).withColumns(
        {
            "voyage_id": concat("voyage_id", _by_leg_type(lit("-L"), lit("-B"))),
            "start_date": _by_leg_type("actual_load_date", ballast_start()),
            "end_date": _by_leg_type("actual_discharge_date", "actual_load_date"),
            "leg_days": _by_leg_type("laden_days", "ballast_days"),
        }
    )


def split(accounts: DataFrame) -> DataFrame:
    """Split each accepted account into two legs, each with its dates, amounts and daily earnings."""
    return _allocate_leg_amounts(explode_legs(accounts))


def _allocate_leg_amounts(legs: DataFrame) -> DataFrame:
    """Replace voyage-level amounts with the amounts allocated to each leg.

    Freight and fuel are prorated by days, so the ballast leg earns freight too. Each leg is charged
    for its destination port. Demurrage is allocated entirely to the ballast leg if notice of
    readiness was tendered on the load date, and otherwise to the laden leg.
    """
    share = try_divide("leg_days", total_days())
    tendered_at_loading = col("nor_date") == col("actual_load_date")
    incurs_demurrage = _by_leg_type(~tendered_at_loading, tendered_at_loading)
    legs = legs.withColumns(
        {
            "allocated_freight_usd": col("gross_freight_usd") * share,
            "bunker_cost_usd": col("bunker_cost_usd") * share,
            "port_cost_usd": _by_leg_type("discharge_fees_usd", "load_fees_usd"),
            "canal_transit_usd": _by_leg_type("discharge_canal_usd", "load_canal_usd"),
            "demurrage_cost_usd": when(incurs_demurrage, col("demurrage_cost_usd")),
        }
    )
    net_result = col("allocated_freight_usd") - leg_cost()
    return legs.withColumn("tce", try_divide(net_result, "leg_days"))


def number_voyages(accounts: DataFrame) -> DataFrame:
    """Materialize the accounts with `voyage_no`, a sequence in extract order used to derive leg ids.

    If the accounts have a `verdict` column, numbering restarts for each verdict.
    """
    partition_col = "verdict" if "verdict" in accounts.columns else None
    return number_rows(accounts, ["row_no"], "voyage_no", restart_on=partition_col)


def build_keyed_legs(
    numbered_voyages: DataFrame,
    charterers: DataFrame,
    cargoes: DataFrame,
    ports: DataFrame,
) -> DataFrame:
    """Build the legs of numbered voyages, with leg ids and dimension foreign keys.

    Dimensions are joined before exploding into legs, so the joins process half as many rows.
    """
    enriched = lookup_join(
        numbered_voyages,
        charterers.withColumnRenamed("charterer_name", "charterer"),
        "charterer",
    )
    enriched = lookup_join(enriched, cargoes, "cargo_grade")
    port_keys = {
        "ballast_port_id": dimensions.named_port_key("ballast_origin"),
        "load_port_id": dimensions.load_port(),
        "discharge_port_id": dimensions.discharge_port(),
    }
    port_ids = ports.select(struct(*dimensions.PORT_KEY).alias("port"), "port_id")
    for id_col, port_key in port_keys.items():
        port_lookup = port_ids.withColumnRenamed("port_id", id_col)
        enriched = lookup_join(
            enriched.withColumn("port", port_key), port_lookup, "port"
        )
    return explode_legs(enriched).withColumns(
        {
            "leg_id": 2 * col("voyage_no") - _by_leg_type(lit(1), lit(0)),
            "origin_port_id": _by_leg_type("load_port_id", "ballast_port_id"),
            "destination_port_id": _by_leg_type("discharge_port_id", "load_port_id"),
        }
    )


def build_fact_table(
    numbered_voyages: DataFrame,
    estimates: DataFrame,
    charterers: DataFrame,
    cargoes: DataFrame,
    ports: DataFrame,
) -> DataFrame:
    """Build the fact table. Rates, flags and the estimate repeat on both legs and must not be summed."""
    keyed_legs = build_keyed_legs(
        with_estimates(numbered_voyages, estimates), charterers, cargoes, ports
    )
    return _allocate_leg_amounts(keyed_legs).select(*FACT_COLUMNS)


def with_dimension_names(
    legs: DataFrame,
    vessels: DataFrame,
    charterers: DataFrame,
    cargoes: DataFrame,
    ports: DataFrame,
) -> DataFrame:
    """Enrich legs with names from the dimensions. `vessel_name` is null for unregistered vessels."""
    vessel_lookup = vessels.select("imo_number", "vessel_name", "scrubber_fitted")
    enriched = lookup_join(legs, vessel_lookup, "imo_number")
    enriched = lookup_join(
        lookup_join(enriched, charterers, "charterer_id"), cargoes, "cargo_id"
    )
    for port_col in ("origin_port", "destination_port"):
        port_lookup = ports.selectExpr(
            f"port_id AS {port_col}_id", f"port_name AS {port_col}"
        )
        enriched = lookup_join(enriched, port_lookup, f"{port_col}_id")
    return enriched


def estimates(legs: DataFrame) -> DataFrame:
    """Extract the desk's estimates from the fact table, in the format of `tracker.get_latest_estimates`."""
    laden_legs = legs.filter(col("leg_type") == LADEN)
    return laden_legs.select(
        voyage_id_from_leg().alias("voy_ref"), col("est_tce").alias("est_tce_usd_day")
    )


def rollup_to_voyages(legs: DataFrame) -> DataFrame:
    """Aggregate leg days and amounts to one row per voyage."""
    return legs.groupBy(voyage_id_from_leg().alias("voyage_id")).agg(
        count("*").alias("legs"),
        F.sum("leg_days").alias("total_days"),
        *[total(amount_col).alias(amount_col) for amount_col in LEG_AMOUNTS],
    )
