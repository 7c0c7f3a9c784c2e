"""Freight invoice audits for accuracy, timeliness and payment status."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    datediff,
    explode,
    greatest,
    last_day,
    lead,
    least,
    lit,
    sequence,
    unix_date,
    when,
)

from keelbook.functions.dates import iso_date, month_number, month_start
from keelbook.functions.numbers import or_zero
from keelbook.operators.keyed import (
    first_per_key,
    last_per_key,
    lookup_join,
    union_by_name,
    drop_nulls,
)

# Flat rates are published to the cent, so a smaller difference is only rounding.
RATE_TOLERANCE = 0.005


def freight_leakage(invoices: DataFrame, tolerance_usd: float) -> DataFrame:
    """Return invoices whose total differs from quantity * flat rate * Worldscale percentage."""
    base_freight = col("cargo_qty_mt") * col("flat_rate_usd_per_mt")
    expected_freight = base_freight * col("worldscale_points") / 100
    return invoices.select(
        "row_no",
        "invoice_id",
        "voyage_id",
        "charterer",
        expected_freight.alias("expected_usd"),
        col("gross_freight_usd").alias("billed_usd"),
        (expected_freight - col("gross_freight_usd")).alias("shortfall_usd"),
    ).filter(F.abs("shortfall_usd") > tolerance_usd)


def flat_rate_audit(
    invoices: DataFrame, voyages: DataFrame, flat_rates: DataFrame
) -> DataFrame:
    """Compare each invoice's flat rate with its route's published rate as of the charter date.

    A published rate is effective until the route's next one. A route has at most one period per
    month, which bounds both the window partition size and the join fan-out, even for a hot route.
    """
    route_keys = ["load_port", "discharge_port"]
    dated_rates = flat_rates.withColumn("first_day", concat("rate_month", lit("-01")))
    rate_periods = (
        drop_nulls(
            dated_rates.withColumn("valid_from", iso_date("first_day")), "valid_from"
        )
        .filter(col("flat_rate_usd_per_mt").isNotNull())
        .groupBy(*route_keys, "rate_month", "valid_from")
        .agg(F.max("flat_rate_usd_per_mt").alias("published_rate"))
        .withColumn(
            "replaced_on",
            lead("valid_from").over(
                Window.partitionBy(*route_keys).orderBy("valid_from")
            ),
        )
    )
    charters = first_per_key(
        voyages.select("voyage_id", "row_no", "cp_date", *route_keys), "voyage_id"
    )
    is_effective = (col("valid_from") <= col("cp_date")) & (
        col("replaced_on").isNull() | (col("cp_date") < col("replaced_on"))
    )
    published_rates = lookup_join(
        charters.drop("row_no"), rate_periods, route_keys, where=is_effective
    )
    invoice_rates = drop_nulls(invoices, "flat_rate_usd_per_mt").selectExpr(
        "row_no", "voyage_id", "flat_rate_usd_per_mt AS invoice_rate"
    )
    rate_diff = col("invoice_rate") - col("published_rate")
    outcome = (
        when(rate_diff.isNull(), "no_rate")
        .when(F.abs(rate_diff) < RATE_TOLERANCE, "agrees")
        .when(rate_diff < 0, "below")
        .otherwise("above")
    )
    return lookup_join(invoice_rates, published_rates, "voyage_id", "inner").select(
        *invoice_rates.columns, "rate_month", "published_rate", outcome.alias("outcome")
    )


def receivables_ageing(invoices: DataFrame, start: date, end: date) -> DataFrame:
    """Aggregate unpaid freight by charterer and age band at each month end from `start` to `end`.

    Each invoice is deduplicated to its last row and exploded only to month ends at which it was open.
    """
    required_cols = ("charterer", "invoice_date", "gross_freight_usd")
    latest_invoices = last_per_key(
        invoices.select("invoice_id", "row_no", "payment_date", *required_cols),
        "invoice_id",
    )
    first_month = greatest(month_number("invoice_date"), month_number(lit(start)))
    last_month = least(month_number("payment_date") - 1, month_number(lit(end)))
    month_end = last_day(month_start(col("month")))
    age = datediff(month_end, "invoice_date")
    age_band = (
        when(age <= 30, "0-30")
        .when(age <= 60, "31-60")
        .when(age <= 90, "61-90")
        .otherwise("91+")
    )
    return (
        drop_nulls(latest_invoices, *required_cols)
        .withColumn(
            "month",
            explode(when(first_month <= last_month, sequence(first_month, last_month))),
        )
        .groupBy(month_end.alias("month_end"), "charterer", age_band.alias("age_band"))
        .agg(count("*").alias("invoices"), F.sum("gross_freight_usd").alias("open_usd"))
    )


def timely_invoices(
    discharges: DataFrame, invoice_counts: DataFrame, within_days: int
) -> DataFrame:
    """For each discharge, count the invoices dated on that day or up to `within_days` after it.

    `invoice_counts` has `voyage_id`, `invoice_date` and a count of `invoices`. Both inputs may
    repeat a voyage any number of times, so they are unioned and aggregated to one row per voyage
    and day to avoid a many-to-many join.
    """
    events = union_by_name(
        [
            invoice_counts.selectExpr("voyage_id", "invoice_date AS day", "invoices"),
            discharges.selectExpr("voyage_id", "actual_discharge_date AS day"),
        ]
    )
    lookahead_window = (
        Window.partitionBy("voyage_id")
        .orderBy(unix_date("day"))
        .rangeBetween(0, within_days)
    )
    invoice_date = when(col("invoices") > 0, col("day"))
    timeline = (
        events.groupBy("voyage_id", "day")
        .agg(F.sum("invoices").alias("invoices"))
        .select(
            "voyage_id",
            col("day").alias("actual_discharge_date"),
            or_zero(F.sum("invoices").over(lookahead_window)).alias("timely_invoices"),
            F.min(invoice_date).over(lookahead_window).alias("first_invoice_date"),
        )
    )
    return lookup_join(discharges, timeline, ["voyage_id", "actual_discharge_date"])
