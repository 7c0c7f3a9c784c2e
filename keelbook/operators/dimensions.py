"""Dimension tables for the mart, built from all source rows, including rejected voyages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    dayofmonth,
    explode,
    lit,
    month,
    quarter,
    year,
)

from keelbook.functions.dates import ballast_start
from keelbook.functions.mapping import explode_records, make_struct
from keelbook.functions.text import is_flagged, is_sts
from keelbook.operators.keyed import last_per_key, union_by_name, drop_nulls
from keelbook.operators.ordering import number_rows
from keelbook.session import checkpoint

# Natural key of the port dimension, in the sort order used to assign surrogate keys.
PORT_KEY = ("is_virtual_port", "port_name", "country", "region")


def load_port() -> Column:
    """Build the port dimension key for a voyage's load port."""
    return make_struct(
        is_virtual_port=False,
        port_name=col("load_port"),
        country=col("load_country"),
        region=col("load_region"),
    )


def discharge_port() -> Column:
    """Build the port dimension key for a discharge port, the only role in which `STS` is virtual."""
    return make_struct(
        is_virtual_port=is_sts("discharge_port"),
        port_name=col("discharge_port"),
        country=col("discharge_country"),
        region=col("discharge_region"),
    )


def named_port_key(name_col: str) -> Column:
    """Build a port dimension key from a port name alone, with null country and region."""
    null_string = lit(None).cast("string")
    return make_struct(
        is_virtual_port=False,
        port_name=col(name_col),
        country=null_string,
        region=null_string,
    )


def _with_surrogate_keys(df: DataFrame, id_col: str) -> DataFrame:
    numbered = number_rows(df, df.columns, id_col)
    return numbered.withColumn(id_col, col(id_col).cast("int"))


def dim_vessel(vessels: DataFrame) -> DataFrame:
    """Build the vessel dimension from the last register entry for each IMO number."""
    latest = last_per_key(vessels, "imo_number").drop("row_no")
    return latest.withColumn("scrubber_fitted", is_flagged("scrubber_fitted"))


def dim_charterer(voyages: DataFrame) -> DataFrame:
    """Build the charterer dimension, with surrogate keys assigned from 1 in name order."""
    names = voyages.select(col("charterer").alias("charterer_name"))
    return _with_surrogate_keys(
        drop_nulls(names, "charterer_name").distinct(), "charterer_id"
    )


def dim_cargo(voyages: DataFrame) -> DataFrame:
    """Build the cargo grade dimension, with surrogate keys assigned from 1 in name order."""
    grades = drop_nulls(voyages.select("cargo_grade"), "cargo_grade")
    return _with_surrogate_keys(grades.distinct(), "cargo_id")


def distinct_port_keys(
    voyages: DataFrame, stems: DataFrame, bills: DataFrame, positions: DataFrame
) -> DataFrame:
    """Return the distinct port keys in the sources. A name can appear with and without its geography."""
    port_keys = union_by_name(
        [
            voyages.select(
                explode_records(
                    [load_port(), discharge_port(), named_port_key("ballast_origin")]
                )
            ),
            stems.select(explode_records([named_port_key("bunker_port")])),
            bills.select(explode_records([named_port_key("port")])),
            positions.select(
                explode_records(
                    [named_port_key("load_port"), named_port_key("disch_port")]
                )
            ),
        ]
    )
    return drop_nulls(port_keys, "port_name").distinct()


def dim_port(ports: DataFrame) -> DataFrame:
    """Build the port dimension, with surrogate keys from 1 by name and geography, virtual ports last."""
    numbered = _with_surrogate_keys(ports.select(*PORT_KEY), "port_id")
    return numbered.select(
        "port_id", "port_name", "country", "region", "is_virtual_port"
    )


def dim_date(
    voyages: DataFrame,
    invoices: DataFrame,
    stems: DataFrame,
    bills: DataFrame,
    statements: DataFrame,
) -> DataFrame:
    """Build the date dimension from the distinct dates in the sources. Gaps are not filled."""

    def explode_dates(df: DataFrame, *columns: Column | str) -> DataFrame:
        return df.select(explode(array(*columns)).alias("date_key"))

    charter_date_cols = ("cp_date", "laycan_start", "laycan_end")
    source_dates = union_by_name(
        [
            explode_dates(
                voyages,
                *charter_date_cols,
                ballast_start(),
                "actual_load_date",
                "actual_discharge_date",
            ),
            explode_dates(invoices, "invoice_date", "payment_date"),
            explode_dates(stems, "stem_date"),
            explode_dates(bills, "call_date"),
            explode_dates(statements, "nor_date", "commencement_date"),
        ]
    )
    return (
        drop_nulls(source_dates, "date_key")
        .distinct()
        .select(
            "date_key",
            year("date_key").alias("year"),
            quarter("date_key").alias("quarter"),
            month("date_key").alias("month"),
            dayofmonth("date_key").alias("day"),
        )
    )


def merge_charterers(entries: DataFrame) -> DataFrame:
    """Merge entries into one row per charterer, with its assigned id and overall date range."""
    return entries.groupBy("charterer_name").agg(
        F.max("charterer_id").alias("charterer_id"),
        F.min("first_cp_date").alias("first_cp_date"),
        F.max("last_cp_date").alias("last_cp_date"),
    )


def build_charterer_upserts(existing: DataFrame, voyages: DataFrame) -> DataFrame:
    """Build charterer dimension upserts from a batch of voyages, as input to `merge_charterers`.

    Every charterer gets the batch's dates. New charterers also get the next ids, in name order.
    """
    date_updates = drop_nulls(voyages, "charterer").selectExpr(
        "charterer AS charterer_name",
        "cp_date AS first_cp_date",
        "cp_date AS last_cp_date",
    )
    merged = checkpoint(merge_charterers(union_by_name([existing, date_updates])))
    assigned_id_count, charterer_count = merged.agg(
        count("charterer_id"), count("*")
    ).first()
    if assigned_id_count == charterer_count:
        return date_updates.withColumn("charterer_id", lit(None).cast("int"))
    new_charterers = merged.filter(col("charterer_id").isNull()).select(
        "charterer_name"
    )
    new_ids = number_rows(new_charterers, ["charterer_name"], "place").select(
        "charterer_name",
        (col("place") + assigned_id_count).cast("int").alias("charterer_id"),
    )
    return union_by_name([date_updates, new_ids])
