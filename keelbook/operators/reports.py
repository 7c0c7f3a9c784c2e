"""The dashboard's voyage filter and the seven reports built from the filtered voyages.

Means are simple averages over voyages, not weighted by days or tonnes, unless named otherwise.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    grouping,
    grouping_id,
    lit,
    month,
    percentile_approx,
    posexplode,
    sort_array,
    struct,
    try_divide,
    when,
    year,
)

from keelbook.functions.dates import month_label, year_label
from keelbook.functions.mapping import explode_records, make_struct
from keelbook.operators.keyed import lookup_join, union_by_name, drop_nulls
from keelbook.operators.ordering import number_rows

MAX_DAILY_SPAN_DAYS = 100

VOYAGE_COLUMNS = (
    "voyage_id",
    "cp_date",
    "vessel_name",
    "charterer",
    "cargo_grade",
    "load_port",
    "discharge_port",
    "scrubber_fitted",
    "disputed",
    "ws_points",
    "flat_rate_usd_per_mt",
    "gross_freight_usd",
    "bunker_cost_usd",
    "demurrage_cost_usd",
    "total_cost_usd",
    "net_result_usd",
    "total_days",
    "tce_usd",
)


@dataclass(frozen=True)
class Selection:
    """Voyage filter for reports. Bounds are inclusive; `None` or an empty list means no filter."""

    start: date | None = None
    end: date | None = None
    min_tce: float | None = None
    max_tce: float | None = None
    vessels: Sequence[str] = ()
    cargo_grades: Sequence[str] = ()
    charterers: Sequence[str] = ()
    load_ports: Sequence[str] = ()
    discharge_ports: Sequence[str] = ()

    def of(self, voyages: DataFrame) -> DataFrame:
        """Filter voyages enriched with vessel names, pruning `cp_month` partitions if present."""
        predicate = lit(True)
        ranges = {
            "cp_date": (self.start, self.end),
            "tce_usd": (self.min_tce, self.max_tce),
        }
        if "cp_month" in voyages.columns:
            ranges["cp_month"] = tuple(
                day and charter_month(lit(day)) for day in ranges["cp_date"]
            )
        for name, (low, high) in ranges.items():
            if low is not None:
                predicate &= col(name) >= low
            if high is not None:
                predicate &= col(name) <= high
        allowed_values = {
            "vessel_name": self.vessels,
            "cargo_grade": self.cargo_grades,
            "charterer": self.charterers,
            "load_port": self.load_ports,
            "discharge_port": self.discharge_ports,
        }
        for name, values in allowed_values.items():
            if values:
                predicate &= col(name).isin(list(values))
        return voyages.filter(predicate)


def charter_month(date_col: Column) -> Column:
    """Return a date's month as an integer such as 202403, the mart's voyage partition key."""
    return year(date_col) * 100 + month(date_col)


def with_vessel_attributes(results: DataFrame, vessels: DataFrame) -> DataFrame:
    """Add the register's vessel name and scrubber flag, dropping results with no named vessel."""
    vessel_lookup = drop_nulls(vessels, "vessel_name").select(
        "imo_number", "vessel_name", "scrubber_fitted"
    )
    enriched = lookup_join(results, vessel_lookup, "imo_number", "inner")
    return enriched.select(
        *VOYAGE_COLUMNS, "vessel_type", "cargo_qty_mt", "ballast_origin"
    )


def build_filter_options(values_by_filter: Mapping[str, DataFrame]) -> DataFrame:
    """Build each filter's distinct options, numbered in name order, from one-column DataFrames."""
    options = union_by_name(
        df.toDF("choice").withColumn("filter_name", lit(filter_name))
        for filter_name, df in values_by_filter.items()
    )
    distinct_options = drop_nulls(options, "choice").distinct()
    numbered = number_rows(
        distinct_options, ["choice"], "sort_no", restart_on="filter_name"
    )
    return numbered.select("filter_name", "choice", col("sort_no").cast("int"))


def _voyage_count() -> Column:
    return count("*").alias("voyages")


def _mean_tce() -> Column:
    return avg("tce_usd").alias("mean_tce_usd")


def _demurrage_income() -> Column:
    return 0 - col("demurrage_cost_usd")


def tce_trend(voyages: DataFrame) -> DataFrame:
    """Return mean TCE (daily earnings) by charter month and by charter year."""
    periods = explode_records(
        [
            make_struct(grain="month", period=month_label("cp_date")),
            make_struct(grain="year", period=year_label("cp_date")),
        ]
    )
    tce_by_period = drop_nulls(voyages, "cp_date").select(periods, "tce_usd")
    return tce_by_period.groupBy("grain", "period").agg(_voyage_count(), _mean_tce())


def tce_by_day(voyages: DataFrame) -> DataFrame:
    """Return mean TCE by charter date."""
    return voyages.groupBy("cp_date").agg(_voyage_count(), _mean_tce())


def tce_by_cargo(voyages: DataFrame) -> DataFrame:
    """Return mean TCE by cargo grade."""
    return voyages.groupBy("cargo_grade").agg(_voyage_count(), _mean_tce())


def vessel_pnl(voyages: DataFrame) -> DataFrame:
    """Break down each vessel's P&L into three signed components that sum to its net result."""
    return voyages.groupBy("vessel_name").agg(
        _voyage_count(),
        F.sum("gross_freight_usd").alias("gross_freight_usd"),
        F.sum(_demurrage_income()).alias("demurrage_outcome_usd"),
        F.sum(col("demurrage_cost_usd") - col("total_cost_usd")).alias(
            "other_costs_usd"
        ),
    )


def top_routes(voyages: DataFrame, places: int = 10) -> DataFrame:
    """Return the top `places` routes by total net result, breaking ties by route name."""
    route = concat("load_port", lit(" to "), "discharge_port").alias("route")
    top_n = (
        voyages.groupBy(route)
        .agg(F.sum("net_result_usd").alias("net_result_usd"), _voyage_count())
        .orderBy(desc("net_result_usd"), "route")
        .limit(places)
    )
    ranking = sort_array(collect_list(struct(-col("net_result_usd"), *top_n.columns)))
    return top_n.agg(posexplode(ranking).alias("index", "entry")).selectExpr(
        "index + 1 AS place", "entry.route", "entry.net_result_usd", "entry.voyages"
    )


def demurrage_exposure(voyages: DataFrame) -> DataFrame:
    """Return total and disputed net demurrage per charterer, with income as positive."""
    return voyages.groupBy("charterer").agg(
        _voyage_count(),
        F.sum(_demurrage_income()).alias("total_usd"),
        count_if("disputed").alias("disputed_voyages"),
        F.sum(when(col("disputed"), _demurrage_income())).alias("disputed_usd"),
    )


def bunker_by_scrubber(voyages: DataFrame) -> DataFrame:
    """Return bunker cost for vessels with and without a scrubber, across all fuel grades."""
    scrubber = when(col("scrubber_fitted"), "Yes").otherwise("No").alias("scrubber")
    return voyages.groupBy(scrubber).agg(
        _voyage_count(),
        avg("bunker_cost_usd").alias("mean_bunker_usd"),
        F.sum("bunker_cost_usd").alias("total_bunker_usd"),
    )


def market_context(voyages: DataFrame) -> DataFrame:
    """Return mean invoiced Worldscale points and flat rate by charter month."""
    return (
        drop_nulls(voyages, "cp_date")
        .groupBy(month_label("cp_date").alias("cp_month"))
        .agg(
            _voyage_count(),
            avg("ws_points").alias("mean_ws_points"),
            avg("flat_rate_usd_per_mt").alias("mean_flat_rate"),
        )
    )


# Dashboard chart definitions: (report function, label column, measure columns).
_CHARTS = (
    (tce_trend, "period", ["mean_tce_usd"]),
    (
        vessel_pnl,
        "vessel_name",
        ["gross_freight_usd", "demurrage_outcome_usd", "other_costs_usd"],
    ),
    (tce_by_cargo, "cargo_grade", ["mean_tce_usd"]),
    (top_routes, "route", ["net_result_usd", "voyages"]),
    (demurrage_exposure, "charterer", ["total_usd", "disputed_usd"]),
    (bunker_by_scrubber, "scrubber", ["mean_bunker_usd", "total_bunker_usd"]),
    (market_context, "cp_month", ["mean_ws_points", "mean_flat_rate"]),
)


def build_chart_data(voyages: DataFrame) -> DataFrame:
    """Return the data for all seven charts in long format (`report`, `label`, `measure`, `amount`).

    The voyages are scanned once per chart, so they should be materialised or checkpointed.
    """
    points = union_by_name(
        report(voyages).select(
            lit(report.__name__).alias("report"),
            col(label_col).alias("label"),
            explode_records(
                make_struct(measure=measure, amount=col(measure).cast("double"))
                for measure in measures
            ),
        )
        for report, label_col, measures in _CHARTS
    )
    return drop_nulls(points, "amount")


def pnl_cube(voyages: DataFrame) -> DataFrame:
    """Build a P&L cube over year, charterer and cargo grade; `(all)` marks a rollup.

    Voyages are pre-aggregated to the finest grain before the cube is expanded.
    """
    dimensions = ("cp_year", "charterer", "cargo_grade")
    measures = ("gross_freight_usd", "net_result_usd", "total_days")
    base_aggregates = (
        voyages.withColumn("cp_year", year_label("cp_date"))
        .groupBy(*dimensions)
        .agg(
            _voyage_count(),
            *[F.sum(name).alias(name) for name in (*measures, "tce_usd")],
        )
    )
    cube = base_aggregates.cube(*dimensions).agg(
        grouping_id().cast("int").alias("rolled_up"),
        *[grouping(dim).alias(f"all_{dim}") for dim in dimensions],
        *[F.sum(name).alias(name) for name in ("voyages", *measures, "tce_usd")],
    )
    return cube.select(
        "rolled_up",
        *[
            when(col(f"all_{dim}") == 1, "(all)").otherwise(col(dim)).alias(dim)
            for dim in dimensions
        ],
        "voyages",
        *measures,
        try_divide("tce_usd", "voyages").alias("mean_tce_usd"),
        try_divide("net_result_usd", "total_days").alias("weighted_tce_usd"),
    )


def estimate_errors(estimated_voyages: DataFrame) -> DataFrame:
    """Return the mean and mean absolute TCE error (desk estimate minus actual) by charter month."""
    error = col("est_tce") - col("tce_usd")
    return estimated_voyages.groupBy(month_label("cp_date").alias("cp_month")).agg(
        _voyage_count(),
        count("est_tce").alias("estimated_voyages"),
        avg(error).alias("mean_error_usd"),
        avg(F.abs(error)).alias("mean_abs_error_usd"),
    )


def tce_quantiles(voyages: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate the 5th, 50th and 95th TCE percentiles per cargo grade using mergeable sketches.

    Each result is an actual voyage's value, with a relative rank error of at most 1 / `accuracy`.
    """
    percentiles = {"p05_usd": 0.05, "p50_usd": 0.5, "p95_usd": 0.95}
    quantiles = percentile_approx("tce_usd", list(percentiles.values()), accuracy)
    return voyages.groupBy("cargo_grade").agg(
        _voyage_count(),
        *[quantiles[index].alias(name) for index, name in enumerate(percentiles)],
    )
