"""Dashboard filters and reports.

If `source` contains a mart published by `build_mart`, the reports read only that mart.
If it contains raw sources instead, they compute the same metrics on the fly.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from keelbook.operators import reports
from keelbook.operators.reports import MAX_DAILY_SPAN_DAYS, Selection
from keelbook.plans.books import VoyageAccounts
from keelbook.plans.mart import Mart, open_accounts
from keelbook.session import checkpoint
from keelbook.settings import DEFAULTS, Settings

# Default dashboard filter: three years, excluding implausible TCE values.
REPORTING_PERIOD = Selection(
    start=date(2022, 1, 1), end=date(2024, 12, 31), min_tce=-100_000, max_tce=300_000
)

# Trailing window of the reporting period, sized to the daily view's maximum span.
CLOSING_PERIOD = replace(
    REPORTING_PERIOD, start=REPORTING_PERIOD.end - timedelta(days=MAX_DAILY_SPAN_DAYS)
)

# Preset filter: recent profitable liftings of the main grades for the main charterers.
CORE_TRADE = Selection(
    start=date(2023, 1, 1),
    end=date(2024, 12, 31),
    min_tce=0,
    max_tce=150_000,
    cargo_grades=(
        "Oskarel Light",
        "Oskarel Heavy",
        "Dunmarrow Sour",
        "Kestrava Condensate",
    ),
    charterers=(
        "Orrivane Energy",
        "Quillmere Trading",
        "Évrane Pétrole",
        "Fennwyke Oil, Ltd",
        "L'Ombrelle Fuels",
    ),
    load_ports=("Port Oskarel", "Velmora", "São Tirvel", "Cap d'Orvane"),
)


def filter_domains(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the sorted options for the vessel, cargo, charterer and port filters."""
    if mart := Mart.published(spark, source):
        vessels = mart["dim_vessel"]
        cargoes = mart["dim_cargo"]
        ports = mart["dim_port"]
        charterers = mart["dim_charterer"].select("charterer_name")
    else:
        accounts = VoyageAccounts.open(spark, source, settings)
        vessels = accounts.dim_vessel
        cargoes = accounts.inputs.voyages
        ports = accounts.ports
        charterers = accounts.inputs.voyages.select("charterer")
    return reports.build_filter_options(
        {
            "vessel": vessels.select("vessel_name"),
            "cargo": cargoes.select("cargo_grade"),
            "charterer": charterers,
            "port": ports.select("port_name"),
        }
    )


def dashboard_voyages(
    spark: SparkSession,
    source: str,
    selection: Selection = REPORTING_PERIOD,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the selected voyages with their results, vessel, cargo, charterer and ports."""
    voyages = open_accounts(spark, source, settings).named_voyages
    return selection.of(voyages).select(*reports.VOYAGE_COLUMNS)


def filter_voyages(
    spark: SparkSession,
    source: str,
    selection: Selection = CORE_TRADE,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return summary columns for voyages filtered by date range, five name lists and TCE range."""
    name_columns = (
        "vessel_name",
        "charterer",
        "cargo_grade",
        "load_port",
        "discharge_port",
    )
    voyages = dashboard_voyages(spark, source, selection, settings)
    return voyages.select(
        "voyage_id", "cp_date", *name_columns, "net_result_usd", "tce_usd"
    )


def tce_trend(
    spark: SparkSession,
    source: str,
    selection: Selection = REPORTING_PERIOD,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the fleet's mean TCE by month and by year of the charter date."""
    return reports.tce_trend(dashboard_voyages(spark, source, selection, settings))


def tce_trend_daily(
    spark: SparkSession,
    source: str,
    selection: Selection = CLOSING_PERIOD,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the fleet's mean TCE by charter date, over at most 100 days."""
    start, end = selection.start, selection.end
    if start is None or end is None or (end - start).days > MAX_DAILY_SPAN_DAYS:
        raise ValueError(
            f"the daily view needs an end at most {MAX_DAILY_SPAN_DAYS} days after its start"
        )
    return reports.tce_by_day(dashboard_voyages(spark, source, selection, settings))


def vessel_pnl(
    spark: SparkSession,
    source: str,
    selection: Selection = REPORTING_PERIOD,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Break down each vessel's P&L into gross freight, net demurrage and other costs."""
    return reports.vessel_pnl(dashboard_voyages(spark, source, selection, settings))


def tce_by_cargo(
    spark: SparkSession,
    source: str,
    selection: Selection = REPORTING_PERIOD,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute mean TCE by cargo grade."""
    return reports.tce_by_cargo(dashboard_voyages(spark, source, selection, settings))


def top_routes(
    spark: SparkSession,
    source: str,
    selection: Selection = REPORTING_PERIOD,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find the ten routes with the highest total net result."""
    return reports.top_routes(dashboard_voyages(spark, source, selection, settings))


def demurrage_exposure(
    spark: SparkSession,
    source: str,
    selection: Selection = REPORTING_PERIOD,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return total and disputed net demurrage per charterer, sorted by total descending."""
    exposure = reports.demurrage_exposure(
        dashboard_voyages(spark, source, selection, settings)
    )
    return exposure.orderBy(desc("total_usd"), "charterer")


def bunker_by_scrubber(
    spark: SparkSession,
    source: str,
    selection: Selection = REPORTING_PERIOD,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare bunker costs between vessels with and without a scrubber."""
    return reports.bunker_by_scrubber(
        dashboard_voyages(spark, source, selection, settings)
    )


def market_context(
    spark: SparkSession,
    source: str,
    selection: Selection = REPORTING_PERIOD,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare the fleet's mean Worldscale points with the mean flat rate by month."""
    return reports.market_context(dashboard_voyages(spark, source, selection, settings))


def pnl_cube(
    spark: SparkSession,
    source: str,
    selection: Selection = REPORTING_PERIOD,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Aggregate voyage P&L for every combination of year, charterer and cargo grade."""
    return reports.pnl_cube(dashboard_voyages(spark, source, selection, settings))


def refresh_dashboard(
    spark: SparkSession,
    source: str,
    selection: Selection = REPORTING_PERIOD,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the data for all seven dashboard charts, computing the selected voyages only once."""
    voyages = dashboard_voyages(spark, source, selection, settings)
    return reports.build_chart_data(checkpoint(voyages.drop("voyage_id", "total_days")))
