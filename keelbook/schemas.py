"""Explicit schemas for the source datasets. Schemas are never inferred from data.

`row_no` is a row's position in its source. Several rules depend on it, such as keeping the
latest claim and breaking ties in favour of the first voyage.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Dataset:
    """A source table. `numbers` and `times` list manually entered string columns to parse."""

    name: str
    schema: str
    numbers: tuple[str, ...] = ()
    times: tuple[str, ...] = ()

    @property
    def columns(self) -> dict[str, str]:
        """Column names and their types, in order."""
        return dict(column.split() for column in self.schema.split(","))

    @property
    def typed_schema(self) -> str:
        """The schema after parsing the manually entered numbers and timestamps."""
        casts = dict.fromkeys(self.numbers, "double") | dict.fromkeys(
            self.times, "timestamp_ntz"
        )
        return ", ".join(
            f"{name} {dtype}" for name, dtype in (self.columns | casts).items()
        )


PORT_FEES = ("agency_fee", "pilotage", "towage", "port_dues", "mooring")

VESSELS = Dataset(
    "vessels",
    """row_no bigint, imo_number string, vessel_name string, vessel_type string, dwt_mt double,
    build_year int, flag_state string, scrubber_fitted string""",
)
VOYAGES = Dataset(
    "voyages",
    """row_no bigint, voyage_id string, imo_number string, vessel_name string, vessel_type string,
    cp_date date, laycan_start date, laycan_end date, actual_load_date date,
    actual_discharge_date date, load_port string, load_country string, load_region string,
    discharge_port string, discharge_country string, discharge_region string, cargo_grade string,
    cargo_qty_mt double, charterer string, sts_transfer string, ballast_origin string,
    laden_days double, ballast_days double""",
)
FLAT_RATES = Dataset(
    "flat_rates",
    "load_port string, discharge_port string, rate_month string, flat_rate_usd_per_mt double",
)
FREIGHT_INVOICES = Dataset(
    "freight_invoices",
    """row_no bigint, invoice_id string, voyage_id string, imo_number string, charterer string,
    worldscale_points double, flat_rate_usd_per_mt double, cargo_qty_mt double,
    overage_qty_mt double, gross_freight_usd double, currency string, invoice_date date,
    payment_status string, payment_date date""",
)
PORT_COSTS = Dataset(
    "port_costs",
    """port_call_id string, voyage_id string, port string, port_type string, call_date date,
    agency_fee string, pilotage string, towage string, port_dues string, mooring string,
    canal_transit string, currency string""",
    numbers=(*PORT_FEES, "canal_transit"),
)
BUNKER_STEMS = Dataset(
    "bunker_stems",
    """stem_id string, voyage_id string, imo_number string, bunker_port string, stem_date date,
    grade string, quantity_mt double, price_usd_per_mt double, total_cost_usd double,
    supplier string, sts_stem string""",
)
LAYTIME_STATEMENTS = Dataset(
    "laytime_statements",
    """row_no bigint, laytime_id string, voyage_id string, imo_number string, charterer string,
    nor_tendered string, commencement string, allowed_hours double, used_hours double,
    net_hours double, statement_type string, demurrage_rate_usd_day double, amount_usd string,
    disputed string, counterparty string""",
    numbers=("amount_usd",),
    times=("nor_tendered", "commencement"),
)
BROKER_LINES = Dataset("broker_lines", "byte_offset bigint, raw_line string")
OPEN_POSITIONS = Dataset(
    "open_positions",
    """row_no bigint, vessel string, voy_ref string, charterer string, load_port string,
    disch_port string, grade string, qty_mt string, ws_rate string, est_tce_usd_day string,
    status string, notes string""",
    numbers=("qty_mt", "ws_rate", "est_tce_usd_day"),
)
DEMURRAGE_CLAIMS = Dataset(
    "demurrage_claims",
    """row_no bigint, voy_ref string, vessel string, counterparty string, claim_type string,
    claimed_usd string, agreed_usd string, status string, days_outstanding string""",
    numbers=("claimed_usd", "agreed_usd", "days_outstanding"),
)
BUNKER_BUDGET = Dataset(
    "bunker_budget",
    """row_no bigint, voyage_id string, vessel string, grade string, budget_mt string,
    budget_usd_per_mt string, actual_mt string, actual_usd_per_mt string, variance_usd string""",
    numbers=(
        "budget_mt",
        "budget_usd_per_mt",
        "actual_mt",
        "actual_usd_per_mt",
        "variance_usd",
    ),
)
INBOX_FILES = Dataset(
    "inbox_files", "file_no bigint, file_name string, file_bytes binary"
)

SOURCES = (
    VESSELS,
    VOYAGES,
    FLAT_RATES,
    FREIGHT_INVOICES,
    PORT_COSTS,
    BUNKER_STEMS,
    LAYTIME_STATEMENTS,
    BROKER_LINES,
    OPEN_POSITIONS,
    DEMURRAGE_CLAIMS,
    BUNKER_BUDGET,
    INBOX_FILES,
)

# Schemas of the cleaned layer's CSV files. All but the last two match their source schema.
CLEANED_SCHEMAS = {
    **{
        dataset.name: dataset.schema
        for dataset in (
            VESSELS,
            VOYAGES,
            FLAT_RATES,
            FREIGHT_INVOICES,
            PORT_COSTS,
            BUNKER_STEMS,
        )
    },
    "laytime_statements": """
        row_no bigint, laytime_id string, voyage_id string, imo_number string, charterer string,
        nor_tendered string, commencement string, allowed_hours double, used_hours double,
        net_hours double, statement_type string, demurrage_rate_usd_day double, amount_usd double,
        disputed string, counterparty string, amount_source string""",
    "open_positions": """
        row_no bigint, vessel_raw string, vessel string, imo_number string, voy_ref string,
        charterer string, load_port string, disch_port string, grade string, qty_mt double,
        ws_rate double, est_tce_usd_day double, status string, notes string""",
}
