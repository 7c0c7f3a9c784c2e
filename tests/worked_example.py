"""Test data for two synthetic voyages with manually calculated financial results."""

from __future__ import annotations

from datetime import date

from keelbook.schemas import PORT_FEES


def voyage(voyage_id: str | None, **changes) -> dict:
    return {
        "voyage_id": voyage_id,
        "imo_number": "0000001",
        "vessel_name": "Tarn Apex",
        "vessel_type": "VLCC",
        "cp_date": date(2023, 1, 5),
        "actual_load_date": date(2023, 1, 20),
        "actual_discharge_date": date(2023, 2, 9),
        "load_port": "Alpha",
        "load_country": "Aland",
        "load_region": "North",
        "discharge_port": "Beta",
        "discharge_country": "Bland",
        "discharge_region": "South",
        "cargo_grade": "Light",
        "cargo_qty_mt": 100_000.0,
        "charterer": "Acme",
        "sts_transfer": "N",
        "ballast_origin": "Gamma",
        "laden_days": 20.0,
        "ballast_days": 10.0,
        **changes,
    }


def invoice(voyage_id: str, **changes) -> dict:
    terms = {
        "worldscale_points": 150.0,
        "flat_rate_usd_per_mt": 20.0,
        "cargo_qty_mt": 100_000.0,
    }
    ids = {
        "invoice_id": f"I-{voyage_id}",
        "voyage_id": voyage_id,
        "imo_number": "0000001",
    }
    return {**ids, **terms, "gross_freight_usd": 3_000_000.0, **changes}


def statement(voyage_id: str, **changes) -> dict:
    ids = {
        "laytime_id": f"L-{voyage_id}",
        "voyage_id": voyage_id,
        "imo_number": "0000001",
    }
    settlement = {
        "nor_tendered": "2023-01-20 06:00",
        "net_hours": 24.0,
        "amount_usd": "30,000",
    }
    return {**ids, **settlement, **changes}


def make_bill(
    call_id: str, voyage_id: str, port_type: str, currency: str, fee: str, **changes
) -> dict:
    port_call = {
        "port_call_id": call_id,
        "voyage_id": voyage_id,
        "port": "Alpha",
        "port_type": port_type,
    }
    return {
        **port_call,
        **dict.fromkeys(PORT_FEES, fee),
        "currency": currency,
        **changes,
    }


def stem(voyage_id: str, cost: float) -> dict:
    ids = {"stem_id": f"S-{cost}", "voyage_id": voyage_id, "imo_number": "0000001"}
    return {**ids, "grade": "VLSFO", "total_cost_usd": cost}


def make_position(**changes) -> dict:
    parties = {"vessel": "T.Apex", "charterer": "Acme"}
    cargo = {
        "load_port": "Alpha",
        "disch_port": "Beta",
        "grade": "Light",
        "qty_mt": "100,000",
    }
    return {**parties, **cargo, **changes}


def tables() -> dict[str, list[dict]]:
    """Return input rows for both voyages, keyed by dataset name.

    The second voyage discharges ship-to-ship (STS), with despatch priced from a pending claim.
    """
    sts_voyage = voyage(
        "V000002",
        discharge_port=None,
        discharge_country=" n/a ",
        discharge_region="",
        actual_load_date=date(2023, 3, 1),
        actual_discharge_date=date(2023, 3, 8),
        cargo_grade="Heavy",
        laden_days=7.5,
        ballast_days=2.5,
    )
    despatch_statement = statement(
        "V000002", nor_tendered="2023-02-28T22:00:00", net_hours=-6.0, amount_usd=None
    )
    message_prefix = '{"message_id": 1, "received_at": null, "from": "a@b.example", "subject": "V000001"'
    rate_key = {"load_port": "Alpha", "discharge_port": "Beta", "rate_month": "2023-01"}
    return {
        "vessels": [
            {"imo_number": "0000001", "vessel_name": "Tarn Apex", "build_year": 2010}
        ],
        "voyages": [voyage("V000001"), sts_voyage],
        "flat_rates": [{**rate_key, "flat_rate_usd_per_mt": 20.0}],
        "freight_invoices": [
            invoice("V000001"),
            invoice("V000002", gross_freight_usd=1e6),
        ],
        "port_costs": [
            make_bill("P1", "V000001", "load", "AED", "4,000"),
            make_bill(
                "P2", "V000001", " Discharge", " eur ", "2000", canal_transit="5000"
            ),
            make_bill("P3", "V000002", "discharge", "SGD", "2000", port=None),
        ],
        "bunker_stems": [
            stem("V000001", 4e5),
            stem(" V000001", 2e5),
            stem("V000002", 2.5e5),
        ],
        "laytime_statements": [statement("V000001"), despatch_statement],
        "broker_lines": [
            {"byte_offset": 0, "raw_line": ""},
            {"byte_offset": 1, "raw_line": message_prefix + ', "body": ""}'},
        ],
        "open_positions": [
            make_position(est_tce_usd_day="81,000", notes='firm, "today"\nor never')
        ],
        "demurrage_claims": [
            {"voy_ref": "V000002", "claimed_usd": "10,000", "status": "Pending"}
        ],
        "bunker_budget": [
            {"voyage_id": "V000001", "grade": "VLSFO", "budget_mt": "900"}
        ],
    }
