"""Tests for reports and fleet analyses against hand-calculated results for four synthetic voyages.

V1 nets 2,400,000 in 30 days, V2 1,000,000 in 20 days and V3 600,000 in 30 days. V4 has no invoice.
"""

from datetime import date

import pytest

from keelbook.cli import JOBS
from tests.support import assert_rows_equal, write_sources
from tests.worked_example import (
    make_bill,
    invoice,
    make_position,
    statement,
    stem,
    voyage,
)

MATCH_ALL = "true"
CASES = {
    "tce_trend": (
        MATCH_ALL,
        [
            ("month", "2023-01", 2, 65e3),
            ("month", "2023-02", 1, 20e3),
            ("year", "2023", 3, 50e3),
        ],
    ),
    "vessel_pnl": (
        MATCH_ALL,
        [("Tarn Apex", 2, 4010e3, 20e3, -630e3), ("Tarn Star", 1, 670e3, 30e3, -100e3)],
    ),
    "tce_by_cargo": (MATCH_ALL, [("Heavy", 1, 50e3), ("Light", 2, 50e3)]),
    "demurrage_exposure": (
        MATCH_ALL,
        [("Acme", 2, 20e3, 1, -10e3), ("Zed", 1, 30e3, 0, None)],
    ),
    "bunker_by_scrubber": (
        MATCH_ALL,
        [("No", 1, 100e3, 100e3), ("Yes", 2, 309_650.0, 619_300.0)],
    ),
    "market_context": (
        MATCH_ALL,
        [("2023-01", 2, 75.0, 20.0), ("2023-02", 1, 150.0, 20.0)],
    ),
    "estimate_vs_actual_tce": (
        MATCH_ALL,
        [("2023-01", 2, 1, -10e3, 10e3), ("2023-02", 1, 0, None, None)],
    ),
    "pnl_cube": (
        "rolled_up IN (5, 7)",
        [
            (5, "(all)", "Acme", "(all)", 2, 4010e3, 3400e3, 50.0, 65e3, 68e3),
            (5, "(all)", "Zed", "(all)", 1, 670e3, 600e3, 30.0, 20e3, 20e3),
            (7, "(all)", "(all)", "(all)", 3, 4680e3, 4000e3, 80.0, 50e3, 50e3),
        ],
    ),
    "best_voyage_sequences": (MATCH_ALL, [("Gamma", 1, 450e3, 450e3)]),
    "fx_sensitivity": (
        "shift_pct = 10",
        [
            ("AED", 10, 0.0, 4000e3, 50e3, 0),
            ("EUR", 10, 10_700.0, 4000e3 - 1070, 50e3 - 1070 / 30 / 3, 0),
            ("SGD", 10, 0.0, 4000e3, 50e3, 0),
        ],
    ),
    "vessel_utilisation": (
        MATCH_ALL,
        [("0000001", 3, 66, 4, 8, 8, 66 / 74), ("0000002", 1, 30, 0, 0, 0, 1.0)],
    ),
    "monthly_accrual": (
        "imo_number = '0000002'",
        [
            ("0000002", "2023-01", 22, 670e3 * 22 / 30, 100e3 * 22 / 30 - 30e3),
            ("0000002", "2023-02", 8, 670e3 * 8 / 30, 100e3 * 8 / 30),
        ],
    ),
    "rollup_legs": (
        "voyage_id = 'V1'",
        [("V1", 2, 30.0, 3e6, 619_300.0, 10_700.0, 0.0, -30e3)],
    ),
    "screening_impact": (
        MATCH_ALL,
        [("accepted", 3, 4680e3, 719_300.0), ("invoice", 1, 0.0, 7.0)],
    ),
}


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    def make_dates(load_date, discharge_date):
        return {"actual_load_date": load_date, "actual_discharge_date": discharge_date}

    short_voyage_fields = {
        "laden_days": 15.0,
        "ballast_days": 5.0,
        **make_dates(date(2023, 2, 10), date(2023, 3, 2)),
    }
    other_vessel_fields = {
        "imo_number": "0000002",
        "charterer": "Zed",
        "ballast_origin": "Beta",
    }
    tables = {
        "vessels": [
            {
                "imo_number": "0000001",
                "vessel_name": "Tarn Apex",
                "scrubber_fitted": "Y",
            },
            {
                "imo_number": "0000002",
                "vessel_name": "Tarn Star",
                "scrubber_fitted": "y",
            },
        ],
        "voyages": [
            voyage("V1"),
            voyage(
                "V2",
                cp_date=date(2023, 1, 31),
                cargo_grade="Heavy",
                **short_voyage_fields,
            ),
            voyage("V3", cp_date=date(2023, 2, 1), **other_vessel_fields),
            voyage("V4", **make_dates(date(2023, 3, 20), date(2023, 3, 25))),
        ],
        "freight_invoices": [
            invoice("V1"),
            invoice("V2", gross_freight_usd=1010e3, worldscale_points=None),
            invoice("V3", gross_freight_usd=670e3),
        ],
        "laytime_statements": [
            statement("V1"),
            statement("V2", net_hours=-5.0, amount_usd="10,000", disputed="Y"),
            statement("V3"),
        ],
        "bunker_stems": [stem("V1", 619_300.0), stem("V3", 100e3), stem("V4", 7.0)],
        "port_costs": [make_bill("P1", "V1", "load", "EUR", "2000")],
        "open_positions": [make_position(voy_ref="V1", est_tce_usd_day="70,000")],
    }
    return write_sources(tmp_path_factory.mktemp("by_hand"), tables)


@pytest.mark.parametrize("name", CASES)
def test_report_matches_hand_calculated_results(spark, source, name):
    predicate, expected = CASES[name]
    assert_rows_equal(JOBS[name](spark, source).filter(predicate), expected)
