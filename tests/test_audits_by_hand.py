"""Boundary tests for each audit rule, using synthetic rows and messages."""

import json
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


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: JOBS[name](spark, write_sources(tmp_path, tables))


def test_freight_leakage_has_one_dollar_tolerance(run):
    amounts = [2_999_999.0, 2_999_998.0, 3_000_002.0, None]
    leakage_df = run(
        "freight_leakage",
        freight_invoices=[invoice("V1", gross_freight_usd=x) for x in amounts],
    )
    assert_rows_equal(
        leakage_df.select("row_no", "shortfall_usd"), [(2, 2.0), (3, -2.0)]
    )


def test_flat_rate_audit_uses_latest_rate_as_of_charter_date(run):
    route = {"load_port": "Alpha", "discharge_port": "Beta"}
    published_rates = [
        ("2022-10", 1.0),
        ("2022-11", 19.0),
        ("2022-11", 20.0),
        ("12/2022", 2.0),
        ("2023-02", 3.0),
    ]
    invoiced_rates = [
        ("V1", 20.004),
        ("V1", 20.006),
        ("V1", 19.994),
        ("V2", 20.0),
        ("V9", 20.0),
    ]
    audit_df = run(
        "flat_rate_audit",
        voyages=[voyage("V1"), voyage("V2", cp_date=date(2022, 9, 30))],
        flat_rates=[
            {**route, "rate_month": month, "flat_rate_usd_per_mt": x}
            for month, x in published_rates
        ],
        freight_invoices=[
            invoice(ref, flat_rate_usd_per_mt=rate) for ref, rate in invoiced_rates
        ],
    )
    assert_rows_equal(
        audit_df.select("row_no", "published_rate", "outcome"),
        [
            (1, 20.0, "agrees"),
            (2, 20.0, "above"),
            (3, 20.0, "below"),
            (4, None, "no_rate"),
        ],
    )


def test_demurrage_leakage_counts_only_shortfalls_over_one_dollar(run):
    terms = {
        "charterer": "Acme",
        "allowed_hours": 72.0,
        "demurrage_rate_usd_day": 24_000.0,
    }
    cases = [(84.0, "-11,999"), (84.0, "11,000"), (84.0, "13,000"), (72.0, "5")]
    statements = [
        statement("V1", **terms, used_hours=hours, amount_usd=amount)
        for hours, amount in cases
    ]
    leakage_df = run("demurrage_leakage", laytime_statements=statements)
    assert_rows_equal(leakage_df, [("Acme", 3, 36_000.0, 35_999.0, 1, 1000.0)])


def test_duplicate_port_bills_match_on_normalised_values(run):
    bills = [
        make_bill("P2", "V1", "load", "USD", "1,200"),
        make_bill("P2", "V1", "load", "USD", "1,200"),
        make_bill("P1", " V1", "Load", "usd", "1200.00", canal_transit="0"),
        make_bill("P3", "V1", "discharge", "USD", "1200"),
        *[make_bill("P4", "V1", "load", "USD", "0")] * 2,
    ]
    expected = [("V1", "Alpha", "load", "USD", "P1", 3, 2, 6000.0, 12_000.0)]
    assert_rows_equal(run("duplicate_port_bills", port_costs=bills), expected)


def test_bunker_benchmark_window_covers_previous_30_days(run):
    purchases = [
        ((2, 28), 1, 999),
        ((3, 1), 300, 500),
        ((3, 30), 100, 700),
        ((3, 31), 1, 1100),
        ((3, 31), 1, 55),
    ]
    stems = [
        {
            **stem("V1", price),
            "bunker_port": "Alpha",
            "stem_date": date(2023, *month_day),
            "quantity_mt": tonnes,
            "price_usd_per_mt": price,
        }
        for month_day, tonnes, price in purchases
    ]
    last_day_df = run("bunker_price_benchmark", bunker_stems=stems).filter(
        "stem_date = '2023-03-31'"
    )
    benchmark_df = last_day_df.select(
        "peer_stems", "benchmark_usd_per_mt", "price_ratio"
    )
    assert_rows_equal(benchmark_df, [(2, 550.0, 0.1), (2, 550.0, 2.0)])


def test_quantity_and_price_variances_use_latest_budget(run):
    budget = {"voyage_id": "V1", "grade": "vlsfo", "budget_usd_per_mt": "500"}
    variance_df = run(
        "bunker_budget_variance",
        bunker_budget=[{**budget, "budget_mt": "1"}, {**budget, "budget_mt": "1,000"}],
        bunker_stems=[{**stem("V1", 660e3), "quantity_mt": 1100.0}, stem("V1", 5.0)],
    )
    assert_rows_equal(
        variance_df, [("V1", "VLSFO", 1000.0, 500e3, 1100.0, 660e3, 50e3, 110e3)]
    )


def test_receivables_change_bucket_on_day_31_and_close_on_payment_date(run):
    terms = {"charterer": "Acme", "payment_date": date(2023, 2, 28)}
    invoices = [
        invoice("V1", **terms, invoice_date=date(2023, 1, 1)),
        invoice("V2", **terms, invoice_date=date(2022, 12, 31), gross_freight_usd=5.0),
    ]
    assert_rows_equal(
        run("receivables_ageing", freight_invoices=invoices),
        [
            (date(2022, 12, 31), "Acme", "0-30", 1, 5.0),
            (date(2023, 1, 31), "Acme", "0-30", 1, 3e6),
            (date(2023, 1, 31), "Acme", "31-60", 1, 5.0),
        ],
    )


def test_claims_recovery_counts_only_latest_settled_claims(run):
    entries = [
        ("V1", None, "Pending", "99"),
        ("V1", "50", "Agreed", None),
        ("V2", None, "agreed", None),
    ]
    entries += [("V3", "0", "Withdrawn", None), ("V4", None, "Pending", "12")]
    columns = ("voy_ref", "agreed_usd", "status", "days_outstanding")
    claims = [
        {"counterparty": "Acme", "claimed_usd": "100", **dict(zip(columns, entry))}
        for entry in entries
    ]
    assert_rows_equal(
        run("claims_recovery", demurrage_claims=claims),
        [("Acme", 3, 1, 0.5, 100.0, 12.0)],
    )


def test_distinguishes_resent_from_reissued_documents(run):
    duplicates_df = run(
        "check_one_per_voyage",
        freight_invoices=[invoice("V1"), invoice("V2"), invoice("V1")],
        laytime_statements=[
            statement("V1"),
            statement(" V1", laytime_id="new"),
            statement("v1"),
        ],
    )
    expected = [
        ("freight_invoices", "V1", 2, 1, 1, 3),
        ("laytime_statements", "V1", 2, 2, 1, 2),
    ]
    assert_rows_equal(duplicates_df, expected)


def test_reports_all_referential_integrity_violation_types(run):
    violations_df = run(
        "check_references",
        voyages=[voyage("V1"), voyage("V1")],
        freight_invoices=[invoice("V2")],
        laytime_statements=[
            statement(ref, amount_usd="TBC") for ref in ("V2", "V2", "V3")
        ],
        demurrage_claims=[{"voy_ref": "V2"}, {"voy_ref": "V3", "claimed_usd": "1"}],
        bunker_stems=[stem("V2", 1.0)],
        port_costs=[make_bill("P1", "V2", "load", "gbp", "1")],
    )
    assert_rows_equal(
        violations_df,
        [
            *[(f"no_{kind}", "V1", 2) for kind in ("invoice", "statement", "stem")],
            *[(f"orphan_{kind}", "V2", 1) for kind in ("invoice", "stem", "bill")],
            ("orphan_statement", "V2", 2),
            ("orphan_statement", "V3", 1),
            ("no_usable_claim", "V2", 2),
            ("unknown_currency", "GBP", 1),
            ("unknown_vessel", "0000001", 2),
        ],
    )


def test_constraints_flag_every_row_with_duplicate_key(run):
    voyages = [voyage("V1"), voyage(" V1", charterer=" "), voyage("V2")]
    assert_rows_equal(
        run("check_constraints", voyages=voyages, bunker_stems=[stem("V1", 1.0)]),
        [
            ("voyages", 1, "voyage_id", "unique"),
            ("voyages", 2, "voyage_id", "unique"),
            ("voyages", 2, "charterer", "not_null"),
            ("voyages", 3, "bunker_grade", "not_null"),
        ],
    )


def test_source_mismatch_requires_two_non_null_values(run):
    invoices = [
        invoice("V1", charterer=name) for name in ("ACME", "ACME", " Acme", None)
    ]
    voyages = [voyage("V1"), voyage("V1", charterer="ACME")]
    mismatches_df = run(
        "check_source_agreement", voyages=voyages, freight_invoices=invoices
    )
    assert_rows_equal(
        mismatches_df, [("freight_invoices", "V1", "charterer", "ACME", "Acme", 2)]
    )


def test_message_linking_matches_whole_tokens_and_deduplicates_redeliveries(run):
    deliveries = [
        ("M1", "a@b.example", "re:v1."),
        ("M2", "c@d.example", "V12 xV1"),
        ("M1", " A@B.example", "V1"),
    ]
    messages = [
        {
            "message_id": msg_id,
            "from": sender,
            "subject": None,
            "received_at": None,
            "body": body,
        }
        for msg_id, sender, body in deliveries
    ]
    lines = [
        {"byte_offset": n, "raw_line": json.dumps(msg)}
        for n, msg in enumerate(messages)
    ]
    links_df = run(
        "link_broker_messages", voyages=[voyage("V1"), voyage("V2")], broker_lines=lines
    )
    assert_rows_equal(links_df, [("V1", 1, 1, 1, 3), ("V2", 0, 0, None, None)])


def test_match_scores_at_quantity_tolerance_and_score_threshold(run):
    cases = [
        {"qty_mt": "102,000"},
        {"qty_mt": "102,001"},
        {"load_port": "X"},
        {"load_port": "X", "grade": None},
    ]
    tables = {"voyages": [voyage("V1"), voyage("V2", cargo_qty_mt=5.0)]}
    labelled_positions = [make_position(voy_ref="V1", **case) for case in cases]
    accuracy_df = run(
        "evaluate_tracker_matching", **tables, open_positions=labelled_positions
    )
    assert_rows_equal(
        accuracy_df, [(0, 1, 0, 0), (85, 1, 1, 0), (90, 1, 1, 1), (100, 1, 1, 0)]
    )
    near_misses_df = run(
        "tracker_near_misses",
        **tables,
        open_positions=[make_position(**case) for case in cases],
    )
    assert_rows_equal(near_misses_df, [(4, "V1", 75, False)])
