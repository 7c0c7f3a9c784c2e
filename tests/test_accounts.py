"""Tests for voyage accounting against hand-calculated values."""

from datetime import date

import pytest

from keelbook.plans import dashboard, dimensions, tracker, voyages
from keelbook.settings import Settings
from tests import worked_example
from tests.support import assert_rows_equal, collect_tuples, write_sources
from tests.worked_example import make_bill, invoice, statement, voyage


@pytest.fixture(scope="module")
def example(tmp_path_factory):
    return write_sources(tmp_path_factory.mktemp("example"), worked_example.tables())


def test_voyage_leg_facts_and_tce(spark, example):
    fact_df = voyages.fact_voyage_leg(spark, example)
    assert collect_tuples(
        fact_df, "leg_id", "voyage_id", "start_date", "leg_days", "est_tce"
    ) == [
        (1, "V000001-L", date(2023, 1, 20), 20, 81_000),
        (2, "V000001-B", date(2023, 1, 10), 10, 81_000),
        (3, "V000002-L", date(2023, 3, 1), 7.5, None),
        (4, "V000002-B", date(2023, 2, 27), 2.5, None),
    ]
    assert_rows_equal(
        voyages.leg_tce(spark, example).drop("leg_days"),
        [
            ("V000001-L", 2e6, 4e5, 10_700.0, 5_350.0, None, 79_197.5),
            ("V000001-B", 1e6, 2e5, 5_400.0, 0.0, -30_000.0, 82_460.0),
            ("V000002-L", 750_000.0, 187_500.0, 7_400.0, 0.0, 7_200.0, 547_900 / 7.5),
            ("V000002-B", 250_000.0, 62_500.0, 0.0, 0.0, None, 75_000.0),
        ],
    )


def test_voyage_pnl_and_top_routes(spark, example):
    pnl_df = voyages.voyage_pnl(spark, example).select(
        "voyage_id", "total_cost_usd", "tce_usd"
    )
    assert_rows_equal(
        pnl_df, [("V000001", 591_450.0, 80_285.0), ("V000002", 264_600.0, 73_540.0)]
    )
    assert_rows_equal(
        dashboard.top_routes(spark, example),
        [(1, "Alpha to Beta", 2_408_550.0, 1), (2, "Alpha to STS", 735_400.0, 1)],
    )


def test_voyage_pnl_uses_configured_rates(spark, example):
    settings = Settings(usd_rates={"SGD": 1}, claim_recovery_rate=0.5)
    pnl_df = voyages.voyage_pnl(spark, example, settings)
    assert collect_tuples(
        pnl_df, "voyage_id", "port_cost_usd", "demurrage_cost_usd"
    ) == [("V000002", 10_000, 5_000)]


def test_dim_port_has_one_row_per_attribute_combination(spark, example):
    assert collect_tuples(dimensions.dim_port(spark, example)) == [
        (1, "Alpha", None, None, False),
        (2, "Alpha", "Aland", "North", False),
        (3, "Beta", None, None, False),
        (4, "Beta", "Bland", "South", False),
        (5, "Gamma", None, None, False),
        (6, "STS", None, None, False),
        (7, "STS", "STS", "STS", True),
    ]


def test_uses_latest_claim_and_latest_non_null_estimate(spark, tmp_path):
    claims = [
        {"voy_ref": "A", "claimed_usd": "1000", "agreed_usd": "800"},
        {"voy_ref": "B", "claimed_usd": "1000", "agreed_usd": "0", "status": "Agreed"},
        {"voy_ref": "C", "claimed_usd": "1000", "status": " AGREED "},
        {"voy_ref": "D", "claimed_usd": "1000"},
        {"voy_ref": "E", "claimed_usd": "500"},
        {"voy_ref": "E ", "status": "Agreed"},
        {"voy_ref": " ", "claimed_usd": "1"},
    ]
    estimates = [
        {"voy_ref": "E", "est_tce_usd_day": value} for value in ("1", "500", None)
    ]
    source = write_sources(
        tmp_path, {"demurrage_claims": claims, "open_positions": estimates}
    )
    assert collect_tuples(
        tracker.value_latest_claims(spark, source), "voy_ref", "value_usd", "basis"
    ) == [
        ("A", 800, "agreed_amount"),
        ("B", 0, "agreed_amount"),
        ("C", 1000, "agreed_status"),
        ("D", 720, "expected_recovery"),
        ("E", None, "no_amount"),
    ]
    assert collect_tuples(tracker.latest_estimated_tce(spark, source)) == [
        ("E", 2, 500)
    ]


def test_screening_quarantines_rows_with_first_rejection_reason(spark, tmp_path):
    cases = [
        (voyage("fine", imo_number="unregistered", laden_days=0.0), "accepted"),
        (voyage("far", ballast_days=1e300), "accepted"),
        (voyage("half", charterer=" ", laden_days=-10.0), "incomplete"),
        (voyage(" half"), "repeated_id"),
        (voyage(""), "incomplete"),
        (voyage(""), "incomplete"),
        (voyage("still", laden_days=-10.0), "zero_days"),
        (voyage("unbilled"), "invoice"),
        (voyage("resent"), "invoice"),
        (voyage("unpriced"), "laytime"),
        (voyage("sterling"), "currency"),
    ]
    invoiced_ids = ["fine", "far", "half", "resent", "resent", "unpriced", "sterling"]
    source = write_sources(
        tmp_path,
        {
            "voyages": [row for row, _ in cases],
            "freight_invoices": map(invoice, invoiced_ids),
            "laytime_statements": [
                statement(
                    "fine",
                    nor_tendered="2023-01-19 24:30",
                    net_hours=0.0,
                    amount_usd="100",
                ),
                statement("far", net_hours=-1.0, amount_usd="-100"),
                statement("unpriced", amount_usd="TBC"),
                statement("sterling"),
            ],
            "port_costs": [make_bill("P1", "sterling", "canal", "GBP", "1")],
        },
    )
    screened_df = voyages.screen_voyages(spark, source, str(tmp_path / "out"))
    verdicts = [(n, verdict) for n, (_, verdict) in enumerate(cases, 1)]
    assert collect_tuples(screened_df, "row_no", "verdict") == verdicts
    quarantined_df = spark.read.parquet(
        str(tmp_path / "out/rejected_voyages/release-*")
    )
    assert collect_tuples(quarantined_df, "row_no", "verdict") == verdicts[2:]

    legs_df = voyages.fact_voyage_leg(spark, source).selectExpr(
        "voyage_id", "demurrage_cost_usd", "tce IS NULL", "start_date IS NULL"
    )
    assert sorted(map(tuple, legs_df.collect())) == [
        ("far-B", 100, False, True),
        ("far-L", None, False, False),
        ("fine-B", None, False, False),
        ("fine-L", -100, True, False),
    ]
