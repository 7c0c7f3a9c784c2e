"""Tests for configurable data quality expectations on the accounting tables."""

import pytest
from keelbook.plans.quality import check_expectations
from tests import worked_example
from tests.support import collect_tuples, write_sources


def test_default_expectations_detect_invalid_invoices(spark, tmp_path):
    tables = worked_example.tables()
    amounts = (-5.0, float("-inf"), float("nan"), None)
    tables["freight_invoices"] += [
        worked_example.invoice("V9", gross_freight_usd=x) for x in amounts
    ]
    assert collect_tuples(
        check_expectations(spark, write_sources(tmp_path, tables))
    ) == [
        ("dates_in_order", "holds", 1, 1, True),
        ("flat_rate_rows", "equals", 1, 606, False),
        ("freight_total", "near", 4_000_000, 3_999_995, False),
        ("has_claims", "holds", 1, 1, True),
        ("leg_rows", "equals", 4, 4, True),
        ("mean_leg_fuel", "near", 212_500, 212_500, True),
        ("no_negative_freight", "holds", 0, 1, False),
        ("vessel_rows", "equals", 1, 20, False),
    ]
