"""Tests for incremental updates between full loads, including idempotent reruns."""

from datetime import date

import pytest

from keelbook import schemas
from keelbook.plans import maintenance
from keelbook.plans.sql import reference_sql
from tests.file_builders import csv_bytes, make_delivery
from tests.support import (
    assert_rows_equal,
    collect_dicts,
    read_sources,
    run_sql,
    collect_tuples,
    make_typed_df,
    write_sources,
)
from tests.worked_example import make_bill, invoice, statement, voyage


def make_correction_delivery(file_no, *bills):
    return make_delivery(file_no, ".csv", csv_bytes(schemas.PORT_COSTS.columns, bills))


@pytest.mark.parametrize(
    "runs", [[(1, 2)], [(2,), (1,), (1, 2)]], ids=["at once", "out of order"]
)
def test_merge_upserts_each_bill_from_latest_delivery(spark, tmp_path, runs):
    def make_load_bill(call_id, amount, currency="USD"):
        return make_bill(call_id, "V1", "load", currency, amount)

    existing_bills = [
        make_load_bill(call_id, "1") for call_id in ("P1", " P1", "P2", "P2", " ")
    ]
    files = {
        1: make_correction_delivery(
            1, make_load_bill("P1", "2"), make_load_bill("P3", "2")
        ),
        2: make_correction_delivery(
            2,
            make_load_bill("P1", "3"),
            make_load_bill("P3", "4"),
            make_load_bill("P1", ""),
            make_load_bill("P2", "5", ""),
        ),
    }
    for run_index, file_numbers in enumerate(runs):
        tables = {
            "port_costs": existing_bills,
            "inbox_files": [files[file_no] for file_no in file_numbers],
        }
        source = write_sources(tmp_path / str(run_index), tables)
        merged_df = maintenance.merge_port_cost_corrections(
            spark, source, str(tmp_path / "target")
        )
    assert collect_tuples(
        merged_df, "port_call_id", "towage", "outcome", "file_no"
    ) == [
        (None, 1, "kept", None),
        ("P1", None, "updated", 2),
        ("P2", 1, "kept", None),
        ("P2", 1, "kept", None),
        ("P3", 4, "inserted", 2),
    ]


def test_refresh_restates_only_voyages_with_changed_bills_after_interruption(
    spark, tmp_path
):
    voyage_ids = ["admitted", "dropped", "gains", "loses", "untouched"]
    tables = {
        "voyages": map(voyage, voyage_ids),
        "freight_invoices": map(invoice, voyage_ids),
        "laytime_statements": map(statement, voyage_ids),
        "port_costs": [
            make_bill("P1", "admitted", "load", "GBP", "0"),
            make_bill("P2", "loses", "load", "USD", "6000"),
        ],
        "inbox_files": [
            make_correction_delivery(
                1,
                make_bill("P1", "admitted", "load", "USD", "0"),
                make_bill("P2", "gains", "load", "USD", "6000"),
                make_bill("P3", "dropped", "load", "XXX", "1"),
            )
        ],
    }
    source = write_sources(tmp_path, tables)
    target = str(tmp_path / "target")
    # Run the merge on its own to simulate a refresh interrupted after merging the bills.
    maintenance.merge_port_cost_corrections(spark, source, target)
    for _ in range(2):
        assert collect_tuples(
            maintenance.refresh_pnl_incremental(spark, source, target)
        ) == [
            ("admitted", "added", None, 3_030_000, 101_000),
            ("dropped", "removed", 3_030_000, None, None),
            ("gains", "restated", 3_030_000, 3_000_000, 100_000),
            ("loses", "restated", 3_000_000, 3_030_000, 101_000),
            ("untouched", "unchanged", 3_030_000, 3_030_000, 101_000),
        ]
    written_df = spark.read.parquet(f"{target}/bills-*/pnl-*/release-*/added/*").filter(
        "_version > 0"
    )
    assert {row.voyage_id for row in written_df.collect()} == set(voyage_ids[:4])


def test_rerun_skips_decoding_and_new_extracts_create_new_table(
    spark, tmp_path, monkeypatch
):
    tables = {
        "voyages": [voyage("V1")],
        "freight_invoices": [invoice("V1")],
        "laytime_statements": [statement("V1")],
        "inbox_files": [
            make_correction_delivery(1, make_bill("P1", "V1", "load", "USD", "6000"))
        ],
    }

    def run_refresh(**overrides):
        source = write_sources(tmp_path, {**tables, **overrides})
        pnl_df = maintenance.refresh_pnl_incremental(
            spark, source, str(tmp_path / "target")
        )
        return collect_tuples(pnl_df, "net_before_usd", "net_after_usd")

    assert run_refresh() == [(3_030_000, 3_000_000)]
    paths_before = sorted(tmp_path.rglob("*"))
    monkeypatch.setattr(maintenance, "accepted_bills", pytest.fail)
    assert (
        run_refresh() == [(3_030_000, 3_000_000)]
        and sorted(tmp_path.rglob("*")) == paths_before
    )
    updated_invoices = [invoice("V1", gross_freight_usd=9e6)]
    assert run_refresh(freight_invoices=updated_invoices) == [(9_030_000, 9_000_000)]


def test_incremental_pnl_matches_full_rebuild(spark, awkward, tmp_path):
    refreshed_df = maintenance.refresh_pnl_incremental(spark, awkward)
    bills = collect_dicts(maintenance.merge_port_cost_corrections(spark, awkward))
    raw_bills = [
        {**b, **{name: str(b[name]) for name in schemas.PORT_COSTS.numbers}}
        for b in bills
    ]
    rebuilt_source = write_sources(
        tmp_path, {**read_sources(awkward), "port_costs": raw_bills}
    )
    before, after = (
        {row["voyage_id"]: row for row in run_sql(source, reference_sql("voyage_pnl"))}
        for source in (awkward, rebuilt_source)
    )
    expected = []
    for voyage_id in before | after:
        old_net, new_net = (
            pnl.get(voyage_id, {}).get("net_result_usd") for pnl in (before, after)
        )
        if old_net is None or new_net is None:
            outcome = "added" if old_net is None else "removed"
        else:
            outcome = "restated" if abs(new_net - old_net) > 1 else "unchanged"
        expected.append(
            (
                voyage_id,
                outcome,
                old_net,
                new_net,
                after.get(voyage_id, {}).get("tce_usd"),
            )
        )
    assert "restated" in {row[1] for row in expected}
    assert_rows_equal(refreshed_df, expected)


def test_charterer_ids_are_stable_across_restarts_and_reloads(spark, tmp_path):
    def load(*charters):
        rows = [
            voyage("V", charterer=name, cp_date=cp_date) for name, cp_date in charters
        ]
        table = maintenance.open_charterer_dimension(spark, str(tmp_path))
        maintenance.load_charterers(table, make_typed_df(spark, schemas.VOYAGES, rows))
        return collect_tuples(table.read())

    early_date = date(2022, 5, 1)
    late_date = date(2023, 5, 1)
    first_load = load(("Zeta", early_date), ("Mid ", early_date), (" ", early_date))
    assert first_load == [
        (1, "Mid", early_date, early_date),
        (2, "Zeta", early_date, early_date),
    ]
    second_load = load(("Alpha", None), ("Zeta", late_date))
    assert second_load == [
        first_load[0],
        (2, "Zeta", early_date, late_date),
        (3, "Alpha", None, None),
    ]
    assert load(("Zeta", early_date), ("Mid", early_date)) == second_load
