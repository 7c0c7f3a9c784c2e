"""Tests for matching tracker rows to voyages using direct scoring and sorted search."""

import math
import random

import pytest

from keelbook import schemas
from keelbook.operators import cleaning, staging, tracker
from keelbook.operators.matching import MAX_DIRECT_BLOCK, best_matches
from keelbook.settings import FleetNaming, MatchRule
from tests.support import assert_rows_equal, collect_dicts, make_raw_df, make_typed_df
from tests.worked_example import make_position, voyage


def make_match_inputs(spark, positions, voyages):
    positions_df = make_typed_df(spark, schemas.OPEN_POSITIONS, positions)
    voyages_df = cleaning.clean_voyages(make_raw_df(spark, schemas.VOYAGES, voyages))
    return tracker.standardise_positions(positions_df, FleetNaming()), staging.typed(
        voyages_df, schemas.VOYAGES
    )


@pytest.mark.parametrize("limit", [MAX_DIRECT_BLOCK, 0], ids=["direct", "sorted"])
def test_match_scoring_edge_cases(spark, limit):
    voyages = [
        voyage("V1"),
        voyage("V1"),
        voyage("V9", charterer="Twins", load_port=None, discharge_port="n/a"),
        voyage("V2", charterer="Twins", load_port=" ", discharge_port=None),
        voyage(None, charterer="Nameless"),
    ]
    no_match = (None, None, False)
    cases = [
        (make_position(), ("V1", 100, False)),
        (make_position(qty_mt="102000"), ("V1", 100, False)),
        (make_position(qty_mt="98000"), ("V1", 100, False)),
        (make_position(qty_mt="102001"), ("V1", 90, False)),
        (make_position(qty_mt="1.79e308"), ("V1", 90, False)),
        (make_position(grade=None), ("V1", 90, False)),
        (make_position(load_port="alpha"), ("V1", 85, False)),
        (make_position(grade="Heavy", qty_mt="TBC"), no_match),
        (make_position(charterer="Other"), no_match),
        (make_position(charterer="Nameless"), no_match),
        (
            make_position(charterer="Twins", load_port="", disch_port="none"),
            ("V9", 100, True),
        ),
    ]
    positions = [
        *(row for row, _ in cases),
        make_position(vessel=" "),
        make_position(charterer=None),
    ]
    matches_df = best_matches(
        *make_match_inputs(spark, positions, voyages), MatchRule(), limit
    )
    assert_rows_equal(
        matches_df, [(n, *expected) for n, (_, expected) in enumerate(cases, 1)]
    )


def brute_force_match(row, voyages, rule):
    ids_by_score = {}
    for v in voyages:
        voyage_qty = v["cargo_qty_mt"] or 0
        tracker_qty = row["qty_mt"] or 0
        field_matches = {
            "vessel": row["vessel"] == v["vessel_name"],
            "charterer": row["charterer"] == v["charterer"],
            "load_port": row["load_port"] == v["load_port"],
            "discharge_port": row["disch_port"] == v["discharge_port"],
            "grade": row["grade"] is not None and row["grade"] == v["cargo_grade"],
            "quantity": voyage_qty > 0
            and abs(voyage_qty - tracker_qty) / voyage_qty <= rule.quantity_tolerance,
        }
        score = sum(
            getattr(rule, field)
            for field, is_match in field_matches.items()
            if is_match
        )
        if field_matches["vessel"] and score >= rule.threshold:
            ids_by_score.setdefault(score, []).append(v["voyage_id"])
    if not ids_by_score:
        return row["row_no"], None, None, False
    best_ids = ids_by_score[max(ids_by_score)]
    return row["row_no"], best_ids[0], max(ids_by_score), len(set(best_ids)) > 1


@pytest.mark.usefixtures("many_slices")
@pytest.mark.parametrize(
    ("rule", "limit"),
    [
        (MatchRule(), 10_000),
        (MatchRule(), 40),
        (MatchRule(), 0),
        (MatchRule(threshold=70, quantity=20, quantity_tolerance=0.05), 0),
    ],
    ids=["direct", "mixed", "sorted", "looser rule"],
)
def test_best_matches_equal_brute_force_results(spark, rule, limit):
    choice = random.Random(3).choice
    tracker_quantities = [float(tonnes) for tonnes in range(60_000, 300_000, 5_100)]
    tolerance = rule.quantity_tolerance
    bounds = [
        tonnes / (1 + sign * tolerance)
        for tonnes in tracker_quantities
        for sign in (-1, 1)
    ]
    voyage_quantities = [
        math.nextafter(bound, towards)
        for bound in bounds
        for towards in (0, bound, math.inf)
    ]

    def make_random_fields(vessel_col, discharge_col, grade_col):
        return {
            vessel_col: choice(["Tarn Tbn"] * 5 + ["Tarn Apex"]),
            "charterer": choice(["Acme"] * 5 + ["Other"]),
            "load_port": choice(["A", "B", "C", None]),
            discharge_col: choice(["A", "B", "C", None]),
            grade_col: choice(["Light", "Heavy", None]),
        }

    voyages = [
        voyage(
            f"V{choice(range(300))}",
            cargo_qty_mt=choice([*voyage_quantities, None, 0.0, -5.0]),
            **make_random_fields("vessel_name", "discharge_port", "cargo_grade"),
        )
        for _ in range(400)
    ]
    positions = [
        make_position(
            qty_mt=str(choice([*tracker_quantities, None, 0, -5])),
            **make_random_fields("vessel", "disch_port", "grade"),
        )
        for _ in range(600)
    ]
    positions_df, voyages_df = make_match_inputs(spark, positions, voyages)
    candidates = collect_dicts(voyages_df.orderBy("row_no"))
    expected = [
        brute_force_match(row, candidates, rule) for row in collect_dicts(positions_df)
    ]
    assert len({outcome[2:] for outcome in expected}) >= 6
    assert_rows_equal(best_matches(positions_df, voyages_df, rule, limit), expected)
