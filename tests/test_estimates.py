"""Tests comparing approximate aggregates, the fuel regression and PageRank with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import numpy as np
import pytest

from keelbook.operators import network
from keelbook.plans import costs, fleet, learning
from keelbook.plans.sql import reference_sql
from tests.support import (
    assert_rows_equal,
    run_sql,
    sample_folder,
    collect_tuples,
    write_sources,
)
from tests.worked_example import voyage


@pytest.fixture(params=["awkward", "large"])
def source(request, awkward):
    return awkward if request.param == "awkward" else sample_folder("sf0.1")


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, source):
    tce_by_grade = defaultdict(list)
    voyages = run_sql(source, reference_sql("first_voyages"))
    grade_by_voyage = {row["voyage_id"]: row["cargo_grade"] for row in voyages}
    for row in run_sql(source, reference_sql("voyage_pnl")):
        tce_by_grade[grade_by_voyage[row["voyage_id"]]].append(row["tce_usd"])
    estimates = collect_tuples(fleet.approx_tce_quantiles(spark, source))
    assert [row[:2] for row in estimates] == sorted(
        (g, len(v)) for g, v in tce_by_grade.items()
    )
    for grade, count, *quantiles in estimates:
        values = sorted(tce_by_grade[grade])
        for probability, value in zip((0.05, 0.5, 0.95), quantiles):
            ranks = range(
                bisect_left(values, value - 1e-6), bisect_right(values, value + 1e-6)
            )
            assert any(
                abs(rank + 1 - probability * count) <= 0.01 * count + 1
                for rank in ranks
            )


def test_approx_distinct_voyage_counts_are_within_tolerance(spark, source):
    exact = run_sql(source, reference_sql("exact_port_voyages"))
    estimates = {
        row[:3]: row[3]
        for row in collect_tuples(costs.approx_port_voyages(spark, source))
    }
    assert len(estimates) == len(exact)
    for row in exact:
        estimate = estimates[row["port"], row["period"], row["bills"]]
        assert abs(estimate - row["voyages"]) <= max(2, 0.05 * row["voyages"])


def test_fuel_regression_matches_ordinary_least_squares(spark, source):
    rows_by_type = defaultdict(list)
    for row in run_sql(source, reference_sql("voyage_fuel")):
        rows_by_type[row.pop("vessel_type")].append([1, *row.values()])
    expected = []
    for vessel_type, rows in rows_by_type.items():
        matrix = np.array(rows)
        coeffs, _, rank, _ = np.linalg.lstsq(matrix[:, :3], matrix[:, 3])
        expected.append(
            (vessel_type, len(rows), *(coeffs.tolist() if rank == 3 else [None] * 3))
        )
    assert_rows_equal(learning.fit_bunker_consumption(spark, source), expected)


def test_fuel_regression_returns_nulls_when_rank_deficient(spark, tmp_path):
    days_by_type = {
        "collinear": [(n / 10, 0.3 * n + 0.7) for n in range(1, 9)],
        "constant": [(0.1, float(n)) for n in range(7)],
        "two voyages": [(1.0, 2.0), (3.0, 7.0)],
    }
    voyages = [
        voyage(f"{name}{n}", vessel_type=name, laden_days=laden, ballast_days=ballast)
        for name, pairs in days_by_type.items()
        for n, (laden, ballast) in enumerate(pairs)
    ]
    stems = [
        {"voyage_id": v["voyage_id"], "quantity_mt": n * n}
        for n, v in enumerate(voyages)
    ]
    source = write_sources(tmp_path, {"voyages": voyages, "bunker_stems": stems})
    expected = [
        (name, len(pairs), None, None, None) for name, pairs in days_by_type.items()
    ]
    assert collect_tuples(learning.fit_bunker_consumption(spark, source)) == expected


def assert_solves_page_rank(ranks_df, edges):
    ports = sorted({port for edge in edges for port in edge})
    departures, arrivals = (Counter(edge[end] for edge in edges) for end in (0, 1))
    transitions = np.zeros((len(ports), len(ports)))
    for origin, destination in edges:
        transitions[ports.index(destination), ports.index(origin)] += (
            1 / departures[origin]
        )
    transitions[:, [not departures[port] for port in ports]] = 1 / len(ports)
    teleport = np.full(len(ports), 0.15 / len(ports))
    expected_ranks = np.linalg.solve(np.eye(len(ports)) - 0.85 * transitions, teleport)
    actual = collect_tuples(ranks_df)
    assert [row[:3] for row in actual] == [
        (p, departures[p], arrivals[p]) for p in ports
    ]
    assert [row[3] for row in actual] == pytest.approx(expected_ranks, rel=1e-7)


def test_port_rank_matches_exact_pagerank(spark, awkward):
    edges = [
        tuple(row.values()) for row in run_sql(awkward, reference_sql("port_moves"))
    ]
    assert_solves_page_rank(fleet.port_rank(spark, awkward), edges)


def test_pagerank_handles_dangling_and_source_nodes(spark):
    edges = [
        ("a", "b"),
        ("a", "b"),
        ("a", "c"),
        ("b", "c"),
        ("c", "b"),
        ("c", "end"),
        ("x", "end"),
    ]
    weighted_edges = [(*edge, count) for edge, count in Counter(edges).items()]
    edges_df = spark.createDataFrame(
        weighted_edges, "origin string, destination string, moves bigint"
    )
    assert_solves_page_rank(network.compute_port_pagerank(edges_df), edges)
    assert collect_tuples(network.compute_port_pagerank(edges_df.limit(0))) == []
