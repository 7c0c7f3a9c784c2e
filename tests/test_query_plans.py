"""Tests for the physical plans of the core queries with automatic broadcast joins disabled."""

import pytest

from keelbook.plans import dashboard, voyages


@pytest.fixture
def plan_of(spark, sample, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )
    return (
        lambda job: job(spark, sample)._jdf.queryExecution().executedPlan().toString()
    )


def test_voyage_pnl_aggregates_each_source_before_joining(plan_of):
    plan = plan_of(voyages.voyage_pnl)
    # Expected shuffles: one for each of six sources, two to price statements, two to join voyages.
    assert plan.count("Exchange hashpartitioning") == 10
    assert not [
        keyword
        for keyword in ("Broadcast", "Window", "SinglePartition")
        if keyword in plan
    ]


def test_report_uses_column_pruning_and_predicate_pushdown(plan_of):
    plan = plan_of(dashboard.tce_by_cargo)
    scans = [line for line in plan.splitlines() if "ReadSchema" in line]
    read_schemas = " ".join(line.split("ReadSchema")[1] for line in scans)
    assert len(scans) == 8
    assert "struct<row_no:bigint,voyage_id:string>" in read_schemas
    assert not [
        name
        for name in ("load_country", "supplier", "call_date", "dwt")
        if name in read_schemas
    ]
    assert "GreaterThanOrEqual(cp_date,2022-01-01)" in plan
