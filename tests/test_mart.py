"""End-to-end tests for publishing, validating and reporting from the data mart."""

import re
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from keelbook import schemas
from keelbook.cli import JOBS
from keelbook.operators.reports import Selection
from keelbook.plans import dashboard, fleet, quality
from keelbook.plans.books import VoyageAccounts
from keelbook.plans.mart import Mart, build_mart, write_draft_mart, validate_mart
from keelbook.plans.sql import reference_sql
from keelbook.settings import DEFAULTS
from keelbook.sources import catalog, exports
from tests import worked_example
from tests.file_builders import workbook_bytes
from tests.support import assert_rows_equal, run_sql, collect_tuples, write_sources


@pytest.fixture(scope="module")
def published(spark, awkward, tmp_path_factory):
    target = tmp_path_factory.mktemp("published")
    build_mart(spark, awkward, str(target))
    return target


@pytest.mark.parametrize(
    "name",
    [
        "dashboard_voyages",
        "filter_domains",
        "refresh_dashboard",
        "monthly_accrual",
        "estimate_vs_actual_tce",
        "best_voyage_sequences",
        "rollup_legs",
    ],
)
def test_reports_read_published_mart_without_modifying_it(
    spark, awkward, published, name
):
    paths_before = sorted(published.rglob("*"))
    report_df = JOBS[name](spark, str(published))
    assert_rows_equal(report_df, run_sql(awkward, reference_sql(name)))
    assert sorted(published.rglob("*")) == paths_before


def test_mart_report_pushes_down_filters_and_prunes_partitions_without_joins(
    spark, published, configure
):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    report_df = dashboard.tce_by_cargo(spark, str(published), dashboard.CORE_TRADE)
    plan = report_df._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan
    pushed_filters = plan.split("PushedFilters")[1].split("ReadSchema")[0]
    assert all(
        name in pushed_filters
        for name in ("cp_date", "tce_usd", "charterer", "load_port")
    )
    assert re.search(
        r"PartitionFilters: \[.*cp_month\S* >= 202301.*cp_month\S* <= 202412", plan
    )


def test_mart_quantiles_match_source_quantiles(spark, awkward, published):
    mart_quantiles_df, source_quantiles_df = (
        fleet.approx_tce_quantiles(spark, path) for path in (str(published), awkward)
    )
    assert_rows_equal(mart_quantiles_df, collect_tuples(source_quantiles_df))


def test_mart_can_be_queried_with_sql(spark, published):
    Mart.published(spark, str(published)).register_views()
    leg_count, voyage_count = spark.sql(
        "SELECT (SELECT count(*) FROM fact_voyage_leg), (SELECT count(*) FROM voyage_pnl)"
    ).first()
    assert leg_count == 2 * voyage_count > 0


def test_voyage_filter_applies_all_predicates(spark, published):
    all_voyages = dashboard.dashboard_voyages(
        spark, str(published), Selection()
    ).collect()
    assert any(voyage.cp_date is None for voyage in all_voyages)
    target = all_voyages[0]
    voyage_filter = Selection(
        vessels=[target.vessel_name], discharge_ports=[target.discharge_port, "x') --"]
    )
    filtered_df = dashboard.filter_voyages(spark, str(published), voyage_filter)
    assert collect_tuples(filtered_df, "voyage_id") == sorted(
        (voyage.voyage_id,)
        for voyage in all_voyages
        if (voyage.vessel_name, voyage.discharge_port)
        == (target.vessel_name, target.discharge_port)
    )


@pytest.mark.parametrize("start", [None, date(2024, 9, 21)])
def test_daily_trend_rejects_long_date_range(spark, sample, start):
    with pytest.raises(ValueError, match="100 days"):
        dashboard.tce_trend_daily(
            spark, sample, replace(dashboard.CLOSING_PERIOD, start=start)
        )


def test_empty_month_partitioned_table_preserves_columns(spark, tmp_path):
    voyages_df = spark.createDataFrame([], "voyage_id string, cp_date date")
    Mart(spark, str(tmp_path)).add_by_month("voyage_pnl", voyages_df)
    stored_df = Mart(spark, str(tmp_path))["voyage_pnl"]
    assert (
        stored_df.columns == ["voyage_id", "cp_date", "cp_month"]
        and stored_df.isEmpty()
    )


def test_rejects_parquet_source_with_missing_column(spark, sample, tmp_path):
    stems_df = spark.read.parquet(f"{sample}/bunker_stems.parquet")
    stems_df.drop("total_cost_usd").write.parquet(f"{tmp_path}/bunker_stems.parquet")
    with pytest.raises(ValueError, match="lacks total_cost_usd"):
        catalog.Sources(spark, str(tmp_path))[schemas.BUNKER_STEMS]


def test_rejects_master_tracker_with_missing_sheet(spark, tmp_path):
    (tmp_path / exports.TRACKER_WORKBOOK).write_bytes(
        workbook_bytes({"Read Me": {1: ["hello"]}})
    )
    with pytest.raises(ValueError, match="no_sheet"):
        catalog.Sources(spark, str(tmp_path))[schemas.OPEN_POSITIONS]


@pytest.fixture(scope="module")
def draft(spark, tmp_path_factory):
    draft_dir = tmp_path_factory.mktemp("draft")
    accounts = VoyageAccounts.open(
        spark, write_sources(draft_dir, worked_example.tables()), DEFAULTS
    )
    return accounts, write_draft_mart(accounts, str(draft_dir / "tables")).tables


def test_mart_constraint_violations_come_only_from_missing_source_data(
    spark, published
):
    violations_df = quality.check_mart_constraints(spark, str(published))
    assert collect_tuples(
        violations_df.filter("table_name != 'dim_vessel'"), "column_name", "violation"
    ) == [
        ("bunker_grade", "not_null"),
        ("imo_number", "reference"),
    ]


def test_validate_mart_detects_injected_errors(draft):
    accounts, tables = draft
    is_first_leg = (col("leg_id") == 1).cast("int")
    altered_legs_df = tables["fact_voyage_leg"].withColumns(
        {
            "allocated_freight_usd": col("allocated_freight_usd") + 0.5 * is_first_leg,
            "bunker_cost_usd": col("bunker_cost_usd") + 5 * is_first_leg,
            "canal_transit_usd": col("canal_transit_usd") + 5 * is_first_leg,
        }
    )
    orphan_leg_df = altered_legs_df.filter("leg_id = 4").withColumn(
        "voyage_id", lit("V9")
    )
    orphan_leg_df = orphan_leg_df.withColumn("allocated_freight_usd", lit(0.0))
    invalid_tables = {
        "fact_voyage_leg": altered_legs_df.union(orphan_leg_df),
        "dim_date": tables["dim_date"].limit(0),
    }
    result = validate_mart({**tables, **invalid_tables}, accounts)
    assert result.failures == (
        "bad_suffixes",
        "bunker_mismatches",
        "date_rows",
        "leg_rows",
    )
    assert collect_tuples(result.checks.filter("NOT blocking")) == [
        ("port_cost_mismatches", 1, False, False)
    ]
