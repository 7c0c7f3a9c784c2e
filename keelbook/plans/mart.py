"""Build, publish and read the star schema data mart."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from keelbook.operators import accounts, gates, legs, reconciliation, reports
from keelbook.operators.keyed import lookup_join
from keelbook.plans.books import VoyageAccounts, Inputs, StagedInputs
from keelbook.plans.staging import staging_under_way
from keelbook.session import run_concurrently, scratch_folder, apply_query_settings
from keelbook.settings import DEFAULTS, Settings
from keelbook.sources.folders import Releases, entries, new_release
from keelbook.sources.sinks import quarantine_rows, write_parquet

DIMENSIONS = ("dim_vessel", "dim_charterer", "dim_cargo", "dim_port", "dim_date")
TABLES = (*DIMENSIONS, "fact_voyage_leg", "voyage_pnl", "voyage_detail")


class Mart:
    """A single mart release. Tables are loaded lazily by name, e.g. `mart["dim_port"]`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = apply_query_settings(spark)
        self.folder = folder
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def published(cls, spark: SparkSession, target: str) -> Mart | None:
        """Return the latest mart published under `target` by `build_mart`, or None."""
        release = Releases(spark, f"{target}/mart").latest()
        return cls(spark, release.folder) if release else None

    @classmethod
    def required(cls, spark: SparkSession, target: str) -> Mart:
        """Return the latest published mart, raising `ValueError` if there is none."""
        if mart := cls.published(spark, target):
            return mart
        raise ValueError(f"no mart is published in {target}")

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self.spark.read.parquet(f"{self.folder}/{name}")
        return self._opened[name]

    def add(self, name: str, rows: DataFrame) -> None:
        """Write a table to a draft release."""
        self._opened[name] = write_parquet(rows, f"{self.folder}/{name}")

    def add_by_month(self, name: str, voyages: DataFrame) -> None:
        """Like `add`, but partitioned by `cp_month`. Large partitions are split across tasks."""
        month_df = voyages.withColumn("cp_month", reports.charter_month(col("cp_date")))
        path = f"{self.folder}/{name}"
        self._opened[name] = write_parquet(
            month_df.hint("rebalance", "cp_month"), path, "cp_month"
        )
        # An empty table has no partitions, so write an empty file to preserve its schema.
        if not any(
            entry.startswith("cp_month=") for entry in entries(self.spark, path)
        ):
            month_df.limit(0).write.mode("append").parquet(path)

    @property
    def tables(self) -> dict[str, DataFrame]:
        return {name: self[name] for name in TABLES}

    def register_views(self) -> None:
        """Register each table as a temporary view for `spark.sql`."""
        for name, table in self.tables.items():
            table.createOrReplaceTempView(name)

    @property
    def legs(self) -> DataFrame:
        return self["fact_voyage_leg"]

    @property
    def named_legs(self) -> DataFrame:
        """The fact table enriched with names from its dimensions."""
        dim_names = ("dim_vessel", "dim_charterer", "dim_cargo", "dim_port")
        return legs.with_dimension_names(self.legs, *[self[name] for name in dim_names])

    @property
    def named_voyages(self) -> DataFrame:
        """Voyage P&L for named vessels, denormalized so that reports need no joins."""
        return self["voyage_detail"]

    @property
    def results(self) -> DataFrame:
        """The P&L of all voyages, with their cargo grades."""
        laden_legs = self.legs.filter(col("leg_type") == legs.LADEN)
        cargoes = laden_legs.select(
            legs.voyage_id_from_leg().alias("voyage_id"), "cargo_id"
        )
        return lookup_join(
            self["voyage_pnl"].join(cargoes, "voyage_id"), self["dim_cargo"], "cargo_id"
        )

    @property
    def estimates(self) -> DataFrame:
        return legs.estimates(self.legs)


def open_accounts(
    spark: SparkSession, folder: str, settings: Settings
) -> Mart | VoyageAccounts:
    """Open the mart published in `folder`, or compute the same figures from its raw sources."""
    return Mart.published(spark, folder) or VoyageAccounts.open(spark, folder, settings)


def write_draft_mart(voyage_accounts: VoyageAccounts, folder: str) -> Mart:
    """Write the mart tables and the rejected voyage rows to `folder`."""
    mart = _write_dimensions(voyage_accounts, folder)
    run_concurrently(mart.spark, _voyage_table_steps(voyage_accounts, mart))
    return mart


def _write_dimensions(voyage_accounts: VoyageAccounts, folder: str) -> Mart:
    """Write a draft mart's dimensions while materializing the accounts for the other tables."""
    mart = Mart(voyage_accounts.inputs.spark, folder)

    def write_dimension(name: str) -> None:
        mart.add(name, getattr(voyage_accounts, name))

    dim_steps = {name: partial(write_dimension, name) for name in DIMENSIONS}
    run_concurrently(
        mart.spark, {"accounts": lambda: voyage_accounts.numbered, **dim_steps}
    )
    return mart


def _voyage_table_steps(
    voyage_accounts: VoyageAccounts, mart: Mart
) -> dict[str, Callable[[], object]]:
    """Return the independent steps that write a draft mart's remaining tables.

    Key lookups use the already written dimensions, so Spark has size statistics for them. Both
    voyage tables are partitioned by charter month, so date-filtered reports can prune partitions.
    """
    dims = (mart["dim_charterer"], mart["dim_cargo"], mart["dim_port"])
    pnl_df = accounts.with_results(voyage_accounts.numbered)

    def write_fact() -> None:
        mart.add(
            "fact_voyage_leg",
            legs.build_fact_table(
                voyage_accounts.numbered, voyage_accounts.estimates, *dims
            ),
        )

    def write_pnl() -> None:
        mart.add_by_month("voyage_pnl", pnl_df.select(*accounts.PNL_COLUMNS))

    def write_detail() -> None:
        mart.add_by_month(
            "voyage_detail", reports.with_vessel_attributes(pnl_df, mart["dim_vessel"])
        )

    def write_rejected() -> None:
        rejected_df = accounts.rejected(voyage_accounts.stored_accounts)
        quarantine_rows(
            rejected_df, f"{mart.folder}/rejected_voyages", "voyage rows were rejected"
        )

    return {
        "fact": write_fact,
        "pnl": write_pnl,
        "detail": write_detail,
        "rejected": write_rejected,
    }


def validate_mart(
    tables: Mart | Mapping[str, DataFrame], voyage_accounts: VoyageAccounts
) -> gates.Gate:
    """Validate the written mart tables against the voyage accounts they were built from."""
    inputs = voyage_accounts.inputs
    fact = tables["fact_voyage_leg"]
    limits = inputs.settings.gates
    reconciliations = {
        "freight": reconciliation.freight(inputs.invoices, fact, limits.tolerance_usd),
        "bunker": reconciliation.bunkers(inputs.stems, fact, limits.tolerance_usd),
        "port_cost": reconciliation.port_costs(
            inputs.usd_bills, fact, limits.tolerance_usd
        ),
    }
    dimensions = {name: tables[name] for name in DIMENSIONS}
    accepted_count = accounts.accepted(voyage_accounts.stored_accounts).count()
    return gates.mart_gate(dimensions, fact, accepted_count, reconciliations, limits)


def build_mart(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the full pipeline, from raw sources to a validated star schema with earnings per leg.

    Publishes `cleaned`, `staging`, `checks` and `mart` under `target`, and returns the legs with
    their dimension names. Failed source checks are only recorded, since the affected voyages
    are quarantined. A failed blocking mart check raises `GateError`; as with any other
    failure, the previous mart stays in place.
    """
    inputs = Inputs(spark, source, settings)
    target = target or scratch_folder(spark)
    with new_release(spark, target, "mart") as folder:
        with staging_under_way(inputs, target) as staged:
            voyage_accounts = VoyageAccounts(StagedInputs(spark, staged, settings))
            mart = _write_dimensions(voyage_accounts, folder)
        write_steps = _voyage_table_steps(voyage_accounts, mart)
        write_fact = write_steps.pop("fact")

        def write_fact_and_validate() -> gates.Gate:
            write_fact()
            return validate_mart(mart, voyage_accounts)

        # Staging preserves blanks as nulls, so cleaning checks can run on its Parquet tables.
        gate_steps = {
            "mart": write_fact_and_validate,
            "cleaning": partial(gates.cleaning_gate, staged, settings.gates),
            "staging": partial(gates.staging_gate, staged, settings.gates),
        }
        run_checks = partial(_publish_checks, spark, gate_steps, target)
        gate = run_concurrently(spark, {"checks": run_checks, **write_steps})["checks"][
            "mart"
        ]
        if not gate.passed:
            raise gates.GateError(
                f"{folder} is not published: failed {', '.join(gate.failures)}"
            )
    return mart.named_legs.select(
        "leg_id",
        "voyage_id",
        "vessel_name",
        "charterer_name",
        "cargo_grade",
        "origin_port",
        "destination_port",
        "start_date",
        "end_date",
        "tce",
        "est_tce",
    )


def _publish_checks(
    spark: SparkSession,
    inspections: Mapping[str, Callable[[], gates.Gate]],
    target: str,
) -> dict[str, gates.Gate]:
    """Run the quality gates and publish their results, whether or not they pass."""

    def run_and_write_gate(name: str, folder: str) -> gates.Gate:
        gate = inspections[name]()
        gate.checks.coalesce(1).write.parquet(f"{folder}/{name}")
        return gate

    with new_release(spark, target, "checks") as folder:
        return run_concurrently(
            spark,
            {name: partial(run_and_write_gate, name, folder) for name in inspections},
        )
