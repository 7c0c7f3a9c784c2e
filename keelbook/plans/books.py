"""Compose the operators into a pipeline from raw sources to the voyage-leg fact table.

Every step is a property whose query plan is built lazily on first access, so a job reads only the
sources that its result depends on.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from keelbook import schemas
from keelbook.operators import (
    accounts,
    claims,
    cleaning,
    costs,
    dimensions,
    legs,
    messages,
    reports,
    staging,
    tracker,
)
from keelbook.settings import Settings
from keelbook.sources.catalog import Sources


class Inputs:
    """The datasets in a source folder, cleaned and cast to their schemas on demand.

    A `cleaned_*` property is a cleaned-layer dataset; the unprefixed property is its typed form.
    """

    def __init__(self, spark: SparkSession, source: str, settings: Settings):
        self.spark = spark
        self.settings = settings
        self.raw = Sources(spark, source)

    def typed(self, dataset: schemas.Dataset) -> DataFrame:
        """Cast a raw dataset to its schema without cleaning it."""
        return staging.typed(self.raw[dataset], dataset)

    @cached_property
    def vessels(self) -> DataFrame:
        return self.typed(schemas.VESSELS)

    @cached_property
    def invoices(self) -> DataFrame:
        return self.typed(schemas.FREIGHT_INVOICES)

    @cached_property
    def stems(self) -> DataFrame:
        return self.typed(schemas.BUNKER_STEMS)

    @cached_property
    def cleaned_voyages(self) -> DataFrame:
        return cleaning.clean_voyages(self.raw[schemas.VOYAGES])

    @cached_property
    def voyages(self) -> DataFrame:
        return staging.typed(self.cleaned_voyages, schemas.VOYAGES)

    @cached_property
    def cleaned_bills(self) -> DataFrame:
        return cleaning.clean_port_costs(self.raw[schemas.PORT_COSTS])

    @cached_property
    def bills(self) -> DataFrame:
        return staging.typed(self.cleaned_bills, schemas.PORT_COSTS)

    @cached_property
    def usd_bills(self) -> DataFrame:
        return costs.bills_in_usd(self.bills, self.settings.usd_rates)

    @cached_property
    def latest_claims(self) -> DataFrame:
        typed_claims = self.typed(schemas.DEMURRAGE_CLAIMS)
        return claims.latest_claims(typed_claims, self.settings.claim_recovery_rate)

    @cached_property
    def stated_laytime(self) -> DataFrame:
        """Typed laytime statements, without cleaning or amounts from claims."""
        with_dates = staging.with_event_dates(self.raw[schemas.LAYTIME_STATEMENTS])
        return staging.typed(with_dates, schemas.LAYTIME_STATEMENTS)

    @cached_property
    def cleaned_statements(self) -> DataFrame:
        return cleaning.clean_laytime(
            self.raw[schemas.LAYTIME_STATEMENTS], self.latest_claims
        )

    @cached_property
    def statements(self) -> DataFrame:
        with_dates = staging.with_event_dates(self.cleaned_statements)
        return staging.typed(with_dates, schemas.LAYTIME_STATEMENTS)

    @cached_property
    def positions(self) -> DataFrame:
        """Tracker fixtures with canonical vessel names, before voyage matching."""
        return tracker.standardise_positions(
            self.typed(schemas.OPEN_POSITIONS), self.settings.fleet
        )

    @cached_property
    def matches(self) -> DataFrame:
        """The best-matching voyage for each fixture with a null reference."""
        return tracker.match_unreferenced(
            self.positions, self.voyages, self.settings.match
        )

    @cached_property
    def referenced_positions(self) -> DataFrame:
        """Fixtures with null voyage references filled from `matches`."""
        return tracker.recover_references(self.positions, self.matches)

    @cached_property
    def cleaned_positions(self) -> DataFrame:
        """Referenced fixtures with missing values filled and IMO numbers added."""
        filled = tracker.fill_missing_values(
            self.referenced_positions, self.voyages, self.invoices
        )
        return tracker.resolve_imo(filled, self.vessels)

    @cached_property
    def messages(self) -> DataFrame:
        """Typed broker log messages, keyed by `byte_offset`."""
        valid_messages = messages.parse_lines(self.raw[schemas.BROKER_LINES]).filter(
            "is_message"
        )
        return staging.typed(
            valid_messages.drop("raw_line", "is_message"), schemas.BROKER_LINES
        )

    @cached_property
    def line_numbers(self) -> DataFrame:
        """The `line_no` for each `byte_offset`, computed without shuffling the line text."""
        return messages.number_lines(
            self.raw[schemas.BROKER_LINES].select("byte_offset")
        )


def _staged_property(table_name: str) -> property:
    return property(lambda inputs: inputs.tables[table_name])


class StagedInputs:
    """The subset of `Inputs` that `VoyageAccounts` needs, read lazily from the staging tables."""

    vessels = _staged_property("vessels")
    voyages = _staged_property("voyages")
    invoices = _staged_property("freight_invoices")
    stems = _staged_property("bunker_stems")
    bills = _staged_property("port_costs")
    statements = _staged_property("laytime_statements")
    positions = referenced_positions = _staged_property("open_positions")

    def __init__(
        self, spark: SparkSession, tables: Mapping[str, DataFrame], settings: Settings
    ):
        self.spark = spark
        self.tables = tables
        self.settings = settings

    @cached_property
    def usd_bills(self) -> DataFrame:
        return costs.bills_in_usd(self.bills, self.settings.usd_rates)


class VoyageAccounts:
    """Voyage accounts, dimensions and legs derived from a set of inputs."""

    def __init__(self, inputs: Inputs | StagedInputs):
        self.inputs = inputs

    @classmethod
    def open(
        cls, spark: SparkSession, source: str, settings: Settings
    ) -> VoyageAccounts:
        """Create voyage accounts from a source folder."""
        return cls(Inputs(spark, source, settings))

    @cached_property
    def accounts(self) -> DataFrame:
        """All voyage rows with their validation outcomes and booked amounts."""
        inputs = self.inputs
        return accounts.voyage_accounts(
            inputs.voyages,
            inputs.invoices,
            inputs.statements,
            inputs.usd_bills,
            inputs.stems,
        )

    @cached_property
    def accepted(self) -> DataFrame:
        return accounts.accepted(self.accounts)

    @cached_property
    def results(self) -> DataFrame:
        """Accepted accounts with their net result and time charter equivalent (TCE)."""
        return accounts.with_results(self.accepted)

    @cached_property
    def named_voyages(self) -> DataFrame:
        """Voyage results for registered vessels, enriched with attributes for reporting."""
        return reports.with_vessel_attributes(self.results, self.dim_vessel)

    @cached_property
    def estimates(self) -> DataFrame:
        return tracker.get_latest_estimates(self.inputs.referenced_positions)

    @cached_property
    def legs(self) -> DataFrame:
        """Voyage legs with dates and amounts. IDs are omitted as assigning them requires a sort."""
        return legs.split(self.accepted)

    @cached_property
    def dim_vessel(self) -> DataFrame:
        return dimensions.dim_vessel(self.inputs.vessels)

    @cached_property
    def dim_charterer(self) -> DataFrame:
        return dimensions.dim_charterer(self.inputs.voyages)

    @cached_property
    def dim_cargo(self) -> DataFrame:
        return dimensions.dim_cargo(self.inputs.voyages)

    @cached_property
    def ports(self) -> DataFrame:
        """Port dimension rows without surrogate keys."""
        inputs = self.inputs
        return dimensions.distinct_port_keys(
            inputs.voyages, inputs.stems, inputs.bills, inputs.positions
        )

    @cached_property
    def dim_port(self) -> DataFrame:
        return dimensions.dim_port(self.ports)

    @cached_property
    def dim_date(self) -> DataFrame:
        inputs = self.inputs
        return dimensions.dim_date(
            inputs.voyages,
            inputs.invoices,
            inputs.stems,
            inputs.bills,
            inputs.statements,
        )

    @cached_property
    def stored_accounts(self) -> DataFrame:
        """Accounts materialised and numbered once, for steps that scan them multiple times."""
        return legs.number_voyages(self.accounts)

    @cached_property
    def numbered(self) -> DataFrame:
        """Accepted accounts, numbered in extract order."""
        return accounts.accepted(self.stored_accounts)
