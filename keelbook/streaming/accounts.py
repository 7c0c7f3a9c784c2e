"""Streaming jobs over ERP documents: port spend, claim exposure and late invoicing."""

from __future__ import annotations

from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from keelbook import schemas
from keelbook.functions.dates import month_number
from keelbook.operators import claims, cleaning, costs, invoicing, port_bills
from keelbook.operators.keyed import semi_join, last_per_key, union_by_name, drop_nulls
from keelbook.operators.staging import typed
from keelbook.session import checkpoint, run_concurrently
from keelbook.sources.tables import AppendTable, RollupTable, UpsertTable
from keelbook.streaming.job import (
    LandingZone,
    StreamJob,
    cached,
    get_overlapping_months,
)


def _aggregate_spend(spend: DataFrame) -> DataFrame:
    aggregations = [
        F.sum(name).alias(name) for name in ("bills", "fees_usd", "canal_usd")
    ]
    return spend.groupBy("port", "call_month").agg(*aggregations)


class PortSpend(StreamJob):
    """Maintain monthly USD spend per port, assigning late bills to the month of the port call."""

    @cached_property
    def totals(self) -> RollupTable:
        schema = "port string, call_month string, bills bigint, fees_usd double, canal_usd double"
        path = f"{self.target}/port_spend"
        return RollupTable(
            self.spark, path, schema, ["port", "call_month"], _aggregate_spend
        )

    @cached_property
    def quarantine(self) -> AppendTable:
        """Quarantine table for bills with a missing date or exchange rate."""
        path = f"{self.target}/unusable_bills"
        return AppendTable(self.spark, path, schemas.PORT_COSTS.typed_schema)

    def arrivals(self, landing: LandingZone) -> DataFrame:
        bills_df = cleaning.clean_port_costs(landing.rows(schemas.PORT_COSTS))
        return costs.bills_in_usd(
            typed(bills_df, schemas.PORT_COSTS), self.settings.usd_rates
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as bills_df:
            invalid_df = bills_df.filter("call_date IS NULL OR usd_rate IS NULL")
            commits = {
                "good": lambda: self.totals.upsert(
                    port_bills.monthly_spend(bills_df), batch_id
                ),
                "bad": lambda: self.quarantine.commit(invalid_df, batch_id),
            }
            run_concurrently(self.spark, commits)

    def result(self) -> DataFrame:
        return self.totals.read()


class ClaimExposure(StreamJob):
    """Maintain demurrage claim exposure per counterparty as claims are restated.

    The stored table holds the latest claim for each voyage, so a restatement fully replaces the
    earlier row, even if the counterparty changes.
    """

    @cached_property
    def current_claims(self) -> RollupTable:
        path = f"{self.target}/current_claims"
        schema = schemas.DEMURRAGE_CLAIMS.typed_schema
        get_latest_claims = partial(last_per_key, keys="voy_ref")
        return RollupTable(self.spark, path, schema, ["voy_ref"], get_latest_claims)

    def arrivals(self, landing: LandingZone) -> DataFrame:
        return typed(landing.rows(schemas.DEMURRAGE_CLAIMS), schemas.DEMURRAGE_CLAIMS)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.current_claims.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        valued_df = claims.value_claims(
            self.current_claims.read(), self.settings.claim_recovery_rate
        )
        return claims.exposure_by_counterparty(valued_df)


class InvoiceMatching(StreamJob):
    """Incrementally match voyages to invoices to identify voyages not billed within 30 days.

    Either side may arrive first. Each batch recomputes only the voyages it can affect: those
    whose id appears in the batch and whose discharge month is near one of the batch's dates.
    """

    within_days = 30

    @cached_property
    def invoice_days(self) -> AppendTable:
        schema = "voyage_id string, invoice_date date, invoices bigint"
        path = f"{self.target}/invoice_days"
        month = month_number("invoice_date")
        return AppendTable(self.spark, path, schema, partition_by=month)

    @cached_property
    def matches(self) -> UpsertTable:
        schema = """
            row_no bigint, voyage_id string, actual_discharge_date date, timely_invoices bigint,
            first_invoice_date date"""
        path = f"{self.target}/billed_voyages"
        month = month_number("actual_discharge_date")
        return UpsertTable(self.spark, path, schema, ["row_no"], partition_by=month)

    def arrivals(self, landing: LandingZone) -> DataFrame:
        def read_stream(dataset: schemas.Dataset, *columns: str) -> DataFrame:
            return drop_nulls(
                typed(landing.rows(dataset).select(*columns), dataset), *columns
            )

        discharges_df = read_stream(
            schemas.VOYAGES, "row_no", "voyage_id", "actual_discharge_date"
        )
        return union_by_name(
            [
                discharges_df,
                read_stream(schemas.FREIGHT_INVOICES, "voyage_id", "invoice_date"),
            ]
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        discharge_date = col("actual_discharge_date")
        invoice_date = col("invoice_date")
        with cached(batch_df) as events_df:
            invoices_by_day = drop_nulls(events_df, "invoice_date").groupBy(
                "voyage_id", "invoice_date"
            )
            self.invoice_days.commit(
                invoices_by_day.agg(count("*").alias("invoices")), batch_id
            )

            event_date = coalesce(invoice_date, discharge_date)
            months = get_overlapping_months(
                events_df, event_date - self.within_days, event_date
            )
            # A voyage discharged in one of these months can have timely invoices in later months.
            month_offsets = range(self.within_days // 28 + 2)
            existing_df = self.matches.read(batch_id - 1, months)
            invoices_df = self.invoice_days.read(
                batch_id, {month + n for month in months for n in month_offsets}
            )
            affected_df = union_by_name(
                [
                    semi_join(existing_df, events_df, "voyage_id"),
                    drop_nulls(events_df, "row_no"),
                ]
            )
            matched_df = invoicing.timely_invoices(
                checkpoint(affected_df.select("row_no", "voyage_id", discharge_date)),
                semi_join(invoices_df, events_df, "voyage_id"),
                self.within_days,
            )
            self.matches.upsert(matched_df, batch_id)

    def result(self) -> DataFrame:
        return self.matches.read()
