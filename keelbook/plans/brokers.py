"""Jobs that link broker messages to voyages and extract fixture terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keelbook.operators import fixture_terms, messages
from keelbook.plans.books import Inputs
from keelbook.settings import DEFAULTS, Settings


def link_broker_messages(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join broker messages to the voyages they reference to build an audit trail per fixture."""
    inputs = Inputs(spark, source, settings)
    return messages.link_to_voyages(
        inputs.messages, inputs.line_numbers, inputs.voyages
    )


def extract_fixture_terms(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Parse and validate the vessel, charterer, cargo, ports and rate in broker messages.

    Each message produces one row per fixture, or a single row marking it as unparsed.
    A fixture that references a voyage is compared with that voyage and its latest invoice.
    """
    inputs = Inputs(spark, source, settings)
    terms = fixture_terms.extract_terms(inputs.messages, settings.fleet)
    numbered_terms = inputs.line_numbers.join(terms, "byte_offset").drop("byte_offset")
    tolerance = settings.match.quantity_tolerance
    return fixture_terms.check_terms(
        numbered_terms, inputs.voyages, inputs.invoices, tolerance
    )
