"""Model training and scoring. Forecasts train on data before `cutoff` and score from that date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from keelbook.models import consumption, forecasts, tracker_links
from keelbook.operators.reports import Selection
from keelbook.plans.books import Inputs
from keelbook.plans.dashboard import REPORTING_PERIOD
from keelbook.plans.mart import open_accounts
from keelbook.settings import DEFAULTS, Settings

# The last year of the reporting period is held out of training.
CUTOFF = date(REPORTING_PERIOD.end.year, 1, 1)


def fit_bunker_consumption(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit daily laden and ballast fuel consumption per vessel class, for use in budgeting."""
    inputs = Inputs(spark, source, settings)
    return consumption.fit_consumption(inputs.voyages, inputs.stems)


def learn_claim_recovery(
    spark: SparkSession,
    source: str,
    cutoff: date = CUTOFF,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Predict the recovery rate of each demurrage claim instead of assuming a flat rate."""
    inputs = Inputs(spark, source, settings)
    baseline_rate = settings.claim_recovery_rate
    return forecasts.predict_claim_recovery(
        inputs.latest_claims, inputs.voyages, cutoff, baseline_rate
    )


def predict_voyage_tce(
    spark: SparkSession,
    source: str,
    cutoff: date = CUTOFF,
    selection: Selection = REPORTING_PERIOD,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Predict each voyage's TCE from features available on its charter date."""
    voyages = selection.of(open_accounts(spark, source, settings).named_voyages)
    return forecasts.voyage_tce(voyages, cutoff)


def predict_disputes(
    spark: SparkSession,
    source: str,
    cutoff: date = CUTOFF,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score laytime statements by the risk that the charterer disputes them."""
    inputs = Inputs(spark, source, settings)
    return forecasts.disputes(inputs.stated_laytime, inputs.voyages, cutoff)


def learn_tracker_matching(
    spark: SparkSession,
    source: str,
    cutoff: date = CUTOFF,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Link tracker rows to voyages using learned weights, for higher recall than fixed weights."""
    inputs = Inputs(spark, source, settings)
    return tracker_links.learn_links(inputs.positions, inputs.voyages, cutoff)
