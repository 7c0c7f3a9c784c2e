"""Fleet analytics: monthly accruals, vessel utilisation and FX sensitivity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    col,
    count_if,
    datediff,
    explode,
    greatest,
    lead,
    least,
    sequence,
    try_divide,
    unix_date,
    when,
)

from keelbook.functions.dates import (
    ballast_start_day,
    month_label,
    month_number,
    month_start,
)
from keelbook.functions.mapping import explode_records, make_struct
from keelbook.functions.numbers import or_zero, total
from keelbook.operators.costs import VOYAGE_SIDES
from keelbook.operators.keyed import first_per_key, drop_nulls
from keelbook.operators.legs import leg_cost


def monthly_accrual(legs: DataFrame) -> DataFrame:
    """Aggregate freight and cost by vessel and month, prorating each leg evenly over its dates.

    A leg always includes its start date; its end is exclusive. It is exploded by month, not by day.
    """
    start = col("start_date")
    stop = col("stop_date")
    month = month_start(col("month"))
    accrual_days = datediff(least(stop, add_months(month, 1)), greatest(start, month))
    share = accrual_days / datediff(stop, start)
    return (
        drop_nulls(legs, "start_date")
        .withColumn("stop_date", greatest("end_date", start + 1))
        .withColumn(
            "month", explode(sequence(month_number(start), month_number(stop - 1)))
        )
        .groupBy("imo_number", month_label(month).alias("accrual_month"))
        .agg(
            F.sum(accrual_days).alias("leg_dates"),
            F.sum(col("allocated_freight_usd") * share).alias("freight_usd"),
            F.sum(leg_cost() * share).alias("cost_usd"),
        )
    )


def utilisation(voyages: DataFrame) -> DataFrame:
    """Compute each vessel's employed, double-booked and idle days between its first and last voyage.

    Voyages become +1 and -1 events that are pre-aggregated by vessel and day before the running
    sum, so even the placeholder vessel's window partition has at most one row per day.
    """
    intervals = voyages.select(
        "voyage_id",
        "row_no",
        "imo_number",
        ballast_start_day().alias("start"),
        unix_date("actual_discharge_date").cast("bigint").alias("stop"),
    )
    events = explode_records(
        [make_struct(day=col("start"), step=1), make_struct(day=col("stop"), step=-1)]
    )
    vessel_window = Window.partitionBy("imo_number").orderBy("day")
    periods = (
        drop_nulls(first_per_key(intervals, "voyage_id"), "imo_number")
        .filter(col("start") < col("stop"))
        .select("imo_number", events)
        .groupBy("imo_number", "day")
        .agg(
            count_if(col("step") > 0).alias("started"),
            F.sum(F.sum("step")).over(vessel_window).alias("under_way"),
            (lead("day").over(vessel_window) - col("day")).alias("days"),
        )
    )
    active_voyages = col("under_way")
    employed_days = total("days", where=active_voyages > 0)
    return periods.groupBy("imo_number").agg(
        F.sum("started").alias("voyages"),
        employed_days.alias("employed_days"),
        total("days", where=active_voyages > 1).alias("overlap_days"),
        total("days", where=active_voyages == 0).alias("idle_days"),
        or_zero(F.max(when(active_voyages == 0, col("days")))).alias(
            "longest_idle_days"
        ),
        (employed_days / F.sum("days")).alias("utilisation"),
    )


def fx_sensitivity(
    results: DataFrame,
    usd_bills: DataFrame,
    currencies: Sequence[str],
    shifts_pct: Sequence[int],
) -> DataFrame:
    """Compute the fleet's result with one exchange rate at a time shifted by each percentage.

    Only port and canal costs are billed in foreign currency, and they are linear in the rate, so
    one exposure per voyage and currency is enough to compute every scenario in a single pass.
    """
    billed_usd = col("fees_usd") + col("canal_usd")
    currency_totals = [
        total(billed_usd, where=col("currency") == code) for code in currencies
    ]
    exposures = (
        usd_bills.filter(
            col("side").isin(*VOYAGE_SIDES) & col("currency").isin(*currencies)
        )
        .groupBy("voyage_id")
        .agg(array(*currency_totals).alias("exposures"))
    )

    def build_scenario(currency_index: int, shift_pct: int) -> Column:
        exposure = or_zero(col("exposures")[currency_index])
        net_result = col("net_result_usd") - exposure * (shift_pct / 100)
        return make_struct(
            currency=currencies[currency_index],
            shift_pct=shift_pct,
            exposure_usd=total(exposure),
            net_result_usd=total(net_result),
            mean_tce_usd=avg(try_divide(net_result, "total_days")),
            loss_voyages=count_if(net_result < 0),
        )

    scenarios = [
        build_scenario(index, shift)
        for index in range(len(currencies))
        for shift in shifts_pct
    ]
    return results.join(exposures, "voyage_id", "left").agg(explode_records(scenarios))
