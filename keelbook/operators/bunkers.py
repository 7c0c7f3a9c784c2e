"""Price benchmarks and budget variance for bunker fuel purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide, unix_date, upper

from keelbook.functions.numbers import or_zero
from keelbook.operators.keyed import last_per_key, lookup_join, drop_nulls


def price_benchmark(stems: DataFrame, lookback_days: int = 30) -> DataFrame:
    """Compare each stem's price with the fleet's mean for that port and grade over preceding days.

    The mean is weighted by tonnes. The window runs over daily aggregates, so each partition has
    at most one row per day.
    """
    market_keys = ["bunker_port", "grade"]
    tonnes = col("quantity_mt")
    price = col("price_usd_per_mt")
    valid_stems = (
        drop_nulls(stems, *market_keys, "stem_date")
        .filter((tonnes > 0) & (price > 0))
        .withColumn("grade", upper("grade"))
    )
    lookback_window = (
        Window.partitionBy(*market_keys)
        .orderBy(unix_date("stem_date"))
        .rangeBetween(-lookback_days, -1)
    )
    benchmarks = valid_stems.groupBy(*market_keys, "stem_date").agg(
        or_zero(F.sum(count("*")).over(lookback_window)).alias("peer_stems"),
        try_divide(
            F.sum(F.sum(tonnes * price)).over(lookback_window),
            F.sum(F.sum(tonnes)).over(lookback_window),
        ).alias("benchmark_usd_per_mt"),
    )
    return lookup_join(valid_stems, benchmarks, [*market_keys, "stem_date"]).select(
        "stem_id",
        *market_keys,
        "stem_date",
        price,
        "peer_stems",
        "benchmark_usd_per_mt",
        try_divide(price, "benchmark_usd_per_mt").alias("price_ratio"),
    )


def budget_variance(budget: DataFrame, stems: DataFrame) -> DataFrame:
    """Compare the latest budget for each voyage and grade with actual purchases.

    The variance is split into a quantity effect, at the budget price, and a price effect.
    """
    join_keys = ["voyage_id", "grade"]
    revisions = budget.select(
        "voyage_id",
        upper("grade").alias("grade"),
        "row_no",
        "budget_mt",
        "budget_usd_per_mt",
    )
    latest_budget = drop_nulls(
        last_per_key(revisions, join_keys), "budget_mt", "budget_usd_per_mt"
    )
    actuals = (
        drop_nulls(stems, "quantity_mt", "total_cost_usd")
        .groupBy("voyage_id", upper("grade").alias("grade"))
        .agg(
            F.sum("quantity_mt").alias("stem_mt"),
            F.sum("total_cost_usd").alias("stem_usd"),
        )
    )
    tonnes = col("budget_mt")
    price = col("budget_usd_per_mt")
    stem_mt = or_zero("stem_mt")
    stem_usd = or_zero("stem_usd")
    return latest_budget.join(actuals, join_keys, "left").select(
        *join_keys,
        tonnes,
        (tonnes * price).alias("budget_usd"),
        stem_mt.alias("stem_mt"),
        stem_usd.alias("stem_usd"),
        F.round((stem_mt - tonnes) * price, 2).alias("quantity_effect_usd"),
        F.round(stem_usd - stem_mt * price, 2).alias("price_effect_usd"),
    )
