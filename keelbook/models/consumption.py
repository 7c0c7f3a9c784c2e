"""Daily laden and ballast fuel consumption by vessel type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, count, covar_pop, isnull, var_pop, when

from keelbook.operators.keyed import first_per_key, drop_nulls

# Laden and ballast days are treated as collinear unless 1 - r^2 exceeds this threshold.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_consumption(voyages: DataFrame, stems: DataFrame) -> DataFrame:
    """Fit a least-squares regression of voyage fuel on laden and ballast days per vessel type.

    With two predictors there is a closed-form solution in the covariances, so one aggregation
    fits every vessel type. The coefficients are null for a type with no unique solution.
    """
    laden = "laden_days"
    ballast = "ballast_days"
    fuel = "fuel_mt"
    fuel_by_voyage = (
        stems.groupBy("voyage_id")
        .agg(
            F.sum("quantity_mt").alias(fuel),
            bool_or(isnull("quantity_mt")).alias("has_gap"),
        )
        .filter("NOT has_gap")
    )
    deduped_voyages = first_per_key(
        voyages.select("voyage_id", "row_no", "vessel_type", laden, ballast),
        "voyage_id",
    )
    var_laden = var_pop(laden)
    var_ballast = var_pop(ballast)
    cov_days = covar_pop(laden, ballast)
    cov_fuel_laden = covar_pop(fuel, laden)
    cov_fuel_ballast = covar_pop(fuel, ballast)
    determinant = var_laden * var_ballast - cov_days * cov_days
    is_solvable = (
        (F.min(laden) < F.max(laden))
        & (F.min(ballast) < F.max(ballast))
        & (determinant > var_laden * var_ballast * _COLLINEARITY_TOLERANCE)
    )
    divisor = when(is_solvable, determinant)
    per_laden_day = (
        cov_fuel_laden * var_ballast - cov_fuel_ballast * cov_days
    ) / divisor
    per_ballast_day = (
        cov_fuel_ballast * var_laden - cov_fuel_laden * cov_days
    ) / divisor
    intercept = avg(fuel) - per_laden_day * avg(laden) - per_ballast_day * avg(ballast)
    return (
        drop_nulls(deduped_voyages, "vessel_type", laden, ballast)
        .join(fuel_by_voyage, "voyage_id")
        .groupBy("vessel_type")
        .agg(
            count("*").alias("voyages"),
            intercept.alias("fixed_mt"),
            per_laden_day.alias("laden_mt_per_day"),
            per_ballast_day.alias("ballast_mt_per_day"),
        )
    )
