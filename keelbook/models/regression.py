"""Linear or logistic regression on numeric features and categorical features of any cardinality."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    get,
    greatest,
    least,
    lit,
    pmod,
    struct,
)

from keelbook.functions.numbers import or_zero, total
from keelbook.operators.keyed import lookup_join
from keelbook.session import checkpoint

_FOLDS = 5
_PRIOR_ROWS = 10
_RIDGE_PENALTY = 1e-4


@dataclass(frozen=True)
class FeatureSpec:
    """The input features of a model.

    `numbers` are named numeric features, imputed with the training mean and clipped to the
    training range. `derived` features are computed from them afterwards. `categories` are
    categorical features such as charterer, and `fold_by` assigns the folds for target encoding.
    Set `discrete` for low-cardinality inputs to aggregate duplicates into weighted training rows.
    """

    numbers: Mapping[str, Column]
    derived: Sequence[Column] = ()
    categories: Mapping[str, Column] = field(default_factory=dict)
    fold_by: str | None = None
    discrete: bool = False


class RidgeRegression:
    """A ridge regression of `label` on `features`, fitted on `train_df` at construction.

    Categories are target-encoded, with smoothing towards the global mean. The encodings stay in a
    DataFrame and are joined, so they scale to millions of values; unseen values get the global
    mean. Training uses out-of-fold encodings to prevent target leakage.
    The model predicts the label if it is constant, or `fallback` if there are no labels.
    """

    def __init__(
        self,
        train_df: DataFrame,
        label: Column,
        features: FeatureSpec,
        binary: bool,
        fallback: float,
    ):
        self._features = features
        self._binary = binary
        train_df = train_df.withColumn("_label", label.cast("double")).filter(
            "_label IS NOT NULL"
        )
        self._summary = train_df.agg(
            *[
                struct(F.min(value), avg(value), F.max(value)).alias(name)
                for name, value in self._numbers(_label=col("_label")).items()
            ],
        ).first()
        min_label, mean, max_label = self._summary["_label"]
        self._mean = fallback if mean is None else mean
        self._effects: dict[str, DataFrame] = {}
        self._weights: list[float] = []
        if min_label != max_label:
            self._fit(train_df)

    def predict(self, df: DataFrame, output_col: str, decimals: int) -> DataFrame:
        """Add the prediction, rounded to mask floating-point noise from training summation order."""
        if not self._weights:
            return df.withColumn(output_col, F.round(lit(self._mean), decimals))
        score = sum(
            term * weight for term, weight in zip([1, *self._terms()], self._weights)
        )
        prediction = 1 / (1 + exp(-score)) if self._binary else score
        prepared = self._prepare(df.withColumn("_fold", lit(_FOLDS)))
        return prepared.select(
            *df.columns, F.round(prediction, decimals).alias(output_col)
        )

    def _fit(self, train_df: DataFrame) -> None:
        fold_by = self._features.fold_by
        train_df = train_df.withColumn(
            "_fold", pmod(F.hash(fold_by or lit(0)), lit(_FOLDS))
        )
        out_of_fold_masks = [col("_fold") != fold for fold in range(_FOLDS + 1)]
        encodings = array(
            *[
                total(col("_label") - self._mean, mask) / (count_if(mask) + _PRIOR_ROWS)
                for mask in out_of_fold_masks
            ]
        )
        for name, category in self._features.categories.items():
            by_category = train_df.groupBy(category.alias(f"_{name}"))
            self._effects[name] = by_category.agg(encodings.alias(f"_{name}_effects"))
        design = self._prepare(train_df).select(
            col("_label").alias("label"), array(*self._terms()).alias("features")
        )
        family = "binomial" if self._binary else "gaussian"
        estimator = GeneralizedLinearRegression(family=family, regParam=_RIDGE_PENALTY)
        if self._features.discrete:
            # Rows with equal features affect the likelihood only via their count and mean label.
            aggregates = [avg("label").alias("label"), count("*").alias("rows")]
            design = design.groupBy("features").agg(*aggregates)
            estimator.setWeightCol("rows")
        model = estimator.fit(
            checkpoint(design.withColumn("features", array_to_vector("features")))
        )
        self._weights = [model.intercept, *model.coefficients.toArray().tolist()]

    def _numbers(self, **extra_cols: Column) -> dict[str, Column]:
        numeric_cols = {**self._features.numbers, **extra_cols}
        return {name: value.cast("double") for name, value in numeric_cols.items()}

    def _prepare(self, df: DataFrame) -> DataFrame:
        numeric_cols = {}
        for name, value in self._numbers().items():
            min_value, mean, max_value = (
                lit(stat or 0.0) for stat in self._summary[name]
            )
            numeric_cols[name] = least(
                greatest(coalesce(value, mean), min_value), max_value
            )
        category_cols = {
            f"_{name}": value for name, value in self._features.categories.items()
        }
        df = df.withColumns({**numeric_cols, **category_cols})
        for name, encodings in self._effects.items():
            df = lookup_join(df, encodings, f"_{name}")
        return df

    def _terms(self) -> list[Column]:
        non_constant = [
            name for name in self._features.numbers if len(set(self._summary[name])) > 1
        ]
        encodings = [
            or_zero(get(f"_{name}_effects", "_fold")) for name in self._effects
        ]
        return [*map(col, non_constant), *self._features.derived, *encodings] or [
            lit(0.0)
        ]
