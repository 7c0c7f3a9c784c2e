"""Shared utilities for the small classifiers: holdout split, bounded sampling and an optimiser."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, lit, struct, xxhash64

HELD_OUT_FOLDS = 5


def is_held_out() -> Column:
    """Return a predicate matching the 20% of doc_ids held out for evaluation."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % HELD_OUT_FOLDS).eqNullSafe(0)


def bounded_sample(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Return one row for each of the `limit` values of `key` with the lowest hashes.

    Only hashes are sorted. Rows with the same key are reduced map-side to their maximum before the
    shuffle, so duplicates neither dominate the sample nor cause task skew.
    """
    key_hash = xxhash64(key)
    lowest_hashes_df = (
        df.select(key_hash.alias("draw")).distinct().orderBy("draw").limit(limit)
    )
    sampled_df = df.filter(
        key_hash <= lit(lowest_hashes_df.agg(F.max("draw")).first()[0])
    )
    return (
        sampled_df.groupBy(key_hash)
        .agg(F.max(struct("*")).alias("row"))
        .select("row.*")
    )


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, limit: int
) -> DataFrame:
    """Return doc_id, `text` and `label` for up to `limit` documents whose `label_col` is 0 or 1.

    Rows are deduplicated by doc_id, and conflicting labels resolve to the higher value.
    """
    valid_labels_df = (
        labels.select("doc_id", col(label_col).cast("int").alias("label"))
        .filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sampled_labels_df = valid_labels_df.orderBy(xxhash64("doc_id")).limit(limit)
    return (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels_df), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


class Adam:
    """In-place Adam optimiser whose learning rate decays linearly to 0 over `n_steps`."""

    def __init__(
        self, parameters: Sequence[np.ndarray], learning_rate: float, n_steps: int
    ):
        self.parameters = parameters
        self.rate = learning_rate
        self.steps = n_steps
        self.moments = [
            (np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self.taken = 0

    def descend(self, gradients: Sequence[np.ndarray]) -> None:
        step_size = self.rate * (1 - self.taken / self.steps)
        self.taken += 1
        step_size *= (1 - 0.999**self.taken) ** 0.5 / (1 - 0.9**self.taken)
        for param, gradient, (exp_avg, exp_avg_sq) in zip(
            self.parameters, gradients, self.moments
        ):
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.001 * (gradient**2 - exp_avg_sq)
            param -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)
