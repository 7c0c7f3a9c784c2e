"""Document quality classifier: a two-layer MLP over pooled random-indexing vectors.

Word vectors are learned from the whole corpus, without labels. The MLP is trained on a bounded
sample of labelled documents. Part of that sample is held out for temperature scaling, so scores
can be interpreted as probabilities. Scoring requires no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from keelbook.llm.batches import to_list_array, apply_text_udf
from keelbook.llm.random_indexing import IndexSpace, WordVectors
from keelbook.llm.training import Adam, sample_labelled_texts, sigmoid

_STEPS = 2000
_BATCH_SIZE = 128
_WEIGHT_DECAY = 1e-3
_CALIBRATION_SHARE = 0.2
_TEMPERATURES = np.geomspace(0.25, 8, 101)


@dataclass
class MlpClassifier:
    """Binary classifier with standardised inputs, one ReLU hidden layer and temperature scaling."""

    centre: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, hidden_units: int, seed: int
    ) -> MlpClassifier:
        rng = np.random.default_rng(seed)
        n_features = features.shape[1]
        network = cls(
            centre=np.zeros(n_features),
            scale=np.ones(n_features),
            hidden_weights=rng.normal(0, n_features**-0.5, (n_features, hidden_units)),
            hidden_bias=np.zeros(hidden_units),
            output_weights=np.zeros(hidden_units),
            output_bias=np.zeros(1),
        )
        if len(labels):
            network.centre, network.scale = (
                features.mean(axis=0),
                features.std(axis=0) + 0.01,
            )
            calibration_indices, train_indices = np.split(
                rng.permutation(len(labels)), [int(_CALIBRATION_SHARE * len(labels))]
            )
            network._train(features[train_indices], labels[train_indices], rng)
            network._calibrate(
                features[calibration_indices], labels[calibration_indices]
            )
        return network

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self._layers(features)[-1] / self.temperature)

    def _layers(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        standardised = (features - self.centre) / self.scale
        hidden = np.maximum(standardised @ self.hidden_weights + self.hidden_bias, 0)
        return standardised, hidden, hidden @ self.output_weights + self.output_bias

    def _train(
        self, features: np.ndarray, labels: np.ndarray, rng: np.random.Generator
    ) -> None:
        parameters = [
            self.hidden_weights,
            self.hidden_bias,
            self.output_weights,
            self.output_bias,
        ]
        optimiser = Adam(parameters, 0.01, _STEPS)
        for batch_indices in rng.integers(len(labels), size=(_STEPS, _BATCH_SIZE)):
            standardised, hidden, logits = self._layers(features[batch_indices])
            logit_grads = (sigmoid(logits) - labels[batch_indices]) / _BATCH_SIZE
            hidden_grads = np.outer(logit_grads, self.output_weights) * (hidden > 0)
            optimiser.descend(
                [
                    standardised.T @ hidden_grads + _WEIGHT_DECAY * self.hidden_weights,
                    hidden_grads.sum(axis=0),
                    hidden.T @ logit_grads + _WEIGHT_DECAY * self.output_weights,
                    logit_grads.sum(),
                ]
            )

    def _calibrate(self, features: np.ndarray, labels: np.ndarray) -> None:
        """Grid-search the temperature by log loss. A prior keeps it near 1 for small samples."""
        margins = self._layers(features)[-1] * (2 * labels - 1)
        losses = [
            np.logaddexp(0, -margins / t).sum() + 4 * np.log(t) ** 2
            for t in _TEMPERATURES
        ]
        self.temperature = float(_TEMPERATURES[np.argmin(losses)])


@dataclass(frozen=True)
class QualityModel:
    vectors: WordVectors
    network: MlpClassifier

    def score(self, spark: SparkSession, text_col: str = "text") -> Column:
        """Return the probability that the full text is high quality. Null is treated as empty."""
        broadcast_model = spark.sparkContext.broadcast(self)

        def score_slice(texts: pa.Array) -> list[np.ndarray]:
            model = broadcast_model.value
            return [model.network.probabilities(model.vectors.pool(texts))]

        return apply_text_udf(spark, score_slice, "score double", text_col)["score"]


def fit_quality_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    label_col: str = "quality",
    max_examples: int = 20_000,
    hidden_units: int = 32,
    space: IndexSpace = IndexSpace(),
) -> QualityModel:
    """Fit word vectors on all of `docs_df`, then train the MLP on up to `max_examples` documents.

    `labels_df` has doc_id and `label_col` (1 for good, 0 for bad). Features use only the text.

    Null labels and labels with no matching document are ignored, and duplicate documents count as
    one example. Null or empty text pools to a zero vector and is scored normally; identical texts
    get the same score. With no training examples (e.g. empty tables), every score is 0.5. Other
    columns are ignored.
    """
    spark = docs_df.sparkSession
    vectors = WordVectors.learn(docs_df, space.with_own_rows(docs_df))
    broadcast_vectors = spark.sparkContext.broadcast(vectors)

    def pool_slice(texts: pa.Array) -> list[pa.Array]:
        embeddings = broadcast_vectors.value.pool(texts)
        return [
            to_list_array(
                embeddings.ravel(), np.arange(len(texts) + 1) * embeddings.shape[1]
            )
        ]

    embedding_col = apply_text_udf(spark, pool_slice, "pooled array<float>")["pooled"]
    examples_df = sample_labelled_texts(docs_df, labels_df, label_col, max_examples)
    table = (
        examples_df.select("doc_id", "label", embedding_col.alias("pooled"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = (
        table["pooled"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, vectors.pooled_size)
    )
    return QualityModel(
        vectors,
        MlpClassifier.fit(
            features, table["label"].to_numpy(), hidden_units, space.seed
        ),
    )
