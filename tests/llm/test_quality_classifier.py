"""Tests for random indexing, the MLP classifier and its calibration. The low-quality texts are synthetic."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from keelbook.llm.quality_classifier import MlpClassifier, fit_quality_model
from keelbook.llm.queries import quality_scores, training_labels
from keelbook.llm.random_indexing import IndexSpace, WordVectors
from keelbook.llm.words import EncodedWords
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_prose
from tests.support import collect_tuples

LABELS_SCHEMA = "doc_id long, quality int"


def test_context_vectors_sum_index_vectors_of_adjacent_words(spark):
    space = IndexSpace(rows=512, dimensions=16)
    texts = [generate_prose(n, 30) for n in range(12)] + ["alone", ""]
    expected = np.zeros((space.rows, space.dimensions))
    for text in texts:
        words = EncodedWords.of(pa.array([text]))
        rows, nonzero_dims = space.locate(words)
        for left, right in zip(words.codes, words.codes[1:]):
            np.add.at(expected[rows[left]], nonzero_dims[:, right], [1, -1, 1, -1])
            np.add.at(expected[rows[right]], nonzero_dims[:, left], [1, -1, 1, -1])
    expected /= np.maximum(np.linalg.norm(expected, axis=1, keepdims=True), 1e-9)
    assert WordVectors.learn(
        make_documents_df(spark, texts), space
    ).contexts == pytest.approx(expected, abs=1e-6)


def test_frequent_word_vectors_are_unaffected_by_hash_collisions(spark):
    def fit_context_vectors(texts):
        docs_df = make_documents_df(spark, texts)
        labels_df = spark.createDataFrame([], LABELS_SCHEMA)
        vectors = fit_quality_model(
            docs_df, labels_df, space=IndexSpace(rows=4)
        ).vectors
        rows, _ = vectors.space.locate(EncodedWords.of(pa.array(texts[:1])))
        return vectors.contexts[rows]

    frequent_texts = ["ships carry crude oil"] * 30
    assert fit_context_vectors(
        [*frequent_texts, generate_prose(0, 200)]
    ) == pytest.approx(fit_context_vectors(frequent_texts))


def test_temperature_scaling_calibrates_overconfident_classifier():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(6000, 20))
    labels = (rng.random(6000) < 1 / (1 + np.exp(-2 * features[:, 0]))).astype(int)
    classifier = MlpClassifier.fit(
        features[:1000], labels[:1000], hidden_units=32, seed=0
    )

    def compute_brier_score():
        return np.mean((classifier.probabilities(features[1000:]) - labels[1000:]) ** 2)

    calibrated_score = compute_brier_score()
    temperature = classifier.temperature
    classifier.temperature = 1
    assert temperature > 1.5 and calibrated_score < compute_brier_score()


def test_held_out_accuracy(spark, sample):
    scores_pdf = quality_scores(spark, sample).toPandas()
    held_out_ids = {
        doc_id
        for doc_id in scores_pdf.doc_id
        if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    assert set(scores_pdf.doc_id[scores_pdf.held_out]) == held_out_ids
    assert not held_out_ids & set(training_labels(spark, sample).toPandas().doc_id)
    eval_pdf = scores_pdf[scores_pdf.held_out].merge(
        spark.read.parquet(f"{sample}/labels.parquet").toPandas()
    )
    assert eval_pdf.predicted[eval_pdf.quality == 1].mean() > 0.97
    assert eval_pdf.predicted[eval_pdf.quality == 0].mean() < 0.2


def test_scores_edge_case_rows(spark):
    high_quality = [generate_prose(n, 80) for n in range(40)]
    low_quality = ["### ".join(generate_prose(n, 80).split()) for n in range(40, 60)]
    texts = [
        *high_quality,
        *low_quality,
        *EDGE_CASE_TEXTS,
        generate_prose(99, 400_000),
        high_quality[0],
        "no id",
    ]
    docs_df = make_documents_df(spark, texts, [*range(len(texts) - 2), 0, None])
    labels = [(n, int(n < 40)) for n in range(60)] + [
        (0, 1),
        (60, None),
        (None, 1),
        (999, 0),
    ]
    model = fit_quality_model(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA))
    scored_rows = collect_tuples(
        docs_df.select("doc_id", model.score(spark).alias("result"))
    )
    scores = dict(scored_rows)
    assert len(scored_rows) == len(texts) and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    assert scores[60] == pytest.approx(scores[61])
    assert (
        min(scores[n] for n in range(40)) > 0.5 > max(scores[n] for n in range(40, 60))
    )


@pytest.mark.parametrize(
    "texts", [[], ["some words", None]], ids=["no documents", "no labels"]
)
def test_scores_default_to_one_half_without_training_data(spark, texts):
    docs_df = make_documents_df(spark, texts)
    model = fit_quality_model(docs_df, spark.createDataFrame([], LABELS_SCHEMA))
    assert collect_tuples(docs_df.select(model.score(spark).alias("result"))) == [
        (0.5,)
    ] * len(texts)


def test_full_context_table_is_emitted_in_small_batches():
    space = IndexSpace()
    input_batch = pa.record_batch(
        [[" ".join(f"w{n}" for n in range(500_000))]], ["text"]
    )
    batches = list(space.sum_contexts(iter([input_batch])))
    assert pa.Table.from_batches(batches)["row"].to_pylist() == list(range(space.rows))
    assert max(batch.nbytes for batch in batches) < 2 << 20


def test_arrow_batch_bytes_are_bounded_for_long_texts(spark):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch([[batch.num_rows], [batch.nbytes]], ["rows", "bytes"])

    texts_df = spark.range(0, 2000, 1, 1).selectExpr(
        "repeat(concat(id, ' words '), 1000) AS text"
    )
    batch_sizes_pdf = texts_df.mapInArrow(
        measure_batches, "rows long, bytes long"
    ).toPandas()
    assert batch_sizes_pdf.rows.sum() == 2000 and batch_sizes_pdf.bytes.max() < 5 << 20
