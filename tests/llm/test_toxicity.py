"""Tests for forward-backward inference and toxic span tagging. Nonsense words stand in for insults."""

import random
from itertools import product

import numpy as np
import pytest

from keelbook.llm.chain_crf import forward_backward
from keelbook.llm.queries import toxicity_scores
from keelbook.llm.toxicity import (
    fit_from_document_labels,
    fit_from_spans,
    score_toxicity,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_prose
from tests.support import sample_folder, collect_tuples

INSULTS = ["blorg", "snarfhead", "utter grebnix"]
LABELS_SCHEMA = "doc_id long, toxic int"


def make_toxic_example(seed):
    prefix = generate_prose(seed, 20) + " "
    insult = random.Random(seed).choice(INSULTS)
    return f"{prefix}{insult} {generate_prose(-seed, 20)}", [
        (len(prefix), len(prefix) + len(insult))
    ]


def make_examples():
    return [
        make_toxic_example(n) if n % 3 == 0 else (generate_prose(n, 40), None)
        for n in range(1, 241)
    ]


def collect_span_texts(spark, model, texts):
    scored_rows = collect_tuples(score_toxicity(make_documents_df(spark, texts), model))
    return [
        [texts[doc_id][span.start : span.end] for span in spans]
        for doc_id, _, spans in scored_rows
    ]


def test_marginals_match_exhaustive_enumeration():
    rng = np.random.default_rng(0)
    scores = 3 * rng.normal(size=11)
    transitions = rng.normal(size=(2, 2))
    is_first = np.isin(np.arange(11), [0, 4, 5])
    non_first_positions = np.flatnonzero(~is_first)
    normalizer = 0
    marginals = np.zeros(11)
    pair_counts = np.zeros((2, 2))
    for tags in map(np.array, product([0, 1], repeat=11)):
        edges = tags[non_first_positions - 1], tags[non_first_positions]
        weight = np.exp(scores @ tags + transitions[edges].sum())
        normalizer = normalizer + weight
        marginals = marginals + weight * tags
        np.add.at(pair_counts, edges, weight)
    actual_marginals, actual_pair_counts = forward_backward(
        scores, is_first, transitions
    )
    assert actual_marginals == pytest.approx(marginals / normalizer)
    assert actual_pair_counts == pytest.approx(pair_counts / normalizer)


@pytest.fixture(scope="module")
def model(spark):
    return fit_from_spans(
        spark.createDataFrame(
            make_examples(), "text string, spans array<struct<start: long, end: long>>"
        )
    )


def test_span_offsets_refer_to_original_text(spark, model):
    texts = [
        "Été 🙂, you BLORG! What an utter  grebnix.",
        generate_prose(900, 50),
        generate_prose(901, 400_000) + " blorg",
        "snarfhead",
    ]
    assert collect_span_texts(spark, model, texts) == [
        ["BLORG", "utter  grebnix"],
        [],
        ["blorg"],
        ["snarfhead"],
    ]


def test_edge_case_and_long_clean_texts_score_low(spark, model):
    texts = [*EDGE_CASE_TEXTS, generate_prose(0, 400_000), "a blorg", "a blorg"]
    scores = collect_tuples(
        score_toxicity(
            make_documents_df(spark, texts, [None, *range(8), 99, 99]), model
        ),
        "doc_id",
        "score",
    )
    assert scores[:2] == [(None, 0), (0, 0)] and scores[-1] == pytest.approx(scores[-2])
    assert [score >= 0.5 for _, score in scores] == [False] * 9 + [True] * 2


def test_benign_words_in_duplicated_toxic_document_are_not_flagged(spark):
    duplicated_text = f"{generate_prose(7000, 150)} blorg snarfhead"
    texts = [text for text, _ in make_examples()] + [duplicated_text] * 30
    labels = [
        (n, int(any(insult in text for insult in INSULTS)))
        for n, text in enumerate(texts)
    ]
    labels_df = spark.createDataFrame(
        [*labels, (0, None), (None, 1), (9999, 1)], LABELS_SCHEMA
    )
    trained_model = fit_from_document_labels(make_documents_df(spark, texts), labels_df)
    assert collect_span_texts(spark, trained_model, [duplicated_text]) == [
        ["blorg snarfhead"]
    ]


def test_held_out_precision_and_recall(spark):
    sample_dir = sample_folder("sf0.1")
    scores_df = toxicity_scores(spark, sample_dir).where("held_out")
    eval_pdf = (
        scores_df.join(spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id")
        .drop("spans")
        .toPandas()
    )
    assert eval_pdf.predicted[eval_pdf.toxic == 1].mean() > 0.9
    assert eval_pdf.toxic[eval_pdf.predicted == 1].mean() > 0.9


def test_handles_empty_inputs(spark):
    untrained_model = fit_from_document_labels(
        make_documents_df(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert collect_span_texts(spark, untrained_model, ["a blorg"]) == [[]]
    assert score_toxicity(make_documents_df(spark, []), untrained_model).isEmpty()
