"""Tests for text metrics and the label model that weights rule votes. The low-quality texts are synthetic."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from keelbook.llm.queries import rule_verdicts
from keelbook.llm.quality_rules import Rule, fit_label_model, apply_quality_rules
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_prose
from tests.support import collect_tuples

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def measured_by_hand(doc_id, text):
    text = text or ""
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    base_failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def test_metrics_match_reference_implementation(spark):
    distinct_words = [f"w{i}" for i in range(75)]
    exactly_half_repeated = " ".join(distinct_words + distinct_words[:25])
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c",
        "a b c",
        "x x x x",
        generate_prose(1, 49),
        generate_prose(2, 50),
        generate_prose(3, 400_000),
    ]
    texts += [
        exactly_half_repeated,
        exactly_half_repeated + " w25",
        generate_prose(4, 60),
        generate_prose(4, 60),
        "no id",
    ]
    ids = [*range(len(texts) - 2), len(texts) - 3, None]
    result_df = apply_quality_rules(make_documents_df(spark, texts, ids))
    assert Counter(collect_tuples(result_df, *BASE_COLUMNS)) == Counter(
        map(measured_by_hand, ids, texts)
    )
    assert result_df.where("base_failed AND kept").isEmpty()


def test_estimates_rule_accuracies_without_labels(spark):
    rng = np.random.default_rng(0)
    true_labels = np.where(rng.random(20_000) < 0.7, 1, -1)
    accuracies = {"sharp": 0.95, "fair": 0.8, "weak": 0.65, "good": 0.9}
    votes = {
        name: true_labels
        * np.where(rng.random(len(true_labels)) < accuracy, 1, -1)
        * (rng.random(len(true_labels)) < 0.7)
        for name, accuracy in accuracies.items()
    }
    rules = [Rule(name, f"{name} < 0", f"{name} > 0") for name in accuracies]
    model = fit_label_model(spark.createDataFrame(pa.table(votes)), rules)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert list(model.accuracies.values()) == pytest.approx(
        list(accuracies.values()), abs=0.02
    )


def test_tolerates_single_rule_violation_but_rejects_low_quality_texts(spark):
    price_text = generate_prose(0, 200) + " It costs" + " $$$" * 8 + "."
    low_quality = [
        " | ".join(generate_prose(1, 100).split()),
        "!! ".join(generate_prose(2, 100).upper().split()),
    ]
    result_df = apply_quality_rules(
        make_documents_df(
            spark,
            [price_text, *low_quality, *(generate_prose(n, 150) for n in range(3, 40))],
        )
    )
    assert collect_tuples(result_df.where("NOT kept"), "doc_id") == [(1,), (2,)]
    assert result_df.where("doc_id = 0").first().objections == "symbols"


def test_predictions_match_unseen_labels(spark, sample):
    predictions_df = rule_verdicts(spark, sample).where("NOT base_failed")
    eval_pdf = predictions_df.join(
        spark.read.parquet(f"{sample}/labels.parquet"), "doc_id"
    ).toPandas()
    assert (eval_pdf.kept == (eval_pdf.quality == 1)).mean() > 0.98


def test_handles_empty_input(spark):
    assert apply_quality_rules(make_documents_df(spark, [])).isEmpty()
