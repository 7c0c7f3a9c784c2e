"""Tests for automaton-based decontamination against a brute-force n-gram search, on a synthetic benchmark."""

import hashlib
import random
import re

import pytest

from keelbook.llm.decontamination import drop_contaminated, find_contamination
from keelbook.llm.queries import benchmark_overlap
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_prose
from tests.support import collect_tuples

ITEMS_SCHEMA = "item_id long, text string"


def split_words(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def brute_force(docs, items):
    ngram_index = {}
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index.setdefault(words[start : start + 10], set()).add(item_id)
    lengths = set(map(len, ngram_index))
    for doc_id, text in docs:
        words = split_words(text)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if words[start : start + length] in ngram_index:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= ngram_index[words[start : start + length]]
        yield doc_id, len(words), len(hit_positions), sorted(
            map(str, matched_ids - {None})
        ), bool(hit_positions)


@pytest.mark.parametrize(
    "automaton_chars", [10**6, 700], ids=["one automaton", "several"]
)
def test_matches_brute_force(spark, automaton_chars):
    rng = random.Random(0)
    items = [
        (n, generate_prose(n, size))
        for n, size in enumerate([9, 10, 11, 30, 30, 40, 60], start=7)
    ]
    items += [
        items[0],
        (99, items[3][1]),
        (None, "two words"),
        (1, None),
        (2, "?!"),
        (3, "中文 🙂🙂"),
    ]

    def make_excerpt():
        words = rng.choice(items[:7])[1].upper().split()
        return rng.choice([" ", ",\n", "--"]).join(
            words[rng.randint(0, 1) : rng.randint(8, 25)]
        )

    texts = [
        f"{make_excerpt()} é {generate_prose(n, 5)}{rng.choice(' x')}{make_excerpt()}"
        for n in range(100, 160)
    ]
    texts += [*EDGE_CASE_TEXTS, generate_prose(0, 300_000) + " " + items[1][1]]
    benchmark_df = spark.createDataFrame(items, ITEMS_SCHEMA)
    result_df = find_contamination(
        make_documents_df(spark, texts), benchmark_df, automaton_chars=automaton_chars
    )
    assert collect_tuples(result_df.drop("spans")) == list(
        brute_force(enumerate(texts), items)
    )


def test_span_offsets_refer_to_original_text(spark):
    items = [("q1", "What is the capital of Ruritania?", "Strelsau, of course")]
    benchmark_df = spark.createDataFrame(
        items, "item_id string, question string, answer string"
    )
    text = "🙂 Quiz: WHAT is  the capital\nof Ruritania?? Été… -- strelsau (of course)."
    result = find_contamination(
        make_documents_df(spark, [text]), benchmark_df, ("question", "answer")
    ).first()
    assert [text[span.start : span.end] for span in result.spans] == [
        "WHAT is  the capital\nof Ruritania",
        "strelsau (of course",
    ]
    assert (result.item_ids, result.n_hit) == (["q1"], 9)


def test_matches_brute_force_on_sample_data(spark, sample):
    docs = collect_tuples(
        spark.read.parquet(f"{sample}/documents.parquet"), "doc_id", "text"
    )
    items = collect_tuples(spark.read.parquet(f"{sample}/benchmark.parquet"))
    assert collect_tuples(benchmark_overlap(spark, sample)) == [
        (
            *counts,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            is_contaminated,
        )
        for *counts, item_ids, is_contaminated in brute_force(docs, items)
    ]


def test_drop_contaminated_preserves_columns_and_duplicate_rows(spark):
    docs_df = make_documents_df(
        spark, ["clean", "clean", "a secret answer", None], [1, 1, 2, None]
    )
    clean_df = drop_contaminated(
        docs_df, spark.createDataFrame([(1, "Secret answer")], ITEMS_SCHEMA)
    )
    assert collect_tuples(clean_df) == collect_tuples(
        docs_df.filter("NOT doc_id <=> 2")
    )


def test_handles_empty_inputs(spark):
    empty_df = spark.createDataFrame([], ITEMS_SCHEMA)
    assert collect_tuples(
        find_contamination(make_documents_df(spark, ["a b"]), empty_df)
    ) == [(0, 2, 0, [], [], False)]
    assert find_contamination(make_documents_df(spark, []), empty_df).isEmpty()
