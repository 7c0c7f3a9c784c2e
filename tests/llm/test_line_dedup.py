"""Tests for line deduplication against a brute-force comparison of each line with all earlier lines."""

import random
import re

import pytest

from keelbook.llm.line_dedup import dedup_lines
from keelbook.llm.queries import distinct_lines
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_prose
from tests.support import collect_tuples


def within(left, right, max_edits):
    prefix_len = next(
        (i for i, pair in enumerate(zip(left, right)) if pair[0] != pair[1]), None
    )
    if prefix_len is None:
        return abs(len(left) - len(right)) <= max_edits
    edit_offsets = [(1, 1), (0, 1), (1, 0)] if max_edits else []
    return any(
        within(left[prefix_len + a :], right[prefix_len + b :], max_edits - 1)
        for a, b in edit_offsets
    )


def within_word_distance(left, right, max_edits):
    left, right = (re.findall(r"\S+", line, re.ASCII) for line in (left, right))
    return min(len(left), len(right)) >= 8 and within(left, right, max_edits)


def brute_force(texts, max_edits, max_word_edits=0):
    seen_lines = set()
    for doc_id, text in enumerate(texts):
        retained_lines = []
        n_nonblank = 0
        n_exact_dups = 0
        n_near_dups = 0
        for line in (text or "").split("\n"):
            if not line.strip(" \t\v\f\r"):
                retained_lines.append(line)
                continue
            n_nonblank += 1
            if line in seen_lines:
                n_exact_dups += 1
            elif any(within(line, other, max_edits) for other in seen_lines):
                n_near_dups += 1
            elif max_word_edits and any(
                within_word_distance(line, other, max_word_edits)
                for other in seen_lines
            ):
                n_near_dups += 1
            else:
                retained_lines.append(line)
            seen_lines.add(line)
        yield doc_id, text and "\n".join(
            retained_lines
        ), n_nonblank, n_exact_dups, n_near_dups


def apply_char_edits(line, rng):
    for _ in range(rng.randint(0, 3)):
        pos = rng.choice([0, 63, 64, len(line), rng.randint(0, len(line))])
        line = (
            line[:pos]
            + rng.choice(["", "a", "é", "🙂"])
            + line[pos + rng.randint(0, 1) :]
        )
    return line


@pytest.mark.parametrize("edits", [1, 2])
def test_char_edits_match_brute_force(spark, edits):
    rng = random.Random(edits)
    originals = [
        "".join(rng.choices("ab é", k=size))
        for size in (1, 2, 3, 5, 20, 63, 64, 65, 128)
    ]
    texts = [
        "\n".join(apply_char_edits(rng.choice(originals), rng) for _ in range(4))
        for _ in range(50)
    ]
    texts += EDGE_CASE_TEXTS
    assert collect_tuples(dedup_lines(make_documents_df(spark, texts), edits)) == list(
        brute_force(texts, edits)
    )


def apply_word_edits(line, rng):
    words = line.split(" ")
    for _ in range(rng.randint(0, 2)):
        pos = rng.choice([0, len(words) // 2, len(words), rng.randint(0, len(words))])
        words[pos : pos + rng.randint(0, 1)] = rng.choice([[], ["ab"], ["another🙂"]])
    line = " ".join(words)
    for _ in range(rng.choice([0, 0, 1, 2])):
        pos = rng.randint(0, len(line))
        line = (
            line[:pos]
            + rng.choice(["", " ", "\t", "a"])
            + line[pos + rng.randint(0, 1) :]
        )
    return line


@pytest.mark.parametrize(("edits", "word_edits"), [(1, 1), (2, 1), (1, 2)])
def test_word_edits_match_brute_force(spark, edits, word_edits):
    rng = random.Random(edits)
    vocabulary = ["a", "ab", "é", "kalo", "mirate"]
    originals = [
        " ".join(rng.choices(vocabulary, k=size)) for size in (3, 7, 8, 9, 10, 25) * 6
    ]
    texts = [
        "\n".join(apply_word_edits(rng.choice(originals), rng) for _ in range(4))
        for _ in range(70)
    ]
    texts += EDGE_CASE_TEXTS
    result_df = dedup_lines(make_documents_df(spark, texts), edits, word_edits)
    assert collect_tuples(result_df) == list(brute_force(texts, edits, word_edits))


@pytest.mark.parametrize("n_words", [52, 40_000])
def test_single_word_edit_is_near_duplicate_only_for_long_lines(
    spark, tmp_path, n_words
):
    words = generate_prose(0, n_words).split()
    replaced = [*words[:20], "elsewhere", *words[21:]]
    near_duplicates = [
        " ".join(variant) for variant in (replaced, words[1:], [*words, "afterwards"])
    ]
    retained_lines = [" ".join(words), "the ship has arrived", "the ship has sailed"]
    make_documents_df(spark, retained_lines + near_duplicates).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result_df = distinct_lines(spark, str(tmp_path))
    assert collect_tuples(result_df, "doc_id", "text") == list(
        enumerate([*retained_lines, "", "", ""])
    )


def test_very_long_lines_are_compared_in_full(spark):
    line = generate_prose(0, 40_000).replace("\n", " ")
    one_edit = line[:150_000] + line[150_001:]
    two_edits = line[:-2] + "??"
    result_df = dedup_lines(make_documents_df(spark, [line, one_edit, two_edits]))
    assert collect_tuples(result_df, "doc_id", "text") == [
        (0, line),
        (1, ""),
        (2, two_edits),
    ]


def test_large_near_duplicate_cluster_keeps_first_occurrence(spark):
    texts = [f"chapter {chr(0x4E00 + n)} begins\nthe same footer" for n in range(3000)]
    retained_df = dedup_lines(make_documents_df(spark, texts)).where("text != ''")
    assert collect_tuples(retained_df, "doc_id", "text") == [(0, texts[0])]


def test_handles_duplicate_rows_and_null_ids(spark):
    texts = ["first line\nfirst line", "first line\nfirst line", "first lines\nits own"]
    assert collect_tuples(
        dedup_lines(make_documents_df(spark, texts, [7, 7, None]))
    ) == [
        (None, "its own", 2, 0, 1),
        (7, "first line", 2, 1, 0),
        (7, "first line", 2, 1, 0),
    ]


def test_handles_empty_input(spark):
    assert dedup_lines(make_documents_df(spark, [])).isEmpty()


def test_plan_shuffles_texts_and_variants_once_without_python_udfs(
    spark, sample, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    result_df = distinct_lines(spark, sample)
    result_df.collect()
    plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
    )
    shuffle_keys = re.findall(r"- Exchange hashpartitioning\((\w+).*REPARTITION", plan)
    assert sorted(shuffle_keys) == ["key", "rank", "without_id"]
    assert not re.search("Python|Pandas|Arrow", plan)
