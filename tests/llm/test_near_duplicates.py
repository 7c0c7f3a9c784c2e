"""Tests for near-duplicate grouping against a brute-force pairwise comparison of documents."""

import random
from itertools import combinations

import pytest

from keelbook.llm.bottom_k import JaccardSimilarity
from keelbook.llm.components import connected_components
from keelbook.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from keelbook.llm.queries import duplicate_groups
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_prose
from tests.support import collect_tuples


def brute_force(docs, shingle_size):
    shingles = {}
    for doc_id, text in docs:
        words = tuple((text or "").encode().lower().split())
        shingles[doc_id] = {
            words[i : i + shingle_size]
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for left_id, right_id in combinations(shingles, 2):
        overlap = len(shingles[left_id] & shingles[right_id])
        if overlap and 100 * overlap >= 80 * (
            len(shingles[left_id]) + len(shingles[right_id]) - overlap
        ):
            groups.update(
                dict.fromkeys(merged := groups[left_id] | groups[right_id], merged)
            )
    return sorted(
        (n, len(shingles[n]), min(groups[n]), n == min(groups[n])) for n in shingles
    )


def mutate_words(text, n_changes, rng):
    words = text.split()
    for _ in range(n_changes):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10**9)}"
    return " ".join(words)


@pytest.mark.parametrize(
    "small", [False, True], ids=["whole cells", "small blocks and no broadcast"]
)
def test_matches_brute_force(spark, monkeypatch, small):
    if small:
        monkeypatch.setattr("keelbook.operators.keyed.MAX_BROADCAST_VALUES", 0)
    rng = random.Random(0)
    cluster = [
        mutate_words(generate_prose(0, 200), rng.randint(0, 9), rng) for _ in range(120)
    ]
    pairs = [
        mutate_words(generate_prose(n // 2, 5 + n // 2 * 9), rng.randint(0, 4), rng)
        for n in range(2, 80)
    ]
    shared_prefix_texts = [
        f"{generate_prose(500, 60)} {generate_prose(n, rng.randint(1, 40))}"
        for n in range(100, 180)
    ]
    chain = [generate_prose(600, 150)]
    for _ in range(30):
        chain.append(mutate_words(chain[-1], 3, rng))
    texts = [
        *cluster,
        *pairs,
        *shared_prefix_texts,
        *chain,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "É",
        "é",
    ]
    rng.shuffle(texts)
    groups_df = near_duplicate_groups(
        make_documents_df(spark, texts),
        JaccardSimilarity(4),
        6000 if small else 200_000,
    )
    assert collect_tuples(groups_df) == brute_force(enumerate(texts), 4)


def test_threshold_is_inclusive_and_long_texts_are_compared_in_full(spark):
    words = [f"w{i}" for i in range(250_004)]
    other_words = [f"v{i}" for i in range(504)]
    texts = [
        " ".join(doc_words)
        for doc_words in (words, words[:200_004], other_words, other_words[:403])
    ]
    assert collect_tuples(near_duplicate_groups(make_documents_df(spark, texts))) == [
        (0, 250_000, 0, True),
        (1, 200_000, 0, False),
        (2, 500, 2, True),
        (3, 399, 3, True),
    ]


def test_matches_brute_force_on_sample_data(spark, sample):
    docs = collect_tuples(
        spark.read.parquet(f"{sample}/documents.parquet"), "doc_id", "text"
    )
    assert collect_tuples(duplicate_groups(spark, sample)) == brute_force(docs, 4)


def test_drop_near_duplicates_keeps_one_row_per_group_and_all_columns(spark):
    text = generate_prose(0, 100)
    docs_df = make_documents_df(
        spark, [text, text, text + " more", None, None, text], [3, 3, 4, 5, 6, None]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_tuples(deduplicated_df) == collect_tuples(
        docs_df.filter("NOT doc_id <=> 4").distinct()
    )


def test_handles_empty_input(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).isEmpty()


def test_connected_components_of_randomly_ordered_chain(spark):
    nodes = random.Random(0).sample(range(1, 301), 300)
    edges = [*zip(nodes, nodes[1:]), (900, 900), (1001, 1000), (1000, 1001)]
    roots_df = connected_components(
        spark.createDataFrame(edges, "one long, other long")
    )
    assert collect_tuples(roots_df) == [
        *((node, 1) for node in range(2, 301)),
        (1001, 1000),
    ]


def test_small_intermediate_tables_avoid_one_task_per_shuffle_partition(
    spark, configure, many_slices
):
    sc = spark.sparkContext
    n_partitions = 2 * sc.defaultParallelism + 3
    configure({"spark.sql.shuffle.partitions": str(n_partitions)})
    docs_df = make_documents_df(
        spark, [f"{generate_prose(0, 200)} w{i}" for i in range(30)]
    )
    sc.setLocalProperty("spark.jobGroup.id", "near copies")
    try:
        assert collect_tuples(drop_near_duplicates(docs_df), "doc_id") == [(0,)]
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("near copies"))
    stages = map(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    assert (
        0
        < sum(stage.numCompletedTasks >= n_partitions for stage in stages if stage)
        <= 36
    )


def test_connected_components_of_small_graph_use_few_partitions(
    spark, configure, many_slices
):
    n_cores = spark.sparkContext.defaultParallelism
    configure({"spark.sql.shuffle.partitions": str(3 * n_cores)})
    roots_df = connected_components(spark.range(2).selectExpr("id", "id + 1"))
    assert collect_tuples(roots_df) == [(1, 0), (2, 0)]
    assert roots_df.rdd.getNumPartitions() <= n_cores
