"""Tests for source mixing: water-filling budget allocation and seeded resampling."""

from collections import Counter

import pytest

from keelbook.llm.mixing import MixConfig, mix_sources, plan_mix
from keelbook.llm.queries import source_mix
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_prose
from tests.support import collect_tuples


def collect_targets(plan_df):
    return dict(collect_tuples(plan_df.select("source", "target").distinct()))


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    """Of 1,200 words, B is capped first, its excess pushes source a to its cap, and the rest is split 2:3."""
    sizes = {"B": 50, "a": 90, "é": 300, None: 360}
    docs_df = make_documents_df(
        spark, ["w " * size for size in sizes.values()], source=list(sizes)
    )
    plan_df = plan_mix(docs_df, MixConfig((3, 1, 2), budget=1.5))
    assert collect_targets(plan_df) == pytest.approx(
        {"B": 100, "a": 180, "é": 368, None: 552}
    )


def test_named_weights_with_budget_exceeding_caps(spark):
    docs_df = make_documents_df(
        spark, ["a b", "c d e", "f"], source=["kept", None, "unnamed"]
    )
    plan_df = plan_mix(docs_df, MixConfig({"kept": 1, None: 5}, budget=9, max_epochs=3))
    assert collect_tuples(plan_df, "doc_id", "target", "copies") == [
        (0, 6, 3),
        (1, 9, 3),
        (2, 0, 0),
    ]


def test_sources_meet_their_targets(spark, sample, many_slices):
    plan_pdf = source_mix(spark, sample).toPandas()
    assert (plan_pdf.taken <= 2 * plan_pdf["size"]).all()
    assert plan_pdf.groupby("source").target.first().sum() == pytest.approx(
        1.5 * plan_pdf["size"].sum()
    )
    for _, source_pdf in plan_pdf.groupby("source"):
        assert (
            abs(source_pdf.taken.sum() - source_pdf.target.iloc[0])
            <= source_pdf["size"].max() / 2
        )
        assert source_pdf.copies.max() - source_pdf.copies.min() <= 1


def test_sampling_depends_on_seed_not_partitioning(spark):
    docs_df = make_documents_df(
        spark, [generate_prose(n, 10) for n in range(300)], source=["hot"] * 300
    )
    baseline = collect_tuples(plan_mix(docs_df, MixConfig((1,), budget=0.5)))
    assert baseline == collect_tuples(
        plan_mix(docs_df.repartition(7), MixConfig((1,), budget=0.5))
    )
    assert baseline != collect_tuples(
        plan_mix(docs_df, MixConfig((1,), budget=0.5, seed=1))
    )


@pytest.mark.parametrize(
    "broadcast_limit", [1_000_000, 0], ids=["few sources", "many sources"]
)
def test_mix_replicates_edge_case_rows_as_planned(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(
        "keelbook.operators.keyed.MAX_BROADCAST_VALUES", broadcast_limit
    )
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(0, 200_000),
        "said twice",
        "said twice",
        "no id",
    ]
    ids = [*range(len(texts) - 2), len(texts) - 3, None]
    docs_df = make_documents_df(
        spark, texts, ids, source=["wordless"] * 3 + [None, "", "x"] * 3
    )
    config = MixConfig((3, 1, 2), budget=1.5)
    plan_df = plan_mix(docs_df, config)
    mixed_df = mix_sources(docs_df, config)
    assert Counter(collect_tuples(plan_df, "size")) == Counter(
        (len((text or "").encode().split()),) for text in texts
    )
    assert collect_tuples(mixed_df, "doc_id") == [
        (doc_id,)
        for doc_id, copies in collect_tuples(plan_df, "doc_id", "copies")
        for _ in range(copies)
    ]
    assert mixed_df.columns == docs_df.columns and mixed_df.subtract(docs_df).isEmpty()


def test_handles_empty_input(spark):
    assert plan_mix(make_documents_df(spark, []), MixConfig((1,))).isEmpty()
