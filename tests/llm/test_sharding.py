"""Tests for k-d tree sharding: balance, contiguous slots, locality and independence from input partitioning."""

import zlib

import pytest
from pyspark.sql.functions import col, floor, lit

from keelbook.llm.queries import shard_assignments
from keelbook.llm.sharding import (
    category_dimension,
    assign_kd_shards,
    log_size_dimension,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_prose
from tests.support import collect_tuples


def assert_contiguous_slots(assignments_pdf):
    for _, shard_pdf in assignments_pdf.groupby("shard"):
        assert sorted(shard_pdf.slot) == list(range(len(shard_pdf)))


def test_splits_widest_dimension_at_weighted_median(spark, many_slices):
    """The first grid column holds as many bytes as the other three combined, so the split isolates it."""
    texts = [f"{n:02d}".ljust(52 if n < 4 else 12) for n in range(16)]
    grid_column = floor(col("doc_id") / 4)
    grid_row = col("doc_id") % 4
    assignments_df = assign_kd_shards(
        make_documents_df(spark, texts), [grid_column, grid_row], target_bytes=120
    )
    assert [
        shard for _, shard in collect_tuples(assignments_df, "doc_id", "shard")
    ] == [0, 0, 1, 1] + [2, 2, 3, 3] * 3


def test_splits_skewed_source_and_large_duplicate_group_but_not_small_groups(
    spark, many_slices
):
    texts = [generate_prose(0, 20)] * 700 + [
        generate_prose(1 + n // 2, 20) for n in range(1400)
    ]
    docs_df = make_documents_df(
        spark, texts, source=["hot" if n % 2 else f"s{n % 9}" for n in range(2100)]
    )
    assignments_df = assign_kd_shards(
        docs_df, [category_dimension("source"), log_size_dimension()], shards=7
    )
    assignments_pdf = assignments_df.toPandas()
    sizes = assignments_pdf.groupby("shard")["size"].sum()
    assert list(sizes.index) == list(range(7)) and sizes.max() < 1.02 * sizes.min()
    assert (
        assignments_pdf[assignments_pdf.doc_id >= 700]
        .groupby("text_crc32")
        .shard.nunique()
        .max()
        == 1
    )
    assert_contiguous_slots(assignments_pdf)
    rerun_df = assign_kd_shards(
        docs_df.repartition(5, "text"),
        [category_dimension("source"), log_size_dimension()],
        shards=7,
    )
    assert collect_tuples(rerun_df) == collect_tuples(assignments_df)


def test_shards_are_balanced_on_sample_data(spark, sample):
    assignments_pdf = shard_assignments(spark, sample).toPandas()
    sizes = assignments_pdf.groupby("shard")["size"].sum()
    assert list(sizes) == pytest.approx([sizes.sum() / 24] * 24, rel=0.1)
    assert_contiguous_slots(assignments_pdf)


def test_assigns_slot_to_every_edge_case_row(spark):
    texts = [*EDGE_CASE_TEXTS, "x" * 3_000_000, "twice", "twice", "no id"]
    ids = [*range(len(texts) - 2), len(texts) - 3, None]
    assignments_df = assign_kd_shards(
        make_documents_df(spark, texts, ids),
        [col("n_chars"), lit(float("nan"))],
        shards=3,
    )
    encoded = [(text or "").encode() for text in texts]
    assert collect_tuples(assignments_df, "size", "text_crc32") == sorted(
        (len(b) + 8, zlib.crc32(b)) for b in encoded
    )
    assert_contiguous_slots(assignments_df.toPandas())
    assert assignments_df.where("shard NOT BETWEEN 0 AND 2").isEmpty()


def test_handles_empty_input(spark):
    assert assign_kd_shards(
        make_documents_df(spark, []), [log_size_dimension()], shards=2
    ).isEmpty()
