"""Tests for bounded sampling of classifier training data."""

from keelbook.llm.training import bounded_sample
from tests.support import collect_tuples

ROWS = "text string, draw long"


def test_duplicates_do_not_change_sample(spark):
    distinct_rows = [(f"text {n}", 0) for n in range(40)]
    sampled_rows = collect_tuples(
        bounded_sample(spark.createDataFrame(distinct_rows, ROWS), "text", 10)
    )
    duplicate_rows = [(sampled_rows[0][0], -n) for n in range(500)]
    skewed_df = spark.createDataFrame(duplicate_rows + distinct_rows, ROWS).repartition(
        5
    )
    assert len(sampled_rows) == 10
    assert collect_tuples(bounded_sample(skewed_df, "text", 10)) == sampled_rows


def test_returns_all_distinct_rows_for_small_and_empty_inputs(spark):
    small_df = spark.createDataFrame([(None, 1), ("", None), ("a", 2), ("a", 2)], ROWS)
    assert set(collect_tuples(bounded_sample(small_df, "text", 10))) == {
        (None, 1),
        ("", None),
        ("a", 2),
    }
    assert bounded_sample(small_df.limit(0), "text", 10).isEmpty()
