"""Tests for running independent steps concurrently and checkpointing intermediate DataFrames."""

from threading import Event

import pytest

from keelbook.session import checkpoint_narrow, started_together
from tests.support import collect_tuples


def test_result_is_available_while_another_step_is_running(spark):
    release_event = Event()
    with started_together(
        spark, {"slow": lambda: release_event.wait(30), "quick": int}
    ) as results:
        assert results["quick"] == 0
        release_event.set()
    assert dict(results) == {"slow": True, "quick": 0}


def test_step_exception_propagates_even_if_result_is_unread(spark):
    with pytest.raises(ZeroDivisionError), started_together(
        spark, {"unread": lambda: 1 / 0}
    ):
        pass


@pytest.mark.parametrize("rows_per_core, tasks_per_core", [(1, 1), (150, 3)])
def test_checkpoint_narrow_scales_partition_count_with_data_size(
    spark, monkeypatch, rows_per_core, tasks_per_core
):
    monkeypatch.setattr("keelbook.session.VALUES_PER_TASK", 100)
    cores = spark.sparkContext.defaultParallelism
    df = spark.range(0, rows_per_core * cores, 1, 5 * cores).selectExpr(
        "id", "id % 7 AS day"
    )
    checkpointed_df = checkpoint_narrow(df)
    assert checkpointed_df.rdd.getNumPartitions() == tasks_per_core * cores
    assert collect_tuples(checkpointed_df) == collect_tuples(df)
