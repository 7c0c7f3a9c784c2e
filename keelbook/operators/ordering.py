"""Distributed row numbers and running aggregates that never move a table or group to one task.

Both range-partition the rows into slices, compute within each slice, and propagate one summary row
per slice to the later ones. The slices are checkpointed because Spark derives range boundaries by
sampling: if recomputed, they could be inconsistent with their own summaries. Sampling reruns the
input's last stage, so an input that is expensive to compute should be checkpointed first.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from keelbook.operators.keyed import union_by_name
from keelbook.session import checkpoint, shuffle_partitions


def number_rows(
    df: DataFrame, order: Sequence[str], output_col: str, restart_on: str | None = None
) -> DataFrame:
    """Add `output_col` with consecutive 1-based row numbers, ordered by the unique key `order`.

    With `restart_on`, numbering restarts for each value of that column. It must be a categorical
    column with a small, fixed set of non-null values.
    """
    sort_keys = [restart_on, *order] if restart_on else list(order)
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    group_key = col(restart_on) if restart_on else lit(0)
    return _number_slices(sorted_df, group_key, spark_partition_id(), output_col)


def number_file_rows(scan: DataFrame, output_col: str) -> DataFrame:
    """Add 1-based row numbers to a file scan, ordered by file name and position in the file.

    Each file split is already in order, so the rows themselves are not shuffled.
    """
    split_key = struct("_metadata.file_path", "_metadata.file_block_start")
    return _number_slices(scan, lit(0), split_key, output_col)


def _number_slices(
    df: DataFrame, group_key: Column, slice_key: Column, output_col: str
) -> DataFrame:
    """Number rows that are already sorted within each slice. No slice may span two partitions."""
    sliced = checkpoint(
        df.withColumns(
            {
                "_series": group_key,
                "_slice": slice_key,
                "_place": monotonically_increasing_id(),
            }
        )
    )
    # One row per slice and group, so the size depends on the task count, not on the data.
    slice_sizes = (
        sliced.groupBy("_series", "_slice")
        .agg(count("*").alias("size"), F.max("_place").alias("last_place"))
        .coalesce(1)
    )
    running_count = F.sum("size").over(Window.partitionBy("_series").orderBy("_slice"))
    offsets = slice_sizes.select(
        "_series", "_slice", (running_count - col("last_place")).alias("_shift")
    )
    return sliced.join(broadcast(offsets), ["_series", "_slice"]).select(
        (col("_place") + col("_shift")).alias(output_col), *df.columns
    )


def running_aggregates(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[str],
    aggregates: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Replace each column named in `aggregates` with its running aggregate within the group.

    `order` must be unique within a group. Each aggregate must be able to merge its own partial
    results, as `F.sum`, `F.min` and `F.max` can. A large group simply spans many slices.
    """
    sliced = checkpoint(
        df.repartitionByRange(*groups, *order).withColumn(
            "_slice", spark_partition_id()
        )
    )
    preceding_window = (
        Window.partitionBy(*groups)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggregates = (
        sliced.groupBy("_slice", *groups)
        .agg(*[agg_fn(name).alias(name) for name, agg_fn in aggregates.items()])
        .select(
            "_slice",
            *groups,
            *[
                agg_fn(name).over(preceding_window).alias(name)
                for name, agg_fn in aggregates.items()
            ],
            count("*").over(preceding_window).alias("_earlier_slices"),
        )
        .filter(col("_earlier_slices") > 0)
    )
    running_window = (
        Window.partitionBy("_slice", *groups)
        .orderBy(asc_nulls_last("_earlier_slices"), *order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        union_by_name([sliced, prefix_aggregates])
        .repartitionById(shuffle_partitions(df.sparkSession), "_slice")
        .withColumns(
            {
                name: agg_fn(name).over(running_window)
                for name, agg_fn in aggregates.items()
            }
        )
        .filter(col("_earlier_slices").isNull())
        .select(*df.columns)
    )
