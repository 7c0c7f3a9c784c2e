"""Partition a corpus into size-balanced shards with a k-d tree, using built-in functions only.

Documents are points in metadata space, weighted by size. Each tree node is split at its weighted
median along its widest dimension, so similar documents are co-located and a reader filtering on
one language or source can skip most shards. All nodes of a level are split together, and only
metadata is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    count,
    crc32,
    element_at,
    lit,
    log,
    monotonically_increasing_id,
    octet_length,
    shiftright,
    struct,
    when,
    xxhash64,
)

from keelbook.operators.keyed import lookup_join
from keelbook.operators.ordering import number_rows, running_aggregates
from keelbook.session import checkpoint

RECORD_OVERHEAD_BYTES = 8
# Capped because tables with one row per shard are broadcast.
MAX_SHARDS = 1_000_000
# Duplicate texts whose total size exceeds this fraction of a shard may be split across shards.
_HEAVY_GROUP_SHARE = 0.1


def category_dimension(column: str) -> Column:
    """Return a dimension that hashes each categorical value, including null, to a coordinate."""
    return xxhash64(column).cast("double")


def log_size_dimension() -> Column:
    """Return a dimension for the log of the record size in bytes."""
    return log(_record_bytes())


def _record_bytes() -> Column:
    return coalesce(octet_length("text"), lit(0)).cast("long") + RECORD_OVERHEAD_BYTES


def assign_kd_shards(
    docs: DataFrame,
    dimensions: Sequence[Column],
    *,
    shards: int | None = None,
    target_bytes: int | None = None,
) -> DataFrame:
    """Return each row's doc_id, `size`, `text_crc32`, `shard` and 0-based `slot` in that shard.

    Pass either `target_bytes`, or `shards` to divide the total size evenly. Nodes are split until
    they reach the target size; a node with an odd number of shards is split at the matching
    quantile. A dimension's width is the node's range as a fraction of the corpus's range.

    Duplicate texts form one point, positioned by the metadata of the lowest doc_id, and so share a
    shard. To limit skew, duplicates may be split up, but only if their total size exceeds a tenth
    of a shard. Ties on a dimension are broken by hash, and slots are ordered by doc_id.

    `size` is the UTF-8 byte length plus 8; a null text is treated as empty, with checksum 0. Null
    or non-finite coordinates are treated as 0. Duplicate rows each get a slot. Documents are never
    split, so a very long one, or a tiny corpus, leaves shards skewed or empty. Empty input returns
    no rows. Columns not referenced by a dimension are ignored.
    """
    if (shards is None) == (target_bytes is None) or not dimensions:
        raise ValueError(
            "give at least one dimension, and either shards or target_bytes"
        )
    axes = [f"axis_{index}" for index in range(len(dimensions))]
    text = coalesce("text", lit(""))
    metadata_df = checkpoint(
        docs.select(
            "doc_id",
            _record_bytes().alias("size"),
            crc32(text.cast("binary")).alias("text_crc32"),
            xxhash64(text).alias("text_hash"),
            monotonically_increasing_id().alias("row"),
            *[
                _finite_or_zero(dimension).alias(axis)
                for axis, dimension in zip(axes, dimensions)
            ],
        )
    )
    total_bytes, *ranges = metadata_df.agg(
        F.sum("size"), *[F.max(axis) - F.min(axis) for axis in axes]
    ).first()
    total_bytes = total_bytes or 0
    if shards is None:
        shards = max(1, math.ceil(total_bytes / target_bytes))
    if not 1 <= shards <= MAX_SHARDS:
        raise ValueError(f"there must be 1 to {MAX_SHARDS} shards")

    keyed_df = checkpoint(
        _with_coordinates(metadata_df, axes, _HEAVY_GROUP_SHARE * total_bytes / shards)
    )
    points_df = checkpoint(
        keyed_df.groupBy("point")
        .agg(F.sum("size").alias("weight"), *[F.min(axis).alias(axis) for axis in axes])
        .withColumns({"shard": lit(0), "leaves": lit(shards)})
    )
    for _ in range((shards - 1).bit_length()):
        points_df = checkpoint(_split_nodes(points_df, dict(zip(axes, ranges))))

    assigned_df = checkpoint(
        lookup_join(keyed_df.drop(*axes), points_df.select("point", "shard"), "point")
    )
    numbered_df = number_rows(
        assigned_df, ["doc_id", "text_hash", "row"], "slot", restart_on="shard"
    )
    return numbered_df.select(
        "doc_id", "size", "text_crc32", "shard", (col("slot") - 1).alias("slot")
    )


def _finite_or_zero(dimension: Column) -> Column:
    value = dimension.cast("double")
    return when(F.abs(value) < math.inf, value).otherwise(0.0)


def _with_coordinates(
    df: DataFrame, axes: list[str], max_group_bytes: float
) -> DataFrame:
    """Give duplicate texts the coordinates of their lowest doc_id, and add the `point` key."""
    first_doc = F.min(struct("doc_id", *axes))
    duplicates_df = (
        df.groupBy("text_hash")
        .agg(
            first_doc.alias("first"),
            F.sum("size").alias("bytes"),
            count("*").alias("copies"),
        )
        .filter("copies > 1")
    )
    salt = when(col("bytes") > max_group_bytes, col("doc_id"))
    return (
        lookup_join(df, duplicates_df, "text_hash")
        .withColumns({axis: coalesce(f"first.{axis}", axis) for axis in axes})
        .select(*df.columns, xxhash64("text_hash", salt).alias("point"))
    )


def _split_nodes(points_df: DataFrame, ranges: dict[str, float | None]) -> DataFrame:
    """Split each node in two. A node is identified by its first `shard` and its `leaves` count."""
    widths = array(
        *[
            (F.max(axis) - F.min(axis)) / (extent or 1)
            for axis, extent in ranges.items()
        ]
    )
    nodes_df = points_df.groupBy("shard").agg(
        F.sum("weight").alias("node_weight"),
        array_position(widths, array_max(widths)).cast("int").alias("widest"),
    )
    projected_df = points_df.join(broadcast(nodes_df), "shard").withColumns(
        {
            "coordinate": element_at(array(*ranges), col("widest")),
            "so_far": col("weight"),
        }
    )
    cumulative_df = running_aggregates(
        projected_df, ["shard"], ["coordinate", "point"], {"so_far": F.sum}
    )
    leaves = col("leaves")
    left_leaves = shiftright(leaves + 1, 1)
    midpoint = col("so_far") - col("weight") / 2
    is_left = midpoint * leaves <= col("node_weight").cast("double") * left_leaves
    return cumulative_df.withColumns(
        {
            "shard": col("shard") + when(is_left, 0).otherwise(left_leaves),
            "leaves": when(is_left, left_leaves).otherwise(leaves - left_leaves),
        }
    ).select(*points_df.columns)
