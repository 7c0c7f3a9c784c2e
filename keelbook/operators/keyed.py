"""Deduplication and join helpers that tolerate heavily skewed keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode, expr, lit, pmod

from keelbook.functions.text import quote_identifier

MAX_BROADCAST_VALUES = 1_000_000
_NUM_SALT_BUCKETS = 16


def _normalize_keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def drop_nulls(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of the given columns."""
    return rows.filter(
        " AND ".join(f"{quote_identifier(name)} IS NOT NULL" for name in columns)
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def first_per_key(
    rows: DataFrame, keys: str | Sequence[str], order: str = "row_no"
) -> DataFrame:
    """Return the row with the lowest value of the unique column `order` for each non-null key."""
    return _pick_per_key(rows, _normalize_keys(keys), "min_by", order)


def last_per_key(
    rows: DataFrame, keys: str | Sequence[str], order: str = "row_no"
) -> DataFrame:
    """Return the row with the highest value of the unique column `order` for each non-null key."""
    return _pick_per_key(rows, _normalize_keys(keys), "max_by", order)


def _pick_per_key(
    rows: DataFrame, keys: list[str], agg_func: str, order: str
) -> DataFrame:
    """Deduplicate by key using aggregates, which, unlike a window, reduce a hot key before the shuffle.

    Each column has its own aggregate, so that Spark can prune unused columns from the scan.
    """
    value_cols = [quote_identifier(name) for name in rows.columns if name not in keys]
    aggregates = [
        expr(f"{agg_func}({name}, {quote_identifier(order)}) AS {name}")
        for name in value_cols
    ]
    return drop_nulls(rows, *keys).groupBy(*keys).agg(*aggregates)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
    *,
    where: Column | None = None,
) -> DataFrame:
    """Join possibly skewed `rows` to a `lookup` table with one row, or a small bounded number, per key.

    Spark broadcasts the lookup table if it is small enough. Otherwise adaptive execution splits
    a hot key across tasks, but only if both sides read directly from a shuffle, and a table that
    was just aggregated by the key would reuse its existing partitioning. Null-safe equality
    requires different partitioning from the plain key, which forces a shuffle on both sides.
    Null keys still never match.
    """
    keys = _normalize_keys(keys)
    aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [
        expr(f"{quote_identifier(key)} <=> {quote_identifier(alias)}")
        for key, alias in aliases.items()
    ]
    if where is not None:
        conditions.append(where)
    aliased_lookup = drop_nulls(lookup, *keys).withColumnsRenamed(aliases)
    return rows.join(aliased_lookup, conditions, how).drop(*aliases.values())


def lookup_join_checkpointed(
    rows: DataFrame, lookup: DataFrame, keys: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Run `lookup_join` against a checkpointed table of fixed-width columns.

    Spark has no accurate size statistics for a checkpoint, and would shuffle `rows` before finding
    that the table is small. The table is therefore counted first: up to `MAX_BROADCAST_VALUES`
    values it is broadcast, and above that a sort-merge join is used, with hot keys split.
    """
    can_broadcast = lookup.count() * len(lookup.columns) <= MAX_BROADCAST_VALUES
    return lookup_join(
        rows, broadcast(lookup) if can_broadcast else lookup.hint("merge"), keys, how
    )


def salted_semi_join(
    rows: DataFrame, filter_keys: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Semi-join to a small set of distinct `filter_keys`, salting to spread each key across tasks.

    Spark detects skew only by compressed size, so it can miss a hot key whose rows compress well.
    """
    salted_rows = rows.withColumn(
        "_salt", pmod(F.hash(salt_by), lit(_NUM_SALT_BUCKETS))
    )
    salted_keys = filter_keys.select(
        key, explode(lit(list(range(_NUM_SALT_BUCKETS)))).alias("_salt")
    )
    return lookup_join(salted_rows, salted_keys, [key, "_salt"], "left_semi").drop(
        "_salt"
    )


def semi_join(
    rows: DataFrame, other: DataFrame, keys: str | Sequence[str]
) -> DataFrame:
    """Return rows whose key occurs in `other`. Both sides may have duplicate keys."""
    return lookup_join(
        rows, other.select(*_normalize_keys(keys)).distinct(), keys, "left_semi"
    )


def anti_join(
    rows: DataFrame, other: DataFrame, keys: str | Sequence[str]
) -> DataFrame:
    """Return rows whose key is null or does not occur in `other`. Both sides may have duplicate keys."""
    return lookup_join(
        rows, other.select(*_normalize_keys(keys)).distinct(), keys, "left_anti"
    )
