"""Static lookup tables and row sets built as column expressions to avoid joins."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    create_map,
    explode,
    inline,
    lit,
    struct,
    try_element_at,
)


def translate(key: Column, mapping: Mapping[str, object]) -> Column:
    """Look up `key` in `mapping`, returning null if it is not found."""
    if not mapping:
        return lit(None)
    entries = [lit(part) for entry in mapping.items() for part in entry]
    return try_element_at(create_map(*entries), key)


def make_struct(**fields: object) -> Column:
    """Build a struct from the given fields, wrapping non-column values as literals."""
    return struct(*[lit(value).alias(name) for name, value in fields.items()])


def explode_records(records: Iterable[Column]) -> Column:
    """Explode structs into one row each, with their fields as columns."""
    return inline(array(*records))


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so downstream filters do not re-evaluate it."""
    return explode(array(expr))
