"""Normalisation of manually entered vessel names."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    substr,
    substring,
    transform,
    upper,
    when,
)

from keelbook.functions.mapping import translate
from keelbook.settings import FleetNaming


def _prefix_pattern(prefixes: Sequence[str], separator: str = "") -> str:
    """Build a regex matching any of the prefixes when at least one character follows."""
    alternatives = (
        "|".join(map(re.escape, sorted(prefixes, key=len, reverse=True))) or "(?!)"
    )
    return rf"(?isU)^(?:{alternatives}){separator}(?=.)"


def _capitalise(word: Column) -> Column:
    return concat(upper(substring(word, 1, 1)), lower(substr(word, lit(2))))


def canonical_vessel_name(name: str, fleet: FleetNaming) -> Column:
    """Normalise a trimmed vessel name to the fleet prefix plus capitalised words, preserving nulls.

    `T.Apex`, `APX`, `TARN_APEX`, `TNAPEX` and `apex` all become `Tarn Apex`. CamelCase words
    are split only after the full prefix, as in `TarnBlueStar`.
    """
    raw_name = col(name)
    initial_re = _prefix_pattern(fleet.initials, separator=r"[-.\s]+")
    prefix_re = _prefix_pattern([fleet.prefix])
    after_prefix = regexp_replace(raw_name, prefix_re, "")
    base_name = coalesce(
        translate(regexp_replace(raw_name, r"(?U)\s+", ""), fleet.aliases),
        when(raw_name.rlike(initial_re), regexp_replace(raw_name, initial_re, ""))
        .when(
            raw_name.rlike(prefix_re),
            regexp_replace(after_prefix, "(?<=[a-z])(?=[A-Z])", " "),
        )
        .otherwise(regexp_replace(raw_name, _prefix_pattern(fleet.abbreviations), "")),
    )
    words = transform(
        regexp_extract_all(base_name, lit(r"(?U)[^\s_]+"), 0), _capitalise
    )
    return when(raw_name.isNotNull(), concat_ws(" ", lit(fleet.prefix), words))
