"""Parse fixture terms from broker messages and reconcile them with voyages and invoices."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    flatten,
    lit,
    lower,
    nullif,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    regexp_substr,
    size,
    split,
    struct,
    transform,
    upper,
    when,
)

from keelbook.functions.dates import iso_date
from keelbook.functions.mapping import evaluate_once
from keelbook.functions.numbers import parse_number
from keelbook.functions.text import is_missing, trim_to_null
from keelbook.functions.vessel_names import canonical_vessel_name
from keelbook.operators.keyed import first_per_key, last_per_key, lookup_join
from keelbook.settings import FleetNaming


class MessageFormat(NamedTuple):
    """A message format: the `cue` regex that identifies it, and a regex with one capture group per term."""

    kind: str
    cue: str
    terms: dict[str, str]


_AMOUNT_PATTERN = r"([0-9][0-9,]*+(?:\.[0-9]++)?)"
_DATE_PATTERN = r"([0-9]{4}-[0-9]{2}-[0-9]{2})"
_WS_POINTS_PATTERN = rf"\bws?\h*+{_AMOUNT_PATTERN}"
_REFERENCE_PATTERN = r"\bref\b[:.\h]*+([a-z]*+[0-9][a-z0-9]*+)"
_VOYAGE_ID_PATTERN = r"\b(v[0-9]{6,}+)\b"
_FIXED_PATTERN = "fixed (?:to|with)"


def _field_pattern(label: str, value_pattern: str = r"(\V++)") -> str:
    return rf"^\h*+(?:{label})\h*+:\h*+{value_pattern}"


# Ordered from most to least binding. The first format whose cue matches a passage is used.
MESSAGE_FORMATS = (
    MessageFormat(
        "recap",
        cue=r"^\h*+recap\b",
        terms={
            "voyage_ref": r"^\h*+recap\h*+\(\h*+([a-z]*+[0-9][a-z0-9]*+)",
            "vessel": _field_pattern("vessel"),
            "charterer": _field_pattern("account|charterers?"),
            "tonnes": _field_pattern("cargo", _AMOUNT_PATTERN),
            "cargo_grade": _field_pattern("cargo", r"[0-9,.]*+\h*+mt\h++(\V++)"),
            "load_port": _field_pattern("load"),
            "discharge_port": _field_pattern("disch|discharge"),
            "load_date": _field_pattern("laycan", _DATE_PATTERN),
            "ws_points": _field_pattern("rate", _WS_POINTS_PATTERN),
        },
    ),
    MessageFormat(
        "fixed",
        cue=rf"\b{_FIXED_PATTERN}\h",
        terms={
            "voyage_ref": _REFERENCE_PATTERN,
            "vessel": rf"^(\V*?)\h{_FIXED_PATTERN}\h",
            "charterer": rf"\b{_FIXED_PATTERN}\h(\V*?),\h*+[0-9][0-9,.]*+\h*+mt\b",
            "tonnes": rf",\h++{_AMOUNT_PATTERN}\h*+mt\b",
            "cargo_grade": r"[0-9]\h*+mt\h([^,\v]*+),",
            "load_port": r"[0-9]\h*+mt\h[^,\v]*+,(\V*?)\h/\h",
            "discharge_port": r"\h/\h(\V*?),\h*+laycan\b",
            "load_date": rf"\blaycan\h++{_DATE_PATTERN}",
            "ws_points": _WS_POINTS_PATTERN,
        },
    ),
    MessageFormat(
        "on_subs",
        cue=r"\bon subs\h",
        terms={
            "voyage_ref": _REFERENCE_PATTERN,
            "charterer": r"^(\V*?)\hon subs\h",
            "vessel": r"\bon subs\h(\V*?)\h[0-9][0-9,.]*+\h*+kt\b",
            "kilotonnes": rf"\h{_AMOUNT_PATTERN}\h*+kt\b",
            "load_port": r"[0-9]\h*+kt\h([^-\v]*+)-",
            "discharge_port": r"[0-9]\h*+kt\h[^-\v]*+-(\V*?)\hoff\h",
            "load_date": rf"\hoff\h++{_DATE_PATTERN}",
            "ws_points": _WS_POINTS_PATTERN,
        },
    ),
    MessageFormat(
        "counter",
        cue=r"\bcounter at\h",
        terms={
            "voyage_ref": _REFERENCE_PATTERN,
            "vessel": r"[0-9]\hfor\h(\V*?)\hex\h",
            "load_port": r"\hex\h(\V*?)\.(?:\h++ref\b|\h*+$)",
            "bid_ws_points": rf"\bcounter at\h++{_WS_POINTS_PATTERN}",
            "ask_ws_points": rf"\bowners hold\h++(?:ws?\h*+)?{_AMOUNT_PATTERN}",
        },
    ),
    MessageFormat(
        "market_talk",
        cue=r"\hquoted from\h",
        terms={
            "vessel": r";\h([^;\v]*?)\hwould suit\b",
            "tonnes": rf"\h{_AMOUNT_PATTERN}\h++tons\b",
            "cargo_grade": r"\htons of\h(\V*?)\hquoted from\h",
            "load_port": r"\hquoted from\h(\V*?)\haround\h",
            "load_date": rf"\haround\h++{_DATE_PATTERN}",
        },
    ),
)

# Broker placeholders for terms not yet agreed: to be named, advised or confirmed.
PLACEHOLDER_TERMS = ("TBN", "TBA", "TBC")

UNRECOGNISED = "unrecognised"

_REGEX_FLAGS = "(?im)"
_NAME_TERMS = ("vessel", "charterer", "cargo_grade", "load_port", "discharge_port")
_RATE_TERMS = ("ws_points", "bid_ws_points", "ask_ws_points")


def _split_passages(text_col: str) -> Column:
    """Split a text column into passages that each contain one cue match.

    A passage starts at the line of its cue and includes subsequent lines without one. Within a
    line, the next passage starts after a sentence ending in a digit, unless what follows is just
    a reference. If there is no such boundary, it starts at its cue.
    """
    cue_pattern = "|".join(fmt.cue for fmt in MESSAGE_FORMATS)
    sentence_end = r"(?<=[0-9][.;])\h++(?!(?:our\h++)?ref\b)"
    passage_start = rf"(?:\R|{sentence_end})(?=(?:(?!{sentence_end}|{cue_pattern})\V)*+(?:{cue_pattern}))"
    parts = split(coalesce(text_col, lit("")), _REGEX_FLAGS + passage_start)
    passage_pattern = lit(
        rf"{_REGEX_FLAGS}(?s)\G.*?(?:{cue_pattern}).*?(?={cue_pattern}|\z)"
    )
    return flatten(
        transform(parts, lambda part: regexp_extract_all(part, passage_pattern, 0))
    )


def _classify_passage() -> Column:
    matches = [
        when(col("passage").rlike(_REGEX_FLAGS + fmt.cue), fmt.kind)
        for fmt in MESSAGE_FORMATS
    ]
    return coalesce(*matches, lit(UNRECOGNISED))


def _extract_term(term: str) -> Column:
    """Extract a term's text using the regex for the passage's message format."""
    extract_exprs = [
        when(
            col("kind") == kind,
            regexp_extract("passage", _REGEX_FLAGS + patterns[term], 1),
        )
        for kind, _, patterns in MESSAGE_FORMATS
        if term in patterns
    ]
    return coalesce(*extract_exprs)


def _confirmed_name_or_null(column: str) -> Column:
    return when(
        ~is_missing(column) & ~upper(trim_to_null(column)).isin(*PLACEHOLDER_TERMS),
        trim_to_null(column),
    )


def extract_terms(messages: DataFrame, fleet: FleetNaming) -> DataFrame:
    """Parse each message into one row of terms per fixture, numbered by `fixture_no`.

    Falls back to the subject if the body has no fixture. A voyage id in the subject fills in the
    first fixture's missing reference. A message in no known format yields one `unrecognised` row.
    A counter-offer has a bid and an ask but no agreed `ws_points`.
    """
    term_names = dict.fromkeys(term for fmt in MESSAGE_FORMATS for term in fmt.terms)
    passages = when(size("in_body") > 0, col("in_body")).otherwise(
        _split_passages("subject")
    )
    subject_voyage_ref = when(
        col("fixture_no") == 1,
        regexp_substr("subject", lit(_REGEX_FLAGS + _VOYAGE_ID_PATTERN)),
    )
    parsed = (
        messages.withColumn("in_body", evaluate_once(_split_passages("body")))
        .select(
            "byte_offset",
            "message_id",
            "subject",
            posexplode_outer(passages).alias("place", "passage"),
        )
        .withColumn("fixture_no", coalesce("place", lit(0)) + 1)
        .withColumn("kind", evaluate_once(_classify_passage()))
        .withColumns({term: _extract_term(term) for term in term_names})
        .withColumns({name: _confirmed_name_or_null(name) for name in _NAME_TERMS})
    )
    return parsed.select(
        "byte_offset",
        "message_id",
        "fixture_no",
        "kind",
        upper(coalesce(trim_to_null("voyage_ref"), subject_voyage_ref)).alias(
            "voyage_ref"
        ),
        canonical_vessel_name("vessel", fleet).alias("vessel"),
        "charterer",
        "cargo_grade",
        coalesce(parse_number("tonnes"), parse_number("kilotonnes") * 1000).alias(
            "qty_mt"
        ),
        "load_port",
        "discharge_port",
        iso_date("load_date").alias("load_date"),
        *[parse_number(rate_col).alias(rate_col) for rate_col in _RATE_TERMS],
    )


def check_terms(
    terms: DataFrame, voyages: DataFrame, invoices: DataFrame, quantity_tolerance: float
) -> DataFrame:
    """Reconcile parsed terms with the referenced voyage and its last invoice.

    Adds `differences`, the terms that are non-null on both sides and do not match, and `outcome`:
    `agrees`, `differs`, `unknown_voyage`, `no_reference` or `unrecognised`. Names are compared
    case-insensitively. A date matches if it is within the laycan or equals the actual load date.
    """
    charters = voyages.selectExpr(
        "voyage_id",
        "row_no",
        "vessel_name AS vessel",
        "charterer",
        "cargo_grade",
        "cargo_qty_mt AS qty_mt",
        "load_port",
        "discharge_port",
        "laycan_start",
        "laycan_end",
        "actual_load_date",
    )
    rates = invoices.selectExpr("voyage_id", "row_no", "worldscale_points AS ws_points")
    booked_terms = (
        first_per_key(charters, "voyage_id")
        .join(last_per_key(rates, "voyage_id"), "voyage_id", "left")
        .drop("row_no")
        .select(col("voyage_id").alias("voyage_ref"), struct("*").alias("booked"))
    )
    booked_qty = col("booked.qty_mt")
    in_laycan = col("load_date").between(
        col("booked.laycan_start"), col("booked.laycan_end")
    )
    mismatches = {
        **{name: lower(name) != lower(f"booked.{name}") for name in _NAME_TERMS},
        "qty_mt": F.abs(col("qty_mt") - booked_qty)
        > F.abs(booked_qty) * quantity_tolerance,
        "load_date": ~in_laycan & (col("load_date") != col("booked.actual_load_date")),
        "ws_points": col("ws_points") != col("booked.ws_points"),
    }
    differences = concat_ws(
        ",", *[when(condition, name) for name, condition in mismatches.items()]
    )
    outcome = (
        when(col("kind") == UNRECOGNISED, UNRECOGNISED)
        .when(col("voyage_ref").isNull(), "no_reference")
        .when(col("booked").isNull(), "unknown_voyage")
        .when(col("differences").isNull(), "agrees")
        .otherwise("differs")
    )
    return (
        lookup_join(terms, booked_terms, "voyage_ref")
        .withColumn("differences", nullif(differences, lit("")))
        .select(*terms.columns, outcome.alias("outcome"), "differences")
    )
