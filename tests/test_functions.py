"""Tests for parsing manually entered values. The malformed inputs are synthetic."""

import math
import random
import re
from datetime import date, datetime

from keelbook.functions import dates, numbers, text
from keelbook.functions.vessel_names import canonical_vessel_name
from keelbook.settings import FleetNaming


def evaluate(spark, expression, cases, data_type="string"):
    df = spark.createDataFrame(list(enumerate(cases)), f"n int, value {data_type}")
    return dict(
        zip(cases, (row[1] for row in sorted(df.select("n", expression).collect())))
    )


def test_trim_to_null_strips_only_unicode_whitespace(spark):
    cases = {
        **{f"{space}a b{space}": "a b" for space in text.WHITESPACE},
        **{f"é{space}": "é" for space in text.WHITESPACE},
        **{value: value for value in ("à", "~x", "\N{ZERO WIDTH SPACE}a", "\x01", "v")},
        **dict.fromkeys([None, "", text.WHITESPACE]),
    }
    assert evaluate(spark, text.trim_to_null("value"), cases) == cases


def test_is_missing_detects_null_markers(spark):
    cases = {
        **dict.fromkeys([None, "", " \t", "NA", " n/a ", "NULL", "None\n"], True),
        **dict.fromkeys(["-", "0", "nan", "TBC", "none left", "n a"], False),
    }
    assert evaluate(spark, text.is_missing("value"), cases) == cases


def test_is_flagged_accepts_only_uppercase_y(spark):
    cases = {"Y": True, "y": False, "Yes": False, None: False}
    assert evaluate(spark, text.is_flagged("value"), cases) == cases


def test_parse_number_handles_valid_and_malformed_input(spark):
    malformed = [
        "$5",
        "(5)",
        "TBC",
        "nan",
        "inf",
        "1_000",
        "12d",
        "0x1p3",
        "1e999",
        ".",
        "1 0",
    ]
    cases = {
        "1,234.50": 1234.5,
        "1,5": 15.0,
        ", 7\xa0": 7.0,
        "-1E+3": -1000.0,
        "5.": 5.0,
        "+.5": 0.5,
        "1.7e308": 1.7e308,
        "007": 7.0,
        **dict.fromkeys(
            ["1d2", "1.2.3", "1-2", "1e1.5", "1\N{ARABIC-INDIC DIGIT THREE}1"]
        ),
        **dict.fromkeys([None, "", "\N{ARABIC-INDIC DIGIT THREE}", *malformed]),
    }
    assert evaluate(spark, numbers.parse_number("value"), cases) == cases


def test_fast_paths_match_python_reference_on_random_strings(spark):
    rng = random.Random(5)
    alphabet = "0112399..,,eE+-dxf_ \t\xa0é~"
    texts = {"".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(20_000)}

    def reference_parse(value):
        cleaned = value.replace(",", "").strip()
        match = re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", cleaned)
        return float(cleaned) if match and math.isfinite(float(cleaned)) else None

    assert evaluate(spark, numbers.parse_number("value"), texts) == {
        t: reference_parse(t) for t in texts
    }
    assert evaluate(spark, text.trim_to_null("value"), texts) == {
        t: t.strip() or None for t in texts
    }


def test_nan_and_infinity_are_null(spark):
    cases = {
        -2.5: -2.5,
        **dict.fromkeys([None, float("nan"), float("inf"), float("-inf")]),
    }
    assert evaluate(spark, numbers.finite_or_null("value"), cases, "double") == cases


def test_event_parsing_keeps_date_on_invalid_time_and_ignores_timezone(spark):
    day = date(2023, 3, 12)
    cases = {
        " 2023-03-12 ": (day, datetime(2023, 3, 12)),
        "2023-03-12 02:30": (day, datetime(2023, 3, 12, 2, 30)),
        "2023-03-12T23:59:07.9+04:00": (day, datetime(2023, 3, 12, 23, 59, 7)),
        "2023-03-12T08:00Z": (day, datetime(2023, 3, 12, 8)),
        "2023-03-12 24:30": (day, None),
        "2023-03-12 10:00:6": (day, None),
        "2023-03-12 noon": (day, None),
        **dict.fromkeys(
            [None, "TBA", "12/03/2023 08:00", "2023-02-30", "2023-3-12"], (None, None)
        ),
    }
    parsed_dates = evaluate(spark, dates.event_date("value"), cases)
    parsed_times = evaluate(spark, dates.parse_event_time("value"), cases)
    assert {case: (parsed_dates[case], parsed_times[case]) for case in cases} == cases


def test_normalises_vessel_names(spark):
    cases = {
        **dict.fromkeys(["T.Apex", "APX", "TARN_APEX", "TNAPEX", "apex"], "Tarn Apex"),
        **dict.fromkeys(["t - star", "S T R"], "Tarn Star"),
        "TarnBlueStar": "Tarn Blue Star",
        "T.BlueStar": "Tarn Bluestar",
        "TARN CÔTE D'OR": "Tarn Côte D'or",
        "Merdian": "Tarn Meridian",
        "Tarn Merdian": "Tarn Merdian",
        "str": "Tarn Str",
        "Tarn": "Tarn Tarn",
        "Tarn_": "Tarn",
        "Tarnished": "Tarn Ished",
        "Tn. Star": "Tarn . Star",
        "N/A": "Tarn N/a",
        None: None,
    }
    assert (
        evaluate(spark, canonical_vessel_name("value", FleetNaming()), cases) == cases
    )


def test_normalises_vessel_names_with_custom_prefix_and_aliases(spark):
    naming = FleetNaming(
        prefix="Sea", initials=("S",), abbreviations=(), aliases={"OT": "Otter"}
    )
    cases = {
        "OT": "Sea Otter",
        "s.lion": "Sea Lion",
        "SEA_COW": "Sea Cow",
        "APX": "Sea Apx",
    }
    assert evaluate(spark, canonical_vessel_name("value", naming), cases) == cases
