"""Tests for extracting charter fixture terms from synthetic free-text broker messages."""

import json
from datetime import date

from keelbook.plans.brokers import extract_fixture_terms
from tests import worked_example
from tests.support import collect_tuples, write_sources

BODIES = [
    "Recap (V000001)\nVessel: APX\nAccount: ACME\nCargo: 100500 MT Light\nLoad: Alpha\n"
    "Disch: Beta\nRate: WS150",
    "x" * 30_000
    + "\nt - apex fixed to Oil, Ltd, 98,550 mt Light, Alpha, Outer / Beta, "
    "laycan 2023-01-18, WS 147.5. Our ref v000001.",
    "Acme on subs TBN 99kt Alpha-Cap d'Or off 2023-01-18 at w144, ref:tba",
    "Charterers counter at ws 94, owners hold 101.5 for TarnApex ex Alpha. Ref V999999, "
    "terms as per V000001.",
    "Hearing about 147,000 tons of Heavy quoted from Alpha around 2023-01-18; T. Star would suit.",
    "Lunch on Friday?",
    None,
]


def run_extraction(spark, folder, messages):
    envelope = {"message_id": "M", "received_at": None, "from": None}
    lines = [
        {
            "byte_offset": n,
            "raw_line": json.dumps({**envelope, "subject": subject, "body": body}),
        }
        for n, (subject, body) in enumerate(messages)
    ]
    source = write_sources(folder, {**worked_example.tables(), "broker_lines": lines})
    return extract_fixture_terms(spark, source)


def test_extracts_all_fixtures_from_subject_and_body(spark, tmp_path):
    template = (
        "APX fixed with Acme, 100,000 mt Light, Alpha / Beta, laycan 2023-01-20, WS {}."
    )
    matching, mismatched = (
        f"{template.format(points)} Our ref V000001." for points in (150, 99)
    )
    messages = [
        (None, f"{matching}\nalso\n{mismatched}"),
        (None, f"{matching} {mismatched}"),
        ("RE: v000001", template.format(150)),
        (matching, "see subject"),
        (None, matching.removeprefix("APX ")),
        (None, f"{BODIES[0]}\n{BODIES[0].replace('WS150', 'WS99')}"),
        (None, f"{matching[:-1]} and {mismatched}"),
    ]
    terms_df = run_extraction(spark, tmp_path, messages)
    assert collect_tuples(
        terms_df.where("outcome = 'agrees'"), "line_no", "fixture_no"
    ) == [(line_no, 1) for line_no in range(1, 8)]
    assert collect_tuples(
        terms_df.where("outcome != 'agrees'"), "line_no", "fixture_no", "differences"
    ) == [(line_no, 2, "ws_points") for line_no in (1, 2, 6, 7)]


def test_extracts_terms_from_each_message_format(spark, tmp_path):
    extracted_df = run_extraction(spark, tmp_path, [(None, body) for body in BODIES])
    assert collect_tuples(
        extracted_df.where("outcome = 'unrecognised'"), "line_no"
    ) == [(6,), (7,)]
    terms_df = extracted_df.where("outcome != 'unrecognised'")
    assert collect_tuples(
        terms_df, "line_no", "vessel", "charterer", "load_port", "discharge_port"
    ) == [
        (1, "Tarn Apex", "ACME", "Alpha", "Beta"),
        (2, "Tarn Apex", "Oil, Ltd", "Alpha, Outer", "Beta"),
        (3, None, "Acme", "Alpha", "Cap d'Or"),
        (4, "Tarn Apex", None, "Alpha", None),
        (5, "Tarn Star", None, "Alpha", None),
    ]
    laycan = date(2023, 1, 18)
    cargo_columns = ("line_no", "cargo_grade", "qty_mt", "load_date")
    assert collect_tuples(
        terms_df, *cargo_columns, "ws_points", "bid_ws_points", "ask_ws_points"
    ) == [
        (1, "Light", 100_500, None, 150, None, None),
        (2, "Light", 98_550, laycan, 147.5, None, None),
        (3, None, 99_000, laycan, 144, None, None),
        (4, None, None, None, None, 94, 101.5),
        (5, "Heavy", 147_000, laycan, None, None, None),
    ]
    assert collect_tuples(
        terms_df, "line_no", "kind", "voyage_ref", "outcome", "differences"
    ) == [
        (1, "recap", "V000001", "agrees", None),
        (2, "fixed", "V000001", "differs", "charterer,load_port,ws_points"),
        (3, "on_subs", None, "no_reference", None),
        (4, "counter", "V999999", "unknown_voyage", None),
        (5, "market_talk", None, "no_reference", None),
    ]


def test_terms_extracted_from_sample_log_match_voyage_records(spark, sample):
    terms_pdf = extract_fixture_terms(spark, sample).toPandas()
    assert (
        len(terms_pdf)
        > 0.95 * spark.read.parquet(f"{sample}/broker_lines.parquet").count()
    )
    confirmed_pdf = terms_pdf[
        terms_pdf.kind.isin(["recap", "fixed"])
        & terms_pdf.outcome.isin(["agrees", "differs"])
    ]
    for term in (
        "vessel",
        "charterer",
        "cargo_grade",
        "qty_mt",
        "load_port",
        "ws_points",
    ):
        is_match = confirmed_pdf[term].notna() & ~confirmed_pdf.differences.fillna(
            ""
        ).str.contains(term)
        assert is_match.mean() > 0.9, term
