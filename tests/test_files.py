"""Tests for reading and writing files. The corrupt files and messages are synthetic."""

import csv
import io
import random
from datetime import date

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from keelbook import schemas
from keelbook.plans import inbox
from keelbook.sources import text_files, workbooks
from keelbook.sources.catalog import Sources
from keelbook.sources.sinks import read_csv, write_csv
from tests.file_builders import (
    RawCell,
    csv_bytes,
    make_delivery,
    tracker_bytes,
    workbook_bytes,
)
from tests.support import (
    assert_rows_equal,
    collect_dicts,
    read_sources,
    collect_tuples,
    make_typed_df,
    write_sources,
)


def published(spark, folder, table=""):
    return spark.read.parquet(f"{folder}/release-*/{table}")


def test_csv_round_trip_preserves_values(spark, tmp_path):
    values = [
        None,
        "",
        " a ",
        "a,b",
        '"',
        '""',
        "a\nb",
        "a\r\nb",
        "\r",
        '\\"',
        "a\\",
        "#",
        "泊⚓",
    ]
    rows = [
        (value, n, float("-inf"), date(1, 1, 1), value)
        for n, value in enumerate(values)
    ]
    schema = "a string, n int, x double, day date, z string"
    path = str(tmp_path / "csv")
    write_csv(spark.createDataFrame(rows, schema), path)
    assert_rows_equal(read_csv(spark, path, schema), rows)


@pytest.mark.parametrize(
    "name", ['Tarn "A", 5" draught', "Tarn\nApex"], ids=["split", "multiline"]
)
def test_export_maps_columns_by_header_and_numbers_rows_in_order(
    spark, tmp_path, configure, many_slices, name
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "900",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    vessels = [
        {"vessel_name": name, "build_year": n, "imo_number": f"{n:07d}"}
        for n in range(200)
    ]
    (tmp_path / "vessels.csv").write_bytes(
        csv_bytes(["unknown", *sorted(schemas.VESSELS.columns)], vessels)
    )
    vessels_df = Sources(spark, str(tmp_path))[schemas.VESSELS]
    expected = [
        (n + 1, f"{n:07d}", name, None, None, n, None, None) for n in range(200)
    ]
    assert collect_tuples(vessels_df) == expected
    assert vessels_df.select(spark_partition_id()).distinct().count() > 1


def test_multipart_export_numbers_rows_across_files_and_keeps_rejects(spark, tmp_path):
    folder = tmp_path / "100% odd name" / "vessels.csv"
    folder.mkdir(parents=True)
    header = ",".join(
        name.upper() for name in schemas.VESSELS.columns if name != "row_no"
    )
    (folder / "a.csv").write_text(f"{header}\n1,,,,,,\n\nshort\n")
    (folder / "b.csv").write_text(f"{header}, imo_number\nx,,,,,,,3")
    sources = Sources(spark, str(folder.parent))
    assert collect_tuples(sources[schemas.VESSELS], "row_no", "imo_number") == [
        (1, "1"),
        (3, "3"),
    ]
    assert collect_tuples(sources.rejected["vessels"]) == [(2, ["short"])]


def test_each_csv_delivery_is_parsed_with_its_own_header(spark, tmp_path):
    files = {
        "d01_bills.csv": (
            "\N{BOM}currency,voyage_id,port_type,port_call_id,towage,extra,agent_note,call_date\r\n"
            'EUR,V1,load,P1,"1,200.5",x,"said ""wait"",\r\nC:\\",2023-02-30\r\n'
            "\r\n"
            "EUR,V1,load\r\n"
            "EUR, ,load,P3,1,x,,\r\n"
            "usd,V2,Load, P4 ,TBC,x,, 2023-02-28\r\n"
            "EUR,V1,load,P5,1,x,,,one too many"
        ).encode(),
        "d02_bills.csv": b"port_call_id,voyage_id,port_type,currency\nP1,V1,load,SGD\n",
        "d03_bills.csv": b"port_call_id,voyage_id,port_type,currency\n",
        "d04_bills.csv": b"port_call_id,voyage_id,port_type,currency\nP\xff,V1,load,SGD\n",
        "d05_bills.csv": b"",
        "copy_of_bills.csv": b"port_call_id,voyage_id,port_type,currency\nP1,V1,load,SGD\n",
        "notes.txt": b"not a delivery",
    }
    (tmp_path / "inbox").mkdir()
    for name, content in files.items():
        (tmp_path / "inbox" / name).write_bytes(content)
    bills_df = inbox.scan_csv_extracts(spark, str(tmp_path), str(tmp_path))
    columns = (
        "file_no",
        "record_no",
        "port_call_id",
        "towage",
        "call_date",
        "agent_note",
    )
    assert collect_tuples(bills_df, *columns) == [
        (1, 1, "P1", 1200.5, None, 'said "wait",\r\nC:\\'),
        (1, 4, "P4", None, date(2023, 2, 28), None),
        (2, 1, "P1", None, None, None),
    ]
    rejected_df = published(spark, tmp_path / "rejected_records")
    assert collect_tuples(rejected_df, "file_no", "record_no", "problem") == [
        (None, None, "no_number_of_its_own"),
        (1, 2, "wrong_field_count"),
        (1, 3, "blank_required_field"),
        (1, 5, "wrong_field_count"),
        (4, None, "undecodable_file"),
        (5, None, "empty_file"),
    ]


@pytest.mark.parametrize("piece_chars", [1, 8, 1000])
def test_csv_chunking_preserves_records(spark, piece_chars):
    rng = random.Random(4)
    tokens = ['"', '"', ",", "\n", "\r\n", "\r", "a", " ", "\\"]
    texts = ["".join(rng.choices(tokens, k=25)) for _ in range(5_000)]
    files_df = spark.createDataFrame(
        enumerate(map(str.encode, texts)), "file_key long, file_bytes binary"
    )
    assert collect_tuples(
        text_files.parse_csv_records(
            text_files.split_into_chunks(files_df, piece_chars)
        )
    ) == [
        (file_key, record_no, fields)
        for file_key, text in enumerate(texts)
        for record_no, fields in enumerate(
            filter(None, csv.reader(io.StringIO(text, newline="")))
        )
    ]


def test_edge_case_bills_round_trip_through_csv(spark, awkward, tmp_path):
    bills = read_sources(awkward)["port_costs"]
    content = csv_bytes(sorted(schemas.PORT_COSTS.columns), bills)
    source = write_sources(
        tmp_path, {"inbox_files": [make_delivery(1, ".csv", content)]}
    )
    required_columns = ["port_call_id", "voyage_id", "port_type", "currency"]
    expected_df = make_typed_df(spark, schemas.PORT_COSTS, bills).dropna(
        subset=required_columns
    )
    assert_rows_equal(
        inbox.scan_csv_extracts(spark, source).select(*expected_df.columns),
        collect_dicts(expected_df),
    )


def test_parses_all_workbook_cell_types(spark, tmp_path):
    text_runs = (
        "<r><t>Côte </t></r><r><rPr><b/></rPr><t>d'Or</t></r><rPh><t>guide</t></rPh>"
    )
    cells = [
        " shared\xa0",
        None,
        RawCell(f't="inlineStr"><is>{text_runs}</is>'),
        RawCell("><f>1+1</f><v>2.50</v>"),
        RawCell('t="e"><f>#REF!*1</f><v>#REF!</v>'),
        RawCell('t="b"><v>1</v>'),
        "a_x000D_b",
        RawCell('t="str"><f>A1</f>'),
        " ",
    ]
    content = workbook_bytes(
        {"Any": {2: cells, 3: [" ", None], 7: [None, 5]}, "Empty": {}}
    )
    files = [
        make_delivery(1, ".xlsx", content),
        make_delivery(2, ".xlsx", content[:-40]),
    ]
    source = write_sources(tmp_path, {"inbox_files": files})
    assert collect_tuples(inbox.scan_workbook_rows(spark, source, source)) == [
        (1, "Any", 2, ["shared", None, "Côte d'Or", "2.50", "#REF!", "TRUE", "a\rb"]),
        (1, "Any", 7, [None, "5"]),
    ]
    assert collect_tuples(
        published(spark, tmp_path / "unreadable_workbooks"), "file_no"
    ) == [(2,)]


def test_empty_unnumbered_and_colliding_workbooks_are_reported_by_name(spark, tmp_path):
    names = [
        "2024-03-01_a.xlsx",
        "2024-04-01_a.xlsx",
        "7_a.xlsx",
        "7_b.xlsx",
        "copy.xlsx",
    ]
    (tmp_path / "inbox").mkdir()
    for name in names:
        (tmp_path / "inbox" / name).write_bytes(workbook_bytes({"Any": {1: [name]}}))
    (tmp_path / "inbox" / "8_empty.xlsx").touch()
    rows_df = inbox.scan_workbook_rows(spark, str(tmp_path), str(tmp_path))
    assert collect_tuples(rows_df, "file_no", "cells") == [
        (20240301, names[:1]),
        (20240401, names[1:2]),
    ]
    unreadable_df = published(spark, tmp_path / "unreadable_workbooks")
    assert collect_tuples(unreadable_df, "file_no", "file_name") == [
        *[(None, name) for name in names[2:]],
        (8, "8_empty.xlsx"),
    ]


def test_corrupt_sheet_discards_whole_workbook_across_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(workbooks, "_BYTES_PER_SHARE", 500)
    valid = {"A": {1: ["a"]}, "B": {1: ["b"]}, "C": {1: ["c"]}}
    corrupt = {**valid, "C": {1: [RawCell('t="s"><v>99</v>')]}}
    files = [
        make_delivery(n, ".xlsx", workbook_bytes(sheets))
        for n, sheets in enumerate([valid, corrupt])
    ]
    rows_df = inbox.scan_workbook_rows(
        spark, write_sources(tmp_path, {"inbox_files": files})
    )
    assert collect_tuples(rows_df, "file_no", "sheet") == [(0, "A"), (0, "B"), (0, "C")]


def test_detects_header_row_by_marker_columns(spark, tmp_path):
    claims = {
        1: ["Voy Ref", "is the key"],
        3: ["Status", " VOY REF ", None, "Claimed (USD)", "status"],
        4: ["old", "V1", "x", "1,000", "new"],
        6: ["short"],
        7: [None, "voy ref", None, "claimed (usd)"],
    }
    sheets = {"Demurrage Claims": claims, "Bunker Budget": {}, "open positions": {}}
    content = workbook_bytes(sheets)
    files = [
        make_delivery(1, ".xlsx", content),
        make_delivery(2, ".xlsx", b""),
        make_delivery(3, ".csv", b""),
    ]
    source = write_sources(tmp_path, {"inbox_files": files})
    assert collect_tuples(inbox.locate_sheet_headers(spark, source)) == [
        (1, "Bunker Budget", "no_header", None, 0),
        (1, "Demurrage Claims", "ok", 3, 3),
        (1, "Open Positions", "no_sheet", None, 0),
        *sorted((2, sheet.name, "unreadable", None, 0) for sheet in workbooks.SHEETS),
    ]
    staged_df = inbox.scan_demurrage_claims(spark, source, source)
    assert collect_tuples(
        staged_df, "row_no", "voy_ref", "claimed_usd", "status", "vessel"
    ) == [
        (4, "V1", 1000, "new", None),
        (6, None, None, None, None),
        (7, "voy ref", None, None, None),
    ]
    skipped_df = published(
        spark, tmp_path / "delivered_demurrage_claims", "skipped_files"
    )
    assert collect_tuples(skipped_df) == [(2, "unreadable")]


def test_sample_sheets_round_trip_through_workbook(spark, sample, tmp_path):
    tables = read_sources(sample)
    source = write_sources(
        tmp_path, {"inbox_files": [make_delivery(1, ".xlsx", tracker_bytes(tables))]}
    )
    scans = {
        schemas.OPEN_POSITIONS: inbox.scan_open_positions,
        schemas.DEMURRAGE_CLAIMS: inbox.scan_demurrage_claims,
        schemas.BUNKER_BUDGET: inbox.scan_bunker_budget,
    }
    for dataset, scan in scans.items():
        rows = [{**row, "row_no": n} for n, row in enumerate(tables[dataset.name], 4)]
        expected_df = make_typed_df(spark, dataset, rows).withColumn("file_no", lit(1))
        assert_rows_equal(scan(spark, source), collect_dicts(expected_df))
