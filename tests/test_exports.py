"""Tests for validating, loading and auditing raw exports, using synthetic corrupt files."""

import csv
import io
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from keelbook import schemas
from keelbook.plans.mart import build_mart
from keelbook.sources import text_files
from keelbook.sources.exports import Exports
from keelbook.sources.listing import FileListing
from tests import worked_example
from tests.file_builders import workbook_bytes, write_exports


def write_example_export(folder, export_no, **overrides):
    """Write the worked example as one export, and return its folder."""
    write_exports(folder / str(export_no), {**worked_example.tables(), **overrides})
    rates_path = folder / str(export_no) / "worldscale_flat_rates.csv"
    rates_path.write_bytes(rates_path.read_bytes().replace(b"month", b" Rate_Month "))
    return rates_path.parent


@pytest.fixture(scope="module")
def exports(tmp_path_factory):
    """Write test exports: 1 is valid when its second vessels file is used, and 2 is invalid."""
    folder = tmp_path_factory.mktemp("exports")
    valid_dir = write_example_export(folder, 1)
    invalid_dir = write_example_export(folder, 2)
    (valid_dir / "5_vessels.csv").write_bytes(
        (valid_dir / "vessels.csv").read_bytes() + b"\r\nshort\r\n,,x,,,,007"
    )
    (valid_dir / "vessels.csv").write_bytes(b"")
    (valid_dir / "stray.csv").write_bytes(b"\xff")
    with open(valid_dir / "broker_messages.jsonl", "a") as log:
        log.write("{cut off")
    (invalid_dir / "1_vessels.csv").write_bytes(b"")
    (invalid_dir / "1_port_costs.csv").write_bytes("\N{BOM}\r\n".encode())
    (invalid_dir / "1_voyages.csv").write_bytes(
        (invalid_dir / "voyages.csv").read_bytes() + b"\xe9"
    )
    (invalid_dir / "1_worldscale_flat_rates.csv").write_bytes(
        b"rate_month,load_port;discharge_port\n"
    )
    (invalid_dir / "1_broker_messages.jsonl").write_bytes(b"{}\n\xff\n")
    tracker = workbook_bytes(
        {"Open Positions": {1: ["Voy Ref (ERP)"]}, "Bunker Budget": {}}
    )
    (invalid_dir / "1_excel_tracker.xlsx").write_bytes(tracker)
    (folder / "3").mkdir()
    (folder / "3" / "notes.txt").write_text("nothing else came")
    return str(folder)


def test_listing_many_exports_uses_bounded_task_count(spark, tmp_path):
    for export_no in range(300):
        (tmp_path / str(export_no)).mkdir()
        (tmp_path / str(export_no) / "vessels.csv").touch()
    sc = spark.sparkContext
    status_tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", "listing")
    try:
        listing = FileListing(spark, str(tmp_path))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    (job,) = map(status_tracker.getJobInfo, status_tracker.getJobIdsForGroup("listing"))
    assert (
        sum(status_tracker.getStageInfo(stage_id).numTasks for stage_id in job.stageIds)
        <= 32
    )
    assert listing.files.count() == 300


def test_headers_are_scanned_once_for_all_tables(spark, exports, monkeypatch):
    monkeypatch.setattr(text_files, "headers", Mock(wraps=text_files.headers))
    reader = Exports(spark, exports)
    tables = [
        reader.load(dataset).rows for dataset in (schemas.VOYAGES, schemas.PORT_COSTS)
    ]
    assert [df.count() for df in tables] == [2, 3]
    assert text_files.headers.call_count == 1
