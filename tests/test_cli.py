"""Tests for the command-line interface."""

import json

import pyarrow.parquet as pq
import pytest

from keelbook import cli, schemas
from tests import worked_example
from tests.support import arrow_table, collect_tuples, write_sources

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def source(tmp_path):
    return write_sources(tmp_path / "source", worked_example.tables())


def test_help_lists_every_command(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.JOBS | cli.STREAMS)


def test_writes_filtered_report(spark, source, tmp_path):
    output = str(tmp_path / "routes")
    filters = [
        "--cargo-grades",
        "Heavy",
        "Sour",
        "--start",
        "2023-01-01",
        "--max-tce",
        "80000",
    ]
    assert cli.main(["top_routes", source, "--output", output, *filters]) == 0
    assert collect_tuples(spark.read.parquet(output), "route") == [("Alpha to STS",)]


def test_failed_quality_gate_sets_exit_code(source, tmp_path, capsys):
    settings_path = tmp_path / "settings.json"
    settings_path.write_text(
        json.dumps({"gates": {"expected_counts": {"flat_rate_rows": 9}}})
    )
    assert cli.main(["check_staging", source]) == 0
    assert cli.main(["check_staging", source, "--settings", str(settings_path)]) == 1
    assert "flat_rate_rows" in capsys.readouterr().out


def test_missing_source_logs_error_and_sets_exit_code(tmp_path, caplog):
    assert cli.main(["top_routes", str(tmp_path / "nowhere")]) == 2
    assert "nowhere" in caplog.text


def test_stream_processes_available_data_and_prints_result(tmp_path, capsys):
    (tmp_path / "demurrage_claims").mkdir()
    claim = {"voy_ref": "V1", "counterparty": "Acme", "claimed_usd": "100"}
    claims = arrow_table(schemas.DEMURRAGE_CLAIMS, [claim])
    pq.write_table(claims, tmp_path / "demurrage_claims/first.parquet")
    args = [
        "stream_claim_exposure",
        str(tmp_path),
        "--target",
        str(tmp_path / "target"),
    ]
    assert cli.main(args) == 0
    assert "72.0" in capsys.readouterr().out


@pytest.mark.parametrize(
    "changes", [{"typo": {}}, {"gates": {"expected_counts": {"typo": 1}}}]
)
def test_rejects_unknown_setting(source, tmp_path, capsys, changes):
    settings_path = tmp_path / "settings.json"
    settings_path.write_text(json.dumps(changes))
    with pytest.raises(SystemExit):
        cli.main(["voyage_pnl", source, "--settings", str(settings_path)])
    assert "typo" in capsys.readouterr().err


def test_publishing_command_requires_target(source, capsys):
    with pytest.raises(SystemExit):
        cli.main(["build_mart", source])
    assert "--target" in capsys.readouterr().err


def test_loads_expectations_from_file(source, tmp_path):
    metric = {"table": "freight_invoices", "sql": "sum(gross_freight_usd)"}
    for total, exit_code in ((4e6, 0), (4.1e6, 1)):
        expectations = [
            {"name": "ledger", "test": "near", "observed": metric, "expected": total}
        ]
        (tmp_path / "own.json").write_text(json.dumps(expectations))
        args = [
            "check_expectations",
            source,
            "--expectations",
            str(tmp_path / "own.json"),
        ]
        assert cli.main(args) == exit_code
