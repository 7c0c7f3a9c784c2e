"""Command-line interface for running any job, report or stream by name."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import date
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from keelbook.operators.expectations import Expectation
from keelbook.operators.gates import GateError, failed_checks
from keelbook.operators.reports import Selection
from keelbook.plans import (
    brokers,
    cleaning,
    costs,
    dashboard,
    dimensions,
    exports,
    fleet,
    inbox,
    learning,
    maintenance,
    mart,
    quality,
    revenue,
    staging,
    tracker,
    voyages,
)
from keelbook.session import build_session
from keelbook.settings import DEFAULTS, Settings
from keelbook.sources.sinks import write_csv, write_parquet
from keelbook.streaming.accounts import ClaimExposure, InvoiceMatching, PortSpend
from keelbook.streaming.brokers import BrokerMessages, BrokerSessions
from keelbook.streaming.job import LandingZone
from keelbook.streaming.trackers import TrackerWorkbooks

log = logging.getLogger(__name__)

_PLAN_MODULES = (
    mart,
    cleaning,
    staging,
    exports,
    inbox,
    maintenance,
    dimensions,
    voyages,
    tracker,
    dashboard,
    quality,
    revenue,
    costs,
    fleet,
    brokers,
    learning,
)

# A job is any public function in these modules whose first parameters are `spark` and `source`.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _PLAN_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
}
STREAMS = {
    "stream_broker_messages": BrokerMessages,
    "stream_broker_sessions": BrokerSessions,
    "stream_port_spend": PortSpend,
    "stream_claim_exposure": ClaimExposure,
    "stream_invoice_matching": InvoiceMatching,
    "stream_tracker_workbooks": TrackerWorkbooks,
}

_QUALITY_GATE_JOBS = (
    "check_cleaned_layer",
    "check_staging",
    "check_mart",
    "check_expectations",
)
# Other jobs that fail if any result row matches the given condition.
_FAILURE_CONDITIONS = {
    "check_erp_exports": "NOT accepted",
    "audit_published_mart": "in_mart AND NOT reconciled",
}
# Jobs that require --target, because output written to a scratch folder is lost on exit.
_PUBLISHING_JOBS = (
    "build_mart",
    "clean_sources",
    "load_staging",
    "load_erp_exports",
    "merge_port_cost_corrections",
    "refresh_pnl_incremental",
    "upsert_charterer_dimension",
)
_WRITERS = {"parquet": write_parquet, "csv": write_csv}


def _read_settings(path: str) -> Settings:
    try:
        return Settings.from_dict(json.loads(Path(path).read_text(encoding="utf-8")))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _read_expectations(path: str) -> list[Expectation]:
    try:
        return list(
            map(
                Expectation.from_dict,
                json.loads(Path(path).read_text(encoding="utf-8")),
            )
        )
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


_DATE_OPTION = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_NAME_LIST_OPTION = {
    "nargs": "*",
    "metavar": "NAME",
    "help": "only these; no names means all",
}
_OPTIONS = {
    "target": {"help": "folder to publish into"},
    "settings": {
        "type": _read_settings,
        "metavar": "JSON_FILE",
        "help": "changed business rules",
    },
    "mart": {"metavar": "FOLDER", "help": "where a mart is published"},
    "tolerance": {"type": float, "help": "largest difference that passes"},
    "expectations": {
        "type": _read_expectations,
        "metavar": "JSON_FILE",
        "help": "what to check",
    },
    "cutoff": {**_DATE_OPTION, "help": "learn from what lies before this day"},
    "shifts_pct": {
        "type": int,
        "nargs": "+",
        "help": "errors in the exchange rate to try",
    },
    "start": {**_DATE_OPTION, "help": "first day"},
    "end": {**_DATE_OPTION, "help": "last day"},
    "min_tce": {"type": float, "metavar": "USD", "help": "lowest daily earnings"},
    "max_tce": {"type": float, "metavar": "USD", "help": "highest daily earnings"},
    "vessels": _NAME_LIST_OPTION,
    "cargo_grades": _NAME_LIST_OPTION,
    "charterers": _NAME_LIST_OPTION,
    "load_ports": _NAME_LIST_OPTION,
    "discharge_ports": _NAME_LIST_OPTION,
}
_FILTERS = [field.name for field in fields(Selection)]


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="keelbook", description="Voyage accounts on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, handler in (JOBS | STREAMS).items():
        doc = inspect.getdoc(handler)
        command = commands.add_parser(name, help=doc.splitlines()[0], description=doc)
        command.add_argument("source", help="folder to read")
        command.add_argument(
            "--master", help="Spark master, if spark-submit does not set one"
        )
        command.add_argument(
            "--output", help="new folder for the result, instead of showing it"
        )
        command.add_argument(
            "--format", choices=_WRITERS, default="parquet", help="of the output"
        )
        command.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="rows to show"
        )
        if name in STREAMS:
            command.add_argument(
                "--target", required=True, help="folder for tables and progress"
            )
            command.add_argument("--settings", default=DEFAULTS, **_OPTIONS["settings"])
            command.add_argument(
                "--files-per-batch", type=int, default=LandingZone.files_per_batch
            )
            command.add_argument(
                "--every", metavar="INTERVAL", help="keep watching: '5 minutes'"
            )
            continue
        for parameter in list(inspect.signature(handler).parameters.values())[2:]:
            is_publish_target = parameter.name == "target" and name in _PUBLISHING_JOBS
            required = is_publish_target or parameter.default is parameter.empty
            for option in (
                _FILTERS if parameter.name == "selection" else [parameter.name]
            ):
                flag = f"--{option.replace('_', '-')}"
                command.add_argument(flag, required=required, **_OPTIONS[option])
    return parser


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    job = JOBS[arguments.command]
    parameters = inspect.signature(job).parameters
    options = {
        name: value for name, value in vars(arguments).items() if value is not None
    }
    if "selection" in parameters:
        filters = {name: options[name] for name in _FILTERS if name in options}
        options["selection"] = replace(parameters["selection"].default, **filters)
    return job(spark, **{name: options[name] for name in parameters if name in options})


def _run_stream(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    stream = STREAMS[arguments.command](spark, arguments.target, arguments.settings)
    landing_zone = LandingZone(spark, arguments.source, arguments.files_per_batch)
    stream.start(landing_zone, arguments.every).awaitTermination()
    return stream.result()


def _run(arguments: argparse.Namespace) -> None:
    spark = build_session(arguments.master)
    result_df = (_run_stream if arguments.command in STREAMS else _run_job)(
        spark, arguments
    )
    if arguments.output:
        _WRITERS[arguments.format](result_df, arguments.output)
    else:
        result_df.show(arguments.show, truncate=40)
    if arguments.command in _QUALITY_GATE_JOBS and (
        failures := failed_checks(result_df)
    ):
        raise GateError(f"{arguments.command} failed {', '.join(failures)}")
    if (
        condition := _FAILURE_CONDITIONS.get(arguments.command)
    ) and not result_df.filter(condition).isEmpty():
        raise GateError(f"{arguments.command} found rows that are {condition}")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit status is 1 if a quality gate fails and 2 if the input is invalid."""
    arguments = _parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("keelbook").setLevel(logging.INFO)
    try:
        _run(arguments)
    except (GateError, AnalysisException, ValueError) as error:
        log.error("%s", error)
        return 1 if isinstance(error, GateError) else 2
    return 0
