"""Command-line interface. Each command runs one job and prints its report as JSON."""

import argparse
import dataclasses
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import SparkSession

from beatwatch import catalog
from beatwatch.model.inputs import DEFAULT_SETTINGS
from beatwatch.plans import (
    calibrating,
    chains,
    cleaning,
    export,
    features,
    harmonizing,
    ingestion,
    loading,
    promotion,
    refresh,
    scoring,
    training,
    upsert,
    versioning,
)
from beatwatch.plans.common import Report
from beatwatch.rules import RiskRules
from beatwatch.schemas import SchemaError
from beatwatch.session import build_session
from beatwatch.sources.tables import TABLE_FORMATS, write_table
from beatwatch.streaming import runs


def run_query(
    spark: SparkSession,
    name: str,
    data: str,
    output: str,
    table_format: str = "parquet",
) -> Report:
    """Run a named query and write the result to a table with the same name."""
    result_df = catalog.QUERIES[name](spark, data)
    return Report(
        {name: write_table(result_df, f"{output.rstrip('/')}/{name}", table_format)}
    )


JOBS: dict[str, Callable[..., Report]] = {
    "run-all": chains.run_all,
    "ingest": ingestion.run,
    "clean": cleaning.run,
    "features": features.run,
    "train": training.run,
    "export": export.run,
    "run-dumps": chains.run_dumps,
    "load-dumps": loading.load_dumps,
    "harmonize": harmonizing.run,
    "run-downloads": chains.run_downloads,
    "check-files": loading.check,
    "load": loading.run,
    "quarantine": cleaning.quarantine,
    "fit": training.fit_all,
    "score": scoring.run,
    "retrain": promotion.run,
    "calibrate": calibrating.run,
    "upsert": upsert.run,
    "fold": upsert.fold,
    "snapshot": upsert.snapshot,
    "refresh": refresh.run,
    "history": versioning.run,
    "restore": versioning.restore,
    "stream-clean": runs.clean_feed,
    "stream-downloads": runs.download_summaries,
    "stream-hourly": runs.hourly_counts,
    "stream-hotspots": runs.live_hotspots,
    "stream-bursts": runs.bursts,
    "stream-risk": runs.risk_scores,
    "stream-alerts": runs.model_alerts,
    "query": run_query,
}


def _read_rules(path: str) -> RiskRules:
    try:
        return RiskRules.from_dict(json.loads(Path(path).read_text(encoding="utf-8")))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


# argparse settings per job parameter. Required parameters are positional; the rest are options.
_ARGUMENT_SPECS = {
    "source": {"help": "the publisher's table, as Parquet or CSV"},
    "downloads": {"help": "the table of downloaded files"},
    "dumps": {"help": "a CSV file, a folder of them, or a table with one in each row"},
    "raw": {"help": "the raw extract, as Parquet or CSV"},
    "incidents": {"help": "the raw extract, as Parquet"},
    "cleaned": {"help": "the cleaned table, as Parquet or CSV"},
    "features": {"help": "the feature table, as Parquet or CSV"},
    "predictions": {"help": "a table of predictions, as Parquet or CSV"},
    "scores": {"help": "the stored predictions of model runs"},
    "feed": {"help": "the table of deliveries"},
    "inbox": {"help": "the folder in which Parquet files land"},
    "model": {"help": "a saved model"},
    "name": {
        "help": "see the command 'queries'",
        "choices": catalog.QUERIES,
        "metavar": "name",
    },
    "data": {"help": "the folder that holds each table as <name>.parquet"},
    "output": {"help": "the folder below which the job keeps its tables"},
    "first_year": {"type": int, "help": "the first year to take"},
    "since": {
        "type": date.fromisoformat,
        "help": "skip deliveries received before this day",
    },
    "test_from": {"type": date.fromisoformat, "help": "the first day to test on"},
    "time": {
        "type": datetime.fromisoformat,
        "help": "a local time, as in 2026-02-01T00:00",
    },
    "keep_split": {
        "action": "store_true",
        "help": "also store both sides of the split",
    },
    "cap": {"type": int, "help": "take only this many of the earliest rows"},
    "lenient": {
        "action": "store_true",
        "help": "accept looser dates; Monday is weekday 1",
    },
    "resume": {
        "action": "store_true",
        "help": "skip the stages that an earlier run finished",
    },
    "table_format": {"choices": TABLE_FORMATS, "help": "how detail tables are stored"},
    "rules": {
        "type": _read_rules,
        "metavar": "FILE",
        "help": "JSON that overrides risk rules",
    },
    "every": {"metavar": "INTERVAL", "help": "keep running, as in '1 minute'"},
}

# Model settings that can be overridden from the command line.
_SETTING_TYPES = {"trees": int, "max_depth": int, "seed": int, "threshold": float}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "beatwatch", description="Incident-risk analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=catalog.get_docstring_summary(job), description=description
        )
        for parameter in inspect.signature(job).parameters.values():
            _add_argument(subparser, parameter)
    subparsers.add_parser("queries", help="List the named queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = vars(build_parser().parse_args(argv))
    command = args.pop("command")
    if command == "queries":
        for name, query in catalog.QUERIES.items():
            print(f"{name:33} {catalog.get_docstring_summary(query)}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("beatwatch").setLevel(logging.INFO)
    overrides = {name: args.pop(name) for name in _SETTING_TYPES if name in args}
    if overrides:
        args["settings"] = dataclasses.replace(DEFAULT_SETTINGS, **overrides)
    try:
        report = JOBS[command](build_session(), **args)
    except SchemaError as error:
        print(f"beatwatch {command}: {error}", file=sys.stderr)
        return 1
    print(json.dumps(report.to_dict(), indent=2, default=str))
    return 0


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add a job parameter to the parser. Omitted options are suppressed so job defaults apply."""

    def add_option(name: str, **kwargs: object) -> None:
        parser.add_argument(
            f"--{name.replace('_', '-')}", default=argparse.SUPPRESS, **kwargs
        )

    if parameter.name == "settings":
        for name, setting_type in _SETTING_TYPES.items():
            add_option(
                name,
                type=setting_type,
                help=f"default: {getattr(DEFAULT_SETTINGS, name)}",
            )
    elif parameter.name in _ARGUMENT_SPECS and parameter.default is parameter.empty:
        parser.add_argument(parameter.name, **_ARGUMENT_SPECS[parameter.name])
    elif parameter.name in _ARGUMENT_SPECS:
        add_option(parameter.name, **_ARGUMENT_SPECS[parameter.name])
