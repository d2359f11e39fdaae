"""Run any job: ``python -m lapsewise <job> --source <folder> [--target <warehouse>]``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame

from lapsewise.metrics.catalogue import TOOLS
from lapsewise.metrics.service import RefusedCallError
from lapsewise.ml.inputs import NoTrainingRowsError, TimeSplit
from lapsewise.ml.saved_model import NoSavedModelError
from lapsewise.plans.directory import discover_jobs
from lapsewise.session import build_session
from lapsewise.sources.csv_files import CSV_OPTIONS
from lapsewise.sources.warehouse import MissingTableError, WriteConflictError
from lapsewise.streaming.jobs import Pace
from lapsewise.streaming.updates import LostProgressError

DATE = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}

# argparse settings for each job parameter.
OPTIONS: dict[str, dict[str, Any]] = {
    "source": {"help": "folder of input tables, or a warehouse"},
    "target": {"help": "warehouse to write to"},
    "day": {**DATE, "help": "cutoff date to score"},
    "first_day": {**DATE, "help": "first cutoff date to score"},
    "last_day": {**DATE, "help": "last cutoff date to score"},
    "account": {"help": "the msno of one subscriber"},
    "multiline": {
        "action": "store_true",
        "help": "admit line breaks in quoted fields; a file is then one task",
    },
    "daily_sums": {
        "action": "store_true",
        "help": "also store the logs summed per account and day, for later jobs",
    },
    "strict": {"action": "store_true", "help": "end with an error if the check fails"},
    "n_trials": {"type": int, "help": "number of settings to try"},
    "tool": {"help": f"one of {', '.join(TOOLS)}"},
    "arguments": {"type": json.loads, "help": "the tool's arguments as a JSON object"},
    "train_until": {**DATE, "help": "last cutoff date of the training period"},
    "val_until": {**DATE, "help": "last cutoff date of the validation period"},
    "test_until": {**DATE, "help": "last cutoff date of the test period"},
    "files_per_batch": {"type": int, "help": "most input files in one batch"},
    "interval": {
        "help": "keep running, and look for new files this often, as in '5 minutes'"
    },
}

EXPECTED_ERRORS = (
    LostProgressError,
    MissingTableError,
    NoSavedModelError,
    NoTrainingRowsError,
    RefusedCallError,
    WriteConflictError,
)

# Parameters built from multiple CLI options, one per field.
COMPOSITE_PARAMETERS = {"split": TimeSplit, "pace": Pace}


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the arguments, run the job, and show or write its result. Exit on bad arguments before Spark starts."""
    jobs = discover_jobs()
    args = vars(_build_parser(jobs).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lapsewise").setLevel(logging.INFO)

    spark = build_session(
        args["master"], dict(setting.split("=", 1) for setting in args["conf"])
    )
    try:
        result = _call_with_options(jobs[args["job"]], {**args, "spark": spark})
    except EXPECTED_ERRORS as error:
        print(f"{args['job']}: {error}", file=sys.stderr)
        return 1
    if not isinstance(result, DataFrame):
        print(json.dumps(result, default=str, indent=2))
    elif args["output"]:
        result.write.options(**CSV_OPTIONS if args["format"] == "csv" else {}).save(
            args["output"], args["format"]
        )
    else:
        result.orderBy(*result.columns).show(args["show"], truncate=False)
    return 0


def _build_parser(jobs: dict[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lapsewise", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        _add_options(command, job)
        command.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        command.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        command.add_argument(
            "--output",
            help="new folder to write the whole result to, instead of showing it",
        )
        command.add_argument(
            "--format",
            choices=("parquet", "csv"),
            default="parquet",
            help="format of --output",
        )
        command.add_argument(
            "--show",
            type=int,
            default=50,
            metavar="ROWS",
            help="number of rows to show, sorted",
        )
    return parser


def _add_options(command: argparse.ArgumentParser, function: Callable) -> None:
    for name, parameter in inspect.signature(function).parameters.items():
        if name in COMPOSITE_PARAMETERS:
            _add_options(command, COMPOSITE_PARAMETERS[name])
        elif name != "spark":
            # Require --target: otherwise the job writes to a temporary directory and its tables cannot be found later.
            flag = f"--{name.replace('_', '-')}"
            required = parameter.default is parameter.empty or name == "target"
            command.add_argument(
                flag, required=required, default=argparse.SUPPRESS, **OPTIONS[name]
            )


def _call_with_options(function: Callable, args: dict[str, Any]) -> Any:
    """Call ``function`` with the options that match its signature; its other parameters keep their defaults."""
    parameters = inspect.signature(function).parameters
    composite_args = {
        name: _call_with_options(cls, args)
        for name, cls in COMPOSITE_PARAMETERS.items()
        if name in parameters
    }
    return function(
        **{name: args[name] for name in parameters if name in args}, **composite_args
    )
