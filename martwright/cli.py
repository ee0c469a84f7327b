"""Run a job: ``python -m martwright <job> --source <location> [--target <lake>]``.

Each job's options come from its function signature, and its help text from its docstring.
"""

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path
from typing import Literal, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from martwright.catalogue import JOBS
from martwright.operators.checks import ValidationError
from martwright.session import build_session
from martwright.sources.database import Database
from martwright.sources.lake import Lake

# Data validation failures get their own exit code, since retrying the job will not help.
CHECKS_FAILED = 3
_ARG_CONVERTERS = {int: int, float: float, date: date.fromisoformat}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job named on the command line and return the exit code."""
    args = build_parser().parse_args(argv)
    spark = build_session()
    try:
        result = _run_job(spark, args)
    except ValidationError as error:
        print(error, file=sys.stderr)
        return CHECKS_FAILED
    if result is not None:
        if args.save_to:
            report = Lake(spark, args.save_to).table(f"report.{args.job.__name__}")
            result = report.replace(result)
        result.show(args.show, truncate=False)
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job in the catalogue."""
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    common.add_argument(
        "--save-to", metavar="LAKE", help="store the whole result as report.<job>"
    )
    common.add_argument(
        "--jdbc-options",
        type=lambda path: json.loads(Path(path).read_text()),
        default={},
        metavar="FILE",
        help="JSON that maps each JDBC address to its options, such as user and password",
    )
    parser = argparse.ArgumentParser(
        prog="martwright", description="Retail analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            job.__name__, parents=[common], help=summary, description=description
        )
        subparser.set_defaults(job=job)
        for parameter in _get_cli_parameters(job):
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_build_option_kwargs(parameter),
            )
    return parser


def _get_cli_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the session and keyword-only (Python API) ones."""
    _, *parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is not parameter.KEYWORD_ONLY
    ]


def _build_option_kwargs(parameter: inspect.Parameter) -> dict:
    annotation = parameter.annotation
    kwargs = {"type": _ARG_CONVERTERS.get(annotation, str)}
    if get_origin(annotation) is Literal:
        kwargs["choices"] = get_args(annotation)
    # Always require --target so that tables written from the CLI do not go to a scratch directory.
    if parameter.default is parameter.empty or parameter.name == "target":
        return {**kwargs, "required": True}
    return {**kwargs, "default": parameter.default, "help": "default: %(default)s"}


def _run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    job_kwargs = {p.name: getattr(args, p.name) for p in _get_cli_parameters(args.job)}
    for name, value in list(job_kwargs.items()):
        jdbc_options = args.jdbc_options.get(value)
        if jdbc_options and name == "url":
            job_kwargs["options"] = jdbc_options
        elif jdbc_options:
            job_kwargs[name] = Database(spark, value, jdbc_options)
    return args.job(spark, **job_kwargs)
