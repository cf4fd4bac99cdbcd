"""Command-line interface for running jobs: `python -m ebbwatch <job> ...`."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from ebbwatch.errors import InputError
from ebbwatch.models import CLASSIFIERS
from ebbwatch.plans import (
    arrivals,
    classifiers,
    evaluation,
    explanation,
    exploration,
    feature_selection,
    features,
    ingest,
    maintenance,
    merging,
    preparation,
    retention,
    study,
)
from ebbwatch.session import build_session
from ebbwatch.sources.workspace import write_table

_JOB_MODULES = (
    ingest,
    merging,
    exploration,
    features,
    preparation,
    feature_selection,
    classifiers,
    explanation,
    study,
    evaluation,
    retention,
    maintenance,
    arrivals,
)


def discover_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions in `modules` annotated to return a DataFrame, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation is DataFrame
    }


def build_parser(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing its string and numeric parameters."""
    parser = argparse.ArgumentParser(prog="ebbwatch", description="Run a job on Spark.")
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_parameter(subparser, parameter)
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result as a new Parquet table"
        )
        subparser.add_argument(
            "--show", metavar="ROWS", type=int, default=20, help="rows to print"
        )
    return parser


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    arg_type = {str: str, str | None: str, int: int, float: float}.get(
        parameter.annotation
    )
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, type=arg_type)
    elif arg_type:
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            type=arg_type,
            default=parameter.default,
            choices=list(CLASSIFIERS) if parameter.name == "model" else None,
            help="default: %(default)s",
        )


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> int:
    args = vars(build_parser(modules).parse_args(argv))
    job, output_path, n_rows = (args.pop(name) for name in ("job", "save", "show"))
    try:
        result = job(build_session(), **args)
    except InputError as error:
        print(f"ebbwatch: {error}", file=sys.stderr)
        return 1
    (write_table(result, output_path) if output_path else result).show(
        n_rows, truncate=40
    )
    return 0
