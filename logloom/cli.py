"""Command-line interface. Each job function is a subcommand whose arguments are the function's parameters."""

from __future__ import annotations

import argparse
import csv
import dataclasses
import inspect
import json
import sys
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from types import ModuleType, NoneType

from pyspark.errors import AnalysisException, IllegalArgumentException
from pyspark.sql import DataFrame

from logloom.jobs import (
    Outcome,
    access,
    accounting,
    files,
    forum,
    forum_xml,
    index,
    joins,
    membership,
    search,
    tables,
)
from logloom.session import build_session
from logloom.sinks import write_table
from logloom.streaming import access as access_streams
from logloom.streaming import accounting as accounting_streams
from logloom.streaming import calls as call_streams
from logloom.streaming import forum as forum_streams

Job = Callable[..., Outcome]

_BATCH_MODULES = (
    accounting,
    access,
    joins,
    index,
    files,
    forum,
    forum_xml,
    membership,
    search,
    tables,
)
_STREAM_MODULES = (accounting_streams, access_streams, call_streams, forum_streams)
_USER_ERRORS = (
    ValueError,
    FileExistsError,
    FileNotFoundError,
    AnalysisException,
    IllegalArgumentException,
)


def _discover_jobs(module: ModuleType) -> dict[str, Job]:
    functions = inspect.getmembers(module, inspect.isfunction)
    jobs = [
        (name, job)
        for name, job in functions
        if job.__module__ == module.__name__ and not name.startswith("_")
    ]
    return {name.replace("_", "-"): job for name, job in jobs}


JOBS = {
    name: job
    for module in _BATCH_MODULES + _STREAM_MODULES
    for name, job in _discover_jobs(module).items()
}


def _get_typed_parameters(target: Callable) -> list[tuple[inspect.Parameter, type]]:
    hints = typing.get_type_hints(target)
    return [
        (param, hints[name])
        for name, param in inspect.signature(target).parameters.items()
        if name != "spark"
    ]


def _add_arguments(parser: argparse.ArgumentParser, target: Callable) -> None:
    """Add required parameters as positional arguments and the rest as options. Dataclasses expand to their fields."""
    for param, hint in _get_typed_parameters(target):
        if dataclasses.is_dataclass(hint):
            _add_arguments(parser, hint)
            continue
        arg_type = next(
            (inner for inner in typing.get_args(hint) if inner is not NoneType), hint
        )
        bool_action = (
            argparse.BooleanOptionalAction if param.default is True else "store_true"
        )
        kwargs: dict = (
            {"action": bool_action}
            if arg_type is bool
            else {"type": date.fromisoformat if arg_type is date else arg_type}
        )
        if typing.get_origin(hint) is Sequence:
            kwargs["nargs"] = "+"
        if param.default is param.empty:
            parser.add_argument(param.name, **kwargs)
        else:
            option = "--" + param.name.replace("_", "-")
            parser.add_argument(
                option, default=param.default, help="default: %(default)s", **kwargs
            )


def _build_kwargs(target: Callable, args: Mapping[str, object]) -> dict[str, object]:
    return {
        param.name: (
            hint(**_build_kwargs(hint, args))
            if dataclasses.is_dataclass(hint)
            else args[param.name]
        )
        for param, hint in _get_typed_parameters(target)
    }


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="logloom", description="Spark jobs for telecom logs and forum exports."
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one that spark-submit was given"
    )
    parser.add_argument(
        "--report-path",
        help="store the job's report there as Parquet, and show only its beginning",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        _add_arguments(
            subparsers.add_parser(
                name, help=description.partition("\n")[0], description=description
            ),
            job,
        )
    return parser


def _write_report(report_df: DataFrame, path: str | None) -> None:
    """Write the report to ``path`` and show a preview, or print every row as TSV if no path is given.

    When printing, the driver holds only one partition at a time.
    """
    if path:
        write_table(report_df, path).show(truncate=False)
        return
    writer = csv.writer(sys.stdout, delimiter="\t", lineterminator="\n")
    writer.writerow(report_df.columns)
    writer.writerows(report_df.toLocalIterator())


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job, print its counters as JSON and output its full report. Return the exit status."""
    args = build_parser().parse_args(argv)
    job = JOBS[args.job]
    try:
        result = job(
            build_session(f"logloom {args.job}", args.master),
            **_build_kwargs(job, vars(args)),
        )
        if result.counters:
            print(json.dumps(result.counters))
        if result.report is not None:
            _write_report(result.report, args.report_path)
    except _USER_ERRORS as error:
        print(f"logloom {args.job}: {error}", file=sys.stderr)
        return 2
    return 0
