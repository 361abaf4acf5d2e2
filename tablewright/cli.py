"""Run one job from the command line: `python -m tablewright <job> --data-dir ... --out-dir ...`."""

import argparse
import dataclasses
import datetime as dt
import inspect
import json
import typing
from collections.abc import Callable, Sequence
from types import UnionType

from tablewright.jobs import JOBS
from tablewright.session import build_session
from tablewright.sources.sinks import write_table

_ARG_PARSERS = {str: str, int: int, float: float, dt.date: dt.date.fromisoformat}


def _get_argument_options(annotation: type) -> dict:
    """Return the argparse options for a type annotation. Lists, mappings and dataclasses are parsed from JSON."""
    arg_type = (
        typing.get_args(annotation)[0]
        if isinstance(annotation, UnionType)
        else annotation
    )
    if dataclasses.is_dataclass(arg_type):
        return {"type": lambda text: arg_type(**json.loads(text))}
    return (
        {"action": argparse.BooleanOptionalAction}
        if arg_type is bool
        else {"type": _ARG_PARSERS.get(arg_type, json.loads)}
    )


def _add_job_subcommand(subparsers: argparse._SubParsersAction, job: Callable) -> None:
    """Add a subcommand with one option per job parameter, excluding the leading Spark session."""
    description = inspect.getdoc(job)
    summary = description.splitlines()[0].replace("%", "%%")
    parser = subparsers.add_parser(job.__name__, help=summary, description=description)
    parser.set_defaults(job=job)
    for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
        required = parameter.default is parameter.empty
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            required=required,
            default=argparse.SUPPRESS,
            help=None if required else f"default: {parameter.default}",
            **_get_argument_options(parameter.annotation),
        )
    parser.add_argument(
        "--result-dir",
        help="store the result as Parquet in <folder>/<job> instead of showing it",
    )


def build_parser(jobs: Sequence[Callable] = JOBS) -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="tablewright", description="Run one of the Spark jobs."
    )
    parser.add_argument(
        "--master", help="the Spark master; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="<job>", required=True)
    for job in jobs:
        _add_job_subcommand(subparsers, job)
    return parser


def main(argv: Sequence[str] | None = None, jobs: Sequence[Callable] = JOBS) -> None:
    """Run the selected job and show or write its result."""
    arguments = vars(build_parser(jobs).parse_args(argv))
    job, master, result_dir = (
        arguments.pop(name) for name in ("job", "master", "result_dir")
    )
    result = job(build_session(job.__name__, master), **arguments)
    if result_dir:
        write_table(result, f"{result_dir}/{job.__name__}")
    else:
        result.show()
