"""Command-line interface with one subcommand per job. Options are generated from the job's parameters."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from dataclasses import fields, is_dataclass, replace
from datetime import date
from types import NoneType, UnionType
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import SparkSession

from plumecast.errors import PlumecastError
from plumecast.jobs import JOBS, Job
from plumecast.periods import Period
from plumecast.session import build_session
from plumecast.sources.exports import write_table

_ARG_PARSERS = {Period: Period.parse, date: date.fromisoformat}
_COMMON_PARAMS = ("spark", "data_dir", "output_dir")


def _get_job_defaults(job: Job) -> dict[str, Any]:
    parameters = inspect.signature(job).parameters
    return {
        name: parameter.default
        for name, parameter in parameters.items()
        if name not in _COMMON_PARAMS
    }


def _is_option_group(default: Any) -> bool:
    """Return whether a parameter's default is a config dataclass whose fields each get their own option."""
    return is_dataclass(default) and type(default) not in _ARG_PARSERS


def _add_option(
    parser: argparse.ArgumentParser, name: str, arg_type: Any, default: Any
) -> None:
    if get_origin(arg_type) is UnionType:
        (arg_type,) = set(get_args(arg_type)) - {NoneType}
    if arg_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif get_origin(arg_type) in (list, tuple):
        kwargs = {"nargs": "+", "type": get_args(arg_type)[0]}
    else:
        kwargs = {"type": _ARG_PARSERS.get(arg_type, arg_type)}
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        default=default,
        help="default: %(default)s",
        **kwargs,
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        prog="plumecast", description="Air quality analytics and forecasting on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in JOBS.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        subparser.add_argument("data_dir", help="folder with the input tables")
        subparser.add_argument("output_dir", help="folder for the results")
        subparser.add_argument(
            "--local-cores",
            type=int,
            help="run on this machine, not where spark-submit points",
        )
        for parameter, default in _get_job_defaults(job).items():
            if _is_option_group(default):
                for field_name, field_type in get_type_hints(type(default)).items():
                    _add_option(
                        subparser, field_name, field_type, getattr(default, field_name)
                    )
            else:
                _add_option(
                    subparser, parameter, get_type_hints(job)[parameter], default
                )
    return parser


def get_job_parameters(args: argparse.Namespace) -> dict[str, Any]:
    """Convert parsed arguments to the job's keyword arguments, excluding the input and output directories."""
    arg_values = vars(args)
    return {
        name: (
            replace(
                default,
                **{field.name: arg_values[field.name] for field in fields(default)},
            )
            if _is_option_group(default)
            else arg_values[name]
        )
        for name, default in _get_job_defaults(JOBS[args.job]).items()
    }


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a job and show its first rows. If the job takes no ``output_dir``, save its result under the job name."""
    job = JOBS[args.job]
    parameters = get_job_parameters(args)
    if "output_dir" in inspect.signature(job).parameters:
        result_df = job(spark, args.data_dir, args.output_dir, **parameters)
    else:
        result_df = write_table(
            job(spark, args.data_dir, **parameters), f"{args.output_dir}/{args.job}"
        ).read()
    result_df.show()


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI and return its exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("plumecast").setLevel(logging.INFO)
    try:
        run(build_session(args.local_cores), args)
    except PlumecastError as error:
        print(f"plumecast {args.job}: {error}", file=sys.stderr)
        return 1
    return 0
