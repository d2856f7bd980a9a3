"""Command-line interface for listing, describing and running jobs."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from pathlib import Path

from panelwright.errors import DataError, RequestError
from panelwright.options import parse_options
from panelwright.registry import get_all_jobs
from panelwright.session import build_session
from panelwright.sources.reports import format_conditions


def main(argv: Sequence[str] | None = None) -> int:
    jobs = get_all_jobs()
    args = _build_parser(list(jobs)).parse_args(argv)
    if args.command == "list":
        for name, job in jobs.items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return 0
    if args.command == "describe":
        print(_format_job_description(jobs[args.job]))
        return 0
    try:
        _run_job(jobs[args.job], args)
    except (RequestError, DataError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 2
    return 0


def _build_parser(job_names: Sequence[str]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="panelwright", description="Audience measurement on weighted panels."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")
    describe = subparsers.add_parser(
        "describe", help="show what a job does and its options"
    )
    run = subparsers.add_parser("run", help="run a job")
    for subparser in (describe, run):
        subparser.add_argument("job", choices=job_names, metavar="job")
    run.add_argument("folder", help="the folder of the input tables")
    run.add_argument(
        "--options", type=Path, metavar="FILE", help="a JSON file of options"
    )
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="one option, as JSON or text",
    )
    run.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many rows of the result to print",
    )
    run.add_argument(
        "--master", help="a Spark master; by default the one given to spark-submit"
    )
    return parser


def _format_job_description(job: Callable) -> str:
    parameters = inspect.signature(job).parameters.values()
    defaults = {
        param.name: param.default
        for param in parameters
        if param.kind is param.KEYWORD_ONLY
    }
    return f"{inspect.getdoc(job)}\n\nOptions and their defaults:\n{format_conditions(defaults)}"


def _run_job(job: Callable, args: argparse.Namespace) -> None:
    try:
        raw_options = (
            json.loads(args.options.read_text(encoding="utf-8")) if args.options else {}
        )
    except (OSError, ValueError) as error:
        raise RequestError(
            f"cannot read the options in {args.options}: {error}"
        ) from error
    for assignment in args.set:
        name, _, raw_value = assignment.partition("=")
        try:
            raw_options[name] = json.loads(raw_value)
        except ValueError:
            raw_options[name] = raw_value
    options = parse_options(job, raw_options)

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("panelwright").setLevel(logging.INFO)
    job(build_session(args.master), args.folder, **options).show(args.show, truncate=40)
