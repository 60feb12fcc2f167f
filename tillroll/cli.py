"""Command-line interface for listing, describing and running jobs."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence
from itertools import groupby

from pyspark.errors import AnalysisException

from tillroll.errors import DataError
from tillroll.jobs import Job, all_jobs
from tillroll.session import build_session
from tillroll.sources.warehouse import Warehouse

CELL_WIDTH = 48


def main(
    argv: Sequence[str] | None = None,
    *,
    jobs: dict[str, Job] | None = None,
    program: str = "tillroll",
) -> int:
    """Run a command and return its exit code, which is 1 if data is missing or fails validation.

    Other tools can reuse this CLI by passing their own ``program`` name and ``jobs``, which
    replace the default receipt jobs.
    """
    jobs = jobs or all_jobs()
    parser = _build_parser(program)
    args = parser.parse_args(argv)
    if args.command == "list":
        sys.stdout.write(_format_job_list(jobs))
        return 0
    if args.job not in jobs:
        parser.error(f"no job is named {args.job!r}; '{program} list' shows them all")
    job = jobs[args.job]
    if args.command == "describe":
        sys.stdout.write(_describe_job(job))
        return 0
    if unknown := dict(args.set).keys() - _get_job_options(job).keys():
        parser.error(
            f"{args.job} has no option {min(unknown)!r}; it has {list(_get_job_options(job))}"
        )
    if args.save and not args.output:
        parser.error("--save needs --output")
    try:
        _run_job(job, args)
    except (DataError, AnalysisException) as error:
        print(f"{args.job} failed: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser(program: str) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        program, description="List, describe and run Spark jobs."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs")
    commands.add_parser("describe", help="explain a job and its options").add_argument(
        "job"
    )
    run = commands.add_parser("run", help="run a job")
    run.add_argument("job")
    run.add_argument(
        "--data", default=".", metavar="DIR", help="the folder of input tables (.)"
    )
    run.add_argument(
        "--output", metavar="DIR", help="the folder for the tables that it stores"
    )
    run.add_argument(
        "--save", metavar="TABLE", help="also store the result, under this name"
    )
    run.add_argument(
        "--show", type=int, default=20, metavar="N", help="rows to print (20)"
    )
    run.add_argument(
        "--set",
        type=_option,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a job option; the value is JSON or else plain text",
    )
    return parser


def _option(text: str) -> tuple[str, object]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _get_job_options(job: Job) -> dict[str, object]:
    """Return a job's keyword-only parameters and their defaults."""
    parameters = inspect.signature(job).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if param.kind is param.KEYWORD_ONLY
    }


def _format_job_list(jobs: dict[str, Job]) -> str:
    lines = []
    for module, group in groupby(jobs.values(), key=inspect.getmodule):
        lines.append(module.__name__)
        lines += (
            f"  {job.__name__:<34} {inspect.getdoc(job).splitlines()[0]}"
            for job in group
        )
    return "".join(f"{line}\n" for line in lines)


def _describe_job(job: Job) -> str:
    sections = [inspect.getdoc(job), inspect.getdoc(inspect.getmodule(job))]
    if options := _get_job_options(job):
        defaults = (
            f"  {name}={json.dumps(default)}" for name, default in options.items()
        )
        sections.append("\n".join(["Options:", *defaults]))
    return "\n\n".join(sections) + "\n"


def _run_job(job: Job, args: argparse.Namespace) -> None:
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillroll").setLevel(logging.INFO)
    options = (
        {"output_dir": args.output} if "output_dir" in _get_job_options(job) else {}
    )
    spark = build_session(f"tillroll {args.job}")
    result = job(spark, args.data, **(options | dict(args.set)))
    if args.save:
        result = Warehouse(spark, args.output).replace(args.save, result)
    if args.show:
        result.show(args.show, truncate=CELL_WIDTH)
