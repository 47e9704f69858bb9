"""Command-line interface for listing, describing and running jobs."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path
from types import ModuleType
from typing import Any

from caretally.jobs import JOB_MODULES, collect_jobs
from caretally.session import build_session
from caretally.sources.csv_files import write_csv
from caretally.sources.json_files import write_json
from caretally.sources.parquet import write_table

_WRITERS = {"parquet": write_table, "csv": write_csv, "json": write_json}


def main(
    argv: Sequence[str] | None = None, areas: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Run a CLI command against the jobs exported by the modules in ``areas``."""
    parser = _build_parser()
    jobs = collect_jobs(areas)
    args = parser.parse_args(argv)
    if args.command == "list":
        for module in areas:
            print(_get_docstring_summary(module))
            print(
                *(
                    f"  {name:32}{_get_docstring_summary(jobs[name])}"
                    for name in module.__all__
                ),
                sep="\n",
            )
        return
    if args.job not in jobs:
        parser.error(f"there is no job {args.job!r}; the command 'list' shows them all")

    job = jobs[args.job]
    _, input_param, *params = inspect.signature(job).parameters.values()
    if args.command == "describe":
        print(f"{inspect.getdoc(job)}\n\nInput: {input_param.name}")
        print(*(f"  {param.name} = {param.default!r}" for param in params), sep="\n")
        return

    job_kwargs = dict(args.set)
    param_names = [param.name for param in params]
    if unknown_params := sorted(set(job_kwargs) - set(param_names)):
        parser.error(
            f"{args.job} has no parameter {', '.join(unknown_params)}; it has {param_names}"
        )
    if args.output and "output_dir" in param_names:
        job_kwargs["output_dir"] = args.output
    _run_job(job, args.input, job_kwargs, args.output, args.format)


def _run_job(
    job: Callable,
    input_dir: str,
    job_kwargs: dict[str, Any],
    output_dir: str | None,
    output_format: str,
) -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("caretally").setLevel(logging.INFO)
    result_df = job(build_session(f"caretally {job.__name__}"), input_dir, **job_kwargs)
    if output_dir:
        _WRITERS[output_format](result_df, f"{output_dir}/result")
    else:
        result_df.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="caretally", description="Staffing, pay and billing jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")
    describe_parser = subparsers.add_parser(
        "describe", help="show what a job does, and its parameters"
    )
    run_parser = subparsers.add_parser("run", help="run a job")
    for subparser in (describe_parser, run_parser):
        subparser.add_argument("job")
    run_parser.add_argument(
        "--input", required=True, help="the folder that the job reads"
    )
    run_parser.add_argument(
        "--output",
        help="the folder for the job's tables and its result; without it, rows are shown",
    )
    run_parser.add_argument(
        "--format", choices=_WRITERS, default="parquet", help="the format of the result"
    )
    run_parser.add_argument(
        "--set",
        type=_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job, as JSON, as plain text, or as @FILE for a file's bytes",
    )
    return parser


def _setting(text: str) -> tuple[str, Any]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    if value.startswith("@"):
        return name, Path(value[1:]).read_bytes()
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def _get_docstring_summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0]
