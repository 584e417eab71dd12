"""Command-line interface with one subcommand per job and one option per job parameter."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Mapping, Sequence

from zonelens.errors import InputError
from zonelens.jobs import Job, discover_all_jobs
from zonelens.session import build_session
from zonelens.sources.stored import StoredTable


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser that returns the selected `job` and its arguments. `jobs` defaults to all domain jobs."""
    parser = argparse.ArgumentParser(
        prog="zonelens", description="Run one job on a folder of input."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted((jobs or discover_all_jobs()).items()):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("data_dir", help="folder with the input")
        _add_job_options(subparser, job)
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="store the returned rows here as a Parquet table",
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=5,
            help="rows to preview (default: 5)",
        )
        subparser.set_defaults(job=job)
    return parser


def _add_job_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        flag = f"--{parameter.name.replace('_', '-')}"
        default = parameter.default
        if default is None:
            subparser.add_argument(flag, required=parameter.name == "out_dir")
        else:
            kwargs = (
                {"action": argparse.BooleanOptionalAction}
                if isinstance(default, bool)
                else {"type": type(default)}
            )
            subparser.add_argument(
                flag, default=default, help=f"default: {default}", **kwargs
            )


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> int:
    """Run the selected job. Return 0 on success, or print the error and return 2 on invalid input."""
    args = vars(build_parser(jobs).parse_args(argv))
    job, save_path, preview_rows = (args.pop(name) for name in ("job", "save", "show"))
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("zonelens").setLevel(logging.INFO)

    spark = build_session()
    try:
        result_df = job(spark, **args)
    except InputError as error:
        print(f"zonelens: {error}", file=sys.stderr)
        return 2
    if save_path:
        table = StoredTable(spark, save_path, result_df.schema)
        table.replace(result_df)
        result_df = table.read()
    if preview_rows > 0:
        result_df.show(preview_rows, truncate=60)
    return 0
