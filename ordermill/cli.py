"""Command-line interface for listing and running jobs."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import date

from ordermill.plans.jobs import JOBS
from ordermill.session import build_session

# Job-specific options, keyed by job parameter name.
_JOB_OPTION_SPECS = {
    "output_dir": (
        "--output-dir",
        str,
        "folder for the tables that the job stores or maintains",
    ),
    "cutoff": ("--cutoff", date.fromisoformat, "first day left out, as YYYY-MM-DD"),
    "last_day": (
        "--last-day",
        date.fromisoformat,
        "last day that the logs cover, as YYYY-MM-DD",
    ),
    "every": (
        "--every",
        str,
        "keep a stream running, with a batch every, say, '1 minute'",
    ),
    "table": ("--table", str, "name of the catalog table to replace"),
    "customer_ids": ("--customer", str, "a card to report on; may be repeated"),
    "products": (
        "--product",
        json.loads,
        "pizza_id, pizza_name and toppings as a JSON object",
    ),
    "load_number": (
        "--load-number",
        int,
        "number under which the source rows are one new load",
    ),
    "ids_per_range": (
        "--ids-per-range",
        int,
        "order ids in one bucket of a stored table",
    ),
    "days_per_bucket": (
        "--days-per-bucket",
        int,
        "days in one bucket of a stream's tables",
    ),
}
_REPEATABLE_OPTIONS = ("customer_ids", "products")


def main(arguments: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(arguments)
    if args.command == "list":
        for name, job in JOBS.items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return

    job = JOBS[args.job]
    job_kwargs = {
        name: getattr(args, name) for name in _JOB_OPTION_SPECS if name in args
    }
    for name in job_kwargs.keys() - inspect.signature(job).parameters.keys():
        parser.error(f"{args.job} takes no {_JOB_OPTION_SPECS[name][0]}")

    logging.basicConfig(format="%(message)s")
    logging.getLogger("ordermill").setLevel(logging.INFO)
    result = job(build_session(args.master), args.source_dir, **job_kwargs)
    if args.save_as:
        result.write.parquet(args.save_as)
    else:
        result.show(args.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ordermill", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name and describe every job")
    run = subparsers.add_parser("run", help="run a job")
    run.add_argument(
        "job", choices=JOBS, metavar="job", help="a name that 'list' prints"
    )
    run.add_argument(
        "source_dir", help="folder with the source tables, as <name>.parquet"
    )
    for name, (flag, arg_type, help_text) in _JOB_OPTION_SPECS.items():
        action = "append" if name in _REPEATABLE_OPTIONS else "store"
        run.add_argument(
            flag,
            dest=name,
            action=action,
            type=arg_type,
            default=argparse.SUPPRESS,
            help=help_text,
        )
    run.add_argument(
        "--save-as", metavar="PATH", help="a new Parquet folder for the result"
    )
    run.add_argument(
        "--rows", type=int, default=30, help="rows to print if the result isn't saved"
    )
    run.add_argument("--master", help="Spark master, if spark-submit does not set one")
    return parser
