"""Command-line interface: ``python -m kibblefit <job> <input>``, ``... query <name> <tables>`` and ``... list``."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from kibblefit.jobs import (
    owner_age,
    rating_regression,
    register,
    regression_tuning,
    regressor_comparison,
)
from kibblefit.plans import named_queries
from kibblefit.session import build_session

JOBS = {
    "register": register,
    "rating-regression": rating_regression,
    "regressor-comparison": regressor_comparison,
    "regression-tuning": regression_tuning,
    "owner-age": owner_age,
}

# Each job exposes only the options that its ``run`` function accepts.
_JOB_OPTIONS = {
    "seed": {"type": int, "help": "seed of the split and of training"},
    "skip_unknown": {
        "action": "store_true",
        "help": "set lines with a feature of -1 (unknown) aside",
    },
    "validation_share": {
        "type": float,
        "help": "choose the winner on a further side with this share of the lines",
    },
    "one_hot": {
        "action": "store_true",
        "help": "take breeds and sex as unordered categories, not as numbers",
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Invalid or missing arguments print the usage and exit with status 2 before Spark starts."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logger = logging.getLogger("kibblefit")
    handler = logging.StreamHandler(sys.stdout)
    logger.setLevel(logging.INFO)
    logger.addHandler(handler)
    try:
        if args.command == "list":
            for name, query in sorted(named_queries().items()):
                print(f"{name}: {_docstring_summary(query)}")
        elif args.command == "query":
            _run_query(parser, args)
        else:
            job_kwargs = {
                name: value
                for name, value in vars(args).items()
                if name in _JOB_OPTIONS
            }
            JOBS[args.command].run(
                build_session(), args.input, args.output, **job_kwargs
            )
    finally:
        logger.removeHandler(handler)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="kibblefit")
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, job in JOBS.items():
        job_parser = subparsers.add_parser(
            name, help=_docstring_summary(job), description=_docstring_summary(job)
        )
        job_parser.add_argument(
            "input",
            help="a CSV file, folder or glob, or a .parquet table of received lines",
        )
        job_parser.add_argument(
            "--output",
            help="new folder for tables and report (default: in spark.checkpoint.dir)",
        )
        for name, option_spec in _JOB_OPTIONS.items():
            if name in inspect.signature(job.run).parameters:
                job_parser.add_argument(
                    f"--{name.replace('_', '-')}",
                    default=argparse.SUPPRESS,
                    **option_spec,
                )
    subparsers.add_parser("list", help="List the named queries.")
    query_parser = subparsers.add_parser("query", help="Run a named query.")
    query_parser.add_argument("name", help="one of the names that 'list' prints")
    query_parser.add_argument("tables", help="the folder that holds the Parquet tables")
    query_parser.add_argument(
        "--output",
        help="new Parquet table for the result (default: show its first rows)",
    )
    query_parser.add_argument(
        "--state",
        help="folder in which a streaming or resumable query keeps its progress",
    )
    return parser


def _run_query(parser: argparse.ArgumentParser, args: argparse.Namespace) -> None:
    query = named_queries().get(args.name)
    if query is None:
        parser.error(f"there is no query {args.name}; see 'kibblefit list'")
    if args.state and "state" not in inspect.signature(query).parameters:
        parser.error(f"{args.name} keeps no state")
    result = query(
        build_session(), args.tables, **({"state": args.state} if args.state else {})
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _docstring_summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0]
