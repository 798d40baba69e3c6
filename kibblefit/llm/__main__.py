"""Command-line interface for the corpus queries: ``python -m kibblefit.llm <query> <tables>``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from kibblefit.llm import queries
from kibblefit.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="kibblefit.llm")
    subparsers = parser.add_subparsers(metavar="query", required=True)
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__:
            subparser = subparsers.add_parser(
                name, help=inspect.getdoc(query), description=inspect.getdoc(query)
            )
            subparser.add_argument(
                "tables", help="the folder that holds the Parquet tables"
            )
            subparser.add_argument(
                "--output",
                help="new Parquet table for the result (default: show its first rows)",
            )
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    result = args.query(build_session(), args.tables)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
