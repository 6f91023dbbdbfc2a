"""Command-line interface for the corpus operators: `python -m mailtremor.llm --help`."""

import argparse
import inspect
from collections.abc import Sequence

from mailtremor.llm import queries
from mailtremor.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="mailtremor.llm", description=queries.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__:
            subparser = subparsers.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            subparser.add_argument(
                "--tables", required=True, help="the folder with the input tables"
            )
            subparser.add_argument(
                "--output",
                required=True,
                help="a new folder for the result, as Parquet",
            )
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
