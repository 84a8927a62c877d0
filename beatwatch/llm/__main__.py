"""Run a named corpus query on a data directory and write the result as Parquet."""

import argparse
from collections.abc import Sequence

from beatwatch.catalog import get_docstring_summary
from beatwatch.llm.queries import QUERIES
from beatwatch.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser("python -m beatwatch.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=get_docstring_summary(query)
        )
        subparser.add_argument(
            "data", help="the folder that holds each table as <name>.parquet"
        )
        subparser.add_argument("output", help="a folder that does not exist yet")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
