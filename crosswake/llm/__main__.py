"""Command-line interface for the corpus queries: ``python -m crosswake.llm --help``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from crosswake.llm.queries import QUERIES
from crosswake.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the selected query, creating a Spark session if none is provided."""
    parser = argparse.ArgumentParser(
        prog="crosswake.llm", description="Prepare text for training language models."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=inspect.getdoc(query))
        subparser.add_argument(
            "--data", required=True, help="folder of the corpus tables"
        )
        subparser.add_argument(
            "--output",
            help="new folder for the result as Parquet; without it, some rows are shown",
        )
        subparser.set_defaults(query=query)

    args = parser.parse_args(argv)
    result = args.query(spark or build_session(), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


if __name__ == "__main__":
    main()
