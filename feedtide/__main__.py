"""CLI entry point. See ``python -m feedtide --help``."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from feedtide.cli.commands import JOB_COMMANDS, build_parser
from feedtide.cli.options import Command, UsageError
from feedtide.plans import catalog
from feedtide.session import open_session
from feedtide.sources.layout import SchemaError


def _add_query_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "name", choices=sorted(catalog()), metavar="name", help="one of: %(choices)s"
    )
    parser.add_argument(
        "--data-dir", required=True, help="data folder with the input tables"
    )


def _run_query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query against a data directory."""
    return catalog()[args.name](spark, args.data_dir)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print or save the resulting DataFrame, if any."""
    parser = build_parser(
        [*JOB_COMMANDS, Command("query", _run_query, [_add_query_options])]
    )
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set it"
    )
    parser.add_argument(
        "--save-to",
        help="new folder to write the resulting rows to as Parquet; else they are printed",
    )
    parser.add_argument(
        "--show", type=int, default=100, help="rows to print (default: %(default)s)"
    )
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("feedtide").setLevel(logging.INFO)
    try:
        result = args.run(open_session(master=args.master), args)
    except (UsageError, SchemaError) as error:
        parser.error(str(error))
    if isinstance(result, DataFrame):
        if args.save_to:
            result.write.parquet(args.save_to)
        else:
            result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
