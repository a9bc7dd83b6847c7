"""Registration and dispatch of job subcommands."""

from __future__ import annotations

from argparse import ArgumentDefaultsHelpFormatter, ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from feedtide.cli import service, side_streams, upkeep
from feedtide.cli.options import Command

JOB_COMMANDS = (*service.COMMANDS, *side_streams.COMMANDS, *upkeep.COMMANDS)


def build_parser(commands: Sequence[Command] = JOB_COMMANDS) -> ArgumentParser:
    """Build an argument parser that sets ``args.run`` to the selected command's handler."""
    parser = ArgumentParser(
        prog="feedtide",
        description="Trend analytics over a feed of social-media posts.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in commands:
        help_text = command.run.__doc__
        subparser = subparsers.add_parser(
            command.name,
            help=help_text,
            description=help_text,
            formatter_class=ArgumentDefaultsHelpFormatter,
        )
        subparser.set_defaults(run=command.run)
        for add_options in command.option_groups:
            add_options(subparser)
    return parser


def run_command(spark: SparkSession, argv: Sequence[str]):
    """Parse ``argv``, run the selected job in an existing Spark session, and return its result."""
    args = build_parser().parse_args(argv)
    return args.run(spark, args)
