"""Command-line interface with one subcommand per job."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

import shelfpulse
from shelfpulse.cli import batches, streams
from shelfpulse.session import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for all subcommands. The parsed arguments expose the handler as ``run``."""
    parser = argparse.ArgumentParser(prog="shelfpulse", description=shelfpulse.__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for command in (*streams.COMMANDS, *batches.COMMANDS):
        command.add_to(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, reusing the active Spark session if there is one."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(shelfpulse.__name__).setLevel(logging.INFO)
    args.run(
        SparkSession.getActiveSession() or build_session(f"shelfpulse {args.command}"),
        args,
    )
