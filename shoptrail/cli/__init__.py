"""Command-line interface. Each command handler takes a Spark session and the parsed arguments."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from shoptrail.cli import batch, streams
from shoptrail.cli.arguments import add_key_value_argument
from shoptrail.session import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build the top-level parser. The parsed namespace exposes the selected command's handler as ``run``."""
    parser = argparse.ArgumentParser(
        prog="shoptrail", description="Clickstream and ad-click analytics."
    )
    parser.add_argument(
        "--master", help="the Spark master; by default that of spark-submit"
    )
    parser.add_argument(
        "--hive", action="store_true", help="use the Hive metastore as the catalog"
    )
    add_key_value_argument(parser, "--conf", "a Spark setting")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    batch.add_commands(subparsers)
    streams.add_commands(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command in its own Spark session."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("shoptrail").setLevel(logging.INFO)
    with build_session(
        master=arguments.master, settings=dict(arguments.conf), hive=arguments.hive
    ) as spark:
        arguments.run(spark, arguments)
