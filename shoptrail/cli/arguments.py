"""Argument helpers shared by the CLI commands."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable

from pyspark.sql import SparkSession

from shoptrail.sinks.reports import FolderReports, JdbcReports, ReportDestination
from shoptrail.sources.streams import Endpoint


def get_docstring_summary(obj: object) -> str:
    """Return the first line of an object's docstring, formatted as help text."""
    return inspect.getdoc(obj).splitlines()[0].replace("``", "")


def add_command(
    subparsers, name: str, handler: Callable[[SparkSession, Namespace], None]
) -> ArgumentParser:
    """Register a subcommand, using its handler's docstring summary as the help text."""
    parser = subparsers.add_parser(
        name,
        help=get_docstring_summary(handler),
        description=get_docstring_summary(handler),
    )
    parser.set_defaults(run=handler)
    return parser


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def add_key_value_argument(parser: ArgumentParser, flag: str, help_text: str) -> None:
    """Add a repeatable NAME=VALUE flag."""
    parser.add_argument(
        flag,
        action="append",
        type=_parse_key_value,
        default=[],
        metavar="NAME=VALUE",
        help=help_text,
    )


def add_input_argument(parser: ArgumentParser) -> None:
    """Add the ``--input`` argument for the directory of input tables."""
    parser.add_argument("--input", required=True, help="the folder of input tables")


def add_endpoint_arguments(parser: ArgumentParser, file_format: str) -> None:
    """Add arguments that select either a Kafka topic or a directory of files; see :func:`endpoint`."""
    endpoint_group = parser.add_mutually_exclusive_group(required=True)
    endpoint_group.add_argument("--topic", help="a Kafka topic")
    endpoint_group.add_argument("--files", help="a folder of files")
    parser.add_argument("--servers", default="localhost:9092", help="the Kafka brokers")
    parser.add_argument(
        "--format",
        default=file_format,
        help=f"the format of the files (default {file_format})",
    )
    add_key_value_argument(parser, "--option", "an option of the Spark connector")


def endpoint(arguments: Namespace) -> Endpoint:
    """Build a Kafka or file endpoint from the parsed arguments."""
    options = dict(arguments.option)
    if arguments.topic:
        return Endpoint.kafka(arguments.servers, arguments.topic, **options)
    return Endpoint.files(arguments.files, arguments.format, **options)


def add_destination_arguments(parser: ArgumentParser) -> None:
    """Add the report destination and task id arguments; see :func:`build_report_destination`."""
    destination_group = parser.add_mutually_exclusive_group(required=True)
    destination_group.add_argument("--output", help="the folder of the report tables")
    destination_group.add_argument(
        "--jdbc-url", help="the database of the report tables"
    )
    add_key_value_argument(parser, "--jdbc-property", "a property of the connection")
    parser.add_argument(
        "--task-id", help="the id of the run; give that of a stopped run to finish it"
    )


def build_report_destination(arguments: Namespace) -> ReportDestination:
    """Build a JDBC or file-based report destination from the parsed arguments."""
    if arguments.jdbc_url:
        return JdbcReports(arguments.jdbc_url, dict(arguments.jdbc_property))
    return FolderReports(arguments.output)
