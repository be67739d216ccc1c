"""CLI commands for batch jobs."""

from __future__ import annotations

from argparse import Namespace
from dataclasses import fields

from pyspark.sql import SparkSession

from shoptrail.cli.arguments import (
    add_command,
    add_destination_arguments,
    add_endpoint_arguments,
    add_input_argument,
    build_report_destination,
    endpoint,
    get_docstring_summary,
)
from shoptrail.jobs import curation, reports
from shoptrail.jobs.daily_counts import DailyCategoryCounts
from shoptrail.jobs.erasure import erase_users
from shoptrail.jobs.publishing import publish_clicks
from shoptrail.jobs.warehouse import load_warehouse
from shoptrail.queries import all_queries
from shoptrail.schemas import ACTIONS, AD_LOG, AD_COUNTER_CARRYOVER, PRODUCTS, TASKS
from shoptrail.sinks.console import write_to_console
from shoptrail.sources.generate import (
    ShopConfig,
    generate_actions,
    generate_ad_clicks,
    generate_dimensions,
)
from shoptrail.sources.streams import TEXT
from shoptrail.sources.tables import (
    read_actions,
    read_ad_clicks,
    read_table,
    table_path,
)

_STORED_REPORTS = {
    "top-categories": reports.report_top_categories,
    "top-sessions": reports.report_top_sessions,
    "all": reports.run_all_reports,
}
_PRINTED_REPORTS = {
    "page-conversion": reports.report_page_conversion,
    "page-dwell-time": reports.report_page_dwell_time,
}
_CURATED_TABLES = {
    "actions": lambda spark, input_dir, output_dir: curation.write_conformed_actions(
        read_actions(spark, input_dir), output_dir
    ),
    "sessions": lambda spark, input_dir, output_dir: curation.write_sessions(
        read_actions(spark, input_dir), output_dir
    ),
    "purchase-lines": lambda spark, input_dir, output_dir: curation.write_purchase_lines(
        read_actions(spark, input_dir),
        read_table(spark, input_dir, PRODUCTS),
        output_dir,
    ),
    "ad-audiences": lambda spark, input_dir, output_dir: curation.write_ad_audiences(
        read_ad_clicks(spark, input_dir), output_dir
    ),
    "counters": lambda spark, input_dir, output_dir: curation.import_counters(
        read_table(spark, input_dir, AD_COUNTER_CARRYOVER), output_dir
    ),
}


def _run_query(spark: SparkSession, arguments: Namespace) -> None:
    """Run a predefined query and print or save its result."""
    result = all_queries()[arguments.name].run(spark, arguments.input)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        write_to_console(result)


def _load_warehouse(spark: SparkSession, arguments: Namespace) -> None:
    """Overwrite the warehouse tables with the tables in the input directory."""
    write_to_console(load_warehouse(spark, arguments.input, arguments.database))


def _run_report(spark: SparkSession, arguments: Namespace) -> None:
    """Run a report on the warehouse's action table."""
    report_args = (spark, arguments.conditions, arguments.database)
    if arguments.name in _PRINTED_REPORTS:
        _PRINTED_REPORTS[arguments.name](*report_args)
    else:
        write_to_console(
            _STORED_REPORTS[arguments.name](
                *report_args, build_report_destination(arguments), arguments.task_id
            )
        )


def _run_tasks(spark: SparkSession, arguments: Namespace) -> None:
    """Append the top categories for each requested task to the report history."""
    actions = read_actions(spark, arguments.input)
    tasks = read_table(spark, arguments.input, TASKS)
    reports.run_category_tasks(
        actions, tasks, build_report_destination(arguments), arguments.task_id
    )


def _curate_table(spark: SparkSession, arguments: Namespace) -> None:
    """Build a curated table from the raw inputs, overwriting any existing output."""
    _CURATED_TABLES[arguments.table](spark, arguments.input, arguments.output)


def _merge_daily_counts(spark: SparkSession, arguments: Namespace) -> None:
    """Merge a delivery of actions into the daily category counts table."""
    DailyCategoryCounts(spark, arguments.output).merge(
        read_actions(spark, arguments.input), arguments.delivery
    )


def _run_erasure(spark: SparkSession, arguments: Namespace) -> None:
    """Write copies of the logs, blacklist and counters with the given users' rows removed."""
    write_to_console(
        erase_users(
            spark,
            arguments.input,
            spark.read.parquet(arguments.users),
            arguments.output,
        )
    )


def _run_publish(spark: SparkSession, arguments: Namespace) -> None:
    """Publish the valid clicks of users who are not blacklisted."""
    publish_clicks(spark, arguments.input, endpoint(arguments))


def _generate_test_data(spark: SparkSession, arguments: Namespace) -> None:
    """Generate synthetic input tables for load testing."""
    config = ShopConfig(
        **{field.name: getattr(arguments, field.name) for field in fields(ShopConfig)}
    )
    tables = {
        ACTIONS: generate_actions(spark, arguments.sessions, config),
        AD_LOG: generate_ad_clicks(spark, arguments.clicks, config),
        **generate_dimensions(spark, config),
    }
    for table, df in tables.items():
        df.write.parquet(table_path(arguments.output, table))


def add_commands(subparsers) -> None:
    """Register the batch subcommands."""
    query_subparsers = add_command(subparsers, "query", _run_query).add_subparsers(
        dest="name", required=True, metavar="NAME"
    )
    for name, query in sorted(all_queries().items()):
        parser = query_subparsers.add_parser(
            name, help=get_docstring_summary(query.run)
        )
        add_input_argument(parser)
        parser.add_argument(
            "--output",
            help="a new folder for the result; without it the first rows are shown",
        )

    parser = add_command(subparsers, "load-warehouse", _load_warehouse)
    add_input_argument(parser)
    parser.add_argument("--database", required=True)

    report_subparsers = add_command(subparsers, "report", _run_report).add_subparsers(
        dest="name", required=True
    )
    for name, report_fn in {**_STORED_REPORTS, **_PRINTED_REPORTS}.items():
        parser = report_subparsers.add_parser(
            name, help=get_docstring_summary(report_fn)
        )
        parser.add_argument(
            "--conditions",
            required=True,
            help="JSON with startDate, endDate and targetPageFlow",
        )
        parser.add_argument("--database", required=True)
        if name in _STORED_REPORTS:
            add_destination_arguments(parser)

    parser = add_command(subparsers, "run-tasks", _run_tasks)
    add_input_argument(parser)
    add_destination_arguments(parser)

    parser = add_command(subparsers, "curate", _curate_table)
    parser.add_argument("table", choices=_CURATED_TABLES)
    add_input_argument(parser)
    parser.add_argument(
        "--output", required=True, help="the folder of the curated tables"
    )

    parser = add_command(subparsers, "merge-daily-counts", _merge_daily_counts)
    add_input_argument(parser)
    parser.add_argument(
        "--output", required=True, help="the folder of the table and its ledger"
    )
    parser.add_argument(
        "--delivery", required=True, help="the delivery's id; a repeated id counts once"
    )

    parser = add_command(subparsers, "erase", _run_erasure)
    add_input_argument(parser)
    parser.add_argument(
        "--users",
        required=True,
        help="a Parquet table with the user_id of everyone to erase",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="a new folder, or that of a stopped run to finish it",
    )

    parser = add_command(subparsers, "publish", _run_publish)
    add_input_argument(parser)
    add_endpoint_arguments(parser, TEXT)

    parser = add_command(subparsers, "generate", _generate_test_data)
    parser.add_argument("--output", required=True, help="a new folder for the tables")
    parser.add_argument("--sessions", type=int, default=10_000)
    parser.add_argument("--clicks", type=int, default=100_000)
    for field in fields(ShopConfig):
        parser.add_argument(
            f"--{field.name.replace('_', '-')}",
            type=type(field.default),
            default=field.default,
        )
