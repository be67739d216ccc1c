"""CLI commands for running streaming jobs and maintaining their blacklist."""

from __future__ import annotations

import inspect
from argparse import SUPPRESS, BooleanOptionalAction, Namespace

from pyspark.sql import SparkSession

from shoptrail.cli.arguments import (
    add_command,
    add_endpoint_arguments,
    endpoint,
    get_docstring_summary,
)
from shoptrail.schemas import (
    BLACKLIST,
    AD_COUNTER_CARRYOVER,
    USERS,
    enforce_table_schema,
)
from shoptrail.sinks.blacklist import Blacklist
from shoptrail.sources.conditions import Conditions
from shoptrail.sources.streams import PARQUET, Endpoint
from shoptrail.streaming import (
    bans,
    bursts,
    conversions,
    ingest,
    page_flow,
    rankings,
    serving,
    totals,
    trend,
)
from shoptrail.streaming.runner import BATCH_INTERVAL, await_termination

JOBS = {
    "ingest": ingest.ClickIngest,
    "latest-clicks": ingest.LatestClicks,
    "feed-health": ingest.FeedHealth,
    "blacklist": bans.ClickBlacklist,
    "blacklist-counters": bans.BlacklistCounters,
    "top-ads-after-bans": bans.TopAdsAfterBans,
    "serving-store": serving.ServingStore,
    "totals": totals.AdClickTotals,
    "merged-counters": totals.MergedCounters,
    "totals-with-cutoff": totals.TotalsWithCutoff,
    "distinct-totals": totals.DistinctClickTotals,
    "audience": totals.AdAudience,
    "area-reach": totals.AreaReach,
    "top-ads": rankings.TopAdsPerArea,
    "top-categories": rankings.TopCategories,
    "trend": trend.ClickTrend,
    "trend-feed": trend.TrendChartFeed,
    "event-time-trend": trend.EventTimeClickTrend,
    "bursts": bursts.ClickBursts,
    "conversions": conversions.ClickConversions,
    "page-conversion": page_flow.PageConversion,
}

# Each job gets a CLI flag for every constructor parameter listed here. Defaults come from the constructor.
_JOB_ARGUMENTS = {
    "blacklist": {"required": True, "help": "the folder of the stored blacklist"},
    "carryover": {
        "required": True,
        "help": "the Parquet table of carried-over counters",
    },
    "users": {"required": True, "help": "the Parquet table of accounts"},
    "action_source": {
        "required": True,
        "help": "the folder in which action files arrive",
    },
    "threshold": {
        "type": int,
        "help": "the clicks on one ad in one day that lead to a ban",
    },
    "enforce": {
        "action": BooleanOptionalAction,
        "help": "whether to drop the clicks of banned users",
    },
    "strict_order": {
        "action": BooleanOptionalAction,
        "help": "whether to stop if a ban's clicks come out of order",
    },
    "max_lateness": {
        "help": "ignore clicks later than this, such as '2 days', to bound the state"
    },
    "n": {"type": int, "help": "the length of the ranking"},
    "window_seconds": {"type": int, "help": "the length of a chart"},
    "slide_seconds": {"type": int, "help": "the time between two charts"},
    "bucket_seconds": {"type": int, "help": "the width of a chart's buckets"},
    "show": {
        "action": BooleanOptionalAction,
        "help": "whether to print finished charts (default: unless --once)",
    },
    "grace_seconds": {"type": int, "help": "how long after its end a day closes"},
    "gap_seconds": {"type": int, "help": "the longest pause within a burst"},
    "min_clicks": {"type": int, "help": "the fewest clicks that make a burst"},
    "within_seconds": {"type": int, "help": "how soon an order must follow a click"},
    "flow": {
        "type": lambda text: Conditions(flow_text=text).flow(),
        "help": "page ids joined by commas",
    },
}

# Loaders that convert path arguments into the objects the job constructors expect.
_ARGUMENT_LOADERS = {
    "blacklist": Blacklist,
    "carryover": lambda spark, path: enforce_table_schema(
        spark.read.parquet(path), AD_COUNTER_CARRYOVER
    ),
    "users": lambda spark, path: enforce_table_schema(spark.read.parquet(path), USERS),
    "action_source": lambda spark, path: Endpoint.files(path),
}


def _run_streaming_job(spark: SparkSession, arguments: Namespace) -> None:
    """Run a streaming job, resuming from its checkpoints."""
    job_kwargs = {
        name: (
            _ARGUMENT_LOADERS[name](spark, value)
            if name in _ARGUMENT_LOADERS
            else value
        )
        for name, value in vars(arguments).items()
        if name in _JOB_ARGUMENTS
    }
    job = JOBS[arguments.job](
        spark, endpoint(arguments), arguments.folder, **job_kwargs
    )
    await_termination(job.start(None if arguments.once else arguments.interval))


def _ban_users(spark: SparkSession, arguments: Namespace) -> None:
    """Add users to a persisted blacklist. Running jobs pick them up in their next micro-batch."""
    blacklist = Blacklist(spark, arguments.blacklist)
    add_users = blacklist.carry_over if arguments.carried_over else blacklist.add
    add_users(enforce_table_schema(spark.read.parquet(arguments.users), BLACKLIST))


def add_commands(subparsers) -> None:
    """Register the streaming subcommands."""
    job_subparsers = add_command(
        subparsers, "stream", _run_streaming_job
    ).add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job_cls in JOBS.items():
        parser = job_subparsers.add_parser(
            name,
            help=get_docstring_summary(job_cls),
            description=get_docstring_summary(job_cls),
        )
        add_endpoint_arguments(parser, PARQUET)
        parser.add_argument(
            "--folder",
            required=True,
            help="the folder of the job's checkpoints and tables",
        )
        parser.add_argument(
            "--interval",
            default=BATCH_INTERVAL,
            help=f"between batches (default {BATCH_INTERVAL})",
        )
        parser.add_argument(
            "--once",
            action="store_true",
            help="handle what the source holds now, then stop",
        )
        for param_name in inspect.signature(job_cls).parameters:
            if param_name in _JOB_ARGUMENTS:
                parser.add_argument(
                    f"--{param_name.replace('_', '-')}",
                    default=SUPPRESS,
                    **_JOB_ARGUMENTS[param_name],
                )

    parser = add_command(subparsers, "ban", _ban_users)
    parser.add_argument("--blacklist", **_JOB_ARGUMENTS["blacklist"])
    parser.add_argument(
        "--users", required=True, help="a Parquet table with a user_id column"
    )
    parser.add_argument(
        "--carried-over",
        action="store_true",
        help="they were banned before this list was kept",
    )
