"""Default settings and scratch output locations for the predefined queries."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from shoptrail.plans.navigation import PURCHASE_FLOW
from shoptrail.schemas import ACTIONS
from shoptrail.sinks.blacklist import Blacklist
from shoptrail.sinks.reports import FolderReports
from shoptrail.sinks.tables import create_database
from shoptrail.sources.conditions import (
    END_DATE_FIELD,
    PAGE_FLOW_FIELD,
    START_DATE_FIELD,
)
from shoptrail.sources.tables import register_table_view, read_blacklist
from shoptrail.storage import create_scratch_dir

START_DATE, END_DATE = "2024-02-07", "2024-03-15"
CONDITIONS = json.dumps(
    {
        START_DATE_FIELD: START_DATE,
        END_DATE_FIELD: END_DATE,
        PAGE_FLOW_FIELD: ",".join(map(str, PURCHASE_FLOW)),
    }
)

TASK_ID = "adhoc"
"""Each query run writes to its own report folder, so all runs can share one task id."""

FIRST_DELIVERY_END = "2024-03-10"
TRAINING_CUTOFF = "2024-03-11"
FORECAST_DAY = "2024-03-17"


@contextmanager
def scratch_database(spark: SparkSession) -> Iterator[str]:
    """Create an empty catalog database in scratch space, yield its name, and drop it with its tables on exit."""
    name = f"shoptrail_{uuid.uuid4().hex}"
    create_database(spark, name, create_scratch_dir(spark, "warehouse"))
    try:
        yield name
    finally:
        spark.sql(f"DROP DATABASE {name} CASCADE")


@contextmanager
def action_database(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the name of a scratch database with a view of the action table in ``folder``.

    DataFrames read through the view remain valid after the database is dropped.
    """
    with scratch_database(spark) as database:
        register_table_view(spark, folder, database, ACTIONS)
        yield database


def create_temp_reports(spark: SparkSession) -> FolderReports:
    """Create an empty report sink in a scratch directory."""
    return FolderReports(create_scratch_dir(spark, "reports"))


def create_temp_blacklist(spark: SparkSession, folder: str) -> Blacklist:
    """Create a blacklist in a scratch directory, seeded with the banned users in ``folder``."""
    blacklist = Blacklist(spark, f"{create_scratch_dir(spark, 'bans')}/blacklist")
    blacklist.carry_over(read_blacklist(spark, folder))
    return blacklist
