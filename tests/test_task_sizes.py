"""Test that stages which buffer rows in memory get more tasks, not larger ones, as the input grows."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shoptrail.jobs.curation import write_conformed_actions
from shoptrail.plans.quality import action_quality_report
from shoptrail.schemas import ACTIONS, CITIES, PRODUCTS, USERS
from tests.builders import action, make_arrow_table, make_input_df
from tests.events import collect_task_metrics

FILES, ROWS_PER_FILE = 6, 100_000
MAX_ROWS_PER_TASK = 500_000


@pytest.fixture
def actions(spark, tmp_path_factory):
    """Return a highly compressed action log read with parallelism 1. Each file duplicates one row of the previous file."""
    log_dir = tmp_path_factory.mktemp("log")
    template_table = make_arrow_table(ACTIONS, [action()] * ROWS_PER_FILE)
    for file_index in range(FILES):
        first_user_id = file_index * (ROWS_PER_FILE - 1)
        user_ids = pa.array(range(first_user_id, first_user_id + ROWS_PER_FILE))
        pq.write_table(
            template_table.drop_columns("user_id").append_column("user_id", user_ids),
            log_dir / f"{file_index}.parquet",
        )
    session = spark.newSession()
    session.conf.set("spark.sql.leafNodeDefaultParallelism", 1)
    session.conf.set("spark.sql.shuffle.partitions", 1)
    return session.read.parquet(str(log_dir))


def max_buffered_rows(spark, event_log_dir, workload) -> int:
    """Return the maximum number of rows read by any task that sorts or builds a hash table."""
    return max(
        task["Input Metrics"]["Records Read"]
        + task["Shuffle Read Metrics"]["Total Records Read"]
        for tasks in collect_task_metrics(spark, event_log_dir, workload).values()
        for task in tasks
        if task["Peak Execution Memory"] > 4 << 20
    )


def test_conformed_actions_are_sorted_by_day_in_bounded_tasks(spark, tmp_path, actions):
    def run_workload():
        assert (
            write_conformed_actions(actions, str(tmp_path / "output")).count()
            == FILES * ROWS_PER_FILE
        )

    assert (
        max_buffered_rows(spark, tmp_path / "events", run_workload) <= MAX_ROWS_PER_TASK
    )


def test_duplicate_rows_are_counted_in_bounded_tasks(spark, tmp_path, actions):
    dimensions = [
        make_input_df(actions.sparkSession, [], table)
        for table in (USERS, PRODUCTS, CITIES)
    ]

    def run_workload():
        report = action_quality_report(actions, *dimensions).collect()
        assert ("repeated_row", FILES - 1, FILES * ROWS_PER_FILE) in report

    assert (
        max_buffered_rows(spark, tmp_path / "events", run_workload) <= MAX_ROWS_PER_TASK
    )
