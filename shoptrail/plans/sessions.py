"""Session-level metrics, bot detection and sessionization."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.times import MINUTE
from shoptrail.operators.actions import (
    CLICK,
    ORDER,
    PAY,
    SEARCH,
    classify_action,
    filter_session_actions,
)
from shoptrail.operators.sequence import (
    aggregate_gap_buckets,
    merge_buckets_into_runs,
    with_rolling_sum,
)
from shoptrail.storage import materialize

_COUNTED_KINDS = (SEARCH, CLICK, ORDER, PAY)


def session_summary(actions: DataFrame) -> DataFrame:
    """Return one row per session with its user, duration, entry and exit pages, and action counts by kind.

    A session with multiple users is assigned the smallest user id. Aggregating by page and then by
    session avoids sorting the actions within each session.
    """
    page_stats = (
        classify_action(filter_session_actions(actions))
        .groupBy("session_id", "page_id")
        .agg(
            F.expr("min(user_id) as user_id"),
            F.expr("min(second) as first_second"),
            F.expr("max(second) as last_second"),
            F.expr("count(*) as action_count"),
            *(
                F.expr(f"count_if(action_kind = '{kind}') as {kind}_count")
                for kind in _COUNTED_KINDS
            ),
        )
    )
    return page_stats.groupBy("session_id").agg(
        F.expr("min(user_id) as user_id"),
        F.expr("timestamp_seconds(min(first_second)) as started_at"),
        F.expr("timestamp_seconds(max(last_second)) as ended_at"),
        F.expr("max(last_second) - min(first_second) as duration_s"),
        F.expr("min(struct(first_second, page_id)).page_id as entry_page"),
        F.expr("max(struct(last_second, page_id)).page_id as exit_page"),
        F.expr("sum(action_count) as action_count"),
        F.expr("count(*) as page_count"),
        *(F.expr(f"sum({kind}_count) as {kind}_count") for kind in _COUNTED_KINDS),
    )


def robot_sessions(
    actions: DataFrame, min_actions: int = 30, window_seconds: int = MINUTE
) -> DataFrame:
    """Return sessions with at least ``min_actions`` in a rolling ``window_seconds``, and their first peak time."""
    counts = (
        filter_session_actions(actions)
        .groupBy("session_id", "second")
        .agg(F.expr("count(*) as actions"))
    )
    return (
        with_rolling_sum(
            counts, ["session_id"], "second", "actions", window_seconds, "pace"
        )
        .groupBy("session_id")
        .agg(
            F.expr("max(pace) as peak_actions"),
            F.expr("timestamp_seconds(min(struct(-pace, second)).second) as peak_at"),
            F.expr("sum(actions) as action_count"),
        )
        .filter(F.col("peak_actions") >= min_actions)
    )


def exclude_robot_sessions(
    actions: DataFrame, min_actions: int = 30, window_seconds: int = MINUTE
) -> DataFrame:
    """Drop the actions of sessions flagged by :func:`robot_sessions`, for reports on human traffic only."""
    robot_ids = materialize(
        robot_sessions(actions, min_actions, window_seconds).select("session_id"),
        "robots",
    )
    return actions.join(robot_ids, "session_id", "left_anti").select(actions.columns)


def visits_by_inactivity(
    actions: DataFrame, gap_seconds: int = 30 * MINUTE
) -> DataFrame:
    """Split each session into numbered visits at every inactivity gap longer than ``gap_seconds``."""
    buckets = aggregate_gap_buckets(
        filter_session_actions(actions), ["session_id"], "second", gap_seconds
    )
    return merge_buckets_into_runs(buckets, ["session_id"], gap_seconds).selectExpr(
        "session_id",
        "run_no as visit_no",
        "timestamp_seconds(first_time) as started_at",
        "timestamp_seconds(last_time) as ended_at",
        "row_count as action_count",
    )
