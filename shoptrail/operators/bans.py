"""Blacklist rule: permanently ban users who reach the daily click limit on a single ad."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.times import add_seconds, floor_time
from shoptrail.operators.clicks import USER_COUNTER_KEYS, count_clicks

DAILY_CLICK_LIMIT = 100
"""Number of clicks per user, ad and event day that triggers a ban."""

CHECK_INTERVAL_SECONDS = 5
"""Length of the epoch-aligned arrival-time intervals. The rule is evaluated at the end of each one."""


def filter_click_threshold(
    counts_df: DataFrame, threshold: int = DAILY_CLICK_LIMIT
) -> DataFrame:
    """Return the distinct users with a ``click_count`` at or above the threshold."""
    return (
        counts_df.filter(F.col("click_count") >= threshold).select("user_id").distinct()
    )


def anti_join_blacklist(clicks_df: DataFrame, blacklist_df: DataFrame) -> DataFrame:
    """Drop rows from blacklisted users. The blacklist only grows, so Spark picks the join strategy by size."""
    return clicks_df.join(
        blacklist_df.select("user_id"), "user_id", "left_anti"
    ).select(*clicks_df.columns)


def with_blacklist_flag(
    df: DataFrame, blacklist_df: DataFrame, output_col: str = "listed"
) -> DataFrame:
    """Add a boolean column indicating whether each row's user is blacklisted."""
    flagged_users_df = (
        blacklist_df.select("user_id").distinct().withColumn(output_col, F.lit(True))
    )
    return df.join(flagged_users_df, "user_id", "left").select(
        *df.columns, F.isnotnull(output_col).alias(output_col)
    )


def count_clicks_per_interval(
    clicks_df: DataFrame, keys: Sequence[str], interval_seconds: int
) -> DataFrame:
    """Count clicks per key and arrival-time interval. ``checked_at`` is the end of the interval."""
    checked_at = add_seconds(
        floor_time("arrived_at", interval_seconds), interval_seconds
    )
    return count_clicks(clicks_df, *keys, checked_at.alias("checked_at"))


def find_first_violations(counts_df: DataFrame, threshold: int) -> DataFrame:
    """Return ``banned_at`` per violating user: the first check at which any of their counters reaches the threshold.

    ``counts_df`` is the output of :func:`count_clicks_per_interval` plus ``total``, the counter's value after
    all intervals. No clicks are dropped before a user's first violation, so it can be found from unfiltered
    counts for any number of intervals at once. The window holds one row per interval, regardless of how
    many clicks a bot generates.
    """
    descending_window = Window.partitionBy(*USER_COUNTER_KEYS).orderBy(
        -F.unix_seconds("checked_at")
    )
    later_clicks = F.sum("click_count").over(
        descending_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        counts_df.withColumn("counter", F.col("total") - F.zeroifnull(later_clicks))
        .filter(f"counter >= {int(threshold)}")
        .groupBy("user_id")
        .agg(F.expr("min(checked_at) as banned_at"))
    )


def drop_after_ban(counts_df: DataFrame, bans_df: DataFrame) -> DataFrame:
    """Drop :func:`count_clicks_per_interval` rows after their user's ``banned_at``.

    A ban with a null ``banned_at`` drops all rows for that user.
    """
    join_condition = F.expr(
        "user_id = banned_user and (banned_at is null or checked_at > banned_at)"
    )
    return counts_df.join(
        bans_df.selectExpr("user_id as banned_user", "banned_at"),
        join_condition,
        "left_anti",
    )
