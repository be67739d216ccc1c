"""Category rankings and conversion rates, with breakdowns by session and user segment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.operators.actions import (
    CLICK,
    ORDER,
    PAY,
    filter_valid_dates,
    filter_clicks,
    filter_date_range,
    filter_non_null_date_range,
    explode_stage_ids,
)
from shoptrail.operators.clicks import count_clicks, sum_clicks
from shoptrail.operators.ranking import top_k, top_n_per_group

STAGE_COUNTS = ("click_count", "order_count", "pay_count")


def category_order() -> list[Column]:
    """Return the ranking sort order: clicks, orders and payments descending, then category ID as a string."""
    return [*map(F.desc, STAGE_COUNTS), F.asc("category_id")]


def stage_count_aggs() -> list[Column]:
    """Return aggregate expressions that compute ``STAGE_COUNTS`` from ``explode_stage_ids`` output."""
    return [
        F.expr(f"count_if(stage = '{stage}') as {stage}_count")
        for stage in (CLICK, ORDER, PAY)
    ]


def paying_users() -> Column:
    """Return an aggregate expression that counts distinct paying users in ``explode_stage_ids`` output."""
    return F.expr(f"count(distinct if(stage = '{PAY}', user_id, null)) as paying_users")


def category_action_counts(actions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count clicks, orders and payments per category in one scan. Also supports streaming DataFrames."""
    return (
        explode_stage_ids(actions, "category")
        .groupBy(*by, "category_id")
        .agg(*stage_count_aggs())
    )


def rank_categories(counts: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` rows of :func:`category_action_counts` with their ``rank_no``."""
    return top_k(counts, category_order(), n).select(
        "rank_no", "category_id", *STAGE_COUNTS
    )


def top_categories(
    actions: DataFrame, start: str | None = None, end: str | None = None, n: int = 10
) -> DataFrame:
    """Return the top ``n`` categories in a date range."""
    return rank_categories(
        category_action_counts(filter_date_range(actions, start, end)), n
    )


def semi_join_top_categories(
    clicks: DataFrame, category_ranks: DataFrame, n: int = 10
) -> DataFrame:
    """Keep clicks on the top ``n`` ranked categories. Only those ``n`` IDs are broadcast."""
    top_ids = category_ranks.orderBy("rank_no").limit(n).select("category_id")
    return clicks.join(
        F.broadcast(top_ids),
        F.expr("cast(click_category_id as string) = category_id"),
        "left_semi",
    )


def category_session_clicks(clicks: DataFrame) -> DataFrame:
    """Count clicks per category and session."""
    category = F.expr("cast(click_category_id as string) as category_id")
    return count_clicks(clicks.filter("session_id is not null"), category, "session_id")


def top_sessions_per_category(
    actions: DataFrame,
    start: str | None = None,
    end: str | None = None,
    n_categories: int = 10,
    n_sessions: int = 10,
    category_ranks: DataFrame | None = None,
) -> DataFrame:
    """Return the sessions with the most clicks in each top category.

    Rows with a null date are always excluded. To save a scan, pass a materialized :func:`top_categories`
    result for the remaining rows as ``category_ranks``.
    """
    actions = filter_non_null_date_range(actions, start, end)
    if category_ranks is None:
        category_ranks = top_categories(actions, n=n_categories)
    counts = category_session_clicks(
        semi_join_top_categories(filter_clicks(actions), category_ranks, n_categories)
    )
    ranked = top_n_per_group(
        counts, ["category_id"], [F.desc("click_count"), "session_id"], n_sessions
    )
    return ranked.select("category_id", "session_id", "rank_no", "click_count")


def category_conversion(actions: DataFrame) -> DataFrame:
    """Compute click-to-order and order-to-payment rates per category. A zero denominator gives null."""
    return (
        explode_stage_ids(actions, "category")
        .groupBy("category_id")
        .agg(*stage_count_aggs(), paying_users())
        .selectExpr(
            "*",
            "try_divide(order_count, click_count) as order_rate",
            "try_divide(pay_count, order_count) as pay_rate",
        )
    )


def category_rank_movers(actions: DataFrame, n: int = 10) -> DataFrame:
    """Return each day's top ``n`` categories with their overall rank on the previous calendar day."""
    counts = category_action_counts(filter_valid_dates(actions), by=["day"])
    rank_window = Window.partitionBy("day").orderBy(*category_order())
    prev_day_window = (
        Window.partitionBy("category_id")
        .orderBy(F.expr("unix_date(date(day))"))
        .rangeBetween(-1, -1)
    )
    return (
        counts.withColumn("rank_no", F.row_number().over(rank_window))
        .withColumn("previous_rank", F.first("rank_no").over(prev_day_window))
        .filter(f"rank_no <= {int(n)}")
        .select("day", "category_id", "rank_no", "click_count", "previous_rank")
    )


def top_categories_per_segment(
    actions: DataFrame, users: DataFrame, n: int = 3
) -> DataFrame:
    """Return the ``n`` most-clicked categories per gender and ten-year age band, with their click share.

    Clicks are pre-aggregated per user to limit join skew: a hot user contributes only one row per category.
    """
    segment_cols = ["gender", "age_band"]
    per_user = count_clicks(filter_clicks(actions), "user_id", "click_category_id")
    counts = sum_clicks(
        per_user.join(users, "user_id", "left"),
        F.expr("coalesce(gender, 'unknown') as gender"),
        F.expr("if(age >= 0, age - age % 10, -1) as age_band"),
        F.expr("cast(click_category_id as string) as category_id"),
    )
    share = F.col("click_count") / F.sum("click_count").over(
        Window.partitionBy(*segment_cols)
    )
    ranked = top_n_per_group(
        counts.withColumn("click_share", share),
        segment_cols,
        [F.desc("click_count"), "category_id"],
        n,
    )
    return ranked.select(
        *segment_cols, "category_id", "rank_no", "click_count", "click_share"
    )
