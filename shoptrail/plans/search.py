"""Search keyword rankings and click-through metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.text import is_not_blank, normalize_keyword
from shoptrail.operators.actions import (
    filter_valid_dates,
    is_click,
    searched_keyword,
    filter_session_actions,
)
from shoptrail.operators.ranking import top_n_per_group
from shoptrail.operators.sequence import sum_by_latest_label


def top_search_keywords(actions: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` keywords per day with their search and distinct user counts.

    Any row with a keyword counts as a search, regardless of its action kind.
    """
    counts = (
        filter_valid_dates(actions.filter(is_not_blank("search_keyword")))
        .groupBy("day", normalize_keyword("search_keyword").alias("keyword"))
        .agg(
            F.expr("count(*) as search_count"),
            F.expr("count(distinct user_id) as user_count"),
        )
    )
    ranked = top_n_per_group(counts, ["day"], [F.desc("search_count"), "keyword"], n)
    return ranked.select("day", "keyword", "rank_no", "search_count", "user_count")


def search_click_through(actions: DataFrame) -> DataFrame:
    """Count searches and clicks per keyword, attributing each click to the latest prior search in its session.

    A click in the same second as a search is treated as following it. If several searches share a second,
    the clicks are attributed to the keyword that sorts first.
    """
    events = (
        filter_session_actions(
            actions.filter(is_click() | is_not_blank("search_keyword"))
        )
        .select("session_id", "second", searched_keyword().alias("keyword"))
        .selectExpr(
            "*",
            "int(keyword is not null) as search_count",
            "int(keyword is null) as click_count",
        )
    )
    attributed = sum_by_latest_label(
        events, ["session_id"], "second", "keyword", ["search_count", "click_count"]
    )
    return attributed.selectExpr("*", "click_count / search_count as clicks_per_search")
