"""Ad click metrics, computed from the output of ``parse_ad_clicks``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.times import DAY, MINUTE, floor_time
from shoptrail.operators.actions import is_payment, filter_valid_action_times
from shoptrail.operators.clicks import count_clicks, daily_area_ad_clicks
from shoptrail.operators.ranking import top_n_per_group
from shoptrail.operators.sequence import asof_join, with_rolling_sum

AD_LANDING_PAGE = 8
"""ID of the page that ads link to."""


def top_ads_per_area(counts: DataFrame, n: int = 3) -> DataFrame:
    """Return the ``n`` most-clicked ads per day and area, from click counts at that grain or finer."""
    order_by = [F.desc("click_count"), "ad_id"]
    ranked = top_n_per_group(daily_area_ad_clicks(counts), ["day", "area"], order_by, n)
    return ranked.select("day", "area", "ad_id", "rank_no", "click_count")


def ad_click_rollup(clicks: DataFrame) -> DataFrame:
    """Roll up clicks and exact distinct users and ads by city, area, day and overall, labelled by ``grain``.

    User and ad IDs are unpivoted into one column and pre-aggregated per city. The rollup then replicates
    distinct values instead of raw clicks, and a single distinct count covers both.
    """
    dimensions = ["day", "area", "city"]
    unpivoted = clicks.selectExpr(
        *dimensions, "stack(2, true, user_id, false, ad_id) as (is_user, member)"
    )
    member_counts = (
        count_clicks(unpivoted, *dimensions, "is_user", "member")
        .selectExpr(
            "*", "posexplode(array('all', 'day', 'area', 'city')) as (depth, grain)"
        )
        .groupBy(
            "grain",
            *(
                F.expr(f"if(depth >= {depth}, {name}, null) as {name}")
                for depth, name in enumerate(dimensions, 1)
            ),
            "is_user",
            "member",
        )
        .agg(F.expr("sum(click_count) as click_count"))
    )
    return member_counts.groupBy("grain", *dimensions).agg(
        F.expr("sum(if(is_user, click_count, 0)) as click_count"),
        F.expr("count_if(is_user) as user_count"),
        F.expr("count_if(not is_user) as ad_count"),
    )


def ad_payment_attribution(
    clicks: DataFrame, actions: DataFrame, within_seconds: int = DAY
) -> DataFrame:
    """Count clicks and attributed payments per ad, using last-click attribution within ``within_seconds``."""
    # Payment times have second precision, so round click times up to the next whole second. Only a user's
    # last click in each such second can receive the attribution.
    last_clicks = (
        clicks.withColumn("millis", F.unix_millis("event_time"))
        .groupBy("user_id", F.expr("(millis + 999) div 1000 as second"))
        .agg(F.expr("max(struct(millis, record_id, ad_id)) as click"))
    )
    payments = (
        filter_valid_action_times(actions.filter(is_payment()))
        .groupBy(F.expr("string(user_id) as user_id"), "second")
        .agg(F.expr("count(*) as payments"))
    )
    attributed = (
        asof_join(payments, last_clicks, ["user_id"], "second", within_seconds)
        .filter(f"match.click.millis >= (second - {int(within_seconds)}) * 1000")
        .groupBy("match.click.ad_id")
        .agg(
            F.expr("sum(payments) as payment_count"),
            F.expr("count(distinct user_id) as paying_users"),
        )
    )
    return (
        count_clicks(clicks, "ad_id")
        .join(attributed, "ad_id", "left")
        .fillna(0, ["payment_count", "paying_users"])
    )


def ad_click_spikes(
    clicks: DataFrame,
    min_clicks: int = 10,
    factor: float = 5,
    history_minutes: int = 60,
) -> DataFrame:
    """Find minutes in which an ad's clicks reach both ``min_clicks`` and ``factor`` times its trailing mean."""
    per_minute = clicks.groupBy(
        "ad_id", F.unix_seconds(floor_time("event_time", MINUTE)).alias("second")
    ).agg(
        F.expr("count(*) as click_count"),
        F.expr("count(distinct user_id) as user_count"),
    )
    window_seconds = history_minutes * MINUTE + 1
    return (
        with_rolling_sum(
            per_minute,
            ["ad_id"],
            "second",
            "click_count",
            window_seconds,
            "recent_clicks",
        )
        .selectExpr(
            "ad_id",
            "timestamp_seconds(second) as minute_start",
            "click_count",
            "recent_clicks - click_count as previous_hour_clicks",
            "user_count",
        )
        .filter(F.col("click_count") >= min_clicks)
        .filter(
            F.col("click_count") * history_minutes
            >= F.col("previous_hour_clicks") * factor
        )
    )


def ad_landing_rate(
    clicks: DataFrame,
    actions: DataFrame,
    landing_page: int = AD_LANDING_PAGE,
    within_seconds: int = MINUTE,
) -> DataFrame:
    """Compute each ad's share of clicks followed by that user's landing page view within ``within_seconds``.

    Clicks without a landing page view are wasted spend, caused by bots or a broken ad link. Times are
    compared in whole seconds, the precision of the action log.
    """
    per_second = count_clicks(
        clicks, "user_id", "ad_id", F.expr("unix_seconds(event_time) as second")
    )
    landings = filter_valid_action_times(
        actions.filter(F.col("page_id") == landing_page)
    )
    landings = landings.selectExpr("string(user_id) as user_id", "second").distinct()
    return (
        asof_join(
            per_second, landings, ["user_id"], "second", within_seconds, forward=True
        )
        .groupBy("ad_id")
        .agg(
            F.expr("sum(click_count) as click_count"),
            F.expr("sum(if(match is null, 0, click_count)) as landed_clicks"),
        )
        .selectExpr("*", "landed_clicks / click_count as landing_rate")
    )


def click_lateness_profile(clicks: DataFrame) -> DataFrame:
    """Count clicks by arrival delay in power-of-two ``within_seconds`` buckets, with the share arriving later.

    Use this to estimate how much late data a given watermark or daily cutoff would drop.
    """
    delay_ms = "greatest(unix_millis(arrived_at) - unix_millis(event_time), 1000)"
    delay_seconds = f"({delay_ms} + 999) div 1000"
    # Round up to a power of two using the bit length; a logarithm could be inexact at the boundaries.
    bucket = F.expr(
        f"shiftleft(1L, length(bin(2 * ({delay_seconds}) - 1)) - 1) as within_seconds"
    )
    # There are fewer than 64 buckets, so an unpartitioned window is safe.
    running_total = F.sum("click_count").over(Window.orderBy("within_seconds"))
    total = F.sum("click_count").over(Window.partitionBy())
    return count_clicks(clicks, bucket).withColumn(
        "later_share", (total - running_total) / total
    )
