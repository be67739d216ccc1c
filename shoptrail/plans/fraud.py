"""Click fraud analysis of the retained ad log: billing impact, audit evidence and patterns the daily limit misses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.text import composite_key
from shoptrail.functions.times import HOUR, MINUTE, floor_time
from shoptrail.operators.aggregates import aggregate_for_skew_join
from shoptrail.operators.bans import (
    DAILY_CLICK_LIMIT,
    anti_join_blacklist,
    filter_click_threshold,
    with_blacklist_flag,
)
from shoptrail.operators.clicks import (
    USER_COUNTER_KEYS,
    count_clicks,
    daily_user_ad_clicks,
)
from shoptrail.operators.graph import connected_components
from shoptrail.operators.ranking import top_n_per_group
from shoptrail.operators.sequence import time_bucket_id, with_lead_lag
from shoptrail.plans.counters import USER_STORE, get_store_counters
from shoptrail.storage import materialize, materialize_with_metrics

SWEEP_THRESHOLDS = (5, 10, 20, 50, 100, 200, 500)

_ARRIVAL_ORDER = ("arrived_at", "record_id")
_RECORDS_PER_BUCKET = (2**24, 2**12)


def billable_ad_clicks(
    clicks: DataFrame, blacklist: DataFrame, threshold: int = DAILY_CLICK_LIMIT
) -> DataFrame:
    """Split each ad's daily clicks into banned and billable, regardless of when a user was banned."""
    counters = daily_user_ad_clicks(clicks)
    banned_users = blacklist.select("user_id").union(
        filter_click_threshold(counters, threshold)
    )
    return (
        with_blacklist_flag(counters, banned_users)
        .groupBy("day", "ad_id")
        .agg(
            F.expr("sum(click_count) as click_count"),
            F.expr("sum(if(listed, click_count, 0)) as banned_clicks"),
            F.expr("sum(if(listed, 0, click_count)) as billable_clicks"),
            F.expr("count_if(not listed) as billable_users"),
        )
    )


def blacklist_audit(
    clicks: DataFrame,
    blacklist: DataFrame,
    carryover: DataFrame,
    threshold: int = DAILY_CLICK_LIMIT,
) -> DataFrame:
    """Find each new offender's first click that brought a counter to the threshold, and count their later clicks.

    Counters start from their carried-over balance. Only counters that reach the threshold are ranked by
    arrival order, and only as many clicks are kept as are needed to reach it.
    """
    opening_balances = get_store_counters(carryover, USER_STORE)
    violations = (
        daily_user_ad_clicks(clicks)
        .join(
            opening_balances,
            composite_key(USER_COUNTER_KEYS) == F.col("counter_key"),
            "left",
        )
        .withColumn("opening_balance", F.expr("coalesce(balance, 0)"))
        .filter(f"opening_balance >= {int(threshold)} - click_count")
        .selectExpr(
            *USER_COUNTER_KEYS,
            "opening_balance",
            f"greatest({int(threshold)} - opening_balance, 1) as needed",
        )
    )
    violations, metrics = materialize_with_metrics(
        anti_join_blacklist(violations, blacklist),
        "offences",
        most=F.expr("coalesce(max(needed), 1)"),
    )
    # Spark splits a skewed join key only if the next operator cannot reuse the join's partitioning. So the first
    # join uses a struct of the keys, and the aggregation after the second join groups by proof.user_id.
    join_key = F.struct(*USER_COUNTER_KEYS)
    violations = violations.withColumn("counter", join_key).drop(*USER_COUNTER_KEYS)
    candidate_clicks = clicks.withColumn("counter", join_key).join(
        violations, "counter"
    )
    evidence = F.struct(*_ARRIVAL_ORDER, *USER_COUNTER_KEYS, "opening_balance")
    trigger_clicks = (
        top_n_per_group(
            candidate_clicks, USER_COUNTER_KEYS, _ARRIVAL_ORDER, metrics["most"]
        )
        .filter("rank_no = needed")
        .groupBy("user_id")
        .agg(F.min(evidence).alias("proof"))
    )
    evidence_cols = (
        "user_id",
        "record_id",
        "arrived_at",
        "day",
        "ad_id",
        "opening_balance",
    )
    return (
        clicks.join(materialize(trigger_clicks, "deciding-clicks"), "user_id")
        .groupBy(*(f"proof.{name}" for name in evidence_cols))
        .agg(
            F.expr(
                "count_if((arrived_at, record_id) > (proof.arrived_at, proof.record_id)) as later_clicks"
            )
        )
    )


def blacklist_threshold_sweep(
    clicks: DataFrame,
    blacklist: DataFrame,
    thresholds: Sequence[int] = SWEEP_THRESHOLDS,
) -> DataFrame:
    """For each daily limit, count the users it would ban, how many are already blacklisted, and all their clicks."""
    user_stats = (
        daily_user_ad_clicks(clicks)
        .groupBy("user_id")
        .agg(F.expr("max(click_count) as peak"), F.expr("sum(click_count) as clicks"))
    )
    agg_exprs = ", ".join(
        f"struct({limit} as threshold,"
        f" count_if(peak >= {limit}) as banned_users,"
        f" count_if(peak >= {limit} and listed) as known_users,"
        f" coalesce(sum(if(peak >= {limit}, clicks, 0)), 0) as banned_clicks)"
        for limit in sorted(set(map(int, thresholds)))
    )
    return (
        with_blacklist_flag(user_stats, blacklist)
        .selectExpr(f"array({agg_exprs}) as outcomes")
        .select(F.inline("outcomes"))
    )


def area_hopping_users(
    clicks: DataFrame, blacklist: DataFrame, within_seconds: int = MINUTE
) -> DataFrame:
    """Find users with consecutive clicks from different areas at most ``within_seconds`` apart."""
    events = clicks.selectExpr(
        "user_id", "unix_millis(event_time) as millis", "record_id", "area"
    )
    # The finer record_id buckets split up bursts of duplicate log lines, which all share one millisecond.
    buckets = [
        time_bucket_id("millis", 10 * MINUTE * 1000),
        *(
            F.struct("millis", time_bucket_id("record_id", width))
            for width in _RECORDS_PER_BUCKET
        ),
    ]
    order_by = ["millis", "record_id"]
    lookups = {"previous_area": ("area", -1), "previous_millis": ("millis", -1)}
    is_area_jump = f"area != previous_area and millis - previous_millis <= {int(within_seconds) * 1000}"
    user_stats = (
        with_lead_lag(events, ["user_id"], order_by, buckets, lookups)
        .groupBy("user_id")
        .agg(
            F.expr(f"count_if({is_area_jump}) as jump_count"),
            F.expr(
                f"timestamp_millis(min(if({is_area_jump}, millis, null))) as first_jump_at"
            ),
            F.expr("count(*) as click_count"),
            F.expr("count(distinct area) as area_count"),
        )
    )
    return with_blacklist_flag(user_stats.filter("jump_count > 0"), blacklist)


def click_fraud_rings(
    clicks: DataFrame, blacklist: DataFrame, min_clicks: int = 20
) -> DataFrame:
    """Find connected components of users who click the same ad at least ``min_clicks`` times in the same hour.

    Each such user is linked only to the smallest user ID for that ad and hour. This yields the same
    components as linking every pair.
    """
    group_keys = ["ad_id", "hour"]
    hourly_counts = count_clicks(
        clicks, "ad_id", floor_time("event_time", HOUR).alias("hour"), "user_id"
    )
    suspects = materialize(
        hourly_counts.filter(F.col("click_count") >= min_clicks), "raiders"
    )
    min_user_ids = aggregate_for_skew_join(
        suspects, group_keys, F.expr("min(user_id) as leader")
    )
    members = connected_components(
        suspects.join(min_user_ids, group_keys).select("user_id", "leader")
    )
    members = members.toDF("user_id", "ring_id")
    agg_exprs = (
        F.expr("count(*) as ring_size"),
        F.expr("count_if(listed) as listed_members"),
    )
    ring_stats = aggregate_for_skew_join(
        with_blacklist_flag(members, blacklist), ["ring_id"], *agg_exprs
    )
    return members.join(ring_stats, "ring_id").select(
        "user_id", "ring_id", "ring_size", "listed_members"
    )
