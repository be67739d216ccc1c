"""User activity, retention and buyer value metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.text import split_id_list
from shoptrail.functions.times import is_valid_timestamp, to_epoch_seconds
from shoptrail.operators.actions import (
    filter_valid_dates,
    is_payment,
    filter_valid_action_times,
)
from shoptrail.operators.aggregates import weighted_percentiles
from shoptrail.operators.bans import with_blacklist_flag
from shoptrail.storage import materialize

_ROLLING_DAYS = 7
_SCORED_MEASURES = {
    "recency": "last_second",
    "frequency": "payment_count",
    "volume": "item_count",
}


def daily_active_users(actions: DataFrame) -> DataFrame:
    """Compute exact daily counts of active users, new users, sessions and rolling 7-day active users.

    Each of a user's active days is expanded into an interval that ends after seven days or just before their
    next active day. These intervals never overlap, which turns the rolling distinct count into a plain count.
    """
    dated_actions = filter_valid_dates(actions).withColumn(
        "day", F.expr("try_cast(day as date)")
    )
    user_window = Window.partitionBy("user_id").orderBy("day")
    interval_days = F.least(
        F.datediff(F.lead("day").over(user_window), "day"), F.lit(_ROLLING_DAYS)
    )
    user_counts = (
        dated_actions.select("user_id", "day")
        .distinct()
        .withColumns(
            {"is_new": F.lag("day").over(user_window).isNull(), "days": interval_days}
        )
        .selectExpr("day", "is_new", "explode(sequence(0, days - 1)) as later")
        .groupBy(F.expr("date_add(day, later) as day"))
        .agg(
            F.expr("count_if(later = 0) as active_users"),
            F.expr("count_if(later = 0 and is_new) as new_users"),
            F.expr("count(*) as active_users_7d"),
        )
    )
    session_counts = dated_actions.groupBy("day").agg(
        F.expr("count(distinct session_id) as session_count")
    )
    return user_counts.join(session_counts, "day").selectExpr(
        "string(day) as day",
        "active_users",
        "new_users",
        "session_count",
        "active_users_7d",
    )


def weekly_retention(actions: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts defined by each user's first active week. Weeks start on Monday."""
    user_weeks = filter_valid_dates(actions).selectExpr(
        "user_id", "trunc(try_cast(day as date), 'week') as week"
    )
    counts = (
        user_weeks.distinct()
        .withColumn("cohort", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy(
            F.expr("string(cohort) as cohort_week"),
            F.expr("int(datediff(week, cohort) div 7) as week_no"),
        )
        .agg(F.expr("count(*) as active_users"))
    )
    cohort_users = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return counts.withColumn("cohort_users", cohort_users).selectExpr(
        "cohort_week",
        "week_no",
        "cohort_users",
        "active_users",
        "active_users / cohort_users as retention",
    )


def user_activity_profile(
    users: DataFrame, actions: DataFrame, clicks: DataFrame, blacklist: DataFrame
) -> DataFrame:
    """Build one activity profile per account. Each source is aggregated to one row per user before the join."""
    epoch_seconds = F.when(
        is_valid_timestamp("action_time"), to_epoch_seconds("action_time")
    )
    action_stats = actions.groupBy("user_id").agg(
        F.expr("count(*) as action_count"),
        F.expr("count(distinct session_id) as session_count"),
        F.timestamp_seconds(F.max(epoch_seconds)).alias("last_action_at"),
        F.count_if(is_payment()).alias("pay_count"),
    )
    main_cities = (
        actions.groupBy("user_id", "city_id")
        .agg(F.expr("count(*) as visits"))
        .groupBy("user_id")
        .agg(F.expr("min(struct(-visits, city_id)).city_id as main_city_id"))
    )
    ad_click_counts = clicks.groupBy("user_id").agg(
        F.expr("count(*) as ad_click_count")
    )
    # The ad log and the blacklist store user ids as strings, so only the canonical decimal form matches.
    accounts = (
        users.select("user_id")
        .join(action_stats, "user_id", "left")
        .join(main_cities, "user_id", "left")
        .withColumns(
            {"account_id": F.col("user_id"), "user_id": F.expr("string(user_id)")}
        )
    )
    return with_blacklist_flag(
        accounts.join(ad_click_counts, "user_id", "left"), blacklist
    ).selectExpr(
        "account_id as user_id",
        "coalesce(action_count, 0) as action_count",
        "coalesce(session_count, 0) as session_count",
        "last_action_at",
        "coalesce(pay_count, 0) as pay_count",
        "main_city_id",
        "coalesce(ad_click_count, 0) as ad_click_count",
        "listed",
    )


def buyer_value_scores(actions: DataFrame, num_buckets: int = 5) -> DataFrame:
    """Score each paying user from 1 to ``num_buckets`` on payment recency, frequency and item volume (RFM-style).

    A score increases by one for each full ``1 / num_buckets`` of buyers with a strictly lower value, so ties get
    the same score. The quantile thresholds come from a histogram, which avoids a global sort of the buyers.
    """
    buyers = (
        filter_valid_action_times(actions.filter(is_payment()))
        .groupBy("user_id")
        .agg(
            F.expr("max(second) as last_second"),
            F.expr("count(*) as payment_count"),
            F.sum(F.size(split_id_list("pay_product_ids"))).alias("item_count"),
        )
    )
    buyers = materialize(buyers, "buyers")
    measure_values = buyers.unpivot("user_id", None, "measure", "value").withColumn(
        "buyers", F.lit(1)
    )
    quantiles = {
        f"step_{bucket}": bucket / num_buckets for bucket in range(1, num_buckets)
    }
    quantile_rows = weighted_percentiles(
        measure_values, ["measure"], "value", "buyers", quantiles
    ).collect()
    cutoffs = {row.measure: [row[name] for name in quantiles] for row in quantile_rows}
    scores = (
        sum(
            (
                (F.col(measure) > cutoff).cast("int")
                for cutoff in cutoffs.get(measure, [])
            ),
            F.lit(1),
        ).alias(f"{name}_score")
        for name, measure in _SCORED_MEASURES.items()
    )
    last_paid_at = F.expr("timestamp_seconds(last_second) as last_paid_at")
    return buyers.select(
        "user_id", last_paid_at, "payment_count", "item_count", *scores
    )
