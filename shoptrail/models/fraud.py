"""Click fraud scoring, using blacklisted users as positive labels."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.times import MINUTE, floor_time
from shoptrail.models.classifier import fit_chance
from shoptrail.operators.bans import with_blacklist_flag
from shoptrail.operators.clicks import count_clicks
from shoptrail.storage import materialize

_FEATURES = (
    "ln(click_count)",
    "ln(ad_count)",
    "ln(most_on_one_ad)",
    "ln(most_in_one_minute)",
    "ln(click_count / active_minutes)",
    "ln(city_count)",
    "home_city_share",
)


def build_click_features(clicks: DataFrame) -> DataFrame:
    """Build per-user features for click volume, repetition, rate and location."""
    minute_counts_df = count_clicks(
        clicks, "user_id", "ad_id", floor_time("event_time", MINUTE).alias("minute")
    )
    ad_stats_df = minute_counts_df.groupBy("user_id", "ad_id").agg(
        F.expr("sum(click_count) as click_count"),
        F.expr("max(click_count) as most_in_one_minute"),
        F.expr("count(*) as active_minutes"),
        F.expr("min(minute) as first_minute"),
    )
    activity_features_df = ad_stats_df.groupBy("user_id").agg(
        F.expr("sum(click_count) as click_count"),
        F.expr("count(*) as ad_count"),
        F.expr("max(click_count) as most_on_one_ad"),
        F.expr("max(most_in_one_minute) as most_in_one_minute"),
        F.expr("sum(active_minutes) as active_minutes"),
        F.expr("min(first_minute) as first_minute"),
    )
    location_features_df = (
        count_clicks(clicks, "user_id", "area", "city")
        .groupBy("user_id")
        .agg(
            F.expr("count(*) as city_count"),
            F.expr("max(click_count) / sum(click_count) as home_city_share"),
        )
    )
    return activity_features_df.join(location_features_df, "user_id")


def score_click_fraud(
    clicks: DataFrame, blacklist: DataFrame, num_folds: int = 3
) -> DataFrame:
    """For each user with clicks, predict the probability of being blacklisted from their click behaviour.

    Scores are out-of-fold predictions: users are split into ``num_folds`` folds, and each fold is scored by a
    model trained on the others, which prevents label leakage. Folds are assigned by hashing the user's first
    click minute and click count; IDs play no part.
    """
    users_df = with_blacklist_flag(build_click_features(clicks), blacklist)
    users_with_fold_df = users_df.withColumn(
        "fold", F.expr(f"pmod(hash(first_minute, click_count), {num_folds})")
    )
    users_df = materialize(users_with_fold_df, "clickers")
    inherit_local_properties = inheritable_thread_target(users_df.sparkSession)
    with ThreadPoolExecutor(num_folds) as pool:
        futures = [
            pool.submit(
                inherit_local_properties(fit_chance),
                users_df.filter(f"fold != {fold}"),
                _FEATURES,
                "listed",
            )
            for fold in range(num_folds)
        ]
    fold_probabilities = [future.result() for future in futures]
    return users_df.select(
        "user_id",
        "click_count",
        "listed",
        F.get(F.array(*fold_probabilities), "fold").alias("score"),
    )
