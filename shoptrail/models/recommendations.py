"""Personalised product recommendations and item-to-item similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.times import day_to_epoch_seconds
from shoptrail.operators.actions import (
    MISSING_ID,
    filter_product_clicks,
    filter_session_actions,
    filter_valid_action_times,
)
from shoptrail.operators.aggregates import with_share
from shoptrail.operators.ranking import top_k, top_n_per_group
from shoptrail.operators.sequence import with_row_number
from shoptrail.operators.sessions import sequence_action_groups
from shoptrail.storage import materialize

_GLOBAL_CATEGORY_ID = MISSING_ID
# A user's interest in the global ranking has the same weight as this many products clicked in one category.
_GLOBAL_INTEREST_WEIGHT = 2
# Products tied on popularity are hashed into this many buckets to avoid skew during row numbering.
_TIE_BANDS = 64
# A crawler has seen most of the catalogue, so candidates are distributed across tasks in rank ranges of this size.
_SLOTS_PER_ROW = 1024


def recommend_products(actions: DataFrame, cutoff_day: str, n: int = 10) -> DataFrame:
    """Recommend the top ``n`` unseen products for each user, based on clicks before ``cutoff_day``.

    Every product appears in two popularity rankings (``shelf``), its category's and the global one, with its
    share of each ranking's audience. Its score for a user is the maximum, over both rankings, of the user's
    interest in the ranking times that share. If a user has seen ``s`` products in a ranking, its top ``n``
    unseen products are among the first ``n + s``. Only those candidates are scored, which gives the exact
    top ``n`` without a cross join of users and products.
    """
    clicks_df = filter_valid_action_times(filter_product_clicks(actions)).filter(
        f"second < {day_to_epoch_seconds(cutoff_day)}"
    )
    seen_df = clicks_df.groupBy(
        "user_id", F.expr("click_product_id as product_id")
    ).agg(F.expr("min(click_category_id) as category"))
    seen_df = materialize(seen_df, "seen-products")
    popularity_df = (
        seen_df.groupBy("product_id", "category")
        .count()
        .groupBy("product_id")
        .agg(
            F.expr("max(struct(count, category)).category as category"),
            F.expr("sum(count) as audience"),
        )
        .selectExpr(
            "product_id",
            "audience",
            f"explode(array(category, {_GLOBAL_CATEGORY_ID})) as shelf",
        )
    )
    bucket = F.expr(f"struct(-audience, pmod(hash(product_id), {_TIE_BANDS}))")
    rankings_df = with_row_number(
        with_share(popularity_df, ["shelf"], "audience", "share"),
        ["shelf"],
        bucket,
        ["product_id"],
        "slot",
    )
    rankings_df = materialize(rankings_df, "shelves")

    interests_df = (
        seen_df.join(rankings_df, "product_id")
        .groupBy("user_id", "shelf")
        .agg(F.expr("count(*) as seen_count"))
    )
    scored_df = (
        interests_df.selectExpr(
            "user_id",
            "shelf",
            f"if(shelf = {_GLOBAL_CATEGORY_ID}, {_GLOBAL_INTEREST_WEIGHT}, seen_count) as interest",
            f"seen_count + {int(n)} as last_slot",
            f"explode(sequence(1L, seen_count + {int(n)}, {_SLOTS_PER_ROW})) as first_slot",
        )
        .repartition("user_id", "first_slot")
        .selectExpr(
            "*",
            f"explode(sequence(first_slot, least(first_slot + {_SLOTS_PER_ROW - 1}, last_slot))) as slot",
        )
        .join(rankings_df, ["shelf", "slot"])
        .groupBy("user_id", "product_id")
        .agg(F.expr("max(interest * share) as score"))
        .join(seen_df, ["user_id", "product_id"], "left_anti")
    )
    top_products_df = top_n_per_group(
        scored_df, ["user_id"], [F.desc("score"), "product_id"], n
    )
    return top_products_df.select("user_id", "rank_no", "product_id", "score")


def find_similar_products(
    actions: DataFrame, n: int = 5, min_sessions: int = 5, max_distance: int = 3
) -> DataFrame:
    """Find the ``n`` most similar products for each product, among those clicked in at least ``min_sessions`` sessions.

    Two products co-occur in a session if they are clicked within ``max_distance`` clicks of each other. Their
    score is the number of sessions in which they co-occur, divided by the geometric mean of their session counts,
    so a crawler counts only once. Products with too few matches are padded with the most popular ones, at score 0.
    """
    clicks_df = filter_product_clicks(actions).withColumnRenamed(
        "click_product_id", "product_id"
    )
    products_df = (
        filter_session_actions(clicks_df)
        .groupBy("product_id")
        .agg(F.expr("count(distinct session_id) as sessions"))
    )
    products_df = materialize(
        products_df.filter(F.col("sessions") >= min_sessions), "known-products"
    )

    lead_specs = {
        f"later_{offset}": ("product_id", offset)
        for offset in range(1, max_distance + 1)
    }
    cooccurrence_df = (
        sequence_action_groups(clicks_df, lead_specs, ["product_id"])
        .select(
            "session_id", "product_id", F.explode(F.array(*lead_specs)).alias("other")
        )
        .filter("other != product_id")
        .groupBy(
            F.expr("least(product_id, other) as low"),
            F.expr("greatest(product_id, other) as high"),
        )
        .agg(F.expr("count(distinct session_id) as shared"))
        .join(products_df.toDF("low", "low_sessions"), "low")
        .join(products_df.toDF("high", "high_sessions"), "high")
        .selectExpr(
            "stack(2, low, high, high, low) as (product_id, similar_id)",
            "shared / sqrt(double(low_sessions) * high_sessions) as score",
        )
    )
    popular_ids = [
        row.product_id
        for row in top_k(
            products_df, [F.desc("sessions"), "product_id"], n + 1
        ).collect()
    ]
    popular_id_col = F.explode(F.lit(popular_ids).cast("array<bigint>"))
    fallback_df = products_df.select(
        "product_id", popular_id_col.alias("similar_id"), F.lit(0.0).alias("score")
    )
    order_by = [F.desc("score"), "similar_id"]
    candidates_df = (
        top_n_per_group(cooccurrence_df, ["product_id"], order_by, n)
        .drop("rank_no")
        .union(fallback_df)
        .filter("product_id != similar_id")
        .groupBy("product_id", "similar_id")
        .agg(F.expr("max(score) as score"))
    )
    return top_n_per_group(candidates_df, ["product_id"], order_by, n).select(
        "product_id", "rank_no", "similar_id", "score"
    )
