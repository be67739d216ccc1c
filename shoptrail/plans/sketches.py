"""Approximate metrics from mergeable, bounded-size sketches, used where exact results need a large shuffle."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.actions import filter_clicks, filter_product_clicks
from shoptrail.operators.aggregates import weighted_percentiles
from shoptrail.operators.sessions import session_dwell_gaps
from shoptrail.session import get_shuffle_partitions
from shoptrail.storage import materialize_with_metrics

# Log2 of the distinct-count sketch size, giving a standard error of about 1.1%.
_SKETCH_BITS = 13
_CATEGORIES_PER_BLOCK = 16
_MERGE_SALT_BUCKETS = 256
# Spark's frequent-items sketch tracks at most a million items.
_MIN_HOT_SHARE = 1.25e-5


def _merge_salt() -> Column:
    """Return a salt for two-stage sketch merging, so no single task merges a sketch from every input partition."""
    return (F.spark_partition_id() % _MERGE_SALT_BUCKETS).alias("lane")


def audience_sketch() -> Column:
    """Aggregate the distinct ``user_id`` values into a HyperLogLog sketch of at most 8 KB."""
    return F.hll_sketch_agg("user_id", _SKETCH_BITS)


def daily_ad_audiences(clicks: DataFrame) -> DataFrame:
    """Compute the exact ``click_count`` and an ``audience`` sketch per event day and ad."""
    return clicks.groupBy("day", "ad_id").agg(
        F.expr("count(*) as click_count"), audience_sketch().alias("audience")
    )


def ad_reach(audiences: DataFrame) -> DataFrame:
    """Estimate each ad's distinct users per day and overall (period ``all``) from :func:`daily_ad_audiences`."""
    return (
        audiences.selectExpr("*", "explode(array(day, 'all')) as period")
        .groupBy("ad_id", "period")
        .agg(
            F.expr("sum(click_count) as click_count"),
            F.expr("hll_sketch_estimate(hll_union_agg(audience)) as approx_users"),
        )
    )


def dwell_percentiles(actions: DataFrame) -> DataFrame:
    """Compute the count, median, 90th and 99th percentile of dwell times per page.

    Uses a histogram with one-second bins, which is exact because the log has one-second resolution.
    """
    quantiles = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}
    return weighted_percentiles(
        session_dwell_gaps(actions), ["page_id"], "dwell_ms", "repeats", quantiles
    )


def approx_hot_products(actions: DataFrame, share: float = 0.001) -> DataFrame:
    """Return every product with more than ``share`` of all product clicks, and none below ``share / 2``.

    Each task builds a frequent-items sketch whose size depends on ``share``, not on the number of products.
    The estimation error is at most ``share / 4`` of all clicks, so the threshold is ``0.75 * share``.
    """
    if not _MIN_HOT_SHARE <= share <= 1:
        raise ValueError(
            f"the share must lie between {_MIN_HOT_SHARE} and 1; count exactly below that"
        )
    # A sketch that tracks t items has a maximum error of 3.5 / (t / 0.75) of the total count.
    max_items = math.ceil(12 / share)
    top_k = math.ceil(2 / share)
    return (
        filter_product_clicks(actions)
        .groupBy(_merge_salt())
        .agg(
            F.expr(f"approx_top_k_accumulate(click_product_id, {max_items}) as sketch"),
            F.expr("count(*) as clicks"),
        )
        # Group by a constant: a global aggregate emits a row even for empty input, and combining zero sketches fails.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_items}) as sketch"),
            F.expr("sum(clicks) as total_clicks"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {top_k})) as (product_id, approx_clicks)",
            "total_clicks",
        )
        .filter(F.col("approx_clicks") > F.col("total_clicks") * (0.75 * share))
    )


def approx_category_overlap(actions: DataFrame) -> DataFrame:
    """Estimate the union size and Jaccard similarity of the user sets for each pair of clicked categories.

    Clicks are reduced to one theta sketch per category, which avoids a self-join on users. The result has
    one row per category pair, computed with a block-partitioned self-join that spreads the pairs across tasks.
    """
    audiences = (
        filter_clicks(actions)
        .groupBy(F.expr("click_category_id as category"), _merge_salt())
        .agg(F.theta_sketch_agg("user_id", _SKETCH_BITS).alias("audience"))
        .groupBy("category")
        .agg(F.theta_union_agg("audience", _SKETCH_BITS).alias("audience"))
    )
    audiences, metrics = materialize_with_metrics(
        audiences, "audiences", categories=F.count("*")
    )
    num_blocks = max(1, math.ceil(metrics["categories"] / _CATEGORIES_PER_BLOCK))
    block_id_sql = f"pmod(hash(category), {num_blocks})"
    all_blocks_sql = f"explode(sequence(0, {num_blocks - 1}))"
    join_keys = ["down", "across"]
    num_partitions = get_shuffle_partitions(actions.sparkSession)
    left = audiences.selectExpr(
        "category as category_a",
        "audience as a",
        f"{block_id_sql} as down",
        f"{all_blocks_sql} as across",
    )
    right = audiences.selectExpr(
        "category as category_b",
        "audience as b",
        f"{all_blocks_sql} as down",
        f"{block_id_sql} as across",
    )
    return (
        left.repartition(num_partitions, *join_keys)
        .join(
            right.repartition(num_partitions, *join_keys).hint("shuffle_hash"),
            join_keys,
        )
        .filter("category_a < category_b")
        .selectExpr(
            "category_a",
            "category_b",
            "theta_sketch_estimate(a) + theta_sketch_estimate(b) as in_each",
            "theta_sketch_estimate(theta_intersection(a, b)) as in_both",
        )
        .selectExpr(
            "category_a",
            "category_b",
            "in_each - in_both as approx_union",
            "least(in_both / (in_each - in_both), 1d) as approx_overlap",
        )
    )
