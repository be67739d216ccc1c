"""Product click and purchase metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.actions import filter_product_clicks, explode_stage_ids
from shoptrail.operators.aggregates import with_share
from shoptrail.operators.clicks import count_clicks, sum_clicks
from shoptrail.operators.flow import accumulate_flow
from shoptrail.operators.ranking import top_n_per_group
from shoptrail.operators.sessions import sequence_action_groups
from shoptrail.plans.categories import STAGE_COUNTS, paying_users, stage_count_aggs
from shoptrail.storage import materialize


def top_products_per_area(
    actions: DataFrame, cities: DataFrame, products: DataFrame, n: int = 3
) -> DataFrame:
    """Return the ``n`` most-clicked products per area, with each product's name and top city by clicks."""
    per_city = count_clicks(
        filter_product_clicks(actions),
        "city_id",
        F.expr("click_product_id as product_id"),
    )
    per_area = (
        per_city.join(cities.filter("area is not null"), "city_id")
        .groupBy("area", "product_id")
        .agg(
            F.expr("sum(click_count) as click_count"),
            F.expr("min_by(city_name, struct(-click_count, city_id)) as top_city"),
            F.expr("max(click_count) / sum(click_count) as top_city_share"),
        )
    )
    ranked = top_n_per_group(
        per_area, ["area"], [F.desc("click_count"), F.expr("string(product_id)")], n
    )
    return ranked.join(products, "product_id", "left").select(
        "area",
        "product_id",
        "rank_no",
        "product_name",
        "click_count",
        "top_city",
        "top_city_share",
    )


def product_performance(actions: DataFrame, products: DataFrame) -> DataFrame:
    """Count clicks, orders, payments and paying users per catalogue product, including those with no activity."""
    counts = (
        explode_stage_ids(actions, "product")
        .groupBy(F.expr("product_id as product_ref"))
        .agg(*stage_count_aggs(), paying_users())
    )
    metric_cols = [*STAGE_COUNTS, "paying_users"]
    return (
        products.join(counts, F.expr("string(product_id) = product_ref"), "left")
        .select("product_id", "extend_info", *metric_cols)
        .fillna(0, metric_cols)
    )


def product_browse_rank(
    actions: DataFrame, damping: float = 0.85, tolerance: float = 8e-4
) -> DataFrame:
    """Compute the PageRank ``score`` of each clicked product in the product-to-product transition graph.

    An edge's weight is how often a click on one product is directly followed by a click on another in a session.
    Dangling nodes teleport uniformly to all products, just as random restarts do, so dropping their mass only
    rescales the solution, which is normalized at the end.
    """
    transitions = (
        sequence_action_groups(
            filter_product_clicks(actions),
            {"target": ("click_product_id", 1)},
            ["click_product_id"],
        )
        .groupBy(F.expr("click_product_id as source"), "target")
        .agg(F.expr("count(*) as move_count"), F.expr("sum(repeats) as click_count"))
    )
    transitions = materialize(transitions, "product-graph")
    nodes = sum_clicks(transitions, F.expr("source as node"))
    edges = with_share(
        transitions.filter("source != target"), ["source"], "move_count", "share"
    )
    edges = edges.withColumn("weight", F.col("share") * damping)
    # Halve the tolerance because normalizing by the sum of all scores can double the relative error.
    raw_scores = accumulate_flow(
        edges, nodes.selectExpr("node", "1 as amount"), tolerance / 2
    )
    score_sum = raw_scores.agg(F.expr("coalesce(sum(total), 1)")).first()[0]
    return nodes.join(raw_scores, "node").select(
        F.expr("node as product_id"),
        "click_count",
        (F.col("total") / score_sum).alias("score"),
    )
