"""Order and payment analyses: line items, order-to-payment matching and market basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.text import digest, split_id_list
from shoptrail.functions.times import DAY
from shoptrail.operators.actions import (
    ORDER,
    PAY,
    explode_id_list,
    is_order,
    is_payment,
    filter_valid_action_times,
)
from shoptrail.operators.aggregates import aggregate_for_skew_join
from shoptrail.operators.baskets import (
    find_frequent_pairs,
    find_frequent_itemsets,
    build_item_edges,
    build_order_baskets,
)
from shoptrail.operators.graph import connected_components
from shoptrail.operators.sequence import asof_join


def purchase_product_lines(actions: DataFrame, products: DataFrame) -> DataFrame:
    """Explode the product list of each order or payment into one line item per entry.

    ``product_ref`` is the raw entry. It matches a catalogue product only if it is in canonical decimal form.
    """
    purchases = actions.filter(is_order() | is_payment())
    purchases = purchases.withColumn("stage", F.when(is_order(), ORDER).otherwise(PAY))
    product_ids = F.expr(f"if(stage = '{ORDER}', order_product_ids, pay_product_ids)")
    return (
        explode_id_list(purchases, product_ids, "product_ref")
        .join(products, F.expr("string(product_id) = product_ref"), "left")
        .select(
            "session_id",
            "user_id",
            "action_time",
            "stage",
            "line_no",
            "product_ref",
            "product_id",
            "product_name",
        )
    )


def order_payment_matching(actions: DataFrame, within_seconds: int = DAY) -> DataFrame:
    """Match each order to the user's earliest payment for any of its products within ``within_seconds``."""
    valid_actions = filter_valid_action_times(actions)
    # Key on a hash of the product list to avoid shuffling the full list once per entry.
    orders = valid_actions.filter(is_order()).withColumn(
        "basket", digest("order_product_ids")
    )
    order_key = ["user_id", "second", "basket"]
    order_items = orders.select(
        *order_key, F.explode(split_id_list("order_product_ids")).alias("product")
    )
    paid_items = valid_actions.filter(is_payment()).select(
        "user_id",
        "second",
        F.explode(split_id_list("pay_product_ids")).alias("product"),
    )
    matches = asof_join(
        order_items.distinct(),
        paid_items.distinct(),
        ["user_id", "product"],
        "second",
        within_seconds,
        forward=True,
    )
    first_payments = aggregate_for_skew_join(
        matches.filter("match is not null"),
        order_key,
        F.expr("min(match.second) as paid_second"),
    )
    return orders.join(first_payments, order_key, "left").selectExpr(
        "user_id",
        "session_id",
        "order_product_ids",
        "timestamp_seconds(second) as ordered_at",
        "timestamp_seconds(paid_second) as paid_at",
        "paid_second - second as seconds_to_pay",
    )


def products_ordered_together(actions: DataFrame, min_baskets: int = 2) -> DataFrame:
    """Find product pairs that co-occur in at least ``min_baskets`` orders, with their lift."""
    pairs = find_frequent_pairs(
        build_order_baskets(actions, "order_product_ids"), min_baskets
    )
    return pairs.rows.selectExpr(
        "item_a as product_a",
        "item_b as product_b",
        "pair_baskets",
        "baskets_a",
        "baskets_b",
        f"double(pair_baskets) * {pairs.basket_count} / (double(baskets_a) * baskets_b) as lift",
    )


def product_families(actions: DataFrame, min_baskets: int = 2) -> DataFrame:
    """Find connected components of products ordered together; ``family_id`` is the smallest ``product_ref``."""
    members = connected_components(
        build_item_edges(build_order_baskets(actions, "order_product_ids"), min_baskets)
    )
    sizes = aggregate_for_skew_join(
        members, ["component"], F.expr("count(*) as family_size")
    )
    return members.join(sizes, "component").selectExpr(
        "node as product_ref", "component as family_id", "family_size"
    )


def frequent_category_sets(
    actions: DataFrame, min_support: float = 0.005, min_baskets: int = 5
) -> DataFrame:
    """Find frequent itemsets of two or more ordered categories that meet both ``min_support`` and ``min_baskets``."""
    itemsets = find_frequent_itemsets(
        build_order_baskets(actions, "order_category_ids"), min_support, min_baskets
    )
    return itemsets.rows.filter("size(items) >= 2").selectExpr(
        "array_join(items, ',') as category_ids",
        "size(items) as set_size",
        "basket_count",
        f"try_divide(basket_count, {itemsets.basket_count}) as support",
    )
