"""Category, product and order analytics queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.plans import categories, orders, products, sessions
from shoptrail.queries import _sql as sql
from shoptrail.queries._defaults import END_DATE, START_DATE
from shoptrail.queries.navigation import ROBOT_SESSIONS_SQL
from shoptrail.schemas import CITIES, PRODUCTS, USERS
from shoptrail.sources.tables import read_actions, read_table


def category_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Compute click-to-order and order-to-payment conversion rates per category."""
    return categories.category_conversion(read_actions(spark, folder))


CATEGORY_CONVERSION_SQL = f"""
SELECT category_id, {sql.STAGE_COUNTS}, count(DISTINCT user_id) FILTER (kind = 'pay') AS paying_users,
    order_count / nullif(click_count, 0) AS order_rate, pay_count / nullif(order_count, 0) AS pay_rate
FROM {sql.exploded_actions("category")} GROUP BY category_id"""


def top_categories_without_robots(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 categories, excluding bot sessions identified by their action rate."""
    return categories.top_categories(
        sessions.exclude_robot_sessions(read_actions(spark, folder)),
        START_DATE,
        END_DATE,
    )


TOP_CATEGORIES_WITHOUT_ROBOTS_SQL = f"""
SELECT row_number() OVER (ORDER BY {sql.CATEGORY_ORDER})::INT AS rank_no, *
FROM (
    SELECT category_id, {sql.STAGE_COUNTS}
    FROM {sql.exploded_actions("category")} ANTI JOIN ({ROBOT_SESSIONS_SQL}) USING (session_id)
    WHERE {sql.IN_DATE_RANGE} GROUP BY category_id)
QUALIFY rank_no <= 10"""


def category_rank_movers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 categories per day with their previous day's rank."""
    return categories.category_rank_movers(read_actions(spark, folder))


CATEGORY_RANK_MOVERS_SQL = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY day ORDER BY {sql.CATEGORY_ORDER})::INT AS rank_no
    FROM (
        SELECT day, category_id, {sql.STAGE_COUNTS}
        FROM {sql.exploded_actions("category")} WHERE day IS NOT NULL GROUP BY ALL))
SELECT today.day, today.category_id, today.rank_no, today.click_count, earlier.rank_no AS previous_rank
FROM ranked AS today
LEFT JOIN ranked AS earlier ON earlier.category_id = today.category_id AND earlier.day::DATE + 1 = today.day::DATE
WHERE today.rank_no <= 10"""


def top_categories_per_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 3 categories by click count per gender and age band."""
    return categories.top_categories_per_segment(
        read_actions(spark, folder), read_table(spark, folder, USERS)
    )


TOP_CATEGORIES_PER_SEGMENT_SQL = """
SELECT gender, age_band, category_id,
    row_number() OVER (PARTITION BY gender, age_band ORDER BY click_count DESC, category_id)::INT AS rank_no,
    click_count, click_count / sum(click_count) OVER (PARTITION BY gender, age_band) AS click_share
FROM (
    SELECT coalesce(gender, 'unknown') AS gender, CASE WHEN age >= 0 THEN age // 10 * 10 ELSE -1 END AS age_band,
        click_category_id::VARCHAR AS category_id, count(*) AS click_count
    FROM user_visit_action LEFT JOIN user_info USING (user_id) WHERE click_category_id <> -1 GROUP BY 1, 2, 3)
QUALIFY rank_no <= 3"""


def top_products_per_area(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 3 products by click count per area, with each product's name and top city."""
    cities_df = read_table(spark, folder, CITIES)
    products_df = read_table(spark, folder, PRODUCTS)
    return products.top_products_per_area(
        read_actions(spark, folder), cities_df, products_df
    )


TOP_PRODUCTS_PER_AREA_SQL = """
WITH per_city AS (
    SELECT area, click_product_id AS product_id, city_id, city_name, count(*) AS clicks
    FROM user_visit_action JOIN city_info USING (city_id)
    WHERE click_category_id <> -1 AND click_product_id <> -1 AND area IS NOT NULL GROUP BY ALL),
per_area AS (
    SELECT area, product_id, sum(clicks)::BIGINT AS click_count,
        first(city_name ORDER BY clicks DESC, city_id) AS top_city, max(clicks) / sum(clicks) AS top_city_share
    FROM per_city GROUP BY ALL)
SELECT area, product_id,
    row_number() OVER (PARTITION BY area ORDER BY click_count DESC, product_id::VARCHAR)::INT AS rank_no,
    product_name, click_count, top_city, top_city_share
FROM per_area LEFT JOIN product_info USING (product_id)
QUALIFY rank_no <= 3"""


def product_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Count clicks, orders, payments and distinct buyers for every product in the product table."""
    return products.product_performance(
        read_actions(spark, folder), read_table(spark, folder, PRODUCTS)
    )


PRODUCT_PERFORMANCE_SQL = f"""
SELECT product_info.product_id, extend_info, {sql.STAGE_COUNTS},
    count(DISTINCT user_id) FILTER (kind = 'pay') AS paying_users
FROM product_info
LEFT JOIN {sql.exploded_actions("product")} AS mentions ON mentions.product_id = product_info.product_id::VARCHAR
GROUP BY 1, 2"""


def product_browse_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each product's centrality in the product-to-product browsing graph."""
    return products.product_browse_rank(read_actions(spark, folder))


def order_payment_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Join each order to its first matching payment within 24 hours, keeping unpaid orders."""
    return orders.order_payment_matching(read_actions(spark, folder))


ORDER_PAYMENT_MATCHING_SQL = f"""
WITH timed AS (SELECT * FROM {sql.ACTIONS} WHERE ts IS NOT NULL)
SELECT *, date_diff('second', ordered_at, paid_at) AS seconds_to_pay
FROM (
    SELECT user_id, session_id, order_product_ids, ts AS ordered_at, (
        SELECT min(paid.ts) FROM timed AS paid
        WHERE paid.kind = 'pay' AND paid.user_id = ordered.user_id
            AND paid.ts BETWEEN ordered.ts AND ordered.ts + INTERVAL 1 DAY
            AND list_has_any({sql.entries("paid.pay_product_ids")}, {sql.entries("ordered.order_product_ids")})
    ) AS paid_at
    FROM timed AS ordered WHERE kind = 'order')"""


def products_ordered_together(spark: SparkSession, folder: str) -> DataFrame:
    """Return product pairs that co-occur in at least two orders, with their lift."""
    return orders.products_ordered_together(read_actions(spark, folder))


def _basket_items(ids_column: str) -> str:
    return f"""(
    SELECT basket, unnest(list_distinct({sql.entries(ids_column)})) AS item
    FROM (SELECT *, row_number() OVER () AS basket FROM {sql.ACTIONS} WHERE kind = 'order'))"""


PRODUCTS_ORDERED_TOGETHER_SQL = f"""
WITH items AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY item) AS baskets FROM {_basket_items("order_product_ids")})
SELECT a.item AS product_a, b.item AS product_b, count(*) AS pair_baskets, a.baskets AS baskets_a,
    b.baskets AS baskets_b, count(*) * (SELECT count(DISTINCT basket) FROM items) / (a.baskets * b.baskets) AS lift
FROM items AS a JOIN items AS b ON a.basket = b.basket AND a.item < b.item
GROUP BY a.item, b.item, a.baskets, b.baskets HAVING count(*) >= 2"""


def product_families(spark: SparkSession, folder: str) -> DataFrame:
    """Group products into families: connected components of the pairs repeatedly ordered together."""
    return orders.product_families(read_actions(spark, folder))


PRODUCT_FAMILIES_SQL = f"""
SELECT node AS product_ref, component AS family_id, count(*) OVER (PARTITION BY component) AS family_size
FROM {sql.components(f"SELECT product_a, product_b FROM ({PRODUCTS_ORDERED_TOGETHER_SQL})")}"""


def frequent_category_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Find frequent itemsets of two or more categories ordered together."""
    return orders.frequent_category_sets(read_actions(spark, folder))


FREQUENT_CATEGORY_SETS_SQL = f"""
WITH RECURSIVE items AS MATERIALIZED {_basket_items("order_category_ids")},
total AS (SELECT count(DISTINCT basket) AS baskets FROM items),
holders(members, basket) AS (
    SELECT [item], basket FROM items
    UNION ALL
    SELECT list_append(members, item) AS grown, basket FROM holders JOIN items USING (basket)
    WHERE item > members[-1]
    QUALIFY count(*) OVER (PARTITION BY grown) >= (SELECT greatest(5, baskets * 0.005) FROM total))
SELECT array_to_string(members, ',') AS category_ids, len(members)::INT AS set_size, count(*) AS basket_count,
    count(*) / (SELECT baskets FROM total) AS support
FROM holders WHERE len(members) > 1 GROUP BY members"""
