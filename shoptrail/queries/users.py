"""Active user, retention and user profile queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.plans import users
from shoptrail.queries import _sql as sql
from shoptrail.schemas import USERS
from shoptrail.sources.tables import (
    read_actions,
    read_ad_clicks,
    read_blacklist,
    read_table,
)


def daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Count active, new and rolling 7-day active users per day."""
    return users.daily_active_users(read_actions(spark, folder))


DAILY_ACTIVE_USERS_SQL = f"""
WITH dated AS MATERIALIZED (
    SELECT day, user_id, session_id, min(day) OVER (PARTITION BY user_id) AS first_day
    FROM {sql.ACTIONS} WHERE day IS NOT NULL)
SELECT *, (
    SELECT count(DISTINCT user_id) FROM dated
    WHERE dated.day::DATE BETWEEN days.day::DATE - 6 AND days.day::DATE) AS active_users_7d
FROM (
    SELECT day, count(DISTINCT user_id) AS active_users,
        count(DISTINCT user_id) FILTER (day = first_day) AS new_users, count(DISTINCT session_id) AS session_count
    FROM dated GROUP BY day) AS days"""


def weekly_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly retention for cohorts defined by each user's first active week."""
    return users.weekly_retention(read_actions(spark, folder))


WEEKLY_RETENTION_SQL = f"""
WITH weeks AS (
    SELECT user_id, date_trunc('week', day::DATE)::DATE AS week, min(week) OVER (PARTITION BY user_id) AS cohort
    FROM {sql.ACTIONS} WHERE day IS NOT NULL)
SELECT cohort::VARCHAR AS cohort_week, ((week - cohort) // 7)::INT AS week_no, cohort_users,
    count(DISTINCT user_id) AS active_users, active_users / cohort_users AS retention
FROM weeks JOIN (SELECT cohort, count(DISTINCT user_id) AS cohort_users FROM weeks GROUP BY ALL) USING (cohort)
GROUP BY cohort, week, cohort_users"""


def user_activity_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Build one profile per user from shop actions, ad clicks and the blacklist."""
    return users.user_activity_profile(
        read_table(spark, folder, USERS),
        read_actions(spark, folder),
        read_ad_clicks(spark, folder),
        read_blacklist(spark, folder),
    )


USER_ACTIVITY_PROFILE_SQL = f"""
WITH shop AS (
    SELECT user_id, count(page_id) AS action_count, count(DISTINCT session_id) AS session_count,
        max(ts) AS last_action_at, count(*) FILTER (kind = 'pay') AS pay_count
    FROM user_info LEFT JOIN {sql.ACTIONS} USING (user_id) GROUP BY user_id),
cities AS (
    SELECT user_id, city_id AS main_city_id FROM user_visit_action GROUP BY user_id, city_id
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, city_id) = 1)
SELECT shop.*, main_city_id,
    (SELECT count(*) FROM {sql.CLICKS} AS clicks WHERE clicks.user_id = shop.user_id::VARCHAR) AS ad_click_count,
    shop.user_id::VARCHAR IN (SELECT user_id FROM ad_blacklist) AS listed
FROM shop LEFT JOIN cities USING (user_id)"""


def buyer_value_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute RFM-style recency, frequency and volume scores from 1 to 5 for each paying user."""
    return users.buyer_value_scores(read_actions(spark, folder))


BUYER_VALUE_SCORES_SQL = f"""
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY last_paid_at) - 1) // count(*) OVER ())::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY payment_count) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY item_count) - 1) // count(*) OVER ())::INT AS volume_score
FROM (
    SELECT user_id, max(ts) AS last_paid_at, count(*) AS payment_count,
        sum(len({sql.entries("pay_product_ids")}))::BIGINT AS item_count
    FROM {sql.ACTIONS} WHERE kind = 'pay' AND ts IS NOT NULL GROUP BY user_id)"""
