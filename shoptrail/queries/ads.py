"""Batch analytics queries over the retained ad log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.plans import ads, fraud
from shoptrail.queries import _sql as sql
from shoptrail.schemas import AD_COUNTER_CARRYOVER
from shoptrail.sources.tables import (
    read_actions,
    read_ad_clicks,
    read_blacklist,
    read_table,
)


def ad_click_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up clicks, distinct users and distinct ads by day, area and city, with subtotals."""
    return ads.ad_click_rollup(read_ad_clicks(spark, folder))


AD_CLICK_ROLLUP_SQL = f"""
SELECT CASE grouping(day, area, city) WHEN 0 THEN 'city' WHEN 1 THEN 'area' WHEN 3 THEN 'day' ELSE 'all' END
        AS grain,
    day, area, city, count(*) AS click_count, count(DISTINCT user_id) AS user_count,
    count(DISTINCT ad_id) AS ad_count
FROM {sql.CLICKS} GROUP BY ROLLUP (day, area, city) HAVING count(*) > 0"""


def ad_payment_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count clicks and payments per ad, using last-click attribution with a 24-hour lookback window."""
    return ads.ad_payment_attribution(
        read_ad_clicks(spark, folder), read_actions(spark, folder)
    )


AD_PAYMENT_ATTRIBUTION_SQL = f"""
WITH clicks AS {sql.CLICKS},
credited AS (
    SELECT user_id, (
        SELECT first(ad_id ORDER BY event_time DESC, record_id DESC) FROM clicks
        WHERE clicks.user_id = paid.user_id::VARCHAR AND event_time BETWEEN ts - INTERVAL 1 DAY AND ts) AS ad_id
    FROM {sql.ACTIONS} AS paid WHERE kind = 'pay')
SELECT ad_id, click_count, count(user_id) AS payment_count, count(DISTINCT user_id) AS paying_users
FROM (SELECT ad_id, count(*) AS click_count FROM clicks GROUP BY ALL) LEFT JOIN credited USING (ad_id)
GROUP BY ALL"""


def ad_click_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Detect minutes in which an ad's click count spikes above its average for the preceding hour."""
    return ads.ad_click_spikes(read_ad_clicks(spark, folder))


AD_CLICK_SPIKES_SQL = f"""
SELECT ad_id, minute_start, click_count,
    coalesce(sum(click_count) OVER (PARTITION BY ad_id ORDER BY minute_start
        RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING), 0)::BIGINT
        AS previous_hour_clicks,
    user_count
FROM (
    SELECT ad_id, date_trunc('minute', event_time) AS minute_start, count(*) AS click_count,
        count(DISTINCT user_id) AS user_count
    FROM {sql.CLICKS} GROUP BY ALL)
QUALIFY click_count >= 10 AND click_count * 60 >= 5 * previous_hour_clicks"""


def ad_landing_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the fraction of each ad's clicks followed by a landing page view within one minute."""
    return ads.ad_landing_rate(
        read_ad_clicks(spark, folder), read_actions(spark, folder)
    )


AD_LANDING_RATE_SQL = f"""
SELECT ad_id, count(*) AS click_count, count(*) FILTER (landed) AS landed_clicks,
    landed_clicks / click_count AS landing_rate
FROM (
    SELECT ad_id, EXISTS (
        SELECT 1 FROM {sql.ACTIONS} AS actions
        WHERE page_id = 8 AND actions.user_id::VARCHAR = clicks.user_id
            AND date_diff('second', event_time, ts) BETWEEN 0 AND 60) AS landed
    FROM {sql.CLICKS} AS clicks)
GROUP BY ad_id"""


def click_lateness_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a histogram of click arrival delays, with the fraction each watermark delay would drop."""
    return ads.click_lateness_profile(read_ad_clicks(spark, folder))


CLICK_LATENESS_PROFILE_SQL = f"""
SELECT within_seconds, count(*) AS click_count,
    1 - sum(count(*)) OVER (ORDER BY within_seconds) / sum(count(*)) OVER () AS later_share
FROM (
    SELECT list_min([1::BIGINT << n FOR n IN range(40) IF 1000::BIGINT << n >= delay_ms]) AS within_seconds
    FROM (SELECT epoch_us(arrived_at) // 1000 - epoch_ms(event_time) AS delay_ms FROM {sql.CLICKS}))
GROUP BY within_seconds"""


def billable_ad_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Count daily billable clicks per ad, excluding all clicks from banned users, even those before the ban."""
    return fraud.billable_ad_clicks(
        read_ad_clicks(spark, folder), read_blacklist(spark, folder)
    )


BILLABLE_AD_CLICKS_SQL = f"""
SELECT day, ad_id, count(*) AS click_count, count(*) FILTER (banned) AS banned_clicks,
    count(*) FILTER (NOT banned) AS billable_clicks, count(DISTINCT user_id) FILTER (NOT banned) AS billable_users
FROM (SELECT *, user_id IN {sql.FINAL_BLACKLIST} AS banned FROM {sql.CLICKS}) GROUP BY ALL"""


def blacklist_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the click that triggered each new ban, counting carryover balances toward the threshold."""
    return fraud.blacklist_audit(
        read_ad_clicks(spark, folder),
        read_blacklist(spark, folder),
        read_table(spark, folder, AD_COUNTER_CARRYOVER),
    )


BLACKLIST_AUDIT_SQL = f"""
SELECT user_id, record_id, arrived_at, day, ad_id, opening_balance, later_clicks
FROM (
    SELECT *, coalesce(balance, 0) AS opening_balance,
        row_number() OVER (PARTITION BY day, ad_id, user_id ORDER BY arrived_at, record_id) AS click_no,
        row_number() OVER (PARTITION BY user_id ORDER BY arrived_at DESC, record_id DESC) - 1 AS later_clicks
    FROM {sql.CLICKS}
    LEFT JOIN ad_counter_carryover
        ON store_name = 'date:ads:user:click' AND counter_key = concat_ws('_', day, ad_id, user_id)
    WHERE NOT {sql.IS_BLACKLISTED})
WHERE opening_balance + click_no >= 100
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY arrived_at, record_id) = 1"""


def blacklist_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Count the users and clicks that would be banned at each candidate daily click threshold."""
    return fraud.blacklist_threshold_sweep(
        read_ad_clicks(spark, folder), read_blacklist(spark, folder)
    )


BLACKLIST_THRESHOLD_SWEEP_SQL = f"""
SELECT threshold, count(user_id) AS banned_users, count(*) FILTER ({sql.IS_BLACKLISTED}) AS known_users,
    coalesce(sum(clicks), 0)::BIGINT AS banned_clicks
FROM (SELECT unnest([5, 10, 20, 50, 100, 200, 500]) AS threshold)
LEFT JOIN (
    SELECT user_id, max(click_count) AS peak, sum(click_count) AS clicks FROM {sql.USER_COUNTERS} GROUP BY ALL)
    ON peak >= threshold
GROUP BY threshold"""


def area_hopping_users(spark: SparkSession, folder: str) -> DataFrame:
    """Find users with consecutive clicks from different areas within one minute, which suggests proxy use."""
    return fraud.area_hopping_users(
        read_ad_clicks(spark, folder), read_blacklist(spark, folder)
    )


AREA_HOPPING_USERS_SQL = f"""
SELECT user_id, count(*) FILTER (jumped) AS jump_count, min(event_time) FILTER (jumped) AS first_jump_at,
    count(*) AS click_count, count(DISTINCT area) AS area_count, {sql.IS_BLACKLISTED} AS listed
FROM (
    SELECT *,
        area <> lag(area) OVER trail AND event_time <= lag(event_time) OVER trail + INTERVAL 60 SECOND AS jumped
    FROM {sql.CLICKS} WINDOW trail AS (PARTITION BY user_id ORDER BY event_time, record_id))
GROUP BY user_id HAVING jump_count > 0"""


def click_fraud_rings(spark: SparkSession, folder: str) -> DataFrame:
    """Detect fraud rings: connected components of users with high click counts on the same ad in the same hour."""
    return fraud.click_fraud_rings(
        read_ad_clicks(spark, folder), read_blacklist(spark, folder)
    )


_FRAUD_RING_EDGES = f"""
WITH raiders AS (
    SELECT ad_id, date_trunc('hour', event_time) AS hour_start, user_id
    FROM {sql.CLICKS} GROUP BY ALL HAVING count(*) >= 20)
SELECT one.user_id, other.user_id FROM raiders AS one JOIN raiders AS other USING (ad_id, hour_start)
WHERE one.user_id < other.user_id"""

CLICK_FRAUD_RINGS_SQL = f"""
SELECT user_id, ring_id, count(*) OVER ring AS ring_size, count(*) FILTER (listed) OVER ring AS listed_members
FROM (
    SELECT *, {sql.IS_BLACKLISTED} AS listed
    FROM (SELECT node AS user_id, component AS ring_id FROM {sql.components(_FRAUD_RING_EDGES)}))
WINDOW ring AS (PARTITION BY ring_id)"""
