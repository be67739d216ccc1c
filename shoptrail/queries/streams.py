"""Streaming queries, each of which replays all available data in an input folder through a job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.queries import _sql as sql
from shoptrail.queries._defaults import create_temp_blacklist
from shoptrail.schemas import ACTIONS, AD_LOG, AD_COUNTER_CARRYOVER, USERS
from shoptrail.sources.streams import create_replay_source
from shoptrail.sources.tables import read_table
from shoptrail.storage import create_scratch_dir
from shoptrail.streaming import (
    bans,
    bursts,
    conversions,
    ingest,
    page_flow,
    rankings,
    serving,
    totals,
    trend,
)
from shoptrail.streaming.runner import StreamJob


def _replay_stream(
    job_cls: type[StreamJob],
    spark: SparkSession,
    folder: str,
    table: str = AD_LOG,
    **job_kwargs,
) -> DataFrame:
    source = create_replay_source(spark, folder, table)
    return job_cls(
        spark, source, create_scratch_dir(spark, "stream"), **job_kwargs
    ).catch_up()


def stream_ingest_ad_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the raw ad log into a typed click table partitioned by event day, with exactly-once semantics."""
    return _replay_stream(ingest.ClickIngest, spark, folder)


STREAM_INGEST_AD_CLICKS_SQL = f"SELECT * FROM {sql.CLICKS}"


def stream_latest_click_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert each user's latest ad click by arrival time."""
    return _replay_stream(ingest.LatestClicks, spark, folder)


STREAM_LATEST_CLICK_UPSERT_SQL = f"""
SELECT user_id, record_id, arrived_at, event_time, area, city, ad_id FROM {sql.CLICKS}
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY arrived_at DESC, record_id DESC) = 1"""


def stream_batch_health(spark: SparkSession, folder: str) -> DataFrame:
    """Monitor the ad feed's volume, malformed records and lateness per 5-second arrival-time window."""
    return _replay_stream(ingest.FeedHealth, spark, folder)


STREAM_BATCH_HEALTH_SQL = f"""
SELECT {sql.floor_timestamp("arrived_at", 5)} AS batch_start, count(*) AS record_count,
    count(*) FILTER (is_click) AS click_count, count(*) FILTER (NOT is_click) AS rejected_count,
    count(*) FILTER (delay_ms > 60000) AS late_count, max(delay_ms) AS max_delay_ms
FROM (
    SELECT *, CASE WHEN is_click THEN epoch_us(arrived_at) // 1000 - fields[1]::BIGINT END AS delay_ms
    FROM {sql.RECORDS})
GROUP BY ALL"""


def stream_click_blacklist(spark: SparkSession, folder: str) -> DataFrame:
    """Blacklist users who click the same ad at least 100 times in a day."""
    return _replay_stream(
        bans.ClickBlacklist,
        spark,
        folder,
        blacklist=create_temp_blacklist(spark, folder),
    )


STREAM_CLICK_BLACKLIST_SQL = f"SELECT user_id, NOT {sql.IS_BLACKLISTED} AS newly_listed FROM {sql.FINAL_BLACKLIST}"

_CLICKS_UNTIL_BAN = f"""(
    SELECT * FROM (
        SELECT *, count(*) OVER (PARTITION BY day, ad_id, user_id ORDER BY batch_start) AS counter
        FROM (SELECT *, {sql.floor_timestamp("arrived_at", 5)} AS batch_start FROM {sql.CLICKS} WHERE NOT {sql.IS_BLACKLISTED}))
    QUALIFY coalesce(batch_start <= min(batch_start) FILTER (counter >= 100) OVER (PARTITION BY user_id), true))"""


def stream_blacklist_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain daily click counts per ad and user, ban users at 100 clicks, and drop their later clicks."""
    return _replay_stream(
        bans.BlacklistCounters,
        spark,
        folder,
        blacklist=create_temp_blacklist(spark, folder),
    )


STREAM_BLACKLIST_COUNTERS_SQL = f"""
SELECT *, user_id IN {sql.FINAL_BLACKLIST} AS listed
FROM (SELECT day, ad_id, user_id, count(*) AS click_count FROM {_CLICKS_UNTIL_BAN} GROUP BY ALL)"""


def stream_top_ads_after_bans(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the top 3 ads per area and day, excluding clicks that arrive after a user's ban."""
    return _replay_stream(
        bans.TopAdsAfterBans,
        spark,
        folder,
        blacklist=create_temp_blacklist(spark, folder),
    )


STREAM_TOP_ADS_AFTER_BANS_SQL = f"SELECT * FROM {sql.top_ads(_CLICKS_UNTIL_BAN)}"


def stream_ad_click_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain running click totals per day, area, city and ad."""
    return _replay_stream(totals.AdClickTotals, spark, folder)


STREAM_AD_CLICK_TOTALS_SQL = f"SELECT * FROM {sql.LOCATION_COUNTERS}"


def stream_merge_click_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Initialize the location counters from carried-over balances and increment them with new clicks."""
    return _replay_stream(
        totals.MergedCounters,
        spark,
        folder,
        carryover=read_table(spark, folder, AD_COUNTER_CARRYOVER),
    )


STREAM_MERGE_CLICK_COUNTERS_SQL = f"""
SELECT counter_key, coalesce(opening, 0) AS opening_balance, coalesce(added, 0) AS added_clicks,
    opening_balance + added_clicks AS balance
FROM (SELECT counter_key, balance AS opening FROM ad_counter_carryover WHERE store_name = 'date:area:city:ads')
FULL JOIN (
    SELECT concat_ws('_', day, area, city, ad_id) AS counter_key, count(*) AS added FROM {sql.CLICKS} GROUP BY ALL)
    USING (counter_key)"""


def stream_totals_with_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain daily ad totals with a cutoff 10 minutes after midnight, counting late clicks separately."""
    return _replay_stream(totals.TotalsWithCutoff, spark, folder)


STREAM_TOTALS_WITH_CUTOFF_SQL = f"""
SELECT day, area, ad_id, count(*) FILTER (on_time) AS on_time_clicks, count(*) FILTER (NOT on_time) AS late_clicks
FROM (SELECT *, arrived_at < day::DATE + INTERVAL '1 day 10 minutes' AS on_time FROM {sql.CLICKS}) GROUP BY ALL"""


def stream_distinct_click_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain daily ad totals, deduplicating redelivered clicks."""
    return _replay_stream(totals.DistinctClickTotals, spark, folder)


STREAM_DISTINCT_CLICK_TOTALS_SQL = f"""
SELECT day, ad_id, count(DISTINCT (event_time, area, city, user_id)) AS click_count FROM {sql.CLICKS} GROUP BY ALL"""


def stream_ad_audience(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain click counts per ad, gender and occupation, excluding blacklisted users."""
    users_df = read_table(spark, folder, USERS)
    blacklist = create_temp_blacklist(spark, folder)
    return _replay_stream(
        totals.AdAudience, spark, folder, users=users_df, blacklist=blacklist
    )


STREAM_AD_AUDIENCE_SQL = f"""
SELECT ad_id, coalesce(gender, 'unknown') AS gender, coalesce(professional, 'unknown') AS professional,
    count(*) AS click_count
FROM (SELECT * FROM {sql.CLICKS} WHERE NOT {sql.IS_BLACKLISTED}) AS clicks
LEFT JOIN user_info ON user_info.user_id::VARCHAR = clicks.user_id
GROUP BY 1, 2, 3"""


def stream_approx_area_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain an approximate distinct count of users with ad clicks per area and hour."""
    return _replay_stream(totals.AreaReach, spark, folder)


def stream_top_ads_per_area(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the top 3 ads by clicks per area and day as a JSON ranking."""
    return _replay_stream(rankings.TopAdsPerArea, spark, folder)


STREAM_TOP_ADS_PER_AREA_SQL = f"""
SELECT day, area, {sql.RANKING_JSON} AS top_ads_json FROM {sql.top_ads(sql.CLICKS)} GROUP BY day, area"""


def stream_serving_store(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the blacklist, click counters and area rankings under the store names and keys dashboards read."""
    return _replay_stream(
        serving.ServingStore,
        spark,
        folder,
        blacklist=create_temp_blacklist(spark, folder),
    )


STREAM_SERVING_STORE_SQL = f"""
SELECT 'blacklist' AS store_name, user_id AS field, NULL::VARCHAR AS value FROM {sql.FINAL_BLACKLIST}
UNION ALL
SELECT 'date:ads:user:click', concat_ws('_', day, ad_id, user_id), count(*)::VARCHAR FROM {_CLICKS_UNTIL_BAN} GROUP BY 2
UNION ALL
SELECT 'date:area:city:ads', concat_ws('_', day, area, city, ad_id), count(*)::VARCHAR FROM {sql.CLICKS} GROUP BY 2
UNION ALL
SELECT 'top3_ads_per_day:' || day, area, top_ads_json FROM ({STREAM_TOP_ADS_PER_AREA_SQL})"""


def stream_top_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Update the top 10 categories as action files arrive."""
    return _replay_stream(rankings.TopCategories, spark, folder, ACTIONS)


STREAM_TOP_CATEGORIES_SQL = f"""
SELECT row_number() OVER (ORDER BY {sql.CATEGORY_ORDER})::INT AS rank_no, *
FROM (SELECT category_id, {sql.STAGE_COUNTS} FROM {sql.exploded_actions("category")} GROUP BY category_id)
QUALIFY rank_no <= 10"""


def _build_trend_sql(time_col: str) -> str:
    return f"""
SELECT {sql.floor_timestamp(time_col, 10)} + to_seconds(later) AS window_end,
    {sql.floor_timestamp("event_time", 10)} AS bucket_start, count(*) AS click_count
FROM (SELECT *, unnest([10, 20, 30, 40, 50, 60]) AS later FROM {sql.CLICKS}) GROUP BY ALL"""


def stream_click_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Count clicks per event-time bucket over a one-minute arrival-time window that slides every 10 seconds."""
    return _replay_stream(trend.ClickTrend, spark, folder)


STREAM_CLICK_TREND_SQL = _build_trend_sql("arrived_at")


def stream_trend_chart_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Emit the click trend chart as text for each one-minute sliding window once the window closes."""
    return _replay_stream(trend.TrendChartFeed, spark, folder)


STREAM_TREND_CHART_FEED_SQL = f"""
SELECT window_end, sum(clicks)::BIGINT AS click_count,
    string_agg('(' || bucket_start || ',' || clicks || ')', chr(10) ORDER BY bucket_start) AS chart
FROM ({STREAM_CLICK_TREND_SQL}) AS points(window_end, bucket_start, clicks)
WHERE window_end <= (SELECT max(arrived_at) FROM {sql.RECORDS}) GROUP BY window_end"""


def stream_click_trend_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the click trend over one-minute sliding event-time windows, updating them for late clicks."""
    return _replay_stream(trend.EventTimeClickTrend, spark, folder)


STREAM_CLICK_TREND_EVENT_TIME_SQL = f"""
SELECT *, sum(click_count) OVER (PARTITION BY window_end)::BIGINT AS window_clicks FROM ({_build_trend_sql("event_time")})"""


def stream_click_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Detect bursts of 10 or more clicks per user and ad, with at most 30 seconds between consecutive clicks."""
    return _replay_stream(bursts.ClickBursts, spark, folder)


STREAM_CLICK_BURSTS_SQL = f"""
SELECT user_id, ad_id, started_at, ended_at, row_count AS click_count
FROM {sql.runs(sql.CLICKS, "user_id, ad_id", "event_time", 30)} WHERE row_count >= 10"""


def stream_click_conversions(spark: SparkSession, folder: str) -> DataFrame:
    """Join the click and action streams to find ad clicks followed by an order within 30 minutes."""
    return _replay_stream(
        conversions.ClickConversions,
        spark,
        folder,
        action_source=create_replay_source(spark, folder, ACTIONS),
    )


STREAM_CLICK_CONVERSIONS_SQL = f"""
SELECT record_id, clicks.user_id, ad_id, event_time AS clicked_at, count(*) AS order_count, min(ts) AS first_order_at
FROM {sql.CLICKS} AS clicks
JOIN {sql.ACTIONS} AS actions
    ON actions.user_id::VARCHAR = clicks.user_id AND ts BETWEEN event_time AND event_time + INTERVAL 30 MINUTE
WHERE kind = 'order' GROUP BY ALL"""


def stream_page_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Update purchase funnel conversion rates as actions arrive, recomputing sessions that receive late rows."""
    return _replay_stream(page_flow.PageConversion, spark, folder, ACTIONS)


STREAM_PAGE_CONVERSION_SQL = f"""
SELECT from_page, to_page, hop_count, view_count, hop_count / view_count AS conversion_rate
FROM (SELECT from_page, to_page, count(*) AS hop_count FROM {sql.transitions()} WHERE {sql.IN_FLOW} GROUP BY ALL)
JOIN (SELECT page_id AS from_page, count(*) AS view_count FROM user_visit_action GROUP BY ALL) USING (from_page)"""
