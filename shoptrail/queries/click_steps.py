"""Individual ad-click job steps as batch queries, for reconciling serving tables with the retained log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions import text, times
from shoptrail.operators import bans, clicks, ranking
from shoptrail.plans.ads import top_ads_per_area
from shoptrail.queries import _sql as sql
from shoptrail.queries.streams import STREAM_CLICK_TREND_SQL
from shoptrail.sources.tables import read_ad_clicks, read_blacklist
from shoptrail.streaming import trend


def parse_ad_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Parse well-formed ad log records into typed click rows."""
    return read_ad_clicks(spark, folder)


PARSE_AD_CLICKS_SQL = f"SELECT * FROM {sql.CLICKS}"


def format_epoch_millis(spark: SparkSession, folder: str) -> DataFrame:
    """Format each click's event time using the action log's date and timestamp formats."""
    millis = F.unix_millis("event_time")
    return read_ad_clicks(spark, folder).select(
        "record_id",
        times.format_epoch_millis(millis, times.DAY_FORMAT).alias("date"),
        times.format_epoch_millis(millis).alias("click_time"),
    )


FORMAT_EPOCH_MILLIS_SQL = f"""
SELECT record_id, day AS date, strftime(event_time, '%Y-%m-%d %H:%M:%S') AS click_time FROM {sql.CLICKS}"""


def floor_time(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each click to a 10-second event-time bucket."""
    bucket_start = times.floor_time("event_time").alias("bucket_start")
    return read_ad_clicks(spark, folder).select("record_id", "event_time", bucket_start)


FLOOR_TIME_SQL = f"SELECT record_id, event_time, {sql.floor_timestamp('event_time', 10)} AS bucket_start FROM {sql.CLICKS}"


def clicks_per_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Count clicks per 10-second event-time bucket."""
    return clicks.clicks_per_bucket(read_ad_clicks(spark, folder))


CLICKS_PER_BUCKET_SQL = (
    f"SELECT bucket_start, count(*) AS click_count FROM ({FLOOR_TIME_SQL}) GROUP BY ALL"
)


def sort_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return the click trend for every one-minute sliding window, sorted by window end and bucket start."""
    window_spec = trend.TrendWindowSpec()
    return trend.sort_trend(
        window_spec.charts(
            window_spec.panes(read_ad_clicks(spark, folder), "arrived_at")
        )
    )


SORT_TREND_SQL = f"{STREAM_CLICK_TREND_SQL} ORDER BY window_end, bucket_start"


def daily_user_ad_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Count clicks per day, ad and user."""
    return clicks.daily_user_ad_clicks(read_ad_clicks(spark, folder))


DAILY_USER_AD_CLICKS_SQL = f"SELECT * FROM {sql.USER_COUNTERS}"


def filter_click_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Return users who reached the daily click threshold on any ad."""
    return bans.filter_click_threshold(daily_user_ad_clicks(spark, folder))


FILTER_CLICK_THRESHOLD_SQL = f"SELECT * FROM {sql.OFFENDERS}"


def anti_join_blacklist(spark: SparkSession, folder: str) -> DataFrame:
    """Filter out clicks from blacklisted users."""
    return bans.anti_join_blacklist(
        read_ad_clicks(spark, folder), read_blacklist(spark, folder)
    )


ANTI_JOIN_BLACKLIST_SQL = f"SELECT * FROM {sql.CLICKS} WHERE NOT {sql.IS_BLACKLISTED}"


def daily_city_ad_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Count clicks per day, area, city and ad."""
    return clicks.daily_city_ad_clicks(read_ad_clicks(spark, folder))


DAILY_CITY_AD_CLICKS_SQL = f"SELECT * FROM {sql.LOCATION_COUNTERS}"


def composite_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return the location counters keyed by the composite string keys used in a key-value store."""
    counter_key = text.composite_key(clicks.PLACE_COUNTER_KEYS).alias("counter_key")
    return clicks.count_clicks(read_ad_clicks(spark, folder), counter_key)


COMPOSITE_KEY_SQL = f"""
SELECT concat_ws('_', day, area, city, ad_id) AS counter_key, count(*) AS click_count FROM {sql.CLICKS} GROUP BY ALL"""


def daily_area_ad_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate city-level click counts by day, area and ad."""
    return clicks.daily_area_ad_clicks(daily_city_ad_clicks(spark, folder))


DAILY_AREA_AD_CLICKS_SQL = (
    f"SELECT day, area, ad_id, count(*) AS click_count FROM {sql.CLICKS} GROUP BY ALL"
)


def ranking_to_json(spark: SparkSession, folder: str) -> DataFrame:
    """Serialize the top 3 ads per day and area to JSON."""
    top_ads_df = top_ads_per_area(daily_city_ad_clicks(spark, folder))
    return ranking.ranking_to_json(top_ads_df, ["day", "area"], "ad_id", "click_count")


RANKING_TO_JSON_SQL = f"SELECT day, area, {sql.RANKING_JSON} AS json FROM {sql.top_ads(sql.CLICKS)} GROUP BY day, area"
