"""Publish cleaned clicks to downstream consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators.bans import anti_join_blacklist
from shoptrail.sinks.lines import read_published_lines, publish_click_lines
from shoptrail.sources.streams import Endpoint
from shoptrail.sources.tables import read_ad_clicks, read_blacklist


def publish_clicks(
    spark: SparkSession, input_dir: str, destination: Endpoint
) -> DataFrame:
    """Publish the valid clicks of non-blacklisted users and return the lines read back from ``destination``."""
    allowed_clicks = anti_join_blacklist(
        read_ad_clicks(spark, input_dir), read_blacklist(spark, input_dir)
    )
    publish_click_lines(allowed_clicks, destination)
    return read_published_lines(spark, destination)
