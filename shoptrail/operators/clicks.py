"""Parsing and aggregation of ad clicks in the ``time area city user ad`` wire format."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.text import composite_key, is_not_blank
from shoptrail.functions.times import floor_time, format_utc_day

TEXT_FIELDS = ("area", "city", "user_id", "ad_id")
"""String fields that follow the leading event time (epoch milliseconds) in a line."""

CLICK_FIELDS = ("event_time", "day", *TEXT_FIELDS)
USER_COUNTER_KEYS = ("day", "ad_id", "user_id")
PLACE_COUNTER_KEYS = ("day", "area", "city", "ad_id")

_TIME_FIELD_PATTERN = r"\A[0-9]{1,13} "
_CLICK_LINE_PATTERN = _TIME_FIELD_PATTERN + "[^ ]++ [^ ]++ [^ ]++ [^ ]"


def is_click_line() -> Column:
    """Return whether ``line`` starts with a timestamp and four non-empty fields, separated by single spaces.

    The result is never null.
    """
    line = F.col("line")
    return line.isNotNull() & line.rlike(_CLICK_LINE_PATTERN)


def parse_event_millis() -> Column:
    """Parse the event time of ``line`` as epoch milliseconds, or return null if the line is malformed."""
    return F.when(
        is_click_line(), F.expr("try_cast(substring_index(line, ' ', 1) as bigint)")
    )


def parse_ad_clicks(records_df: DataFrame) -> DataFrame:
    """Parse well-formed records into clicks. Use :func:`filter_rejected_records` to get the malformed ones.

    ``line`` is replaced by ``event_time``, its UTC ``day``, ``area``, ``city``, ``user_id`` and
    ``ad_id``. Fields past the fifth are ignored, and other columns pass through.
    """
    passthrough_cols = [name for name in records_df.columns if name != "line"]
    return _with_click_fields(records_df.filter(is_click_line())).select(
        *passthrough_cols, *CLICK_FIELDS
    )


def _with_click_fields(records_df: DataFrame, line_sql: str = "line") -> DataFrame:
    split_df = records_df.selectExpr("*", f"split({line_sql}, ' ', 6) as fields")
    # Click fields are never null. Making them non-nullable stops joins from re-parsing each line for null checks.
    clicks_df = split_df.selectExpr(
        "*",
        "timestamp_millis(coalesce(try_cast(get(fields, 0) as bigint), 0)) as event_time",
        *(
            f"coalesce(get(fields, {position}), '') as {name}"
            for position, name in enumerate(TEXT_FIELDS, 1)
        ),
    )
    return clicks_df.withColumn("day", format_utc_day("event_time"))


def _rejection_reason() -> Column:
    return (
        F.when(~is_not_blank("line"), "empty")
        .when(F.expr("size(split(line, ' ', 5)) < 5"), "short")
        .when(~F.col("line").rlike(_TIME_FIELD_PATTERN), "bad_time")
        .otherwise("empty_field")
    )


def filter_rejected_records(records_df: DataFrame) -> DataFrame:
    """Return the malformed records, each with the first matching rejection ``reason``."""
    return records_df.filter(~is_click_line()).withColumn("reason", _rejection_reason())


def parse_and_validate_records(records_df: DataFrame) -> DataFrame:
    """Combine :func:`parse_ad_clicks` and :func:`filter_rejected_records` in a single pass.

    Valid clicks have a null ``reason`` and ``line``. The click fields of rejected records are placeholders
    and should be ignored.
    """
    validated_df = records_df.withColumn(
        "reason", F.when(~is_click_line(), _rejection_reason())
    )
    parsed_df = _with_click_fields(validated_df, "if(reason is null, line, null)")
    return parsed_df.select(*validated_df.columns, *CLICK_FIELDS).withColumn(
        "line", F.expr("if(reason is null, null, line)")
    )


def format_click_line() -> Column:
    """Serialize a click to the wire format."""
    return composite_key([F.unix_millis("event_time"), *TEXT_FIELDS], " ")


def count_clicks(clicks_df: DataFrame, *keys: str | Column) -> DataFrame:
    """Compute ``click_count`` per key. On a stream this is a running count kept in Spark's state store."""
    return clicks_df.groupBy(*keys).agg(F.expr("count(*) as click_count"))


def daily_user_ad_clicks(clicks_df: DataFrame) -> DataFrame:
    """Count clicks per event day, ad and user. The blacklist rule is evaluated against this count."""
    return count_clicks(clicks_df, *USER_COUNTER_KEYS)


def daily_city_ad_clicks(clicks_df: DataFrame) -> DataFrame:
    """Count clicks per event day, area, city and ad."""
    return count_clicks(clicks_df, *PLACE_COUNTER_KEYS)


def sum_clicks(counts_df: DataFrame, *keys: str | Column) -> DataFrame:
    """Roll up ``click_count`` to coarser grouping keys."""
    return counts_df.groupBy(*keys).agg(F.expr("sum(click_count) as click_count"))


def daily_area_ad_clicks(city_counts_df: DataFrame) -> DataFrame:
    """Roll up the output of :func:`daily_city_ad_clicks` from city to area level."""
    return sum_clicks(city_counts_df, "day", "area", "ad_id")


def clicks_per_bucket(clicks_df: DataFrame, bucket_seconds: int = 10) -> DataFrame:
    """Count clicks across all ads per tumbling event-time window."""
    return count_clicks(
        clicks_df, floor_time("event_time", bucket_seconds).alias("bucket_start")
    )
