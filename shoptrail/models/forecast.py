"""Day-ahead forecast of ad clicks per area and hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.times import HOUR, day_to_epoch_seconds
from shoptrail.operators.sequence import time_bucket_id
from shoptrail.storage import materialize_with_metrics

_HOURS_PER_DAY = 24


def forecast_area_clicks(clicks: DataFrame, day: str) -> DataFrame:
    """Forecast each area's hourly clicks for ``day``, alongside the ``actual_clicks`` observed so far.

    Only clicks whose event time and arrival time both precede the day are used. The forecast for an hour is
    the median total across all areas for that hour of day, over all days covered by the log, allocated by each
    area's share of clicks. Pooling reduces variance for small areas, and the median is robust to bots and short
    campaigns. The log covers the days with at least one arrival, starting from its first arrival hour. An hour
    of day with no coverage yet is imputed with the mean of the other hours.
    """
    first_hour = day_to_epoch_seconds(day) // HOUR
    hour_buckets = (
        time_bucket_id(f"unix_seconds({time_col})", HOUR)
        for time_col in ("event_time", "arrived_at")
    )
    counts_df = (
        clicks.groupBy(*hour_buckets, "area")
        .count()
        .toDF("hour", "arrival_hour", "area", "clicks")
    )
    counts_df, history_metrics = materialize_with_metrics(
        counts_df.selectExpr(
            "*", f"greatest(hour, arrival_hour) < {first_hour} as is_known"
        ),
        "hourly-clicks",
        known=F.expr("coalesce(sum(if(is_known, clicks, null)), 1)"),
        opening=F.expr("coalesce(min(if(is_known, arrival_hour, null)), 0)"),
    )
    history_df = counts_df.filter("is_known")

    day_starts_df = history_df.selectExpr(
        f"arrival_hour - pmod(arrival_hour, {_HOURS_PER_DAY}) as midnight"
    ).distinct()
    baseline_df = (
        day_starts_df.selectExpr(
            f"explode(sequence(midnight, midnight + {_HOURS_PER_DAY - 1})) as hour"
        )
        .filter(f"hour >= {history_metrics['opening']}")
        .join(
            history_df.groupBy("hour").agg(F.expr("sum(clicks) as clicks")),
            "hour",
            "left",
        )
        .groupBy(F.expr(f"{first_hour} + pmod(hour, {_HOURS_PER_DAY}) as hour"))
        .agg(F.expr("median(coalesce(clicks, 0)) as typical_clicks"))
    )
    baseline_df, baseline_metrics = materialize_with_metrics(
        baseline_df, "typical-day", mean=F.expr("coalesce(avg(typical_clicks), 0)")
    )
    area_hours_df = (
        history_df.groupBy("area")
        .agg(F.expr(f"sum(clicks) / {history_metrics['known']} as share"))
        .selectExpr(
            "*",
            f"explode(sequence({first_hour}L, {first_hour + _HOURS_PER_DAY - 1})) as hour",
        )
    )
    return (
        area_hours_df.join(baseline_df, "hour", "left")
        .join(
            counts_df.groupBy("area", "hour").agg(F.expr("sum(clicks) as clicks")),
            ["area", "hour"],
            "left",
        )
        .selectExpr(
            "area",
            f"timestamp_seconds(hour * {HOUR}) as hour_start",
            "coalesce(clicks, 0) as actual_clicks",
            f"share * coalesce(typical_clicks, {baseline_metrics['mean']!r}d) as predicted_clicks",
        )
    )
