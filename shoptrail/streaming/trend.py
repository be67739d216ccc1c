"""Sliding-window click trend: by default, a chart of the last minute, updated every ten seconds."""

from __future__ import annotations

import math
from abc import abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoptrail.functions.times import (
    add_seconds,
    floor_time,
    format_epoch_millis,
    format_utc_day,
)
from shoptrail.operators.clicks import count_clicks, sum_clicks
from shoptrail.schemas import Schema
from shoptrail.sinks.console import print_report
from shoptrail.sinks.keyed import CLICK_COUNT_SCHEMA, CounterTable, UpsertTable
from shoptrail.sources.streams import Endpoint
from shoptrail.streaming.clock import ArrivalTimeTracker, ArrivalProgress
from shoptrail.streaming.runner import BATCH_INTERVAL, ClickBatch, ClickJob

_TREND_KEY_SCHEMA = {"window_end": "timestamp", "bucket_start": "timestamp"}


@dataclass(frozen=True)
class TrendWindowSpec:
    """Sliding window configuration: ``window`` length, ``slide`` interval and chart ``bucket`` size, in seconds."""

    window: int = 60
    slide: int = 10
    bucket: int = 10

    def __post_init__(self) -> None:
        if min(self.window, self.slide, self.bucket) <= 0:
            raise ValueError("the lengths must be positive")

    @property
    def pane(self) -> int:
        """Pane length in seconds: the longest interval that is never split by a window boundary."""
        return math.gcd(self.window, self.slide)

    def panes(self, clicks: DataFrame, time_col: str) -> DataFrame:
        """Count clicks per ``time_col`` pane and event-time bucket. Window counts are sums of pane counts."""
        pane_start = floor_time(time_col, self.pane).alias("pane_start")
        return count_clicks(
            clicks,
            pane_start,
            floor_time("event_time", self.bucket).alias("bucket_start"),
        )

    def with_window_ends(self, panes: DataFrame) -> DataFrame:
        """Explode each pane into one row per window that contains it, identified by ``window_end``."""
        offsets = F.expr(
            f"explode(sequence({self.slide}, {self.window + self.slide - 1}, {self.slide}))"
        )
        window_end = add_seconds(floor_time("pane_start", self.slide), F.col("ahead"))
        exploded = (
            panes.withColumn("ahead", offsets)
            .withColumn("window_end", window_end)
            .drop("ahead")
        )
        return exploded.filter(
            F.col("window_end") <= add_seconds("pane_start", self.window)
        )

    def panes_of(self, windows: DataFrame) -> DataFrame:
        """Return the ``pane_start`` of every pane in the given windows."""
        offsets = F.expr(f"explode(sequence({self.pane}, {self.window}, {self.pane}))")
        return windows.withColumn("back", offsets).select(
            add_seconds("window_end", -F.col("back")).alias("pane_start")
        )

    def charts(self, panes: DataFrame) -> DataFrame:
        """Sum clicks per ``window_end`` and ``bucket_start``, keeping each chart in a single partition.

        Only the pre-aggregated pane counts are replicated across overlapping windows, not the raw clicks.
        """
        exploded = self.with_window_ends(panes).select(
            *_TREND_KEY_SCHEMA, "click_count"
        )
        return sum_clicks(exploded.repartition("window_end"), *_TREND_KEY_SCHEMA)


def sort_trend(charts: DataFrame) -> DataFrame:
    """Sort chart rows by ``window_end``, then ``bucket_start``."""
    return charts.orderBy(*_TREND_KEY_SCHEMA)


def render_charts(charts: DataFrame) -> DataFrame:
    """Return each window's total ``click_count`` and ``chart`` text: ``(bucket,count)`` lines in bucket order."""
    line = F.format_string("(%s,%d)", _format_timestamp("bucket_start"), "click_count")
    lines = F.sort_array(
        F.collect_list(F.struct("bucket_start", line.alias("line")))
    ).line
    return charts.groupBy("window_end").agg(
        F.expr("sum(click_count) as click_count"),
        F.array_join(lines, "\n").alias("chart"),
    )


class TrendJob(ClickJob):
    """Base job that charts click counts per sliding window and event-time bucket.

    A window closes once a record arrives at or after its end. If ``show`` is enabled (the default for live
    runs), the full chart of each non-empty window is printed when it closes.
    """

    click_columns = ("arrived_at", "event_time")
    clock = "arrived_at"
    chart_keys: Schema = _TREND_KEY_SCHEMA
    chart_values: Schema = CLICK_COUNT_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        source: Endpoint,
        folder: str,
        window_seconds: int = TrendWindowSpec.window,
        slide_seconds: int = TrendWindowSpec.slide,
        bucket_seconds: int = TrendWindowSpec.bucket,
        show: bool | None = None,
    ) -> None:
        super().__init__(spark, source, folder)
        self.shape = TrendWindowSpec(window_seconds, slide_seconds, bucket_seconds)
        self.show = show
        pane_keys = {
            "day": "string",
            "pane_start": "timestamp",
            "bucket_start": "timestamp",
        }
        self.panes = CounterTable(spark, self.path("panes"), pane_keys)
        self.charts = UpsertTable(
            spark, self.path("charts"), self.chart_keys, self.chart_values
        )
        self._arrivals = ArrivalTimeTracker(spark, self.path("clock"))
        self._is_live = False

    @abstractmethod
    def chart_changes(self, batch_id: int, progress: ArrivalProgress) -> DataFrame:
        """Return the rows to upsert into the charts table. Called after the batch's panes are written."""

    def start(self, interval: str | None = BATCH_INTERVAL) -> StreamingQuery:
        self._is_live = interval is not None
        return super().start(interval)

    def handle_batch(self, batch: ClickBatch) -> None:
        progress = self._arrivals.advance(batch)
        self.panes.write(
            _with_day(self.shape.panes(batch.clicks, self.clock)), batch.id
        )
        self.charts.write(self.chart_changes(batch.id, progress), batch.id)
        if self._is_live if self.show is None else self.show:
            report_text = F.format_string(
                "Clicks until %s\n%s", _format_timestamp("window_end"), "chart"
            )
            print_report(
                self.finished_charts(batch.id, progress).orderBy("window_end"),
                report_text,
            )

    def finished_charts(self, batch_id: int, progress: ArrivalProgress) -> DataFrame:
        """Return the rendered charts of the windows closed by this batch."""
        cutoff = F.timestamp_seconds(F.lit(progress.before - self.shape.window))
        is_recent = (F.col("day") >= format_utc_day(cutoff)) & (
            F.col("pane_start") > cutoff
        )
        charts = self.shape.charts(
            self.panes.read(before=batch_id + 1).filter(is_recent)
        )
        return render_charts(
            charts.filter(
                F.unix_seconds("window_end").between(
                    progress.before + 1, progress.after
                )
            )
        )

    def result(self) -> DataFrame:
        """Return the current contents of the charts table."""
        return self.charts.current()


class TrendChartFeed(TrendJob):
    """Emits the text chart of each closed arrival-time window once. Emitted charts are never updated."""

    chart_keys = {"window_end": "timestamp"}
    chart_values = {**CLICK_COUNT_SCHEMA, "chart": "string"}

    def chart_changes(self, batch_id: int, progress: ArrivalProgress) -> DataFrame:
        return self.finished_charts(batch_id, progress)


class ClickTrend(TrendJob):
    """Counts clicks in *arrival-time* windows, open or closed, with one row per window and bucket."""

    def chart_changes(self, batch_id: int, progress: ArrivalProgress) -> DataFrame:
        """Recompute the full chart of every window that received clicks in this batch."""
        new_panes = self.panes.changes(batch_id)
        if batch_id == 0:
            # There are no earlier panes to look up, so skip two joins on a potentially large first batch.
            return self.shape.charts(new_panes)
        changed_windows = (
            self.shape.with_window_ends(new_panes).select("window_end").distinct()
        )
        window_panes = self.panes.read(
            _with_day(self.shape.panes_of(changed_windows)), before=batch_id + 1
        )
        return self.shape.charts(window_panes).join(
            changed_windows, "window_end", "left_semi"
        )


class EventTimeClickTrend(ClickTrend):
    """Counts clicks in *event-time* windows and adds each window's total. Late clicks update earlier results."""

    clock = "event_time"
    chart_values = {**CLICK_COUNT_SCHEMA, "window_clicks": "bigint"}

    def chart_changes(self, batch_id: int, progress: ArrivalProgress) -> DataFrame:
        window_total = F.sum("click_count").over(Window.partitionBy("window_end"))
        return (
            super()
            .chart_changes(batch_id, progress)
            .withColumn("window_clicks", window_total)
        )


def _with_day(panes: DataFrame) -> DataFrame:
    return panes.withColumn("day", format_utc_day("pane_start"))


def _format_timestamp(time_col: str) -> Column:
    return format_epoch_millis(F.unix_millis(time_col))
