"""Detection of click bursts: rapid runs of clicks by one user on one ad."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.functions.times import HOUR
from shoptrail.operators.sequence import (
    aggregate_gap_buckets,
    merge_buckets_into_runs,
    time_bucket_id,
)
from shoptrail.sinks.keyed import (
    CounterTable,
    TableLayout,
    UpsertTable,
    string_key_schema,
)
from shoptrail.sources.streams import Endpoint
from shoptrail.streaming.runner import ClickBatch, ClickJob

_HOUR_MS = HOUR * 1000
_BURST_KEY_SCHEMA = {"hour": "bigint", **string_key_schema("ad_id", "user_id")}


class ClickBursts(ClickJob):
    """Tracks bursts of at least ``min_clicks`` clicks with no gap longer than ``gap_seconds``.

    Spark's session windows require a watermark and drop late data. This job accepts arbitrarily late clicks:
    they are stored as mergeable time-bucket aggregates, from which each batch recomputes the runs for the hours,
    ads and users that it affected. Runs are stored by hour, so a batch reads only the affected hours. The few runs
    that cross an hour boundary are merged at read time.
    """

    click_columns = ("event_time", "ad_id", "user_id")

    def __init__(
        self,
        spark: SparkSession,
        source: Endpoint,
        folder: str,
        gap_seconds: int = 30,
        min_clicks: int = 10,
    ) -> None:
        super().__init__(spark, source, folder)
        self.gap_ms = gap_seconds * 1000
        self.min_clicks = min_clicks
        start_schema = {"first_time": "bigint"}
        stats_schema = {"last_time": "bigint", "row_count": "bigint"}
        agg_funcs = {"first_time": "min", "last_time": "max"}
        layout = TableLayout(["ad_id", "user_id"], "hour")
        bucket_key_schema = _BURST_KEY_SCHEMA | {"cell": "bigint"}
        self.cells = CounterTable(
            spark,
            self.path("cells"),
            bucket_key_schema,
            start_schema | stats_schema,
            agg_funcs,
            layout,
        )
        self.runs = UpsertTable(
            spark,
            self.path("runs"),
            _BURST_KEY_SCHEMA | start_schema,
            stats_schema,
            layout=layout,
        )

    def handle_batch(self, batch: ClickBatch) -> None:
        group_keys = list(_BURST_KEY_SCHEMA)
        clicks_df = batch.clicks.selectExpr("*", "unix_millis(event_time) as millis")
        clicks_df = clicks_df.withColumn("hour", time_bucket_id("millis", _HOUR_MS))
        self.cells.write(
            aggregate_gap_buckets(clicks_df, group_keys, "millis", self.gap_ms),
            batch.id,
        )
        near_hour_boundary = f"least(first_time % {_HOUR_MS}, {_HOUR_MS} - last_time % {_HOUR_MS}) <= {self.gap_ms}"
        runs_df = merge_buckets_into_runs(
            self.cells.touched(batch.id, group_keys), group_keys, self.gap_ms
        )
        runs_df = runs_df.filter(
            f"row_count >= {self.min_clicks} or {near_hour_boundary}"
        )
        # Write a tombstone (null values) for each stored run whose start has moved or that merged into an earlier run.
        existing_runs_df = self.runs.read(
            self.cells.changes(batch.id).select(*group_keys), before=batch.id
        )
        self.runs.write(
            runs_df.join(
                existing_runs_df.select(*self.runs.keys), self.runs.keys, "full"
            ),
            batch.id,
        )

    def result(self) -> DataFrame:
        """Return one row per finished or ongoing burst: ``user_id, ad_id, started_at, ended_at, click_count``."""
        return (
            merge_buckets_into_runs(
                self.runs.read().filter("row_count is not null"),
                ["user_id", "ad_id"],
                self.gap_ms,
            )
            .filter(f"row_count >= {self.min_clicks}")
            .selectExpr(
                "user_id",
                "ad_id",
                "timestamp_millis(first_time) as started_at",
                "timestamp_millis(last_time) as ended_at",
                "row_count as click_count",
            )
        )
