"""Streaming jobs that ingest and monitor the ad log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shoptrail import storage
from shoptrail.functions.times import floor_time
from shoptrail.operators.bans import CHECK_INTERVAL_SECONDS
from shoptrail.operators.clicks import (
    TEXT_FIELDS,
    parse_event_millis,
    parse_and_validate_records,
)
from shoptrail.schemas import Schema, to_ddl, create_empty_df
from shoptrail.sinks.keyed import CounterTable, UpsertTable, string_key_schema
from shoptrail.sources.streams import Endpoint, read_click_stream
from shoptrail.streaming.runner import (
    QUARANTINE_SCHEMA,
    ClickBatch,
    ClickJob,
    StreamJob,
)

_RECORD_SCHEMA = {
    "record_id": "bigint",
    "arrived_at": "timestamp",
    "event_time": "timestamp",
}
CLICK_SCHEMA = {**_RECORD_SCHEMA, **string_key_schema("day", *TEXT_FIELDS)}


class ClickIngest(StreamJob):
    """Writes parsed clicks partitioned by event day and quarantines malformed records.

    Both outputs are partitions of a single Parquet sink, whose commit log guarantees exactly-once writes.
    """

    def writer(self) -> DataStreamWriter:
        records = parse_and_validate_records(
            read_click_stream(self.spark, self.source)
        ).withColumns(
            {
                "kind": F.expr("if(reason is null, 'clicks', 'quarantine')"),
                "day": F.expr("nvl2(reason, null, day)"),
            }
        )
        return (
            records.writeStream.format("parquet")
            .option("path", self.path("records"))
            .partitionBy("kind", "day")
        )

    def result(self) -> DataFrame:
        """Return the stored clicks with their record IDs and arrival times."""
        return self._stored("clicks", CLICK_SCHEMA)

    def quarantine(self) -> DataFrame:
        """Return the quarantined records with their rejection ``reason``."""
        return self._stored("quarantine", QUARANTINE_SCHEMA)

    def _stored(self, kind: str, schema: Schema) -> DataFrame:
        if not storage.exists(self.spark, self.path("records")):
            return create_empty_df(self.spark, schema)
        records = self.spark.read.schema(
            to_ddl(schema | string_key_schema("kind", "day"))
        ).parquet(self.path("records"))
        return records.filter(F.col("kind") == kind).select(*schema)


class LatestClicks(ClickJob):
    """Maintains each user's latest click by arrival time, regardless of processing order."""

    click_columns = (*_RECORD_SCHEMA, *TEXT_FIELDS)

    def __init__(self, spark: SparkSession, source: Endpoint, folder: str) -> None:
        super().__init__(spark, source, folder)
        value_schema = {**_RECORD_SCHEMA, **string_key_schema("area", "city", "ad_id")}
        self.latest = UpsertTable(
            spark,
            self.path("latest_clicks"),
            string_key_schema("user_id"),
            value_schema,
            version=["arrived_at", "record_id"],
        )

    def handle_batch(self, batch: ClickBatch) -> None:
        self.latest.write(batch.clicks, batch.id)

    def result(self) -> DataFrame:
        """Return the record ID, timestamps, location and ad of the latest click per ``user_id``."""
        return self.latest.current()


class FeedHealth(StreamJob):
    """Tracks volume, malformed record and lateness metrics per arrival-time interval."""

    def __init__(
        self,
        spark: SparkSession,
        source: Endpoint,
        folder: str,
        interval_seconds: int = CHECK_INTERVAL_SECONDS,
        late_after_ms: int = 60_000,
    ) -> None:
        super().__init__(spark, source, folder)
        self.interval_seconds = interval_seconds
        self.late_after_ms = late_after_ms
        metric_columns = (
            "record_count",
            "click_count",
            "rejected_count",
            "late_count",
            "max_delay_ms",
        )
        self.health = CounterTable(
            spark,
            self.path("feed_health"),
            {"batch_start": "timestamp"},
            dict.fromkeys(metric_columns, "bigint"),
            combine={"max_delay_ms": "max"},
        )

    def writer(self) -> DataStreamWriter:
        return read_click_stream(self.spark, self.source).writeStream.foreachBatch(
            self.handle_batch
        )

    def handle_batch(self, records: DataFrame, batch_id: int) -> None:
        metrics = (
            records.withColumn(
                "delay_ms", F.unix_millis("arrived_at") - parse_event_millis()
            )
            .groupBy(
                floor_time("arrived_at", self.interval_seconds).alias("batch_start")
            )
            .agg(
                F.expr("count(*) as record_count"),
                F.expr("count(delay_ms) as click_count"),
                F.expr("count_if(delay_ms is null) as rejected_count"),
                F.expr(f"count_if(delay_ms > {int(self.late_after_ms)}) as late_count"),
                F.expr("max(delay_ms) as max_delay_ms"),
            )
        )
        self.health.write(metrics, batch_id)

    def result(self) -> DataFrame:
        """Return the record, click, rejected and late counts and the max delay per ``batch_start``."""
        return self.health.read()
