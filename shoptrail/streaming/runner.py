"""Shared infrastructure for streaming jobs: startup, checkpointing and quarantining malformed records."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shoptrail import storage
from shoptrail.operators.clicks import parse_ad_clicks, parse_and_validate_records
from shoptrail.schemas import AD_LOG, SCHEMAS
from shoptrail.session import default_settings
from shoptrail.sinks.keyed import AppendTable
from shoptrail.sources.streams import Endpoint, read_click_stream

BATCH_INTERVAL = "5 seconds"
QUARANTINE_SCHEMA = {**SCHEMAS[AD_LOG], "reason": "string"}

# Applied unless overridden in the session config.
_STREAM_DEFAULTS = {
    # Micro-batches are cached for only a few seconds, so compression is not worth the overhead.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # Late data is never dropped, so state is unbounded and can outgrow the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_stream(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_path: str,
    interval: str | None = BATCH_INTERVAL,
) -> StreamingQuery:
    """Start a streaming query that triggers every ``interval``. If None, process the available data and stop."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with default_settings(spark, _STREAM_DEFAULTS):
        return (
            writer.option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .start()
        )


def await_termination(query: StreamingQuery) -> None:
    """Block until the query terminates, propagating any error. Stop the query if the wait is interrupted."""
    try:
        query.awaitTermination()
    finally:
        query.stop()


class StreamJob(ABC):
    """Base class for a streaming query that stores its checkpoint and tables under one ``folder``.

    Restarting with the same folder resumes from the checkpoint with exactly-once semantics.
    Stored data depends on the job's configuration, so use a new folder when the configuration changes.
    """

    def __init__(self, spark: SparkSession, source: Endpoint, folder: str) -> None:
        self.spark = spark
        self.source = source
        self.folder = str(folder)

    @abstractmethod
    def writer(self) -> DataStreamWriter:
        """Build the job's stream writer without starting it."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the main output table. Safe to call while the job is running."""

    def prepare(self) -> None:
        """Seed the tables before the first batch. This runs on every start, so it must be idempotent."""

    def start(self, interval: str | None = BATCH_INTERVAL) -> StreamingQuery:
        """Start the job in the background."""
        self.prepare()
        return start_stream(
            self.spark, self.writer(), self.path("checkpoint"), interval
        )

    def catch_up(self) -> DataFrame:
        """Process all currently available data, stop, and return the :meth:`result`."""
        await_termination(self.start(interval=None))
        return self.result()

    def path(self, name: str) -> str:
        """Return the path of ``name`` under the job's folder."""
        return f"{self.folder}/{name}"


@dataclass(frozen=True)
class ClickBatch:
    """A micro-batch with all its ``records``, the valid ``clicks``, and the ``updates`` from :meth:`ClickJob.track`."""

    id: int
    records: DataFrame
    clicks: DataFrame
    updates: DataFrame | None


class ClickJob(StreamJob):
    """Base class for jobs that consume the ad log. Malformed records are quarantined and never fail the job.

    Valid and quarantined records share a checkpoint, so each record goes to exactly one output. Each batch is
    read once, or twice if the job is stateful. Clicks are projected to the job's ``click_columns``.
    """

    click_columns: Sequence[str] = ()

    def __init__(self, spark: SparkSession, source: Endpoint, folder: str) -> None:
        super().__init__(spark, source, folder)
        self._rejects = AppendTable(spark, self.path("quarantine"), QUARANTINE_SCHEMA)

    def track(self, clicks: DataFrame) -> DataFrame | None:
        """Return the optional stream behind each batch's ``updates``: a stateful aggregation or a second source."""
        return None

    @abstractmethod
    def handle_batch(self, batch: ClickBatch) -> None:
        """Apply a micro-batch to the job's tables. The last batch may be replayed after a restart."""

    def writer(self) -> DataStreamWriter:
        records = read_click_stream(self.spark, self.source)
        reject_expr = f"if(reason is null, null, struct({', '.join(QUARANTINE_SCHEMA)})) as reject"
        stream = parse_and_validate_records(records).selectExpr(
            *self.click_columns, reject_expr
        )
        if not self.click_columns:
            stream = stream.filter("reject is not null")
        if (updates := self.track(parse_ad_clicks(records))) is not None:
            stream = stream.unionByName(
                updates.selectExpr("struct(*) as tracked"), allowMissingColumns=True
            )
        return stream.writeStream.outputMode("update").foreachBatch(self._dispatch)

    def _dispatch(self, batch_df: DataFrame, batch_id: int) -> None:
        records, updates = batch_df, None
        if "tracked" in batch_df.columns:
            records = batch_df.filter("tracked is null")
            updates = batch_df.filter("tracked is not null").select("tracked.*")
        with storage.cached(batch_df):
            self._rejects.write(
                records.filter("reject is not null").select("reject.*"), batch_id
            )
            clicks = records.filter("reject is null").select(*self.click_columns)
            self.handle_batch(ClickBatch(batch_id, records, clicks, updates))

    def quarantine(self) -> DataFrame:
        """Return the quarantined records with their rejection ``reason``."""
        return self._rejects.read()
