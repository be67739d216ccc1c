"""Incrementally updated table of daily category counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail import storage
from shoptrail.functions.times import format_utc_day
from shoptrail.operators.actions import filter_valid_action_times
from shoptrail.plans.categories import STAGE_COUNTS, category_action_counts
from shoptrail.schemas import to_ddl, create_empty_df
from shoptrail.sinks.reports import resolve_task_id
from shoptrail.sinks.tables import replace_partitions

_SCHEMA = {
    "day": "string",
    "category_id": "string",
    **dict.fromkeys(STAGE_COUNTS, "bigint"),
}


class DailyCategoryCounts:
    """Click, order and payment counts per category and event date, partitioned by day.

    Each delivery is aggregated and written to a ledger once. The affected day partitions are then recomputed
    from the ledger and overwritten. Both steps are idempotent, so a delivery can be retried at any point.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._ledger = f"{folder}/deliveries"
        self.path = f"{folder}/daily_category_counts"

    def merge(self, actions: DataFrame, delivery_id: str) -> None:
        """Merge a delivery of actions, which may include late-arriving data for existing partitions."""
        delivery_path = f"{self._ledger}/delivery-{resolve_task_id(delivery_id)}"
        dated_actions = filter_valid_action_times(actions).withColumn(
            "day", format_utc_day(F.timestamp_seconds("second"))
        )
        storage.write_once(
            category_action_counts(dated_actions, by=["day"]), delivery_path
        )

        ledger_paths = [
            f"{self._ledger}/{name}"
            for name in storage.list_directory(self._spark, self._ledger)
        ]
        ledger_df = self._load(
            *(
                path
                for path in ledger_paths
                if storage.is_write_complete(self._spark, path)
            )
        )
        totals = (
            ledger_df.join(
                self._load(delivery_path).select("day").distinct(), "day", "left_semi"
            )
            .groupBy("day", "category_id")
            .agg(*(F.sum(name).alias(name) for name in STAGE_COUNTS))
        )
        replace_partitions(totals.hint("rebalance", "day"), self.path, "day")

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist yet."""
        if not storage.exists(self._spark, self.path):
            return create_empty_df(self._spark, _SCHEMA)
        return self._load(self.path)

    def _load(self, *paths: str) -> DataFrame:
        return self._spark.read.schema(to_ddl(_SCHEMA)).parquet(*paths).select(*_SCHEMA)
