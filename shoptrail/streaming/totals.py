"""Streaming jobs that maintain running click totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.text import composite_key
from shoptrail.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    add_seconds,
    floor_time,
    format_utc_day,
)
from shoptrail.operators.bans import anti_join_blacklist
from shoptrail.operators.clicks import PLACE_COUNTER_KEYS, TEXT_FIELDS, count_clicks
from shoptrail.plans.counters import LOCATION_STORE, get_store_counters
from shoptrail.plans.sketches import audience_sketch
from shoptrail.sinks.blacklist import Blacklist
from shoptrail.sinks.keyed import (
    CLICK_COUNT_SCHEMA,
    AppendTable,
    CounterTable,
    TableLayout,
    UpsertTable,
    string_key_schema,
)
from shoptrail.sources.streams import Endpoint
from shoptrail.storage import create_scratch_dir
from shoptrail.streaming.ingest import CLICK_SCHEMA
from shoptrail.streaming.runner import ClickBatch, ClickJob


class AdClickTotals(ClickJob):
    """Maintains click totals per event day, area, city and ad. Late clicks are always counted."""

    click_columns = PLACE_COUNTER_KEYS

    def __init__(self, spark: SparkSession, source: Endpoint, folder: str) -> None:
        super().__init__(spark, source, folder)
        self.totals = CounterTable(
            spark, self.path("totals"), string_key_schema(*PLACE_COUNTER_KEYS)
        )

    def handle_batch(self, batch: ClickBatch) -> None:
        self.totals.write(count_clicks(batch.clicks, *self.totals.keys), batch.id)

    def result(self) -> DataFrame:
        """Return the ``click_count`` per ``day, area, city, ad_id``."""
        return self.totals.read()


class MergedCounters(ClickJob):
    """Seeds location counters from a key-value store and increments them under the same string keys."""

    click_columns = PLACE_COUNTER_KEYS

    def __init__(
        self, spark: SparkSession, source: Endpoint, folder: str, carryover: DataFrame
    ) -> None:
        super().__init__(spark, source, folder)
        self.carryover = carryover
        value_schema = {"opening_balance": "bigint", "added_clicks": "bigint"}
        self.counters = CounterTable(
            spark, self.path("counters"), string_key_schema("counter_key"), value_schema
        )

    def prepare(self) -> None:
        balances = get_store_counters(self.carryover, LOCATION_STORE)
        self.counters.seed(
            balances.selectExpr(
                "counter_key", "balance as opening_balance", "0 as added_clicks"
            )
        )

    def handle_batch(self, batch: ClickBatch) -> None:
        increments = batch.clicks.select(
            composite_key(PLACE_COUNTER_KEYS).alias("counter_key")
        ).selectExpr("counter_key", "0 as opening_balance", "1 as added_clicks")
        self.counters.write(increments, batch.id)

    def result(self) -> DataFrame:
        """Return ``opening_balance``, ``added_clicks`` and their sum, ``balance``, per ``counter_key``.

        Seeded counters with no new clicks are included.
        """
        return self.counters.read().selectExpr(
            "*", "opening_balance + added_clicks as balance"
        )


class TotalsWithCutoff(ClickJob):
    """Maintains daily totals that are finalized after a grace period, routing late clicks to a separate table.

    Lateness depends only on a click's own event and arrival times. Unlike a watermark, this keeps the job
    stateless and makes replays deterministic.
    """

    click_columns = tuple(CLICK_SCHEMA)
    _KEYS = ("day", "area", "ad_id")

    def __init__(
        self,
        spark: SparkSession,
        source: Endpoint,
        folder: str,
        grace_seconds: int = 10 * MINUTE,
    ) -> None:
        super().__init__(spark, source, folder)
        self.grace_seconds = grace_seconds
        self.totals = CounterTable(
            spark, self.path("totals"), string_key_schema(*self._KEYS)
        )
        self._late = AppendTable(spark, self.path("late_clicks"), CLICK_SCHEMA)

    def handle_batch(self, batch: ClickBatch) -> None:
        is_on_time = F.col("arrived_at") < add_seconds(
            floor_time("event_time", DAY), DAY + self.grace_seconds
        )
        self.totals.write(
            count_clicks(batch.clicks.filter(is_on_time), *self._KEYS), batch.id
        )
        self._late.write(batch.clicks.filter(~is_on_time), batch.id)

    def late_clicks(self) -> DataFrame:
        """Return the clicks that missed the cutoff for their event day."""
        return self._late.read()

    def result(self) -> DataFrame:
        """Return ``on_time_clicks`` and ``late_clicks`` per ``day, area, ad_id``."""
        on_time_counts = self.totals.read().selectExpr(
            *self._KEYS, "click_count as on_time", "0L as late"
        )
        return (
            on_time_counts.union(
                self.late_clicks().selectExpr(
                    *self._KEYS, "0L as on_time", "1L as late"
                )
            )
            .groupBy(*self._KEYS)
            .agg(
                F.expr("sum(on_time) as on_time_clicks"),
                F.expr("sum(late) as late_clicks"),
            )
        )


def deduplicate_stream(stream: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Emit each distinct combination of ``key_columns`` once, in the first batch that contains it.

    Requires update output mode. ``dropDuplicates`` would shuffle every duplicate of a key to one task,
    whereas an aggregation combines them map-side. A key is new if its min and max batch timestamps are equal.
    """
    return (
        stream.withColumn("batch_time", F.current_timestamp())
        .groupBy(*key_columns)
        .agg(F.expr("min(batch_time) = max(batch_time) as is_new"))
        .filter("is_new")
        .drop("is_new")
    )


class DistinctClickTotals(ClickJob):
    """Maintains deduplicated click totals per event day and ad, no matter how late a duplicate arrives."""

    def __init__(self, spark: SparkSession, source: Endpoint, folder: str) -> None:
        super().__init__(spark, source, folder)
        self.totals = CounterTable(
            spark, self.path("totals"), string_key_schema("day", "ad_id")
        )

    def track(self, clicks: DataFrame) -> DataFrame:
        return deduplicate_stream(clicks, ["event_time", *TEXT_FIELDS]).select(
            format_utc_day("event_time").alias("day"),
            "ad_id",
            F.expr("1 as click_count"),
        )

    def handle_batch(self, batch: ClickBatch) -> None:
        self.totals.write(batch.updates, batch.id)

    def result(self) -> DataFrame:
        """Return the ``click_count`` per ``day, ad_id``."""
        return self.totals.read()


class AdAudience(ClickJob):
    """Maintains click totals per ad, gender and occupation, excluding blacklisted users.

    The blacklist is reloaded for every batch, because a stream-static join would reuse its initial file
    listing and miss later bans. On each start, accounts are copied to a lookup table keyed by user so that
    a batch reads only the accounts it needs.
    """

    click_columns = ("user_id", "ad_id")

    def __init__(
        self,
        spark: SparkSession,
        source: Endpoint,
        folder: str,
        users: DataFrame,
        blacklist: Blacklist,
    ) -> None:
        super().__init__(spark, source, folder)
        self.users = users
        self.blacklist = blacklist
        self.totals = CounterTable(
            spark,
            self.path("totals"),
            string_key_schema("ad_id", "gender", "professional"),
        )

    def prepare(self) -> None:
        accounts_path = create_scratch_dir(self.spark, "accounts")
        value_schema = string_key_schema("gender", "professional")
        self._accounts = UpsertTable(
            self.spark,
            accounts_path,
            string_key_schema("user_id"),
            value_schema,
            layout=TableLayout(["user_id"]),
        )
        self._accounts.seed(self.users)

    def handle_batch(self, batch: ClickBatch) -> None:
        allowed_counts = anti_join_blacklist(
            count_clicks(batch.clicks, "user_id", "ad_id"), self.blacklist.entries()
        )
        enriched_counts = allowed_counts.join(
            self._accounts.read(batch.clicks.select("user_id")), "user_id", "left"
        )
        self.totals.write(
            enriched_counts.fillna("unknown", ["gender", "professional"]), batch.id
        )

    def result(self) -> DataFrame:
        """Return the ``click_count`` per ``ad_id, gender, professional``.

        Null attributes and missing accounts are reported as ``unknown``.
        """
        return self.totals.read()


class AreaReach(ClickJob):
    """Maintains hourly click counts and approximate distinct users per area, with one HLL sketch per state row."""

    def __init__(self, spark: SparkSession, source: Endpoint, folder: str) -> None:
        super().__init__(spark, source, folder)
        key_schema = {"hour_start": "timestamp", "area": "string"}
        self.reach = UpsertTable(
            spark,
            self.path("reach"),
            key_schema,
            {**CLICK_COUNT_SCHEMA, "approx_users": "bigint"},
        )

    def track(self, clicks: DataFrame) -> DataFrame:
        return clicks.groupBy(
            floor_time("event_time", HOUR).alias("hour_start"), "area"
        ).agg(
            F.expr("count(*) as click_count"),
            F.hll_sketch_estimate(audience_sketch()).alias("approx_users"),
        )

    def handle_batch(self, batch: ClickBatch) -> None:
        self.reach.write(batch.updates, batch.id)

    def result(self) -> DataFrame:
        """Return the exact ``click_count`` and estimated ``approx_users`` per ``hour_start, area``."""
        return self.reach.current()
