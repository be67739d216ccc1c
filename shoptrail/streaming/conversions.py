"""Conversion tracking that joins the ad-click stream with the order stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.times import HOUR, MINUTE
from shoptrail.operators.actions import is_order, filter_valid_action_times
from shoptrail.operators.aggregates import salted_join
from shoptrail.operators.sequence import asof_join, time_bucket_id
from shoptrail.sinks.keyed import (
    CounterTable,
    TableLayout,
    UpsertTable,
    string_key_schema,
)
from shoptrail.sources.streams import Endpoint, read_action_stream
from shoptrail.storage import cached
from shoptrail.streaming.runner import ClickBatch, ClickJob

_HOUR_MS = HOUR * 1000
_USER_TIME_COLUMNS = ("user_id", "millis")
_CLICK_COLUMNS = (*_USER_TIME_COLUMNS, "record_id", "ad_id")


class ClickConversions(ClickJob):
    """Tracks clicks that are followed by an order from the same user within ``within_seconds``.

    A stream-stream join would need a watermark to bound its state, and would produce every click-order pair
    for a bot. This job persists both sides instead, so either can arrive arbitrarily late. Each batch
    recomputes conversions for the clicks it may affect in a single sorted pass.
    """

    click_columns = ("record_id", "event_time", "user_id", "ad_id")

    def __init__(
        self,
        spark: SparkSession,
        source: Endpoint,
        folder: str,
        action_source: Endpoint,
        within_seconds: int = 30 * MINUTE,
    ) -> None:
        super().__init__(spark, source, folder)
        self.action_source = action_source
        self.within_ms = within_seconds * 1000
        event_keys = {"hour": "bigint", "user_id": "string", "millis": "bigint"}
        layout = TableLayout(["user_id"], "hour")
        click_keys = {**event_keys, "record_id": "bigint"}
        self.orders = CounterTable(
            spark,
            self.path("orders"),
            event_keys,
            {"order_count": "bigint"},
            layout=layout,
        )
        self.clicks = UpsertTable(
            spark,
            self.path("clicks"),
            click_keys,
            string_key_schema("ad_id"),
            layout=layout,
        )
        conversion_schema = {
            "clicked_at": "timestamp",
            "order_count": "bigint",
            "first_order_at": "timestamp",
        }
        self.conversions = UpsertTable(
            spark,
            self.path("conversions"),
            {"record_id": "bigint"},
            {**string_key_schema("user_id", "ad_id"), **conversion_schema},
        )

    def track(self, clicks: DataFrame) -> DataFrame:
        actions = read_action_stream(self.spark, self.action_source)
        return filter_valid_action_times(actions.filter(is_order())).selectExpr(
            "string(user_id) as user_id", "second * 1000 as millis", "1 as order_count"
        )

    def handle_batch(self, batch: ClickBatch) -> None:
        """Match new clicks, and earlier clicks that new orders may affect, against all orders received so far."""
        hour_bucket = time_bucket_id("millis", _HOUR_MS)
        new_orders = batch.updates.withColumn("hour", hour_bucket)
        new_clicks = batch.clicks.withColumn(
            "millis", F.unix_millis("event_time")
        ).withColumn("hour", hour_bucket)
        self.orders.write(new_orders, batch.id)
        self.clicks.write(new_clicks, batch.id)

        # The current batch's rows are already loaded, so only look up rows from earlier batches.
        click_lookup_keys = _explode_user_hours(
            self.orders.changes(batch.id), -self.within_ms, 0
        )
        earlier_clicks = self.clicks.read(click_lookup_keys, before=batch.id).select(
            *_CLICK_COLUMNS
        )
        with cached(self._orders_in_reach(new_clicks, new_orders, batch.id)) as orders:
            affected_clicks = (
                self._near_orders(new_clicks, orders)
                .select(*_CLICK_COLUMNS)
                .union(earlier_clicks)
            )
            with cached(affected_clicks):
                # Materialize the cache first; otherwise three concurrent stages would each try to populate it.
                affected_clicks.count()
                self.conversions.write(self._matches(affected_clicks, orders), batch.id)

    def _orders_in_reach(
        self, new_clicks: DataFrame, new_orders: DataFrame, batch_id: int
    ) -> DataFrame:
        """Return order counts per user and time for new orders and earlier ones that may match an affected click."""
        new_click_keys = _explode_user_hours(new_clicks, 0, self.within_ms)
        # Earlier clicks are looked up by hour bucket, so they can be up to an hour later than a new order.
        earlier_click_keys = _explode_user_hours(
            new_orders, -self.within_ms, _HOUR_MS + self.within_ms
        )
        earlier_orders = self.orders.read(
            new_click_keys.union(earlier_click_keys), before=batch_id
        )
        return (
            earlier_orders.unionByName(new_orders)
            .groupBy(*_USER_TIME_COLUMNS)
            .agg(F.expr("sum(order_count) as order_count"))
        )

    def _near_orders(self, clicks: DataFrame, orders: DataFrame) -> DataFrame:
        """Filter to clicks whose hour bucket overlaps the lookback window of an order from the same user."""
        lookback_keys = _explode_user_hours(orders, -self.within_ms, 0).distinct()
        return salted_join(clicks, lookback_keys, ["hour", "user_id"], "record_id")

    def _matches(self, affected_clicks: DataFrame, orders: DataFrame) -> DataFrame:
        click_times = affected_clicks.select(*_USER_TIME_COLUMNS).distinct()
        order_matches = asof_join(
            click_times,
            orders,
            ["user_id"],
            "millis",
            self.within_ms,
            forward=True,
            total="order_count",
        )
        return salted_join(
            affected_clicks,
            order_matches.filter("match is not null"),
            _USER_TIME_COLUMNS,
            "record_id",
        ).selectExpr(
            "*",
            "timestamp_millis(millis) as clicked_at",
            "timestamp_millis(match.millis) as first_order_at",
        )

    def result(self) -> DataFrame:
        """Return each converted click with its ``order_count`` and ``first_order_at``."""
        return self.conversions.current()


def _explode_user_hours(events: DataFrame, from_ms: int, to_ms: int) -> DataFrame:
    """Return an ``hour, user_id`` row for each hour bucket overlapping the given offset range around each event."""
    first_hour, last_hour = (
        time_bucket_id(f"(millis + {offset})", _HOUR_MS) for offset in (from_ms, to_ms)
    )
    return events.select(
        F.explode(F.sequence(first_hour, last_hour)).alias("hour"), "user_id"
    )
