"""Streaming page-flow conversion rates that remain exact when actions arrive out of order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shoptrail.functions.times import HOUR
from shoptrail.operators.sequence import time_bucket_id
from shoptrail.operators.sessions import (
    NEXT_ACTION_LOOKUPS,
    SESSION_ORDER,
    filter_flow_hops,
    filter_flow_pages,
    join_hop_denominators,
    expand_to_transitions,
    page_view_counts,
    group_session_actions,
    with_session_lead_lag,
)
from shoptrail.plans.navigation import PURCHASE_FLOW
from shoptrail.sinks.keyed import CounterTable, TableLayout, UpsertTable
from shoptrail.sources.streams import Endpoint, read_action_stream
from shoptrail.streaming.runner import StreamJob

_TRANSITION_SCHEMA = {"from_page": "bigint", "to_page": "bigint"}
_PAGE_VIEW_TYPE = "struct<second:bigint,page_id:bigint>"


class PageConversion(StreamJob):
    """Maintains the conversion rate of each page transition (hop) in a flow.

    A late action retracts the transition it splits. Each batch counts its sessions' transitions before and
    after adding the new actions, then applies the delta. Only the session hours with new actions are loaded
    in full. Every other hour is represented by its first and last page view, the only ones that can be
    adjacent to a new action. The spurious transition between those two appears in both counts and cancels out.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Endpoint,
        folder: str,
        flow: Sequence[int] = PURCHASE_FLOW,
    ) -> None:
        super().__init__(spark, source, folder)
        self.flow = list(flow)
        page_view_keys = {
            "session_id": "string",
            **dict.fromkeys(("hour", *SESSION_ORDER), "bigint"),
        }
        hourly_layout = TableLayout(["session_id"], "hour")
        self.stops = CounterTable(
            spark,
            self.path("stops"),
            page_view_keys,
            {"repeats": "bigint"},
            layout=hourly_layout,
        )
        self.hours = CounterTable(
            spark,
            self.path("hours"),
            {"session_id": "string", "hour": "bigint"},
            {"first_stop": _PAGE_VIEW_TYPE, "last_stop": _PAGE_VIEW_TYPE},
            combine={"first_stop": "min", "last_stop": "max"},
            layout=TableLayout(["session_id"]),
        )
        self.hops = CounterTable(
            spark, self.path("hops"), _TRANSITION_SCHEMA, {"hop_count": "bigint"}
        )
        self.views = CounterTable(
            spark, self.path("views"), {"page_id": "bigint"}, {"view_count": "bigint"}
        )
        metric_schema = {
            "hop_count": "bigint",
            "view_count": "bigint",
            "conversion_rate": "double",
        }
        self.rates = UpsertTable(
            spark, self.path("rates"), _TRANSITION_SCHEMA, metric_schema
        )

    def writer(self) -> DataStreamWriter:
        actions = read_action_stream(self.spark, self.source).select(
            "session_id", "action_time", "page_id"
        )
        return actions.writeStream.foreachBatch(self.handle_batch)

    def handle_batch(self, actions: DataFrame, batch_id: int) -> None:
        self.stops.write(
            group_session_actions(actions).withColumn(
                "hour", time_bucket_id("second", HOUR)
            ),
            batch_id,
        )
        new_views = self.stops.changes(batch_id)
        page_view = F.struct(*SESSION_ORDER)
        self.hours.write(
            new_views.withColumns({"first_stop": page_view, "last_stop": page_view}),
            batch_id,
        )
        self.hops.write(self._hop_changes(new_views, batch_id), batch_id)
        self.views.write(
            page_view_counts(filter_flow_pages(actions, self.flow)), batch_id
        )
        self.rates.write(
            join_hop_denominators(self.hops.read(), self.views.read()), batch_id
        )

    def _hop_changes(self, new_views: DataFrame, batch_id: int) -> DataFrame:
        columns = ["session_id", *SESSION_ORDER, "repeats"]
        affected_hours = new_views.select("session_id", "hour")
        boundary_views = (
            self.hours.read(affected_hours.select("session_id"), before=batch_id)
            .join(affected_hours.distinct(), ["session_id", "hour"], "left_anti")
            .selectExpr(
                "session_id",
                "inline(array_distinct(array(first_stop, last_stop)))",
                "1L as repeats",
            )
        )
        existing_views = (
            self.stops.read(affected_hours, before=batch_id)
            .select(*columns)
            .union(boundary_views)
        )
        # Sign -1 retracts the pre-batch counts and sign +1 adds the post-batch counts.
        signed_existing_views = existing_views.selectExpr(
            "*", "explode(array(-1, 1)) as sign", "false as is_new"
        )
        signed_views = signed_existing_views.union(
            new_views.selectExpr(*columns, "1 as sign", "true as is_new")
        )
        sequenced_views = with_session_lead_lag(
            signed_views, NEXT_ACTION_LOOKUPS, ["is_new"], ["session_id", "sign"]
        )
        transitions = filter_flow_hops(
            expand_to_transitions(sequenced_views, ["sign"]), self.flow
        )
        return transitions.selectExpr(
            *_TRANSITION_SCHEMA, "sign * repeats as hop_count"
        )

    def result(self) -> DataFrame:
        """Return ``hop_count``, ``view_count`` and ``conversion_rate`` for each observed transition in the flow."""
        return self.rates.current().filter("hop_count > 0")
