"""Serving layer that exposes ad metrics under the store names and string keys used by key-value dashboards."""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.text import composite_key
from shoptrail.operators.clicks import USER_COUNTER_KEYS, daily_city_ad_clicks
from shoptrail.plans.counters import LOCATION_STORE, USER_STORE, CounterStore
from shoptrail.schemas import create_empty_df
from shoptrail.sinks.keyed import (
    CLICK_COUNT_SCHEMA,
    CounterTable,
    TableLayout,
    string_key_schema,
)
from shoptrail.streaming.bans import BanningJob
from shoptrail.streaming.rankings import AreaRankings
from shoptrail.streaming.runner import ClickBatch

# Store names that dashboards depend on: the set of banned users and the prefix for each day's rankings.
BLACKLIST_STORE = "blacklist"
RANKING_STORE = "top3_ads_per_day:"
_TOP_N_ADS = 3

_KEYS = string_key_schema("store_name", "field")
_VALUE_SCHEMA = {**CLICK_COUNT_SCHEMA, "ranking": "struct<batch_id:bigint,json:string>"}


class ServingStore(BanningJob):
    """Maintains the blacklist, user and location counters, and area rankings in one key-value table.

    Bans apply only to the user counters. Each batch updates all stores in a single write, keeping them consistent.
    """

    click_columns = (*BanningJob.click_columns, "area", "city")

    @cached_property
    def _entries(self) -> CounterTable:
        layout = TableLayout(disjoint_seed=True)
        return CounterTable(
            self.spark,
            self.path("entries"),
            _KEYS,
            _VALUE_SCHEMA,
            combine={"ranking": "max"},
            layout=layout,
        )

    @cached_property
    def _rankings(self) -> AreaRankings:
        return AreaRankings(self.spark, self.path("rankings"), _TOP_N_ADS)

    def prepare(self) -> None:
        self._entries.seed(self._as_entries(self._members()))

    def track(self, clicks: DataFrame) -> DataFrame:
        # Update mode allows only one aggregation per stream, so compute user and area counts with grouping sets.
        grouped_clicks = clicks.groupingSets(
            [list(USER_COUNTER_KEYS), ["day", "ad_id", "area"]],
            *USER_COUNTER_KEYS,
            "area",
        )
        counts = grouped_clicks.agg(F.expr("count(*) as click_count"))
        # The state store retains every count, but batches do not need user counts below the threshold.
        return counts.filter(f"user_id is null or click_count >= {int(self.threshold)}")

    def store(self, user_counts: DataFrame, batch: ClickBatch) -> None:
        self._rankings.refresh(batch.updates.filter("user_id is null"), batch.id)
        rankings = self._rankings.table.changes(batch.id).selectExpr(
            f"'{RANKING_STORE}' || day as store_name",
            "area as field",
            "struct(batch_id, top_ads_json as json) as ranking",
        )
        changes = self._as_entries(
            self._new_members(batch.id),
            _to_store_increments(user_counts, USER_STORE),
            _to_store_increments(daily_city_ad_clicks(batch.clicks), LOCATION_STORE),
            rankings,
        )
        self._entries.write(changes, batch.id)

    def _members(self) -> DataFrame:
        return self.blacklist.entries().selectExpr(
            f"'{BLACKLIST_STORE}' as store_name", "user_id as field"
        )

    def _new_members(self, batch_id: int) -> DataFrame:
        """Return blacklisted users not yet in the serving table.

        The anti-join is null-safe because a batch must not duplicate any seeded key.
        """
        existing_members = self._entries.read(before=batch_id).filter(
            F.col("store_name") == BLACKLIST_STORE
        )
        return self._members().join(
            existing_members.selectExpr("field as served"),
            F.expr("field <=> served"),
            "left_anti",
        )

    def _as_entries(self, *dfs: DataFrame) -> DataFrame:
        empty_df = create_empty_df(self.spark, _KEYS | _VALUE_SCHEMA)
        return reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs, empty_df
        )

    def result(self) -> DataFrame:
        """Return the string ``value`` per ``store_name`` and ``field``: a count, a ranking, or null for a banned user."""
        return self._entries.read().selectExpr(
            *_KEYS, "coalesce(string(click_count), ranking.json) as value"
        )


def _to_store_increments(counts: DataFrame, store: CounterStore) -> DataFrame:
    field = composite_key(store.parts)
    return counts.select(
        F.lit(store.name).alias("store_name"), field.alias("field"), "click_count"
    )
