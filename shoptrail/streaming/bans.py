"""Jobs that ban users who click one ad too often in a day."""

from __future__ import annotations

import logging
from abc import abstractmethod
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators.bans import (
    CHECK_INTERVAL_SECONDS,
    DAILY_CLICK_LIMIT,
    drop_after_ban,
    filter_click_threshold,
    find_first_violations,
    count_clicks_per_interval,
    with_blacklist_flag,
)
from shoptrail.operators.clicks import (
    PLACE_COUNTER_KEYS,
    USER_COUNTER_KEYS,
    daily_area_ad_clicks,
    daily_user_ad_clicks,
)
from shoptrail.sinks.blacklist import Blacklist
from shoptrail.sinks.keyed import CounterTable, TableLayout, string_key_schema
from shoptrail.sources.streams import Endpoint
from shoptrail.storage import cached
from shoptrail.streaming.clock import ArrivalTimeTracker
from shoptrail.streaming.patterns import windowed_counts
from shoptrail.streaming.rankings import AreaRankings
from shoptrail.streaming.runner import ClickBatch, ClickJob

logger = logging.getLogger(__name__)


class ArrivalOrderError(RuntimeError):
    """Raised when an out-of-order batch would trigger a ban that predates clicks already counted."""


class ClickBlacklist(ClickJob):
    """Adds every user who reaches the daily limit to the blacklist. Counts are kept in Spark's state store.

    Blacklisted users need not be filtered out: bans are permanent, so their clicks cannot change the result.
    Late clicks are always counted, unless ``max_lateness`` is set so that old days can be evicted from the state.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Endpoint,
        folder: str,
        blacklist: Blacklist,
        threshold: int = DAILY_CLICK_LIMIT,
        max_lateness: str | None = None,
    ) -> None:
        super().__init__(spark, source, folder)
        self.blacklist = blacklist
        self.threshold = threshold
        self.max_lateness = max_lateness

    def track(self, clicks_df: DataFrame) -> DataFrame:
        return windowed_counts(
            clicks_df,
            "event_time",
            "1 day",
            keys=["ad_id", "user_id"],
            max_lateness=self.max_lateness,
        )

    def handle_batch(self, batch: ClickBatch) -> None:
        self.blacklist.add(filter_click_threshold(batch.updates, self.threshold))

    def result(self) -> DataFrame:
        """Return each blacklisted ``user_id`` with a ``newly_listed`` flag, which is false for carried-over users."""
        return self.blacklist.members().selectExpr(
            "user_id", "not carried_over as newly_listed"
        )


class BanningJob(ClickJob):
    """Base class for jobs that ban users at the daily limit and store aggregates of their pre-ban clicks.

    The limit is checked after every five seconds of arrival time, and the interval that reaches it is still
    counted in full. Each ban is stored with its interval. The result is therefore the same whether a
    micro-batch spans a week of intervals or half of one, and also when it is replayed after its bans were
    written. Running counts are kept in Spark's state store. With ``enforce`` disabled, offenders are
    blacklisted but all clicks are counted.

    Batches should be in arrival order. An out-of-order batch is harmless unless it could make a ban start earlier.
    In that case the job fails before updating any counter, or only logs a warning if ``strict_order`` is disabled.
    """

    click_columns = ("arrived_at", *USER_COUNTER_KEYS)
    counted_by = USER_COUNTER_KEYS

    def __init__(
        self,
        spark: SparkSession,
        source: Endpoint,
        folder: str,
        blacklist: Blacklist,
        threshold: int = DAILY_CLICK_LIMIT,
        enforce: bool = True,
        check_seconds: int = CHECK_INTERVAL_SECONDS,
        strict_order: bool = True,
    ) -> None:
        super().__init__(spark, source, folder)
        self.blacklist = blacklist
        self.threshold = threshold
        self.enforce = enforce
        self.check_seconds = check_seconds
        self.strict_order = strict_order
        self._clock = ArrivalTimeTracker(spark, self.path("clock"))

    @abstractmethod
    def store(self, counts_df: DataFrame, batch: ClickBatch) -> None:
        """Write a batch's output, given the ``click_count`` of accepted clicks per interval and ``counted_by`` key."""

    def track(self, clicks_df: DataFrame) -> DataFrame:
        return daily_user_ad_clicks(clicks_df)

    def handle_batch(self, batch: ClickBatch) -> None:
        at_limit_df = batch.updates.filter(f"click_count >= {int(self.threshold)}")
        totals_df = at_limit_df.selectExpr(*USER_COUNTER_KEYS, "click_count as total")
        with cached(totals_df), cached(
            count_clicks_per_interval(batch.clicks, self.counted_by, self.check_seconds)
        ) as counts_df:
            # count() also gives Spark the true size of the totals. If they are small, the join avoids reshuffling the counts.
            has_offenders = totals_df.count() > 0
            offender_counts_df = counts_df.join(totals_df, list(USER_COUNTER_KEYS))
            self._check_order(offender_counts_df, batch)
            if has_offenders:
                self.blacklist.add(
                    find_first_violations(offender_counts_df, self.threshold)
                )
            self.store(
                (
                    drop_after_ban(counts_df, self.blacklist.entries())
                    if self.enforce
                    else counts_df
                ),
                batch,
            )

    def _check_order(self, offender_counts_df: DataFrame, batch: ClickBatch) -> None:
        progress = self._clock.advance(batch)
        if not self.enforce or progress.earliest >= progress.before:
            return
        out_of_order_df = offender_counts_df.filter(
            f"unix_seconds(checked_at) <= {progress.before}"
        )
        if not drop_after_ban(out_of_order_df, self.blacklist.entries()).isEmpty():
            message = f"batch {batch.id} has clicks of an offender that arrived before those of an earlier batch"
            if self.strict_order:
                raise ArrivalOrderError(
                    f"{message}; replay in order or in one batch, or turn strict_order off"
                )
            logger.warning("%s, so their ban may come late", message)


class BlacklistCounters(BanningJob):
    """Maintains queryable counters per event day, ad and user, bans users at the limit, and excludes their later clicks."""

    @cached_property
    def counters(self) -> CounterTable:
        """The table of click counts per day, ad and user."""
        return CounterTable(
            self.spark, self.path("counters"), string_key_schema(*USER_COUNTER_KEYS)
        )

    def store(self, counts_df: DataFrame, batch: ClickBatch) -> None:
        self.counters.write(counts_df, batch.id)

    def result(self) -> DataFrame:
        """Return ``click_count`` per ``day, ad_id, user_id``, with a ``listed`` flag for currently blacklisted users."""
        return with_blacklist_flag(self.counters.read(), self.blacklist.entries())


class TopAdsAfterBans(BanningJob):
    """Maintains bans, totals and area rankings in one job, so that banned users stop inflating the top ads.

    Rankings are derived from the totals that a batch has written, so the tables stay consistent after a restart,
    even if the blacklist has grown in the meantime.
    """

    click_columns = (*BanningJob.click_columns, "area", "city")
    counted_by = (*BanningJob.counted_by, "area", "city")

    def __init__(
        self,
        spark: SparkSession,
        source: Endpoint,
        folder: str,
        blacklist: Blacklist,
        threshold: int = DAILY_CLICK_LIMIT,
        n: int = 3,
        strict_order: bool = True,
    ) -> None:
        super().__init__(
            spark, source, folder, blacklist, threshold, strict_order=strict_order
        )
        layout = TableLayout(["area", "ad_id"])
        self.totals = CounterTable(
            spark,
            self.path("totals"),
            string_key_schema(*PLACE_COUNTER_KEYS),
            layout=layout,
        )
        self.rankings = AreaRankings(spark, self.path("rankings"), n)

    def store(self, counts_df: DataFrame, batch: ClickBatch) -> None:
        self.totals.write(counts_df, batch.id)
        with cached(
            daily_area_ad_clicks(
                self.totals.touched(batch.id, ["day", "area", "ad_id"])
            )
        ) as updated_totals_df:
            self.rankings.refresh(updated_totals_df, batch.id)

    def result(self) -> DataFrame:
        """Return the top ads per ``day`` and ``area``, each with its ``ad_id``, ``rank_no`` and ``click_count``."""
        return self.rankings.as_rows()
