"""Streaming jobs that maintain top-N rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shoptrail.functions.jsontext import pairs_to_json
from shoptrail.operators.clicks import count_clicks
from shoptrail.operators.ranking import collect_ranking
from shoptrail.plans.ads import top_ads_per_area
from shoptrail.plans.categories import (
    STAGE_COUNTS,
    category_action_counts,
    rank_categories,
)
from shoptrail.sinks.keyed import UpsertTable, string_key_schema
from shoptrail.sources.streams import Endpoint, read_action_stream
from shoptrail.streaming.runner import ClickBatch, ClickJob, StreamJob

_RANKING_KEYS = ("day", "area")


class AreaRankings:
    """A persisted table of the top ads per day and area.

    Each ranking is stored as a single row, so an upsert also removes ads that are no longer in the top ``n``.
    """

    def __init__(self, spark: SparkSession, path: str, n: int) -> None:
        self.n = n
        value_schema = {
            "ranking": "array<struct<rank_no:int,ad_id:string,click_count:bigint>>",
            "top_ads_json": "string",
        }
        self.table = UpsertTable(
            spark, path, string_key_schema(*_RANKING_KEYS), value_schema
        )

    def refresh(self, updated_totals: DataFrame, batch_id: int) -> None:
        """Recompute the affected rankings from a batch's updated ``click_count`` totals per ``day, area, ad_id``.

        Totals never decrease, so the only candidates are the previous top ads and the updated ads.
        """
        previous_top_ads = self.table.read(
            updated_totals.select(*_RANKING_KEYS), before=batch_id
        ).select(*_RANKING_KEYS, F.inline("ranking"))
        candidates = updated_totals.unionByName(
            previous_top_ads, allowMissingColumns=True
        ).groupBy(*_RANKING_KEYS, "ad_id")
        top_ads = top_ads_per_area(
            candidates.agg(F.expr("max(click_count) as click_count")), self.n
        )
        rankings = collect_ranking(top_ads, _RANKING_KEYS, ["ad_id", "click_count"])
        ranking_json = pairs_to_json("ranking", "ad_id", "click_count")
        self.table.write(rankings.withColumn("top_ads_json", ranking_json), batch_id)

    def as_json(self) -> DataFrame:
        """Return one row per day and area, with the ranking as JSON."""
        return self.table.read().select(*_RANKING_KEYS, "top_ads_json")

    def as_rows(self) -> DataFrame:
        """Return one row per day, area and ranked ad."""
        ranked_ads = self.table.read().select(*_RANKING_KEYS, F.inline("ranking"))
        return ranked_ads.select(*_RANKING_KEYS, "ad_id", "rank_no", "click_count")


class TopAdsPerArea(ClickJob):
    """Maintains the top ``n`` ads by clicks per event day and area as a JSON ranking.

    Running totals for all ads are held in the state store.
    """

    def __init__(
        self, spark: SparkSession, source: Endpoint, folder: str, n: int = 3
    ) -> None:
        super().__init__(spark, source, folder)
        self.rankings = AreaRankings(spark, self.path("rankings"), n)

    def track(self, clicks: DataFrame) -> DataFrame:
        return count_clicks(clicks, *_RANKING_KEYS, "ad_id")

    def handle_batch(self, batch: ClickBatch) -> None:
        self.rankings.refresh(batch.updates, batch.id)

    def result(self) -> DataFrame:
        """Return ``top_ads_json`` per ``day`` and ``area``, such as ``[{"12":41},{"5":30}]``."""
        return self.rankings.as_json()


class TopCategories(StreamJob):
    """Maintains the top ``n`` categories as action files arrive.

    The state store holds counts for all categories, so one that enters the ranking later has complete totals.
    """

    def __init__(
        self, spark: SparkSession, source: Endpoint, folder: str, n: int = 10
    ) -> None:
        super().__init__(spark, source, folder)
        self.n = n
        value_schema = {
            "category_id": "string",
            **dict.fromkeys(STAGE_COUNTS, "bigint"),
        }
        self.ranking = UpsertTable(
            spark, self.path("ranking"), {"rank_no": "int"}, value_schema
        )

    def writer(self) -> DataStreamWriter:
        counts = category_action_counts(read_action_stream(self.spark, self.source))
        return counts.writeStream.outputMode("complete").foreachBatch(self.handle_batch)

    def handle_batch(self, counts: DataFrame, batch_id: int) -> None:
        self.ranking.write(rank_categories(counts, self.n), batch_id)

    def result(self) -> DataFrame:
        """Return the category at each ``rank_no`` with its click, order and payment counts."""
        return self.ranking.current()
