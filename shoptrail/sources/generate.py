"""Synthetic input tables of any size, for load tests.

Every value is derived from a hash of the seed, the row and the column. The tables are therefore generated in
parallel without a shuffle, and are deterministic regardless of partitioning and task retries.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.times import (
    DAY,
    MINUTE,
    day_to_epoch_seconds,
    format_epoch_millis,
    format_utc_day,
)
from shoptrail.operators.actions import CLICK, MISSING_ID, ORDER, PAY, SEARCH
from shoptrail.operators.clicks import format_click_line
from shoptrail.schemas import ACTIONS, CITIES, PRODUCTS, USERS, enforce_table_schema

# Relative frequency of each action type, and the probability that an action ends its session.
_ACTION_WEIGHTS = {SEARCH: 20, CLICK: 60, ORDER: 6, PAY: 4}
_SESSION_END_PROBABILITY = 0.1

_KEYWORD_WEIGHTS = {"tent": 5, "kettle": 3, "guitar strings": 2, "雨伞": 3, "台灯": 2}
_OCCUPATION_WEIGHTS = {
    "nurse": 1,
    "baker": 1,
    "electrician": 1,
    "librarian": 1,
    "farmer": 1,
    "retired": 1,
}
_GENDER_WEIGHTS = {"F": 49, "M": 49, "X": 2}
_SELLER_WEIGHTS = {
    "manufacturer": 1,
    "wholesaler": 1,
    "importer": 1,
    "second-hand dealer": 1,
}
_NUM_AREAS = 7
_MAX_LIST_LENGTH = 5
_MAX_DELAY_MS = 2000


@dataclass(frozen=True)
class ShopConfig:
    """Cardinalities, date range and random seed of the synthetic shop data."""

    users: int = 100
    products: int = 100
    categories: int = 20
    pages: int = 50
    cities: int = 26
    ads: int = 6
    first_day: str = "2024-02-05"
    days: int = 42
    seed: int = 0

    def chance(self, salt: str, *row_key: str | Column) -> Column:
        """Return a pseudorandom number in [0, 1) that depends only on the seed, the salt and the row key."""
        return (
            F.shiftrightunsigned(
                F.xxhash64(F.lit(self.seed), F.lit(salt), *row_key), 11
            )
            / 2.0**53
        )

    def one_to(self, max_value: int, salt: str, *row_key: str | Column) -> Column:
        """Return a uniformly distributed integer from 1 to ``max_value``, inclusive."""
        return F.floor(self.chance(salt, *row_key) * max_value) + 1

    def one_of(
        self, weights: Mapping[str, int], salt: str, *row_key: str | Column
    ) -> Column:
        """Sample a label with probability proportional to its weight."""
        sample = self.one_to(sum(weights.values()), salt, *row_key)
        cumulative_weights = zip(weights, accumulate(weights.values()))
        return F.coalesce(
            *(
                F.when(sample <= upper_bound, label)
                for label, upper_bound in cumulative_weights
            )
        )

    def distinct_ids(self, max_id: int, salt: str, *row_key: str | Column) -> Column:
        """Return a short comma-separated list of distinct ids from 1 to ``max_id``."""
        positions = F.sequence(
            F.lit(1), self.one_to(_MAX_LIST_LENGTH, f"{salt} length", *row_key)
        )
        ids = F.array_distinct(
            F.transform(
                positions,
                lambda position: self.one_to(max_id, salt, *row_key, position),
            )
        )
        return F.array_join(ids.cast("array<string>"), ",")


def generate_actions(
    spark: SparkSession, num_sessions: int, config: ShopConfig
) -> DataFrame:
    """Generate an action log with geometrically distributed session lengths and about one action per minute."""
    session_length = (
        F.floor(
            F.log(1 - config.chance("length", "id"))
            / math.log(1 - _SESSION_END_PROBABILITY)
        )
        + 1
    )
    row_key = ("id", "step")
    session_start = day_to_epoch_seconds(config.first_day) + config.one_to(
        config.days * DAY, "start", "id"
    )
    steps_df = (
        spark.range(num_sessions)
        .withColumn("step", F.explode(F.sequence(F.lit(0), session_length - 1)))
        .withColumn(
            "second",
            session_start
            + F.col("step") * MINUTE
            + config.one_to(MINUTE, "moment", *row_key),
        )
        .withColumn("kind", config.one_of(_ACTION_WEIGHTS, "kind", *row_key))
    )

    def when_action(action_type: str, value: Column) -> Column:
        return F.when(F.col("kind") == action_type, value)

    columns = {
        "date": format_utc_day(F.timestamp_seconds("second")),
        "user_id": config.one_to(config.users, "user", "id"),
        "session_id": F.md5(F.concat_ws("/", F.lit(config.seed), "id")),
        "page_id": config.one_to(config.pages, "page", *row_key),
        "action_time": format_epoch_millis(F.col("second") * 1000),
        "search_keyword": when_action(
            SEARCH, config.one_of(_KEYWORD_WEIGHTS, "keyword", *row_key)
        ),
        "city_id": config.one_to(config.cities, "city", "id"),
    }
    for entity, max_id in (
        ("category", config.categories),
        ("product", config.products),
    ):
        columns[f"click_{entity}_id"] = when_action(
            CLICK, config.one_to(max_id, entity, *row_key)
        ).otherwise(MISSING_ID)
        for action_type in (ORDER, PAY):
            columns[f"{action_type}_{entity}_ids"] = when_action(
                action_type, config.distinct_ids(max_id, entity, *row_key)
            )
    return enforce_table_schema(steps_df.withColumns(columns), ACTIONS)


def _area_and_city_names(city_id: Column) -> tuple[Column, Column]:
    return F.format_string("area-%d", city_id % _NUM_AREAS + 1), F.format_string(
        "city-%d", city_id
    )


def generate_dimensions(
    spark: SparkSession, config: ShopConfig
) -> dict[str, DataFrame]:
    """Generate the user, product and city dimension tables that the logs reference, keyed by table name."""
    row_id = F.col("id")
    area, city = _area_and_city_names(row_id)
    user_cols = {
        "user_id": row_id,
        "username": F.format_string("user-%d", row_id),
        "name": F.format_string("Visitor %d", row_id),
        "age": config.one_to(50, "age", row_id) + 15,
        "professional": config.one_of(_OCCUPATION_WEIGHTS, "occupation", row_id),
        "gender": config.one_of(_GENDER_WEIGHTS, "gender", row_id),
    }
    product_cols = {
        "product_id": row_id,
        "product_name": F.format_string("Product %d", row_id),
        "extend_info": config.one_of(_SELLER_WEIGHTS, "seller", row_id),
    }
    city_cols = {"city_id": row_id, "city_name": city, "area": area}
    specs = (
        (USERS, config.users, user_cols),
        (PRODUCTS, config.products, product_cols),
        (CITIES, config.cities, city_cols),
    )
    return {
        table: enforce_table_schema(
            spark.range(1, size + 1).withColumns(columns), table
        )
        for table, size, columns in specs
    }


def generate_ad_clicks(
    spark: SparkSession, num_rows: int, config: ShopConfig
) -> DataFrame:
    """Generate an ad log with evenly spaced arrival times, skewed towards the first few cities."""
    arrival_ms = day_to_epoch_seconds(config.first_day) * 1000 + F.floor(
        F.col("id") / max(num_rows, 1) * config.days * DAY * 1000
    )
    area, city = _area_and_city_names(
        F.floor(F.pow(config.chance("city", "id"), 2) * config.cities) + 1
    )
    clicks_df = spark.range(num_rows).withColumns(
        {
            "event_time": F.timestamp_millis(
                arrival_ms - config.one_to(_MAX_DELAY_MS, "delay", "id")
            ),
            "area": area,
            "city": city,
            "user_id": config.one_to(config.users, "user", "id"),
            "ad_id": config.one_to(config.ads, "ad", "id"),
        }
    )
    return clicks_df.select(
        F.col("id").alias("record_id"),
        F.timestamp_millis(arrival_ms).alias("arrived_at"),
        format_click_line().alias("line"),
    )
