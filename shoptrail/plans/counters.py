"""Counters migrated from a key-value store with underscore-delimited composite keys."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.text import split_composite_key
from shoptrail.operators.clicks import PLACE_COUNTER_KEYS, USER_COUNTER_KEYS


@dataclass(frozen=True)
class CounterStore:
    """A counter store's name, key fields, the one field that may contain underscores, and target table."""

    name: str
    parts: tuple[str, ...]
    free_part: str
    table: str

    def key_parts(self) -> Column:
        """Parse ``counter_key`` into a struct; null if the row is from another store or the key is malformed."""
        has_date_prefix = F.col("counter_key").rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}_")
        parts = split_composite_key("counter_key", self.parts, free_part=self.free_part)
        return F.when((F.col("store_name") == self.name) & has_date_prefix, parts)


# The store names match those used for the two click counter types in the source key-value store.
USER_STORE = CounterStore(
    "date:ads:user:click", USER_COUNTER_KEYS, "user_id", "user_ad_counters"
)
LOCATION_STORE = CounterStore(
    "date:area:city:ads", PLACE_COUNTER_KEYS, "city", "place_ad_counters"
)
STORES = (USER_STORE, LOCATION_STORE)


def get_store_counters(carryover: DataFrame, store: CounterStore) -> DataFrame:
    """Return ``counter_key`` and ``balance`` for one store's rows, including those with malformed keys."""
    return carryover.filter(F.col("store_name") == store.name).select(
        "counter_key", "balance"
    )


def parse_counter_keys(carryover: DataFrame, store: CounterStore) -> DataFrame:
    """Parse one store's keys into a column per key field, dropping rows with malformed keys."""
    parsed = carryover.withColumn("parts", store.key_parts()).filter(
        "parts is not null"
    )
    return parsed.select("store_name", "counter_key", "parts.*", "balance")


def get_invalid_counters(carryover: DataFrame) -> DataFrame:
    """Return the rows that :func:`parse_counter_keys` rejects for every store, with a ``reason`` column."""
    is_valid = reduce(
        lambda left, right: left | right,
        (store.key_parts().isNotNull() for store in STORES),
    )
    is_known_store = F.col("store_name").isin([store.name for store in STORES])
    return carryover.filter(~is_valid).withColumn(
        "reason", F.when(is_known_store, "bad_key").otherwise("unknown_store")
    )
