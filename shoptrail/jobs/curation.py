"""Jobs that build curated tables from the raw inputs. Rerunning a job overwrites its outputs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from shoptrail.plans.counters import STORES, parse_counter_keys, get_invalid_counters
from shoptrail.plans.orders import purchase_product_lines
from shoptrail.plans.quality import conform_actions, get_rejected_actions
from shoptrail.plans.sessions import session_summary
from shoptrail.plans.sketches import daily_ad_audiences
from shoptrail.session import tasks_sized_for
from shoptrail.sinks.tables import overwrite_parquet_table


def write_conformed_actions(actions: DataFrame, output_dir: str) -> DataFrame:
    """Write and return valid rows as ``actions``, partitioned by date; rejected rows go to ``action_quarantine``."""
    overwrite_parquet_table(
        get_rejected_actions(actions), f"{output_dir}/action_quarantine"
    )
    # Each task sorts all its rows by the partition column before writing them.
    with tasks_sized_for(actions):
        return overwrite_parquet_table(
            conform_actions(actions),
            f"{output_dir}/actions",
            partition_by="action_date",
        )


def write_purchase_lines(
    actions: DataFrame, products: DataFrame, output_dir: str
) -> DataFrame:
    """Write and return ``purchase_lines``: the product line items of every order and payment."""
    return overwrite_parquet_table(
        purchase_product_lines(actions, products), f"{output_dir}/purchase_lines"
    )


def write_sessions(actions: DataFrame, output_dir: str) -> DataFrame:
    """Write and return ``sessions``: one summary row per session."""
    return overwrite_parquet_table(session_summary(actions), f"{output_dir}/sessions")


def write_ad_audiences(clicks: DataFrame, output_dir: str) -> DataFrame:
    """Write and return ``ad_audiences``: one mergeable sketch per day and ad, for computing reach over any period."""
    audiences = daily_ad_audiences(clicks).hint("rebalance", "day")
    return overwrite_parquet_table(
        audiences, f"{output_dir}/ad_audiences", partition_by="day"
    )


def import_counters(carryover: DataFrame, output_dir: str) -> DataFrame:
    """Write one table per counter store with parsed key columns; invalid rows go to ``counter_quarantine``.

    Returns the union of the imported rows from all stores.
    """
    overwrite_parquet_table(
        get_invalid_counters(carryover), f"{output_dir}/counter_quarantine"
    )
    store_dfs = [
        overwrite_parquet_table(
            parse_counter_keys(carryover, store), f"{output_dir}/{store.table}"
        )
        for store in STORES
    ]
    imported_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), store_dfs
    )
    return imported_df.select(
        "store_name",
        "counter_key",
        "day",
        "area",
        "city",
        "ad_id",
        "user_id",
        "balance",
    )
