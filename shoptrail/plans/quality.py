"""Action log cleaning, data quality checks and column profiling."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.text import split_id_list, is_not_blank
from shoptrail.functions.times import is_valid_timestamp, to_utc_date
from shoptrail.operators.actions import (
    MISSING_ID,
    action_kind,
    is_click,
    filter_session_actions,
)
from shoptrail.session import tasks_sized_for

_ID_LIST_COLUMNS = (
    "order_category_ids",
    "order_product_ids",
    "pay_category_ids",
    "pay_product_ids",
)


def conform_actions(actions: DataFrame) -> DataFrame:
    """Return typed, classified actions that have a session id and a valid timestamp.

    The -1 sentinel in click ids becomes null, and comma-separated id lists become arrays.
    """
    action_ts = F.timestamp_seconds("second")
    return filter_session_actions(actions).select(
        to_utc_date(action_ts).alias("action_date"),
        action_ts.alias("action_ts"),
        "user_id",
        "session_id",
        "page_id",
        action_kind().alias("action_kind"),
        "search_keyword",
        F.expr(f"nullif(click_category_id, {MISSING_ID}) as click_category_id"),
        F.expr(f"nullif(click_product_id, {MISSING_ID}) as click_product_id"),
        *(split_id_list(name).alias(name) for name in _ID_LIST_COLUMNS),
        "city_id",
    )


def get_rejected_actions(actions: DataFrame) -> DataFrame:
    """Return the raw rows that :func:`conform_actions` drops, with the first matching rejection ``reason``."""
    reason = F.when(F.isnull("session_id"), "null_session").when(
        ~is_valid_timestamp("action_time"), "bad_time"
    )
    return actions.withColumn("reason", reason).filter("reason is not null")


def _count_orphan_rows(
    foreign_keys: DataFrame, dimension: DataFrame, check_name: str
) -> DataFrame:
    """Count the rows of the single-column ``foreign_keys`` that have no match in ``dimension``.

    Keys are aggregated before the join to avoid skew from hot keys.
    """
    (join_key,) = foreign_keys.columns
    orphans = (
        foreign_keys.groupBy(join_key)
        .agg(F.expr("count(*) as uses"))
        .join(dimension, join_key, "left_anti")
    )
    return orphans.selectExpr(f"sum(uses) as {check_name}")


def action_quality_report(
    actions: DataFrame, users: DataFrame, products: DataFrame, cities: DataFrame
) -> DataFrame:
    """Eagerly count the action rows that fail each data quality check. A row can fail several checks."""
    has_valid_time = is_valid_timestamp("action_time")
    text_columns = ("order_category_ids", "pay_category_ids", "search_keyword")
    kind_count = sum(
        (is_not_blank(name).cast("int") for name in text_columns),
        is_click().cast("int"),
    )
    clicked_ids = actions.filter(f"click_product_id != {MISSING_ID}").selectExpr(
        "click_product_id as product_id"
    )
    check_results = [
        actions.withColumns(
            {"real_time": has_valid_time, "kinds": kind_count}
        ).selectExpr(
            "count(*) as total_rows",
            "count_if(session_id is null) as null_session",
            "count_if(not real_time) as bad_time",
            "count_if(real_time and date is distinct from left(action_time, 10)) as date_mismatch",
            "count_if(kinds > 1) as mixed_kinds",
            "count_if(kinds = 0) as no_kind",
        ),
        _count_orphan_rows(actions.select("user_id"), users, "unknown_user"),
        _count_orphan_rows(actions.select("city_id"), cities, "unknown_city"),
        _count_orphan_rows(clicked_ids, products, "unknown_product"),
        actions.groupBy(actions.columns)
        .count()
        .selectExpr("sum(count - 1) as repeated_row"),
    ]
    results = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        check_results,
    )
    totals = results.selectExpr(
        *(f"coalesce(sum({name}), 0) as {name}" for name in results.columns)
    )
    # Duplicates are rare, so each task's aggregation hash table holds nearly all of its input rows.
    with tasks_sized_for(actions):
        counts = [
            F.lit(count).cast("long").alias(name)
            for name, count in totals.first().asDict().items()
        ]
    checks = (
        actions.sparkSession.range(1)
        .select(counts)
        .unpivot("total_rows", None, "check_name", "failed_rows")
    )
    return checks.select("check_name", "failed_rows", "total_rows")


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute the row count, null count and exact distinct count of each column in a single scan."""
    as_strings = df.select(*(F.col(name).cast("string") for name in df.columns))
    value_counts = (
        as_strings.unpivot([], None, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    # Emit a row for every column even when the input is empty.
    column_names = df.sparkSession.range(1).select(
        F.explode(F.lit(df.columns)).alias("column_name")
    )
    return (
        value_counts.unionByName(column_names, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.expr("coalesce(sum(count), 0) as row_count"),
            F.expr(
                "coalesce(sum(count) filter (where value is null), 0) as null_count"
            ),
            F.expr("count(value) as distinct_count"),
        )
    )
