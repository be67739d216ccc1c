"""Classification and filtering of the visitor action log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.columns import ColumnOrName
from shoptrail.functions.text import (
    TRIM_CHARS,
    split_id_list,
    is_not_blank,
    normalize_keyword,
)
from shoptrail.functions.times import (
    is_valid_date,
    is_valid_timestamp,
    to_epoch_seconds,
)

MISSING_ID = -1
"""Sentinel value stored in the click columns of non-click rows."""

CLICK = "click"
ORDER = "order"
PAY = "pay"
SEARCH = "search"
OTHER = "other"


def is_click() -> Column:
    """Return whether a row is a category click. The result is never null."""
    return F.expr(
        f"click_category_id is not null and click_category_id != {MISSING_ID}"
    )


def is_order() -> Column:
    """Return whether a row is an order: it has order category IDs and is not a click."""
    return is_not_blank("order_category_ids") & ~is_click()


def is_payment() -> Column:
    """Return whether a row is a payment: it has pay category IDs and is neither a click nor an order."""
    return (
        is_not_blank("pay_category_ids")
        & ~is_not_blank("order_category_ids")
        & ~is_click()
    )


def purchase_stage() -> Column:
    """Return the first matching stage of ``click``, ``order`` and ``pay``, or null if none matches.

    Unlike :func:`action_kind`, this does not read the search keyword.
    """
    return (
        F.when(is_click(), CLICK)
        .when(is_not_blank("order_category_ids"), ORDER)
        .when(is_not_blank("pay_category_ids"), PAY)
    )


def action_kind() -> Column:
    """Return the first matching kind of ``click``, ``order``, ``pay`` and ``search``, defaulting to ``other``."""
    return (
        purchase_stage().when(is_not_blank("search_keyword"), SEARCH).otherwise(OTHER)
    )


def searched_keyword() -> Column:
    """Return the normalized search keyword, or null if it is blank or the row is a click."""
    return F.when(
        is_not_blank("search_keyword") & ~is_click(),
        normalize_keyword("search_keyword"),
    )


def classify_action(actions_df: DataFrame) -> DataFrame:
    """Add the ``action_kind`` column."""
    return actions_df.withColumn("action_kind", action_kind())


def filter_date_range(
    actions_df: DataFrame, start: str | None = None, end: str | None = None
) -> DataFrame:
    """Keep rows whose ``date`` string is within the inclusive range. A missing or blank bound is ignored."""
    if start and start.strip(TRIM_CHARS):
        actions_df = actions_df.filter(F.col("date") >= start)
    if end and end.strip(TRIM_CHARS):
        actions_df = actions_df.filter(F.col("date") <= end)
    return actions_df


def filter_non_null_date_range(
    actions_df: DataFrame, start: str | None = None, end: str | None = None
) -> DataFrame:
    """Apply :func:`filter_date_range`, dropping null dates even when neither bound is set."""
    return filter_date_range(actions_df.filter("date is not null"), start, end)


def filter_clicks(actions_df: DataFrame) -> DataFrame:
    """Keep only click rows."""
    return actions_df.filter(is_click())


def filter_product_clicks(actions_df: DataFrame) -> DataFrame:
    """Keep clicks that have a product ID."""
    return filter_clicks(actions_df).filter(f"click_product_id != {MISSING_ID}")


def filter_valid_dates(actions_df: DataFrame) -> DataFrame:
    """Keep rows with a valid ``date`` and rename that column to ``day``."""
    return actions_df.filter(is_valid_date("date")).withColumnRenamed("date", "day")


def filter_valid_action_times(actions_df: DataFrame) -> DataFrame:
    """Keep rows with a valid ``action_time`` and add its value in epoch seconds as ``second``."""
    return actions_df.filter(is_valid_timestamp("action_time")).withColumn(
        "second", to_epoch_seconds("action_time")
    )


def filter_session_actions(actions_df: DataFrame) -> DataFrame:
    """Keep rows with a session ID and a valid ``action_time``, and add the ``second`` column."""
    return filter_valid_action_times(actions_df.filter("session_id is not null"))


def explode_id_list(
    df: DataFrame, ids_col: ColumnOrName, output_col: str = "id"
) -> DataFrame:
    """Explode a comma-separated list into one row per non-empty entry, with its 1-based ``line_no``."""
    exploded_df = df.select(
        "*", F.posexplode(split_id_list(ids_col)).alias("line_no", output_col)
    )
    return exploded_df.withColumn("line_no", F.expr("line_no + 1"))


def explode_stage_ids(actions_df: DataFrame, entity_type: str) -> DataFrame:
    """Explode actions into one row per clicked, ordered or paid ID.

    ``entity_type`` is ``category`` or ``product``. Adds ``stage`` and the matching string column,
    ``category_id`` or ``product_id``.
    """
    clicked_id = F.expr(f"cast(nullif(click_{entity_type}_id, {MISSING_ID}) as string)")
    stage = F.col("stage")
    ids = (
        F.when((stage == CLICK) & clicked_id.isNotNull(), F.array(clicked_id))
        .when(stage == ORDER, split_id_list(f"order_{entity_type}_ids"))
        .when(stage == PAY, split_id_list(f"pay_{entity_type}_ids"))
    )
    return actions_df.withColumn("stage", purchase_stage()).withColumn(
        f"{entity_type}_id", F.explode(ids)
    )
