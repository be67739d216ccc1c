"""Tests for physical plan properties that performance at scale depends on."""

from __future__ import annotations

import re

import pytest

from shoptrail.operators.clicks import daily_city_ad_clicks
from shoptrail.plans import ads, categories, navigation
from shoptrail.session import default_settings
from shoptrail.sources.tables import read_actions, read_ad_clicks
from tests.compare import executed_plan


@pytest.fixture
def actions(spark, sample_folder):
    with default_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield read_actions(spark, sample_folder)


def final_plan(df) -> str:
    df.collect()
    return executed_plan(df).partition("== Initial Plan ==")[0]


def test_top_categories_prunes_columns_pushes_down_filters_and_shuffles_once(actions):
    plan = final_plan(categories.top_categories(actions, "2024-02-07", "2024-03-15"))
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", read_schema) == [
        "date",
        "click_category_id",
        "order_category_ids",
        "pay_category_ids",
    ]
    assert (
        "GreaterThanOrEqual(date,2024-02-07), LessThanOrEqual(date,2024-03-15)" in plan
    )
    assert "TakeOrderedAndProject" in plan
    assert plan.count("Exchange") == 1


def test_top_n_per_group_applies_limit_before_shuffle(spark, actions, sample_folder):
    counts_df = daily_city_ad_clicks(read_ad_clicks(spark, sample_folder))
    for ranking_df in (
        categories.top_sessions_per_category(actions),
        ads.top_ads_per_area(counts_df),
    ):
        assert re.search(r"WindowGroupLimit .*, Partial", final_plan(ranking_df))


def test_page_dwell_time_scans_once_and_partitions_by_session_and_time_bucket(actions):
    plan = final_plan(navigation.page_dwell_time(actions))
    scans = [
        re.findall(r"(\w+):", read_schema)
        for read_schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]
    assert scans == [["date", "session_id", "page_id", "action_time"]]
    assert re.search(r"ReusedExchange .*hashpartitioning\(session_id#\d+, _slice", plan)
