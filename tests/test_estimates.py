"""Tests that compare sketch estimates and iteratively computed scores with exact results."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoptrail.plans import sketches
from shoptrail.queries import _sql as sql
from shoptrail.queries import catalogue, estimates, navigation, streams
from tests.compare import query_duckdb


def assert_close_counts(estimated: dict, exact: dict) -> None:
    """Assert that the error is within max(2, 5%) for 99% of keys and within three times that for all keys."""
    assert estimated.keys() == exact.keys()
    errors = [
        abs(estimated[key] - count) / max(2, 0.05 * count)
        for key, count in exact.items()
    ]
    assert max(errors) <= 3
    assert sum(error <= 1 for error in errors) >= 0.99 * len(errors)


def test_ad_reach(spark, any_folder):
    actual = estimates.approx_ad_reach(spark, any_folder).collect()
    exact = query_duckdb(
        any_folder,
        f"""SELECT ad_id, coalesce(day, 'all'), count(*), count(DISTINCT user_id)
        FROM {sql.CLICKS} GROUP BY ad_id, ROLLUP (day)""",
    )
    assert sorted(row[:3] for row in actual) == sorted(row[:3] for row in exact)
    assert_close_counts(
        {row[:2]: row[3] for row in actual}, {row[:2]: row[3] for row in exact}
    )


def test_ad_reach_when_cardinality_exceeds_sketch_size(spark):
    clicks = spark.range(300_000).selectExpr(
        "string(id % 3) as day", "'a' as ad_id", "string(id % 100001) as user_id"
    )
    audiences = sketches.daily_ad_audiences(clicks)
    assert audiences.agg(F.max(F.length("audience"))).first()[0] < 9000
    actual = {
        row.period: row.approx_users for row in sketches.ad_reach(audiences).collect()
    }
    assert_close_counts(
        actual, {"0": 100_000, "1": 100_000, "2": 100_000, "all": 100_001}
    )


def test_area_reach(spark, sample_folder):
    actual = streams.stream_approx_area_reach(spark, sample_folder).collect()
    exact = query_duckdb(
        sample_folder,
        f"""SELECT date_trunc('hour', event_time), area, count(*), count(DISTINCT user_id)
        FROM {sql.CLICKS} GROUP BY ALL""",
    )
    assert_close_counts(
        {row[:3]: row[3] for row in actual}, {row[:3]: row[3] for row in exact}
    )


def test_dwell_percentiles(spark, any_folder):
    samples = dict(
        query_duckdb(
            any_folder,
            f"SELECT page_id, list(dwell_ms) FROM {sql.transitions()} WHERE dwell_ms IS NOT NULL GROUP BY ALL",
        )
    )
    actual = estimates.approx_dwell_percentiles(spark, any_folder).collect()
    assert sorted(row.page_id for row in actual) == sorted(samples)
    for page, count, *percentiles in actual:
        sorted_samples = sorted(samples[page])
        assert count == len(sorted_samples)
        assert percentiles == [
            sorted_samples[-(-count * percent // 100) - 1] for percent in (50, 90, 99)
        ]


def assert_heavy_hitters(actual, counts: Counter, min_share: float) -> None:
    total = counts.total()
    approx_counts = {row.product_id: row.approx_clicks for row in actual}
    assert {row.total_clicks for row in actual} == {total}
    assert {
        product for product, count in counts.items() if count > min_share * total
    } <= approx_counts.keys()
    for product, estimate in approx_counts.items():
        assert counts[product] >= min_share / 2 * total
        assert abs(estimate - counts[product]) <= min_share / 2 * total


def test_hot_products(spark, any_folder):
    clicks_sql = "SELECT click_product_id FROM user_visit_action WHERE click_category_id <> -1 AND click_product_id <> -1"
    counts = Counter(product for (product,) in query_duckdb(any_folder, clicks_sql))
    assert_heavy_hitters(
        estimates.approx_hot_products(spark, any_folder).collect(), counts, 0.001
    )


def test_hot_products_when_cardinality_exceeds_sketch_size(spark):
    product_expr = "if(id % 4 = 0, floor(sqrt(id div 4) / 2), id + 1000)"
    actions = spark.range(400_000).selectExpr(
        "1L as click_category_id", f"{product_expr} as click_product_id"
    )
    counts = Counter(
        math.isqrt(i // 4) // 2 if i % 4 == 0 else i + 1000 for i in range(400_000)
    )
    assert_heavy_hitters(sketches.approx_hot_products(actions).collect(), counts, 0.001)


def assert_overlaps(actual, clicks) -> None:
    audiences = defaultdict(set)
    for category, user in clicks:
        audiences[category].add(user)
    assert sorted(row[:2] for row in actual) == list(combinations(sorted(audiences), 2))
    for category_a, category_b, approx_union, jaccard in actual:
        exact_union = len(audiences[category_a] | audiences[category_b])
        assert abs(approx_union - exact_union) <= max(2, 0.08 * exact_union)
        assert 0 <= jaccard <= 1
        assert jaccard == pytest.approx(
            len(audiences[category_a] & audiences[category_b]) / exact_union, abs=0.08
        )


def test_category_overlap(spark, any_folder):
    clicks = query_duckdb(
        any_folder,
        "SELECT click_category_id, user_id FROM user_visit_action WHERE click_category_id <> -1",
    )
    assert_overlaps(
        estimates.approx_category_overlap(spark, any_folder).collect(), clicks
    )


def test_category_overlap_when_cardinality_exceeds_sketch_size(spark):
    divisors = (1, 2, 3, 50, 40_000)
    actions = (
        spark.range(120_000)
        .select(
            F.col("id").alias("user_id"),
            F.explode(F.lit(list(divisors))).alias("click_category_id"),
        )
        .filter("user_id % click_category_id = 0")
    )
    clicks = [
        (divisor, user) for divisor in divisors for user in range(0, 120_000, divisor)
    ]
    assert_overlaps(sketches.approx_category_overlap(actions).collect(), clicks)


def _transition_count_matrix(
    transitions: list[tuple],
) -> tuple[list, Counter, np.ndarray]:
    """Return the sorted nodes, visits per node and transition count matrix for (node, next_node) pairs."""
    visits = Counter(node for node, _ in transitions)
    node_index = {node: i for i, node in enumerate(sorted(visits))}
    counts = np.zeros((len(node_index), len(node_index)))
    for node, next_node in transitions:
        if next_node is not None:
            counts[node_index[node], node_index[next_node]] += 1
    return list(node_index), visits, counts


def test_product_browse_rank(spark, any_folder):
    transitions_sql = f"""
    SELECT click_product_id,
        lead(click_product_id) OVER (PARTITION BY session_id ORDER BY ts, page_id, click_product_id)
    FROM {sql.SESSION_ACTIONS} WHERE kind = 'click' AND click_product_id <> -1"""
    products, clicks, counts = _transition_count_matrix(
        query_duckdb(any_folder, transitions_sql)
    )
    np.fill_diagonal(counts, 0)
    counts[counts.sum(axis=1) == 0] = 1
    transition_matrix = counts / counts.sum(axis=1, keepdims=True)
    exact = np.linalg.solve(
        np.eye(len(products)) - 0.85 * transition_matrix.T,
        np.full(len(products), 0.15 / len(products)),
    )

    actual = sorted(catalogue.product_browse_rank(spark, any_folder).collect())
    assert [row[:2] for row in actual] == sorted(clicks.items())
    assert [row.score for row in actual] == pytest.approx(exact, rel=1e-3)
    assert sum(row.score for row in actual) == pytest.approx(1)


def test_flow_completion_chance(spark, any_folder):
    pages, views, counts = _transition_count_matrix(
        query_duckdb(any_folder, f"SELECT from_page, to_page FROM {sql.transitions()}")
    )
    transition_matrix = counts / np.array([[views[page]] for page in pages])
    is_goal = np.array(pages) == 7
    transition_matrix[is_goal] = 0
    exact = np.linalg.solve(np.eye(len(pages)) - transition_matrix, is_goal)

    actual = sorted(navigation.flow_completion_chance(spark, any_folder).collect())
    assert [row[:2] for row in actual] == sorted(views.items())
    assert [row.completion_chance for row in actual] == pytest.approx(exact, rel=1e-3)
    assert [row.completion_chance == 0 for row in actual] == list(abs(exact) < 1e-12)


def test_hot_products_enforces_minimum_supported_share(spark):
    clicks = spark.range(3, numPartitions=1).selectExpr(
        "1L as click_category_id", "7L as click_product_id"
    )
    assert sketches.approx_hot_products(clicks, 1.25e-5).collect() == [(7, 3, 3)]
    with pytest.raises(ValueError, match="share"):
        sketches.approx_hot_products(clicks, 1e-5)
