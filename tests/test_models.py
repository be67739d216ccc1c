"""Tests for model output structure on any input and model accuracy on held-out sample data."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shoptrail.models.anomalies import score_session_anomalies
from shoptrail.models.churn import predict_churn
from shoptrail.models.forecast import forecast_area_clicks
from shoptrail.models.fraud import score_click_fraud
from shoptrail.models.interests import cluster_users_by_interest
from shoptrail.models.payment import predict_session_payments
from shoptrail.models.search import predict_search_categories
from shoptrail.queries import _sql as sql
from shoptrail.queries import estimates
from shoptrail.queries._defaults import FORECAST_DAY, TRAINING_CUTOFF
from shoptrail.sources.tables import read_actions, read_ad_clicks, read_blacklist
from tests.builders import action, make_input_df
from tests.compare import assert_rows_equal, query_duckdb

CUTOFF_SQL = f"TIMESTAMP '{TRAINING_CUTOFF}'"
PRODUCT_CLICKS_SQL = f"(SELECT * FROM {sql.ACTIONS} WHERE kind = 'click' AND click_product_id <> -1 AND ts IS NOT NULL)"


@pytest.fixture(scope="module")
def large_folder(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(params=["large", "hostile"])
def folder(request, large_folder, hostile_folder):
    return large_folder if request.param == "large" else hostile_folder


def area_under_curve(rows, label_col: str) -> float:
    assert all(0 <= row.score <= 1 for row in rows)
    ranks = pd.Series([row.score for row in rows]).rank()
    is_positive = np.array([row[label_col] for row in rows])
    num_positives = is_positive.sum()
    return (ranks[is_positive].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * (len(rows) - num_positives)
    )


def check_and_group_rankings(rows) -> dict:
    """Validate the ranks and scores in (key, rank, item, score) rows and return the ranked items per key."""
    rankings = defaultdict(list)
    for key, rank, item, score in sorted(rows):
        assert rank == len(rankings[key]) + 1 and math.isfinite(score)
        assert not rankings[key] or score <= rankings[key][-1][1]
        rankings[key].append((item, score))
    return {key: [item for item, _ in entries] for key, entries in rankings.items()}


def test_payment_model(spark, folder, large_folder):
    predictions = estimates.session_payment_model(spark, folder).collect()
    labels_sql = f"""
    SELECT session_id, coalesce(max(ts) FILTER (kind = 'pay') > min(ts) + INTERVAL 120 SECOND, false)
    FROM {sql.SESSION_ACTIONS} GROUP BY session_id HAVING min(ts) >= {CUTOFF_SQL}"""
    assert_rows_equal(
        [row[:2] for row in predictions], query_duckdb(folder, labels_sql)
    )
    if folder == large_folder:
        assert area_under_curve(predictions, "paid") >= 0.58


def test_payment_scores_ignore_actions_after_observation_window(spark, sample_folder):
    def make_initial_actions(session_id):
        return [
            action(session_id, 11 * 86400 + second, page)
            for second, page in [(0, 1), (60, 2), (120, 3)]
        ]

    later_actions = [action("pays", 11 * 86400 + 121, 6, pay_category_ids="1")]
    actions_df = read_actions(spark, sample_folder).union(
        make_input_df(
            spark,
            make_initial_actions("pays")
            + make_initial_actions("leaves")
            + later_actions,
        )
    )
    scores_df = predict_session_payments(actions_df, TRAINING_CUTOFF).where(
        "session_id in ('leaves', 'pays')"
    )
    unpaid_row, paid_row = sorted(scores_df.collect())
    assert (unpaid_row.paid, paid_row.paid) == (False, True)
    assert unpaid_row.score == paid_row.score


def test_churn_model(spark, folder, large_folder):
    predictions = estimates.user_churn_model(spark, folder).collect()
    labels_sql = f"""
    SELECT user_id, max(ts) FILTER (ts < {CUTOFF_SQL}) AS last_seen,
        count(*) FILTER (ts >= {CUTOFF_SQL} AND ts < {CUTOFF_SQL} + INTERVAL 7 DAY) = 0
    FROM {sql.ACTIONS} GROUP BY user_id HAVING last_seen IS NOT NULL"""
    assert_rows_equal(
        [row[:3] for row in predictions], query_duckdb(folder, labels_sql)
    )
    if folder == large_folder:
        assert area_under_curve(predictions, "churned") >= 0.68


def test_churn_scores_ignore_rows_after_cutoff(spark, sample_folder):
    actions_df = read_actions(spark, sample_folder)
    pre_cutoff_df = actions_df.where(F.col("action_time") < TRAINING_CUTOFF)
    assert_rows_equal(
        *(
            predict_churn(df, TRAINING_CUTOFF).select("user_id", "score")
            for df in (actions_df, pre_cutoff_df)
        )
    )


def test_fraud_model(spark, folder, large_folder):
    predictions = estimates.click_fraud_model(spark, folder).collect()
    labels_sql = f"SELECT user_id, count(*), {sql.IS_BLACKLISTED} FROM {sql.CLICKS} GROUP BY user_id"
    assert_rows_equal(
        [row[:3] for row in predictions], query_duckdb(folder, labels_sql)
    )
    if folder == large_folder:
        assert area_under_curve(predictions, "listed") >= 0.75


def test_fraud_score_does_not_leak_own_label(spark, sample_folder):
    clicks_df = read_ad_clicks(spark, sample_folder)
    blacklist_df = read_blacklist(spark, sample_folder)
    listed_row = score_click_fraud(clicks_df, blacklist_df).where("listed").first()
    is_user = F.col("user_id") == listed_row.user_id
    unlisted_row = (
        score_click_fraud(clicks_df, blacklist_df.where(~is_user))
        .where(is_user)
        .first()
    )
    assert not unlisted_row.listed
    assert unlisted_row.score == pytest.approx(listed_row.score, rel=1e-6)


def test_fraud_scores_with_empty_blacklist(spark, hostile_folder):
    empty_blacklist_df = read_blacklist(spark, hostile_folder).limit(0)
    scores = [
        row.score
        for row in score_click_fraud(
            read_ad_clicks(spark, hostile_folder), empty_blacklist_df
        ).collect()
    ]
    assert scores and all(0 < score <= 0.5 for score in scores)


def test_recommendations(spark, folder, large_folder):
    train_products = defaultdict(set)
    holdout_products = defaultdict(set)
    clicks = query_duckdb(
        folder,
        f"SELECT user_id, click_product_id, ts < {CUTOFF_SQL} FROM {PRODUCT_CLICKS_SQL}",
    )
    for user, product, is_train in clicks:
        (train_products if is_train else holdout_products)[user].add(product)
    user_counts = Counter(
        product for products in train_products.values() for product in products
    )

    recommendations = check_and_group_rankings(
        estimates.product_recommendations(spark, folder).collect()
    )
    assert recommendations.keys() <= train_products.keys()
    for user, seen in train_products.items():
        recommended = recommendations.get(user, [])
        assert (
            len(set(recommended))
            == len(recommended)
            == min(10, len(user_counts) - len(seen))
        )
        assert all(
            product in user_counts and product not in seen for product in recommended
        )

    if folder == large_folder:
        popular = sorted(
            user_counts, key=lambda product: (-user_counts[product], product)
        )
        baseline = {
            user: [p for p in popular[: len(seen) + 10] if p not in seen][:10]
            for user, seen in train_products.items()
        }

        def count_hits(rankings):
            return sum(
                len(holdout_products[user].intersection(products))
                for user, products in rankings.items()
            )

        assert count_hits(recommendations) > count_hits(baseline)


def test_similar_products(spark, folder, large_folder):
    eligible_products_sql = f"""
    SELECT click_product_id, list(DISTINCT click_category_id) FROM {PRODUCT_CLICKS_SQL}
    GROUP BY ALL HAVING count(DISTINCT session_id) >= 5"""
    categories = {
        product: set(ids)
        for product, ids in query_duckdb(folder, eligible_products_sql)
    }
    rankings = check_and_group_rankings(
        estimates.similar_products(spark, folder).collect()
    )
    assert rankings.keys() == categories.keys()
    for product, neighbors in rankings.items():
        assert len(set(neighbors)) == len(neighbors) == 5
        assert all(
            neighbor != product and neighbor in categories for neighbor in neighbors
        )
    if folder == large_folder:
        shares_category = [
            bool(categories[product] & categories[neighbor])
            for product in rankings
            for neighbor in rankings[product]
        ]
        assert np.mean(shares_category) >= 0.2


def test_interest_clusters(spark, folder, large_folder):
    clicks = query_duckdb(
        folder,
        "SELECT user_id, click_category_id FROM user_visit_action WHERE click_category_id <> -1",
    )
    counts = pd.crosstab(*map(pd.Series, zip(*clicks)))
    profiles = counts.div(counts.sum(axis=1), axis=0).to_numpy()

    assignments = sorted(estimates.user_interest_clusters(spark, folder).collect())
    assert [row[:2] for row in assignments] == list(counts.sum(axis=1).items())
    labels = np.array([row.cluster_no for row in assignments])
    centroids = {label: profiles[labels == label].mean(axis=0) for label in set(labels)}
    distances = {
        label: np.linalg.norm(profiles - centroid, axis=1)
        for label, centroid in centroids.items()
    }
    assigned_distances = np.array(
        [distances[label][user_index] for user_index, label in enumerate(labels)]
    )
    assert [row.distance for row in assignments] == pytest.approx(
        assigned_distances, abs=1e-9
    )
    assert (
        np.mean(assigned_distances <= np.min(list(distances.values()), axis=0) + 1e-12)
        >= 0.95
    )
    if folder == large_folder:
        assert set(labels) == set(range(8))
        assert (assigned_distances**2).sum() <= 0.9 * (
            (profiles - profiles.mean(axis=0)) ** 2
        ).sum()


def test_interest_clusters_with_high_cardinality_categories(spark):
    category_expr = (
        "if(id % 4 = 0, 100 + id div 4, id div 400 % 2) as click_category_id"
    )
    assignments = cluster_users_by_interest(
        spark.range(80_000).selectExpr("id div 400 as user_id", category_expr),
        clusters=2,
    ).collect()
    assert (
        len(assignments) == 200
        and len({(row.user_id % 2, row.cluster_no) for row in assignments}) == 2
    )
    assert max(row.distance for row in assignments) < 0.03


def test_search_category_model(spark, folder, large_folder):
    labels_sql = f"""
    WITH placed AS {sql.SESSION_ACTIONS}
    SELECT keyword, category
    FROM (SELECT * FROM placed WHERE kind <> 'click' AND keyword IS NOT NULL AND ts >= {CUTOFF_SQL}) AS asked
    ASOF JOIN (
        SELECT session_id, ts, min(click_category_id) AS category FROM placed WHERE kind = 'click' GROUP BY ALL
    ) AS clicked ON asked.session_id = clicked.session_id AND asked.ts < clicked.ts"""
    searches = query_duckdb(folder, labels_sql)
    predictions = estimates.search_category_model(spark, folder).collect()
    assert_rows_equal(
        [row[:2] for row in predictions],
        Counter(keyword for keyword, _ in searches).items(),
    )
    category_by_keyword = {row.keyword: row.predicted_category for row in predictions}
    assert None not in category_by_keyword.values()
    if folder == large_folder:
        assert (
            np.mean(
                [
                    category_by_keyword[keyword] == category
                    for keyword, category in searches
                ]
            )
            >= 0.5
        )


def test_search_model_handles_unseen_keywords_and_trains_only_on_pre_cutoff_data(spark):
    def make_search_and_click(session_id, day, keyword, category):
        return [
            action(session_id, day * 86400, search_keyword=keyword),
            action(session_id, day * 86400 + 1, click_category_id=category),
        ]

    rows = [
        *make_search_and_click("a", 0, "red kettle", 1),
        *make_search_and_click("b", 0, "户外帐篷", 2),
        *make_search_and_click("c", 20, "x" * 3000 + " Kettle", 9),
        *make_search_and_click("d", 20, "小帐篷钉", 9),
    ]
    predictions_df = predict_search_categories(
        make_input_df(spark, rows), TRAINING_CUTOFF
    )
    assert_rows_equal(
        predictions_df, [("x" * 3000 + " kettle", 1, 1), ("小帐篷钉", 1, 2)]
    )


def test_forecast_beats_mean_baseline(spark, large_folder):
    day_sql = f"TIMESTAMP '{FORECAST_DAY}'"
    baseline = f"""
    SELECT area, count(*) FILTER (event_time >= {day_sql} - INTERVAL 6 DAY) / 144
    FROM {sql.CLICKS} WHERE event_time < {day_sql} AND arrived_at < {day_sql} GROUP BY area"""
    baseline = dict(query_duckdb(large_folder, baseline))
    actual_counts = Counter(
        query_duckdb(
            large_folder,
            f"SELECT area, date_trunc('hour', event_time) FROM {sql.CLICKS}",
        )
    )

    forecast = estimates.area_click_forecast(spark, large_folder).collect()
    hours = pd.date_range(FORECAST_DAY, periods=24, freq="h").to_pydatetime()
    assert_rows_equal(
        [row[:3] for row in forecast],
        [
            (area, hour, actual_counts[area, hour])
            for area in baseline
            for hour in hours
        ],
    )
    assert all(0 <= row.predicted_clicks < math.inf for row in forecast)
    total_abs_error = sum(
        abs(row.predicted_clicks - row.actual_clicks) for row in forecast
    )
    assert total_abs_error < sum(
        abs(baseline[row.area] - row.actual_clicks) for row in forecast
    )


@pytest.mark.parametrize("days", [1, 3])
def test_forecast_beats_mean_baseline_with_short_history(spark, large_folder, days):
    day_sql = f"timestamp '{FORECAST_DAY} 00:00:00Z'"
    clicks_df = read_ad_clicks(spark, large_folder).where(
        f"arrived_at >= {day_sql} - interval {24 * days} hours"
    )
    history_counts = dict(
        clicks_df.where(f"greatest(event_time, arrived_at) < {day_sql}")
        .groupBy("area")
        .count()
        .collect()
    )
    forecast = forecast_area_clicks(clicks_df, FORECAST_DAY).collect()
    total_abs_error = sum(
        abs(row.predicted_clicks - row.actual_clicks) for row in forecast
    )
    for hours in (24 * days, 144):
        assert total_abs_error < sum(
            abs(history_counts[row.area] / hours - row.actual_clicks)
            for row in forecast
        )


def test_forecast_ignores_clicks_arriving_on_forecast_day(spark, hostile_folder):
    clicks_df = read_ad_clicks(spark, hostile_folder)
    history_df = clicks_df.where("arrived_at < timestamp '2024-03-03 00:00:00Z'")
    assert_rows_equal(
        *(
            forecast_area_clicks(df, "2024-03-03").drop("actual_clicks")
            for df in (clicks_df, history_df)
        )
    )


def test_slow_scraper_ranks_among_top_anomalies(spark, sample_folder):
    scraper_actions = [action("scraper", 45 * step, 100 + step) for step in range(40)]
    scores = score_session_anomalies(
        read_actions(spark, sample_folder).union(make_input_df(spark, scraper_actions))
    ).collect()
    sessions = query_duckdb(
        sample_folder,
        f"SELECT session_id, count(*) FROM {sql.SESSION_ACTIONS} GROUP BY ALL",
    )
    assert_rows_equal([row[:2] for row in scores], [*sessions, ("scraper", 40)])
    assert all(0 <= row.score < math.inf for row in scores)
    assert "scraper" in [
        row.session_id for row in sorted(scores, key=lambda row: -row.score)[:10]
    ]
