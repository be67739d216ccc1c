"""Approximate and ML queries. These have no reference SQL; tests check error bounds and accuracy instead."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.jobs.curation import write_ad_audiences
from shoptrail.models import (
    anomalies,
    churn,
    forecast,
    fraud,
    interests,
    payment,
    recommendations,
    search,
)
from shoptrail.plans import sketches
from shoptrail.queries._defaults import FORECAST_DAY, TRAINING_CUTOFF
from shoptrail.sources.tables import read_actions, read_ad_clicks, read_blacklist
from shoptrail.storage import create_scratch_dir


def approx_ad_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the daily and overall distinct users who clicked each ad, using stored daily sketches."""
    return sketches.ad_reach(
        write_ad_audiences(
            read_ad_clicks(spark, folder), create_scratch_dir(spark, "reach")
        )
    )


def approx_dwell_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate median and tail dwell times per page, which are less skewed by idle tabs than the mean."""
    return sketches.dwell_percentiles(read_actions(spark, folder))


def approx_hot_products(spark: SparkSession, folder: str) -> DataFrame:
    """Find products with more than 0.1% of all clicks, without keeping a counter per product."""
    return sketches.approx_hot_products(read_actions(spark, folder))


def approx_category_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the click audience overlap for each pair of categories."""
    return sketches.approx_category_overlap(read_actions(spark, folder))


def session_payment_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability of a later payment from the first two minutes of a session."""
    return payment.predict_session_payments(
        read_actions(spark, folder), TRAINING_CUTOFF
    )


def user_churn_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each known user is inactive in the coming week."""
    return churn.predict_churn(read_actions(spark, folder), TRAINING_CUTOFF)


def click_fraud_model(spark: SparkSession, folder: str) -> DataFrame:
    """Score each user with ad clicks for fraud, using a model trained on blacklisted users' click behavior."""
    return fraud.score_click_fraud(
        read_ad_clicks(spark, folder), read_blacklist(spark, folder)
    )


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend 10 products per user, excluding those they have already clicked."""
    return recommendations.recommend_products(
        read_actions(spark, folder), TRAINING_CUTOFF
    )


def similar_products(spark: SparkSession, folder: str) -> DataFrame:
    """Find five similar products for each product, based on the sessions in which it is clicked."""
    return recommendations.find_similar_products(read_actions(spark, folder))


def user_interest_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster users into eight interest segments by the categories they click."""
    return interests.cluster_users_by_interest(read_actions(spark, folder))


def search_category_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the category of each recent search query, including queries not seen in training."""
    return search.predict_search_categories(
        read_actions(spark, folder), TRAINING_CUTOFF
    )


def area_click_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return forecast and actual hourly ad clicks per area for the last day of the log."""
    return forecast.forecast_area_clicks(read_ad_clicks(spark, folder), FORECAST_DAY)


def unusual_session_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute an anomaly score for each session from its page paths, action rate and actions."""
    return anomalies.score_session_anomalies(read_actions(spark, folder))
