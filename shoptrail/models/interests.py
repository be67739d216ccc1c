"""User clustering by category interest."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from shoptrail.operators.actions import filter_clicks
from shoptrail.operators.aggregates import with_share
from shoptrail.operators.clicks import count_clicks
from shoptrail.operators.sequence import with_row_number
from shoptrail.schemas import create_empty_df
from shoptrail.session import get_shuffle_partitions
from shoptrail.storage import materialize, materialize_with_metrics, release

_RESULT_SCHEMA = {
    "user_id": "bigint",
    "click_count": "bigint",
    "cluster_no": "int",
    "distance": "double",
}
_MAX_ITERATIONS = 30


def cluster_users_by_interest(
    actions: DataFrame, clusters: int = 8, seed: int = 1
) -> DataFrame:
    """Cluster users with k-means by their profile: the share of their clicks in each category.

    ``distance`` is the Euclidean distance from a user's profile to their cluster's centroid.
    Profiles are sparse, so the cost scales with the number of clicks rather than users times categories.
    """
    counts_df = materialize(
        count_clicks(filter_clicks(actions), "user_id", "click_category_id"),
        "interests",
    )
    bucket = F.pmod(
        F.hash("click_category_id"), F.lit(get_shuffle_partitions(actions.sparkSession))
    )
    categories_df = with_row_number(
        counts_df.select("click_category_id").distinct(),
        [],
        bucket,
        ["click_category_id"],
        "place",
    )
    categories_df, metrics = materialize_with_metrics(
        categories_df, "categories", size=F.count("*")
    )
    if not metrics["size"]:
        return create_empty_df(actions.sparkSession, _RESULT_SCHEMA)

    profiles_df = (
        counts_df.join(categories_df, "click_category_id")
        .groupBy("user_id")
        .agg(
            F.expr("sum(click_count) as total"),
            F.expr(
                "sort_array(collect_list(struct(int(place - 1) as axis, click_count))) as clicks"
            ),
        )
        .selectExpr(
            "user_id",
            "total as click_count",
            "transform(clicks, each -> struct(each.axis as axis, each.click_count / total as share)) as profile",
        )
    )
    profiles_df = materialize(
        profiles_df.withColumn("features", _to_sparse_vector(metrics["size"])),
        "profiles",
    )
    release(counts_df, categories_df)
    model = KMeans(
        k=clusters, maxIter=_MAX_ITERATIONS, seed=seed, predictionCol="cluster_no"
    ).fit(profiles_df)
    return _with_centroid_distances(model.transform(profiles_df))


def _to_sparse_vector(size: int) -> Column:
    """Convert ``profile`` to a sparse vector. SQL has no constructor for one, but can parse its serialized form."""
    serialized_expr = f"array(struct(0 as type, {size} as size, profile.axis as indices, profile.share as `values`))"
    return F.from_json(F.to_json(F.expr(serialized_expr)), ArrayType(VectorUDT()))[0]


def _with_centroid_distances(predictions_df: DataFrame) -> DataFrame:
    """Compute each user's distance to their centroid, recomputed because the model's centres lag by one assignment."""
    entries_df = materialize(
        predictions_df.select(
            "user_id", "click_count", "cluster_no", F.inline("profile")
        ),
        "shares",
    )
    sums_df = entries_df.groupBy("cluster_no", "axis").agg(
        F.expr("sum(share) as shares")
    )
    # Each user's shares sum to 1, so a cluster's shares sum to its user count.
    centroids_df = materialize(
        with_share(sums_df, ["cluster_no"], "shares", "mean"), "cluster-means"
    )
    # Dimensions missing from a profile add the rest of the centroid's squared norm. Decimals keep the subtraction exact.
    squared_mean_expr = "cast(mean * mean as decimal(31, 30))"
    squared_norms_df = centroids_df.groupBy("cluster_no").agg(
        F.expr(f"sum({squared_mean_expr}) as length")
    )
    return (
        entries_df.join(
            centroids_df.join(F.broadcast(squared_norms_df), "cluster_no"),
            ["cluster_no", "axis"],
        )
        .groupBy("user_id", "click_count", "cluster_no")
        .agg(
            F.expr(
                f"sqrt(sum(pow(share - mean, 2)) + double(max(length) - sum({squared_mean_expr}))) as distance"
            )
        )
    )
