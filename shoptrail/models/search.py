"""Search query classification by category, trained on the clicks that follow searches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.arrays import adjacent_pairs
from shoptrail.functions.text import digest, is_not_blank
from shoptrail.functions.times import day_to_epoch_seconds
from shoptrail.operators.actions import (
    is_click,
    searched_keyword,
    filter_session_actions,
)
from shoptrail.operators.aggregates import with_share
from shoptrail.operators.sequence import sum_by_latest_label
from shoptrail.storage import materialize


def labelled_searches(actions: DataFrame, cutoff_day: str) -> DataFrame:
    """Count searches by ``keyword`` and the ``category`` of the session's first strictly later click.

    ``past_count`` counts searches whose click precedes the cutoff; ``new_count`` counts searches made at or after it.
    """
    cutoff = day_to_epoch_seconds(cutoff_day)
    # Negate the timestamps so that the next click becomes the latest one. Shifting clicks by a second excludes ties.
    events_df = (
        filter_session_actions(
            actions.filter(is_click() | is_not_blank("search_keyword"))
        )
        .withColumn("keyword", searched_keyword())
        .selectExpr(
            "session_id",
            "keyword",
            "if(keyword is null, 1 - second, -second) as reversed",
            f"if(keyword is null, struct(click_category_id as category, second < {cutoff} as past), null) as click",
            "1 as searches",
            f"int(second >= {cutoff}) as new_searches",
        )
    )
    return (
        sum_by_latest_label(
            events_df,
            ["session_id"],
            "reversed",
            "click",
            ["searches", "new_searches"],
            by=["keyword"],
        )
        .filter("keyword is not null")
        .groupBy("keyword", "click.category")
        .agg(
            F.expr("sum(if(click.past, searches, 0)) as past_count"),
            F.expr("sum(new_searches) as new_count"),
        )
    )


def _explode_keyword_tokens() -> Column:
    """Explode ``keyword`` into distinct words and character bigrams. Bigrams handle Chinese, which has no spaces."""
    words = F.transform(
        F.split("keyword", r"(?U)\s+"), lambda word: F.concat(F.lit("word:"), word)
    )
    bigrams = F.transform(
        adjacent_pairs(F.split("keyword", "")),
        lambda pair: F.concat(pair["earlier"], pair["later"]),
    )
    return F.explode(F.array_union(words, bigrams)).alias("token")


def predict_search_categories(actions: DataFrame, cutoff_day: str) -> DataFrame:
    """Predict a category from the text of each keyword with a labelled search on or after ``cutoff_day``.

    Each token of a keyword votes for the categories clicked after it in the training data. The vote is the
    square of the category's share, so that discriminative tokens outweigh many ambiguous ones, and is
    down-weighted for rare tokens. A keyword with no known tokens falls back to the most frequent category.
    """
    searches_df = materialize(
        labelled_searches(actions, cutoff_day), "labelled-searches"
    )
    training_df = searches_df.filter("past_count > 0")
    count_agg = F.expr("sum(past_count) as seen")
    token_counts_df = (
        training_df.select(_explode_keyword_tokens(), "category", "past_count")
        .groupBy("token", "category")
        .agg(count_agg)
    )
    votes_df = materialize(
        with_share(token_counts_df, ["token"], "seen", "share"), "token-votes"
    )
    top_category_row = (
        training_df.groupBy("category")
        .agg(count_agg)
        .orderBy(F.desc("seen"), "category")
        .first()
    )

    keywords_df = (
        searches_df.filter("new_count > 0")
        .groupBy("keyword")
        .agg(F.expr("sum(new_count) as search_count"))
    )
    # Use a digest as a surrogate key to avoid shuffling the full keyword once per token.
    keywords_df = keywords_df.withColumn("digest", digest("keyword"))
    predictions_df = (
        keywords_df.select("digest", _explode_keyword_tokens())
        .join(votes_df, "token")
        .groupBy("digest", "category")
        .agg(F.expr("sum(bigint(1e9 * share * share * seen / (seen + 2))) as vote"))
        .groupBy("digest")
        .agg(F.expr("min(struct(-vote, category)).category as category"))
    )
    fallback_category = F.lit(
        top_category_row["category"] if top_category_row else None
    )
    return keywords_df.join(predictions_df, "digest", "left").select(
        "keyword",
        "search_count",
        F.coalesce("category", fallback_category).alias("predicted_category"),
    )
