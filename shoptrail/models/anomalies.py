"""Session anomaly detection against a baseline of normal browsing behaviour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.operators.actions import (
    CLICK,
    ORDER,
    OTHER,
    PAY,
    SEARCH,
    classify_action,
    filter_session_actions,
)
from shoptrail.operators.aggregates import with_shares
from shoptrail.operators.sessions import session_moves
from shoptrail.session import tasks_sized_for
from shoptrail.storage import materialize

_SCORE_COMPONENTS = ("path", "pace", "action")
_ACTION_KINDS = (CLICK, ORDER, PAY, SEARCH, OTHER)
_PARQUET_WRITE_OPTIONS = {"compression": "zstd"}


def _build_timed_transitions(actions: DataFrame) -> DataFrame:
    """Return each session's page transitions with a dwell-time bucket (``pace``) and path and pace counts.

    The session ID accounts for most of the row size. Transitions stay in their sorted order so that the ID
    compresses well in files and shuffles. Aggregating by choice would lose that locality and merge few rows.
    """
    transitions_df = session_moves(actions).filter("dwell_ms is not null")
    return transitions_df.selectExpr(
        "session_id",
        "from_page",
        "to_page",
        "floor(log2(1 + dwell_ms / 1000)) as pace",
        "if(to_page is null, 0, repeats) as path_times",
        "repeats as pace_times",
    )


def _build_transition_features(transitions_df: DataFrame, measure: str) -> DataFrame:
    """Unpivot each transition into a path row and a pace row, with ``context``, ``choice`` and the given measure."""
    return transitions_df.selectExpr(
        "session_id",
        f"stack(2, 'path', from_page, string(to_page), path_{measure}, 'pace', 0L, string(pace), pace_{measure})"
        f" as (aspect, context, choice, {measure})",
    ).filter("choice is not null")


def _build_action_kind_features(actions: DataFrame) -> DataFrame:
    """Return the count (``times``) and ``share`` of each action kind (``choice``) per session."""
    kind_counts = (
        F.count_if(F.col("action_kind") == kind).alias(kind) for kind in _ACTION_KINDS
    )
    return (
        classify_action(filter_session_actions(actions))
        .groupBy("session_id")
        .agg(F.expr("count(*) as total"), *kind_counts)
        .unpivot(["session_id", "total"], None, "choice", "times")
        .filter("times > 0")
        .selectExpr(
            "session_id",
            "'action' as aspect",
            "0L as context",
            "choice",
            "times",
            "times / total as share",
        )
    )


def score_session_anomalies(actions: DataFrame) -> DataFrame:
    """Compute an anomaly ``score`` for every session; higher means less like human browsing.

    The score has three components: page transitions, dwell times and action kinds. Each is a z-score of the
    session's total surprisal (negative log probability) against a baseline session with the same number of
    actions. A positive value indicates rare choices, and a negative one unnaturally uniform choices.
    ``score`` is the Euclidean norm of the three z-scores. Every session has equal weight in the baseline,
    so a crawler cannot dominate it.
    """
    with tasks_sized_for(actions):
        transitions_df = materialize(
            _build_timed_transitions(actions), "session-moves", _PARQUET_WRITE_OPTIONS
        )
        action_kinds_df = materialize(
            _build_action_kind_features(actions),
            "session-kinds",
            _PARQUET_WRITE_OPTIONS,
        )
    features_df = _build_transition_features(transitions_df, "times").unionByName(
        action_kinds_df.drop("share")
    )
    weighted_df = with_shares(
        transitions_df,
        ["session_id"],
        {"path_share": "path_times", "pace_share": "pace_times"},
    )
    context_window = Window.partitionBy("aspect", "context")

    def expected_value(expr: str) -> Column:
        return F.sum(F.expr(f"chance * {expr}")).over(context_window)

    baseline_df = (
        _build_transition_features(weighted_df, "share")
        .unionByName(action_kinds_df.drop("times"))
        .groupBy("aspect", "context", "choice")
        .agg(F.expr("sum(share) as weight"))
        .withColumn("chance", F.col("weight") / F.sum("weight").over(context_window))
        .withColumn("surprise", F.expr("-ln(chance)"))
        .withColumn("excess", F.col("surprise") - expected_value("surprise"))
        .withColumn("variance", expected_value("excess * excess"))
    )
    z_scores = (
        F.expr(
            f"sum(if(aspect = '{component}', times * excess, 0))"
            f" / sqrt(1 + sum(if(aspect = '{component}', times * variance, 0))) as {component}_deviation"
        )
        for component in _SCORE_COMPONENTS
    )
    return (
        features_df.join(
            materialize(baseline_df, "ordinary-habits"), ["aspect", "context", "choice"]
        )
        .groupBy("session_id")
        .agg(F.expr("sum(if(aspect = 'action', times, 0)) as action_count"), *z_scores)
        .withColumn(
            "score",
            F.sqrt(
                sum(
                    F.pow(f"{component}_deviation", 2)
                    for component in _SCORE_COMPONENTS
                )
            ),
        )
    )
