"""Payment prediction from a session's early activity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.times import MINUTE, day_to_epoch_seconds
from shoptrail.models.classifier import fit_chance
from shoptrail.operators.actions import (
    CLICK,
    ORDER,
    PAY,
    SEARCH,
    classify_action,
    is_payment,
    filter_session_actions,
)
from shoptrail.operators.sequence import time_bucket_id
from shoptrail.operators.sessions import group_session_actions
from shoptrail.plans.navigation import PURCHASE_FLOW
from shoptrail.storage import materialize


def _early_session_features(funnel_pages: Sequence[int]) -> dict[str, str]:
    """Return SQL aggregates over the action groups in a session's observation window, keyed by feature name."""
    last_order, last_payment = (
        f"max(if(action_kind = '{kind}', second - start, -1))" for kind in (ORDER, PAY)
    )
    kinds = SEARCH, CLICK, ORDER, PAY
    return {
        "activity": "ln(sum(repeats))",
        "last_active": "max(second - start)",
        "has_unpaid_order": f"{last_order} > {last_payment}",
        **{
            f"{kind}_activity": f"log1p(sum(if(action_kind = '{kind}', repeats, 0)))"
            for kind in kinds
        },
        **{
            f"saw_step_{step}": f"bool_or(page_id = {int(page)})"
            for step, page in enumerate(funnel_pages, 1)
        },
    }


def predict_session_payments(
    actions: DataFrame,
    cutoff_day: str,
    observation_seconds: int = 2 * MINUTE,
    funnel_pages: Sequence[int] = PURCHASE_FLOW,
) -> DataFrame:
    """Score each session that starts on or after ``cutoff_day`` with a model trained on the rows before that day.

    ``paid`` is whether the session has a payment after its first ``observation_seconds``, and ``score`` is the
    probability of that, predicted from the observation window alone.
    """
    cutoff = day_to_epoch_seconds(cutoff_day)
    observation_end = f"min(second) + {observation_seconds}"
    sessions_df = (
        filter_session_actions(actions)
        .withColumn("paid_at", F.when(is_payment(), F.col("second")))
        .groupBy("session_id")
        .agg(
            F.expr("min(second) as start"),
            F.expr(f"(max(paid_at) > {observation_end}) is true as paid"),
            F.expr(
                f"(max(paid_at) filter (where second < {cutoff}) > {observation_end}) is true as paid_before_cutoff"
            ),
        )
    )

    # Grouping collapses duplicate actions, and the time bucket in the join key prunes a long session's later groups.
    bucket_seconds = observation_seconds + 1
    start_bucket = time_bucket_id("start", bucket_seconds)
    early_actions_df = (
        group_session_actions(classify_action(actions), ["action_kind"])
        .withColumn("slice", time_bucket_id("second", bucket_seconds))
        .join(
            sessions_df.withColumn(
                "slice", F.explode(F.array(start_bucket, start_bucket + 1))
            ),
            ["session_id", "slice"],
        )
        .filter(
            f"second <= start + {observation_seconds} and (start >= {cutoff} or second < {cutoff})"
        )
    )
    features = _early_session_features(funnel_pages)
    examples_df = early_actions_df.groupBy(
        "session_id", "start", "paid", "paid_before_cutoff"
    ).agg(*(F.expr(f"{expr} as {name}") for name, expr in features.items()))
    examples_df = materialize(examples_df, "session-openings")
    probability = fit_chance(
        examples_df.filter(f"start < {cutoff}"), list(features), "paid_before_cutoff"
    )
    return examples_df.filter(f"start >= {cutoff}").select(
        "session_id", "paid", probability.alias("score")
    )
