"""Churn prediction for known users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.times import DAY, day_to_epoch_seconds
from shoptrail.models.classifier import fit_chance
from shoptrail.operators.actions import filter_valid_action_times
from shoptrail.operators.sequence import time_bucket_id
from shoptrail.storage import materialize

# Use the full history with exponential decay, so that features are comparable between training and scoring.
_FEATURES = {
    "days_away": "ln(min(if(age > 0, age, null)))",
    "days_known": "ln(max(age))",
    **{
        f"active_days_{days}": f"log1p(sum(if(age > 0, exp(-age / {days}), 0)))"
        for days in (4, 10, 25)
    },
    "activity": "log1p(sum(if(age > 0, action_count * exp(-age / 25), 0)))",
}


def predict_churn(
    actions: DataFrame, cutoff_day: str, horizon_days: int = 7
) -> DataFrame:
    """For each user seen before ``cutoff_day``, predict the probability of no action in the next ``horizon_days``.

    The model is trained on a snapshot taken one horizon earlier, so all training labels predate the cutoff.
    Later rows are used only for ``churned``, the ground-truth label.
    """
    cutoff_epoch_day = day_to_epoch_seconds(cutoff_day) // DAY
    daily_activity_df = (
        filter_valid_action_times(actions)
        .groupBy("user_id", time_bucket_id("second", DAY).alias("day_no"))
        .agg(F.expr("count(*) as action_count"), F.expr("max(second) as last_second"))
    )
    examples_df = (
        daily_activity_df.selectExpr(
            "*",
            f"explode(array({cutoff_epoch_day - horizon_days}, {cutoff_epoch_day})) as asked_on",
        )
        .withColumn("age", F.expr("asked_on - day_no"))
        .groupBy("user_id", "asked_on")
        .agg(
            F.expr(
                "timestamp_seconds(max(if(age > 0, last_second, null))) as last_seen_at"
            ),
            F.expr(f"count_if(age between {1 - horizon_days} and 0) = 0 as churned"),
            *(F.expr(f"{expr} as {name}") for name, expr in _FEATURES.items()),
        )
    )
    examples_df = materialize(
        examples_df.filter("last_seen_at is not null"), "user-histories"
    )
    probability = fit_chance(
        examples_df.filter(f"asked_on < {cutoff_epoch_day}"), list(_FEATURES), "churned"
    )
    return examples_df.filter(f"asked_on = {cutoff_epoch_day}").select(
        "user_id", "last_seen_at", "churned", probability.alias("score")
    )
