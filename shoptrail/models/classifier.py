"""Binary classification with logistic regression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_ITERATIONS = 25
_REGULARIZATION = 1e-3


def fit_chance(examples: DataFrame, features: Sequence[str], outcome: str) -> Column:
    """Fit a logistic regression of a boolean ``outcome`` on ``features``, which are SQL expressions.

    The model is returned as a column expression for the predicted probability, so scoring is a projection.
    If the examples do not contain both classes, no model is fitted and every row gets the smoothed base rate.
    """
    feature_array = F.expr(
        f"array({', '.join(f'double({feature})' for feature in features)})"
    )
    training_df = examples.select(
        array_to_vector(feature_array).alias("features"),
        F.expr(f"double({outcome}) as label"),
    )
    total_count, positive_count = training_df.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    if positive_count in (0, total_count):
        return F.lit((positive_count + 1) / (total_count + 2))
    model = LogisticRegression(
        maxIter=_MAX_ITERATIONS, regParam=_REGULARIZATION, tol=1e-4
    ).fit(training_df)
    terms = [
        f"{float(weight)!r}d * double({feature})"
        for weight, feature in zip(model.coefficients, features)
    ]
    return F.expr(
        f"1 / (1 + exp(-({float(model.intercept)!r}d + {' + '.join(terms)})))"
    )
