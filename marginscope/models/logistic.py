"""Logistic regression that returns the fitted model as a column expression."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, exp, lit


def fit_logistic_regression(
    examples: DataFrame,
    label_col: str,
    features: Mapping[str, Column],
    reg_param: float = 0.003,
) -> Column:
    """Fit a boolean label on non-null features and return the predicted probability as a column expression.

    If the training data does not contain both classes, return the smoothed positive rate as a constant.
    """
    total, positives = examples.agg(count("*"), count_if(label_col)).first()
    if positives in (0, total):
        return lit((positives + 1) / (total + 2))

    feature_cols = [feature.cast("double") for feature in features.values()]
    training_df = examples.select(
        col(label_col).cast("double"), array_to_vector(array(*feature_cols))
    ).toDF("label", "features")
    model = LogisticRegression(regParam=reg_param, tol=1e-5).fit(training_df)
    log_odds = sum(
        (
            float(weight) * value
            for weight, value in zip(model.coefficients, feature_cols)
        ),
        lit(model.intercept),
    )
    return 1 / (1 + exp(-log_odds))
