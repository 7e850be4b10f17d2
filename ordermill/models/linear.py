"""Fitting MLlib's linear models and returning them as plain column expressions.

Scoring is then ordinary generated code, and works on a stream as it does on a table.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, count, count_if, exp, lit


def fit_ridge_regression(
    training: DataFrame, target: Column, features: Sequence[Column]
) -> Column:
    """Fit a ridge regression in one pass. Without training rows the prediction is 0."""
    n = training.count()
    if n == 0:
        return lit(0.0)
    regression = LinearRegression(solver="normal", regParam=_regularisation_strength(n))
    return _linear_predictor(
        regression.fit(_assemble_training_data(training, target, features)), features
    )


def fit_logistic_regression(
    training: DataFrame, label: Column, features: Sequence[Column]
) -> Column:
    """Fit a logistic regression. If a label never occurs, the prediction is a smoothed share."""
    n, positives = training.agg(count("*"), count_if(label)).first()
    if positives in (0, n):
        return lit((positives + 1) / (n + 2))
    regression = LogisticRegression(regParam=_regularisation_strength(n), tol=1e-5)
    log_odds = _linear_predictor(
        regression.fit(_assemble_training_data(training, label, features)), features
    )
    return 1 / (1 + exp(-log_odds))


def _regularisation_strength(n: int) -> float:
    """As strong as one example, which steadies a small fit and fades in a large one."""
    return 1 / n


def _to_double_or_zero(feature: Column) -> Column:
    return coalesce(feature.cast("double"), lit(0.0))


def _assemble_training_data(
    rows: DataFrame, label: Column, features: Sequence[Column]
) -> DataFrame:
    vector = array_to_vector(array(*map(_to_double_or_zero, features)))
    return rows.select(label.cast("double").alias("label"), vector.alias("features"))


def _linear_predictor(
    model: LinearRegressionModel | LogisticRegressionModel, features: Sequence[Column]
) -> Column:
    weights = model.coefficients.toArray().tolist()
    terms = (
        weight * _to_double_or_zero(feature)
        for weight, feature in zip(weights, features)
    )
    return sum(terms, lit(model.intercept))
