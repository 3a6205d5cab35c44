"""Linear models fitted by MLlib and returned as plain column expressions.

Both solvers aggregate one small matrix per pass instead of using gradient descent, and scoring with an
expression stays in compiled code. Features are SQL expressions that must never be null.
"""

import logging
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.sql import Sql, double
from kerbline.operators.materialize import Materialized, materialize

log = logging.getLogger(__name__)

# Minimal regularization to keep the fit well defined when features are constant or collinear.
RIDGE_PENALTY = 1e-4

# Logistic regression converges when no coefficient changes by more than the tolerance, in about ten iterations.
# MLlib also requires an iteration limit; this one only stops a non-converging fit, and reaching it logs a warning.
TOLERANCE = 1e-6
RUNAWAY_PASSES = 1000


def fit_least_squares(df: DataFrame, features: Sequence[Sql], label: Sql) -> Column:
    """Fit a linear regression and return its prediction: the label's value if constant, or 0 for empty input."""
    training = _training_set(df, features, label)
    if training.metrics["lowest"] == training.metrics["highest"]:
        return F.lit(training.metrics["lowest"] or 0.0)
    return _fit(
        GeneralizedLinearRegression(regParam=RIDGE_PENALTY), training.rows, features
    )


def fit_probability(df: DataFrame, features: Sequence[Sql], label: Sql) -> Column:
    """Fit a logistic regression with balanced class weights and return the positive class probability.

    Returns a constant 0 or 1 if only one class is present, and 0.5 for empty input.
    """
    training = _training_set(df, features, label)
    pos_rate = training.metrics["mean"]
    if pos_rate in (None, 0, 1):
        return F.lit(0.5 if pos_rate is None else pos_rate)
    weighted = training.rows.withColumn(
        "weight", F.when(F.col("label") == 1, 1 - pos_rate).otherwise(pos_rate)
    )
    estimator = GeneralizedLinearRegression(
        family="binomial",
        weightCol="weight",
        regParam=RIDGE_PENALTY,
        tol=TOLERANCE,
        maxIter=RUNAWAY_PASSES,
    )
    return 1 / (1 + F.exp(-_fit(estimator, weighted, features)))


def array_median(values: Sql) -> Sql:
    """Return SQL for the median of a short array without nulls; it evaluates to null for an empty array."""
    low, high = (
        f"get(sort_array({values}), int((size({values}) - {offset}) / 2))"
        for offset in (1, 0)
    )
    return f"(({low} + {high}) / 2D)"


def _training_set(df: DataFrame, features: Sequence[Sql], label: Sql) -> Materialized:
    features_sql = ", ".join(f"double({feature})" for feature in features)
    return materialize(
        df.selectExpr(
            f"array({features_sql}) AS features", f"double({label}) AS label"
        ),
        lowest="min(label)",
        highest="max(label)",
        mean="avg(label)",
    )


def _fit(
    estimator: GeneralizedLinearRegression, training: DataFrame, features: Sequence[Sql]
) -> Column:
    model = estimator.fit(training.withColumn("features", array_to_vector("features")))
    if model.summary.numIterations >= estimator.getMaxIter():
        log.warning(
            "the fit did not converge in %d passes", model.summary.numIterations
        )
    terms = (
        f"{double(coef)} * double({feature})"
        for coef, feature in zip(model.coefficients, features, strict=True)
    )
    return F.expr(" + ".join([double(model.intercept), *terms]))
