"""Generalized linear models that are fitted with MLlib and scored as plain column expressions."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, exp, greatest, least, lit

from tallyhouse.sources.scratch import materialize

_REG_PARAM = 1e-3
# Prior strength in equivalent rows, so that small samples are regularized toward the prior.
_PRIOR_ROWS = 5
_MAX_LOG_ODDS = 12.0


def fit_correction(
    training: DataFrame,
    family: str,
    label: Column,
    prior: Column,
    features: Sequence[Column],
    weight: Column | None = None,
) -> Column:
    """Fit a GLM on ``features`` with ``prior`` as the offset and return the prediction column.

    The prior and prediction are on the link scale: log odds for ``binomial``, the label's scale
    for ``gaussian``. With fewer than two distinct labels, the prior is returned unchanged.
    """
    examples = materialize(
        training.select(
            label.cast("double").alias("label"),
            prior.cast("double").alias("prior"),
            (lit(1) if weight is None else weight).cast("double").alias("weight"),
            array(*features).cast("array<double>").alias("features"),
        )
    )
    total_weight, labels_differ = examples.selectExpr(
        "sum(weight)", "min(label) < max(label)"
    ).first()
    if not labels_differ:
        return prior

    reg_param = _REG_PARAM + _PRIOR_ROWS / total_weight
    estimator = GeneralizedLinearRegression(
        family=family,
        offsetCol="prior",
        weightCol="weight",
        regParam=reg_param,
        tol=1e-3,
    )
    model = estimator.fit(examples.withColumn("features", array_to_vector("features")))
    terms = (
        feature * float(coef) for feature, coef in zip(features, model.coefficients)
    )
    return sum(terms, start=prior + model.intercept)


def to_probability(log_odds: Column) -> Column:
    """Convert log odds to a probability strictly between 0 and 1."""
    clipped = greatest(least(log_odds, lit(_MAX_LOG_ODDS)), lit(-_MAX_LOG_ODDS))
    # Round for determinism: further digits depend on floating-point summation order.
    return F.round(1 / (1 + exp(-clipped)), 8)
