"""Fit linear models with MLlib and return them as column expressions.

Scoring then runs as plain arithmetic in the final query's generated code.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from heatledger.functions.columns import alias_expressions


def fit_logistic_regression(
    examples: DataFrame,
    features: Sequence[str],
    label: str,
    weight: str,
    penalty: float,
) -> Column:
    """Fit logistic regression on a boolean ``label``. Return the smoothed positive rate if either class is missing."""
    training_data = examples.select(
        *alias_expressions(
            features=_assemble_feature_vector(features),
            label=f"double({label})",
            weight=f"double({weight})",
        )
    )
    positive_weight, total_weight = training_data.selectExpr(
        "coalesce(sum(label * weight), 0)", "coalesce(sum(weight), 0)"
    ).first()
    if positive_weight in (0, total_weight):
        return lit((positive_weight + 1) / (total_weight + 2))
    model = LogisticRegression(weightCol="weight", regParam=penalty, tol=1e-4).fit(
        training_data
    )
    return expr(f"1 / (1 + exp(-({_linear_predictor_sql(features, model)})))")


def fit_ridge_regression(
    examples: DataFrame, features: Sequence[str], target: str, penalty: float
) -> Column:
    """Fit ridge regression without an intercept in one pass. Return 0 if the target is constant or there is no data."""
    training_data = examples.select(
        *alias_expressions(features=_assemble_feature_vector(features), label=target)
    )
    min_target, max_target = training_data.selectExpr(
        "min(label)", "max(label)"
    ).first()
    if min_target == max_target:
        return lit(0.0)
    model = LinearRegression(solver="normal", fitIntercept=False, regParam=penalty).fit(
        training_data
    )
    return expr(_linear_predictor_sql(features, model))


def clamp(value: str, low: float, high: float) -> str:
    """Return SQL that clamps ``value`` to ``[low, high]``; null maps to ``low``."""
    return f"least(greatest({value}, {low}), {high})"


def _assemble_feature_vector(features: Sequence[str]) -> Column:
    return array_to_vector(expr(f"CAST(array({', '.join(features)}) AS array<double>)"))


def _linear_predictor_sql(
    features: Sequence[str], model: LinearRegressionModel | LogisticRegressionModel
) -> str:
    terms = [
        f"{weight}D * ({feature})"
        for feature, weight in zip(features, model.coefficients.toArray().tolist())
    ]
    return " + ".join([f"{model.intercept}D", *terms])
