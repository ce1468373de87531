"""Linear regression models that are applied as plain SQL expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

# Just enough regularisation to handle features that are constant or collinear in the training data.
RIDGE_PENALTY = 1e-4


def fit_linear(training: DataFrame, features: Sequence[str], target: str) -> str | None:
    """Regress ``target`` on non-null SQL ``features``. Return the prediction SQL, or None if no rows are labelled."""
    feature_vector = array_to_vector(
        expr(f"array({', '.join(f'double({feature})' for feature in features)})")
    )
    labelled = training.filter(f"{target} IS NOT NULL")
    min_target, max_target = labelled.selectExpr(
        f"min({target})", f"max({target})"
    ).first()
    if min_target == max_target:
        return None if min_target is None else f"{float(min_target)!r}D"
    examples = labelled.select(
        feature_vector.alias("features"), expr(target).alias("label")
    )
    model = GeneralizedLinearRegression(regParam=RIDGE_PENALTY).fit(examples)
    terms = (
        f"{float(weight)!r}D * ({feature})"
        for weight, feature in zip(model.coefficients, features)
    )
    return f"({' + '.join([f'{model.intercept!r}D', *terms])})"
