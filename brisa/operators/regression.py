"""Log-linear regression for concentrations, fitted with MLlib and applied as a column expression."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expm1, greatest, least, lit, log1p

# A small L2 penalty keeps the solution unique when features are collinear.
RIDGE_PENALTY = 1e-4
# Cap log-scale predictions so that exp() cannot overflow a double.
_MAX_LOG_VALUE = 700.0


@dataclass(frozen=True)
class LogLinearModel:
    """A model of ``log(1 + value)`` as a weighted sum of feature columns.

    Concentrations have multiplicative errors and spikes. The log transform limits the influence of
    spikes on the fit, and the prediction targets the median, which keeps the absolute error low.
    """

    intercept: float
    weights: dict[str, float]

    def prediction(self) -> Column:
        """Return an expression for each row's prediction, clamped to be finite and non-negative."""
        log_prediction = sum(
            (col(name) * weight for name, weight in self.weights.items()),
            lit(self.intercept),
        )
        return expm1(least(greatest(log_prediction, lit(0.0)), lit(_MAX_LOG_VALUE)))


def fit_log_linear(
    df: DataFrame, features: Sequence[str], target: str
) -> LogLinearModel | None:
    """Fit a model using the normal equations, or return None if ``df`` is empty. Inputs must be non-null."""
    if df.isEmpty():
        return None
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    training_df = assembler.transform(df).select(
        "features", log1p(target).alias("label")
    )
    model = LinearRegression(solver="normal", regParam=RIDGE_PENALTY).fit(training_df)
    return LogLinearModel(
        model.intercept, dict(zip(features, model.coefficients.toArray().tolist()))
    )
