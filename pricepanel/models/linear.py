"""Linear models trained with MLlib and applied as native column expressions."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit

from pricepanel.models.storage import Saveable

# Distributed floating-point sums depend on task completion order. Rounding the coefficients makes reruns reproducible.
_ROUND_DIGITS = 6


@dataclass(frozen=True)
class LinearModel(Saveable):
    """A linear predictor: ``intercept`` plus the weighted sum of named feature columns."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(
        cls,
        estimator: LinearRegression | LogisticRegression,
        df: DataFrame,
        features: Sequence[str],
        label: Column,
    ) -> Self:
        """Train ``estimator`` on ``df`` and keep its coefficients."""
        examples = df.select(
            array_to_vector(array(*features)), label.cast("double")
        ).toDF("features", "label")
        fitted = estimator.fit(examples)
        weights = fitted.coefficients.toArray().round(_ROUND_DIGITS).tolist()
        return cls(round(fitted.intercept, _ROUND_DIGITS), dict(zip(features, weights)))

    def column(self) -> Column:
        """Return a column expression that computes each row's score."""
        return sum(
            (col(name) * weight for name, weight in self.weights.items()),
            lit(self.intercept),
        )
