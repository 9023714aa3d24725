"""Logistic regression, fitted by MLlib and applied as a plain column expression."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_append, col, count, lit, when

from riskloom.functions.numbers import sum_columns, sigmoid
from riskloom.operators.arrays import as_matrix, sum_over_batches
from riskloom.operators.distributions import Standardiser
from riskloom.session import materialize

# Every iteration runs a job over all partitions, so tiny partitions only add scheduling overhead.
ROWS_PER_TASK = 50_000

MAX_NEWTON_STEPS = 8


class SingleClassError(ValueError):
    """Raised when the training data does not contain both classes."""


class LabelTotals(NamedTuple):
    """The training row count and the total weight of each class."""

    rows: int
    negatives: float
    positives: float

    def balancing(self, label: str) -> Column:
        """Return per-row multipliers that balance the classes and preserve the total weight."""
        half_total = (self.negatives + self.positives) / 2
        return when(col(label) == 1, half_total / self.positives).otherwise(
            half_total / self.negatives
        )


def compute_label_totals(
    rows: DataFrame, label: str, weight: Column | None = None
) -> LabelTotals:
    """Count the training rows and sum the weights per class. Both classes must be present."""
    weight = lit(1) if weight is None else weight
    weight_sums = (
        F.sum(when(col(label) == class_label, weight)) for class_label in (0, 1)
    )
    totals = LabelTotals(*rows.agg(count("*"), *weight_sums).first())
    if not all(totals):
        raise SingleClassError(
            f"training needs rows with {label} 0 and rows with {label} 1"
        )
    return totals


def fit_coefficients(
    rows: DataFrame,
    features: Column,
    label: str,
    weight: Column | None = None,
    balanced: bool = False,
    ridge: float = 0.0,
    tolerance: float = 1e-4,
    polish: bool = False,
) -> tuple[list[float], float]:
    """Minimise the total weighted log loss plus ``ridge`` times the sum of squared coefficients.

    ``features`` is an array column. Returns the coefficients and the unpenalised intercept. With
    nearly collinear features, probabilities converge long before coefficients do; ``polish``
    refines the coefficients to the optimum using Newton's method.
    """
    weight = lit(1.0) if weight is None else weight
    examples_df = rows.select(array_to_vector(features), label, weight)
    train_df = materialize(examples_df.toDF("features", "label", "weight"))
    totals = compute_label_totals(train_df, "label", col("weight"))
    if balanced:
        train_df = train_df.withColumn(
            "weight", col("weight") * totals.balancing("label")
        )
    # MLlib minimises the mean loss plus regParam / 2 times the sum of squared coefficients.
    model = LogisticRegression(
        weightCol="weight",
        regParam=2 * ridge / (totals.negatives + totals.positives),
        standardization=False,
        tol=tolerance,
        maxIter=300,
    ).fit(train_df.coalesce(totals.rows // ROWS_PER_TASK + 1))
    params = np.append(model.coefficients.toArray(), model.intercept)
    *coefficients, intercept = (
        _refine_with_newton(train_df, params, ridge) if polish else params
    ).tolist()
    return coefficients, intercept


def _refine_with_newton(
    train_df: DataFrame, params: np.ndarray, ridge: float
) -> np.ndarray:
    """Refine near-optimal parameters with Newton steps, stopping if the loss increases."""
    design_df = train_df.withColumn(
        "features", array_append(vector_to_array("features"), 1.0)
    )
    num_params = len(params)
    penalty = np.diag([2 * ridge] * (num_params - 1) + [0.0])

    def compute_loss_terms(batch: pa.RecordBatch) -> np.ndarray:
        x = as_matrix(batch["features"])
        label = batch["label"]
        weight = batch["weight"]
        log_odds = x @ params
        p = (1 + np.tanh(log_odds / 2)) / 2
        loss = (np.logaddexp(0, log_odds) - log_odds * label) @ weight
        hessian = (x.T * (p * (1 - p) * weight)) @ x
        return np.hstack([loss, x.T @ ((p - label) * weight), hessian.ravel()])

    best_params, best_loss = params, np.inf
    for _ in range(MAX_NEWTON_STEPS):
        sums = sum_over_batches(
            design_df, compute_loss_terms, (1 + num_params + num_params**2,)
        )
        [loss], gradient, hessian = np.split(sums, [1, 1 + num_params])
        loss += params @ penalty @ params / 2
        if loss > best_loss * (1 + 1e-12):
            break
        best_params, best_loss = params, loss
        step = np.linalg.lstsq(
            hessian.reshape(num_params, num_params) + penalty,
            gradient + penalty @ params,
        )[0]
        params = params - step
        if np.abs(step).max() < 1e-6:
            return params
    return best_params


@dataclass(frozen=True)
class LogisticModel:
    """A logistic model fitted on standardised features, so its coefficients are comparable."""

    scaling: Standardiser
    coefficients: list[float]
    intercept: float

    @classmethod
    def fit(
        cls, rows: DataFrame, features: Sequence[str], label: str, **settings
    ) -> Self:
        """Fit the scaler and the model; ``settings`` are passed to ``fit_coefficients``."""
        scaler = Standardiser.fit(rows, features)
        return cls(
            scaler, *fit_coefficients(rows, array(*scaler.scores()), label, **settings)
        )

    def impacts(self) -> list[Column]:
        """Return each feature's Shapley value in log-odds, relative to the training mean."""
        return [
            z_score * coef
            for z_score, coef in zip(self.scaling.scores(), self.coefficients)
        ]

    def probability(self) -> Column:
        """Return the predicted probability of label 1."""
        return sigmoid(self.intercept + sum_columns(self.impacts()))

    def explain(self, rows: DataFrame) -> DataFrame:
        """Add ``base_value`` and the ``impacts`` array, which together sum to the log-odds."""
        columns = {"base_value": lit(self.intercept), "impacts": array(*self.impacts())}
        return rows.withColumns(columns)
