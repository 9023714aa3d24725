"""Platt scaling: a sigmoid per model that maps its probabilities to observed default rates."""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, greatest, lit, log1p

from riskloom.functions.dates import utc_start_of_day
from riskloom.functions.numbers import clip, logit, sigmoid
from riskloom.operators.classification import brier
from riskloom.operators.ranking import count_by_score
from riskloom.operators.skew import broadcast_if_small
from riskloom.plans.policy import SCORE_DEVELOPMENT_END
from riskloom.plans.scores.validation import MODEL_KEY, filter_labelled_scores
from riskloom.session import create_local_df

PD_CLIP_BOUNDS = (0.000001, 0.999999)
MAX_ITERATIONS = 200
SIGMOID_SCHEMA = "model string, n_fit bigint, slope double, intercept double"


def fit_sigmoids(
    scores: DataFrame, development_end: date = SCORE_DEVELOPMENT_END
) -> DataFrame:
    """Fit each model's slope and intercept on its development sample.

    Newton iterations are batched across models. Each iteration runs one aggregation over the counts
    per distinct score and collects six values per model.
    """
    development_scores = filter_labelled_scores(scores).filter(
        col("scored_at") < utc_start_of_day(development_end)
    )
    counts = count_by_score(
        development_scores, MODEL_KEY, _clipped_pd_logit(), "defaulted"
    )
    model_totals = counts.groupBy("model").agg(
        F.sum("n"), F.sum("bads"), count("*").alias("distinct")
    )
    solvers = {
        model: _NewtonSolver(n, bads)
        for model, n, bads, _ in model_totals.filter(col("distinct") > 1).collect()
    }
    for _ in range(MAX_ITERATIONS):
        trial_params = [
            (model, *solver.trial.tolist(), *solver.targets)
            for model, solver in solvers.items()
            if solver.open
        ]
        if not trial_params:
            break
        for loss_terms in _compute_loss_and_derivatives(counts, trial_params).collect():
            solvers[loss_terms.model].advance(loss_terms)
    rows = [
        (model, solver.size, *solver.trial.tolist())
        for model, solver in solvers.items()
    ]
    return create_local_df(scores.sparkSession, rows, SIGMOID_SCHEMA)


def calibrate(scores: DataFrame, sigmoids: DataFrame) -> DataFrame:
    """Add ``calibrated_pd``; it is null for models without a fitted sigmoid."""
    calibrated_pd = sigmoid(col("slope") * _clipped_pd_logit() + col("intercept"))
    joined = scores.join(broadcast_if_small(sigmoids), "model", "left")
    return joined.select(*scores.columns, calibrated_pd.alias("calibrated_pd"))


def evaluate_calibration(
    scores: DataFrame,
    sigmoids: DataFrame,
    development_end: date = SCORE_DEVELOPMENT_END,
) -> DataFrame:
    """Return each fitted sigmoid with its out-of-time Brier score before and after calibration."""
    out_of_time_scores = filter_labelled_scores(scores).filter(
        col("scored_at") >= utc_start_of_day(development_end)
    )
    brier_scores = (
        calibrate(out_of_time_scores, sigmoids)
        .groupBy("model")
        .agg(
            count("*").alias("n_later"),
            brier(col("pd"), col("defaulted")).alias("brier_before"),
            brier(col("calibrated_pd"), col("defaulted")).alias("brier_after"),
        )
    )
    return sigmoids.join(brier_scores, "model", "left").fillna({"n_later": 0})


class _NewtonSolver:
    """Newton's method for one model, with step halving whenever the loss increases."""

    def __init__(self, size: int, bads: int) -> None:
        goods = size - bads
        self.size, self.open = size, True
        # Smoothing the targets away from 0 and 1 keeps the optimum finite under perfect separation.
        self.targets = (bads + 1) / (bads + 2), 1 / (goods + 2)
        self.accepted = self.trial = np.array([0.0, np.log((bads + 1) / (goods + 1))])
        self.loss = np.inf

    def advance(self, loss_terms: Row) -> None:
        if loss_terms.loss > self.loss * (1 + 1e-12):
            self.trial = (self.trial + self.accepted) / 2
            return
        hessian = [[loss_terms.h2, loss_terms.h1], [loss_terms.h1, loss_terms.h0]]
        step = np.linalg.lstsq(hessian, [loss_terms.g1, loss_terms.g0])[0]
        self.accepted, self.loss = self.trial, loss_terms.loss
        self.trial = self.trial - step
        self.open = bool(np.any(np.abs(step) > 1e-6 * (1 + np.abs(self.trial))))


def _clipped_pd_logit() -> Column:
    return logit(clip("pd", *PD_CLIP_BOUNDS))


def _compute_loss_and_derivatives(
    counts: DataFrame, trial_params: list[tuple]
) -> DataFrame:
    """Compute each model's log loss, gradient ``g`` and Hessian ``h`` at its trial parameters."""
    schema = "model string, slope double, intercept double, high double, low double"
    x = col("value")
    n = col("n")
    z = col("z")
    p = sigmoid("z")
    target = col("bads") * col("high") + (n - col("bads")) * col("low")
    softplus = greatest(z, lit(0.0)) + log1p(exp(-F.abs(z)))
    return (
        counts.join(
            broadcast_if_small(
                create_local_df(counts.sparkSession, trial_params, schema)
            ),
            "model",
        )
        .withColumn("z", col("slope") * x + col("intercept"))
        .groupBy("model")
        .agg(
            F.sum(n * softplus - target * z).alias("loss"),
            *(
                F.sum((n * p - target) * x**power).alias(f"g{power}")
                for power in (0, 1)
            ),
            *(
                F.sum(n * p * (1 - p) * x**power).alias(f"h{power}")
                for power in (0, 1, 2)
            ),
        )
    )
