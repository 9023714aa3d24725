"""An auditable scorecard whose integer points per feature bin sum to an applicant's score."""

import math
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit

from riskloom.functions import credit
from riskloom.functions.numbers import (
    sum_columns,
    clip,
    case_when,
    nan_to_null,
    sigmoid,
)
from riskloom.operators.logistic import fit_coefficients
from riskloom.plans.applicants.binning import woe_bins_with_edges
from riskloom.plans.applicants.features import (
    FEATURES,
    LABEL,
    Preprocessor,
    read_applications,
)
from riskloom.session import create_local_df
from riskloom.sources.sinks import export_csv, write_table
from riskloom.sources.state import load_state, save_state

SCORECARD_ARTIFACT_NAME = "scorecard_model"

SCORECARD_SCHEMA = """
    feature string, bin int, lo double, hi double, woe double,
    coefficient double, intercept double, points int
"""


@dataclass(frozen=True)
class Scorecard:
    """A logistic regression on weight-of-evidence (WoE) encoded features, scaled to points.

    Bins (lo, hi] are numbered from 1, and bin 0 holds missing values. ``evidence`` lists each
    feature's WoE by bin, with ``None`` for bins with no labelled rows; these are treated as WoE 0.

    ``anchor`` is the base score at good-to-bad odds of ``anchor_odds``; ``doubling`` is the points
    to double the odds (PDO). The base score and intercept are split equally across the features.
    """

    preparation: Preprocessor
    edges: dict[str, list[float]]
    evidence: dict[str, list[float | None]]
    coefficients: dict[str, float]
    intercept: float
    doubling: float = 50
    anchor: float = 600
    anchor_odds: float = 19

    @classmethod
    def fit(
        cls, applicants: DataFrame, preprocessor: Preprocessor | None = None
    ) -> Self:
        """Fit on labelled applicants. The default preprocessor uses medians from all applicants."""
        preprocessor = preprocessor or Preprocessor.fit(applicants)
        labelled = preprocessor.apply(applicants.filter(credit.is_labelled()))
        # Safe to collect: only a few rows per feature.
        bins = woe_bins_with_edges(labelled).collect()
        edges = {name: [] for name in FEATURES} | {
            row.feature: row.edges for row in bins
        }
        woe_by_bin = {(row.feature, row.bin): row.woe or 0.0 for row in bins}
        woe_by_feature = {
            name: [
                woe_by_bin.get((name, bin_id))
                for bin_id in range(max(len(edges[name]), 2))
            ]
            for name in FEATURES
        }
        unfitted = cls(preprocessor, edges, woe_by_feature, {}, 0.0)
        # Applicants in the same bins have identical inputs, so fit on groups weighted by count.
        grouped = labelled.groupBy(
            LABEL, *(unfitted._woe(name).alias(name) for name in FEATURES)
        )
        coefficients, intercept = fit_coefficients(
            grouped.count(), array(*FEATURES), LABEL, weight=col("count"), polish=True
        )
        return replace(
            unfitted,
            coefficients=dict(zip(FEATURES, coefficients)),
            intercept=intercept,
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per feature and bin, omitting bins with no labelled rows."""
        rows = [
            (name, bin_id, edges[bin_id - 1], edges[min(bin_id, len(edges) - 1)], woe)
            + (self.coefficients[name], self.intercept, self._points(name)[bin_id])
            for name, edges in self.edges.items()
            for bin_id, woe in enumerate(self.evidence[name])
            if woe is not None
        ]
        return create_local_df(spark, rows, SCORECARD_SCHEMA)

    def probability(self) -> Column:
        """Return the probability of default for preprocessed rows, before rounding to points."""
        terms = (self.coefficients[name] * self._woe(name) for name in FEATURES)
        return sigmoid(self.intercept + sum_columns(terms))

    def score(self, applicants: DataFrame) -> DataFrame:
        """Return each applicant's ``bins``, ``points``, total, score, risk segment and decision."""
        feature_indices = range(len(FEATURES))
        points = (
            lit(self._points(FEATURES[i]))[col("bins")[i]] for i in feature_indices
        )
        return (
            self.preparation.apply(applicants)
            .select("applicant_id", array(*map(self._bin, FEATURES)).alias("bins"))
            .withColumn("points", array(*points))
            .withColumn(
                "total_points", sum_columns(col("points")[i] for i in feature_indices)
            )
            .withColumn("score", clip("total_points", *credit.SCORE_RANGE))
            .withColumn("risk_segment", credit.risk_segment("score"))
            .withColumn("decision", credit.decision("score"))
        )

    def _bin(self, name: str) -> Column:
        """Return a feature's bin index, assigning out-of-range values to the nearest bin."""
        if not self.edges[name]:
            return lit(0)
        value = nan_to_null(name)
        inner_edges = self.edges[name][1:-1]
        rules = (
            (value <= edge, bin_id) for bin_id, edge in enumerate(inner_edges, start=1)
        )
        return case_when((value.isNull(), 0), *rules, otherwise=len(inner_edges) + 1)

    def _woe(self, name: str) -> Column:
        return lit([woe or 0.0 for woe in self.evidence[name]])[self._bin(name)]

    def _points(self, name: str) -> list[int]:
        factor = self.doubling / math.log(2)
        base_points = self.anchor - factor * (
            math.log(self.anchor_odds) + self.intercept
        )
        slope = factor * self.coefficients[name]
        return [
            round(base_points / len(FEATURES) - slope * (woe or 0))
            for woe in self.evidence[name]
        ]


def train_scorecard(spark: SparkSession, input_path: str, model_dir: str) -> DataFrame:
    """Fit and save the scorecard, and export its points table as CSV."""
    scorecard = Scorecard.fit(read_applications(spark, input_path))
    save_state(spark, scorecard, model_dir, SCORECARD_ARTIFACT_NAME)
    table = scorecard.table(spark)
    export_csv(table.coalesce(1), model_dir, "scorecard")
    return table


def score_by_card(
    spark: SparkSession, input_path: str, model_dir: str, output_dir: str
) -> DataFrame:
    """Score every applicant with the saved scorecard."""
    scorecard = load_state(spark, Scorecard, model_dir, SCORECARD_ARTIFACT_NAME)
    return write_table(
        scorecard.score(read_applications(spark, input_path)), output_dir, "card_scores"
    )
