"""Modelling jobs that run on the applicants table in a data directory.

Scoring jobs need a model, so they first train one on the same table.
"""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.sampling import random_sample
from riskloom.plans.applicants.features import FEATURES, Preprocessor, prepared
from riskloom.plans.credit_models import (
    rejects,
    scorecard,
    scoring,
    segmentation,
    study,
)
from riskloom.plans.credit_models.comparison import compare_models
from riskloom.plans.policy import SEED
from riskloom.session import make_run_path
from riskloom.sources.sinks import write_table
from riskloom.sources.tables import read_table, table_path


def logistic_default_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the bureau data, fit and validate the logistic model, and return every row's score."""
    return study.run_study(
        _raw(spark, data_dir), output_dir or make_run_path(spark, "study")
    )


def logistic_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standardised coefficients and odds ratios of the logistic model on bureau data."""
    return study.compute_odds_ratios(_raw(spark, data_dir))


def woe_scorecard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the scorecard, export it as CSV, and return the integer points per feature bin."""
    run_dir = output_dir or make_run_path(spark, "scorecard")
    return scorecard.train_scorecard(spark, table_path(data_dir, "applicants"), run_dir)


def scorecard_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the scorecard and return each applicant's bins, points, score and decision."""
    input_path = table_path(data_dir, "applicants")
    run_dir = output_dir or make_run_path(spark, "scorecard")
    scorecard.train_scorecard(spark, input_path, run_dir)
    return scorecard.score_by_card(spark, input_path, run_dir, run_dir)


def reject_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add rejected applicants as weighted goods and bads, and refit the default risk model."""
    return rejects.apply_fuzzy_augmentation(_prepared(spark, data_dir))


def reject_pilot_sample(
    spark: SparkSession, data_dir: str, share: float = 0.05
) -> DataFrame:
    """Return a reproducible sample of rejected applicants to approve and observe in a pilot."""
    return rejects.sample_pilot_approvals(_raw(spark, data_dir), share).select(
        "applicant_id", *FEATURES
    )


def applicant_segmentation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group applicants into four behavioural clusters; save and profile the clusters."""
    run_dir = output_dir or make_run_path(spark, "segments")
    return segmentation.segment_applicants(
        spark, table_path(data_dir, "applicants"), run_dir
    )


def segment_credit_policies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the four applicant segments named by risk, with share, profile and credit policy."""
    run_dir = output_dir or make_run_path(spark, "segments")
    return segmentation.name_segments(
        spark, table_path(data_dir, "applicants"), run_dir
    )


def cluster_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inertia and silhouette score for two to eight clusters."""
    return segmentation.sweep_cluster_counts(_prepared(spark, data_dir))


def applicant_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project every applicant onto the first two principal components."""
    return segmentation.project(_prepared(spark, data_dir))


def applicant_batch_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Return the PD, score, segment, decision, cluster and top features per valid application.

    If ``model_dir`` is given, uses the models saved there and skips training.
    """
    input_path = table_path(data_dir, "applicants")
    run_dir = output_dir or make_run_path(spark, "scoring")
    if not model_dir:
        scoring.train_logistic_model(_raw(spark, data_dir), run_dir, with_segments=True)
    return scoring.score_applications(spark, input_path, model_dir or run_dir, run_dir)


def score_explanations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the logistic model's feature contributions and write global feature importance."""
    applicants = _raw(spark, data_dir)
    preprocessor = Preprocessor.fit(applicants)
    scorer = scoring.Scorer(
        preprocessor, scoring.fit_logistic_model(preprocessor.apply(applicants))
    )
    explanations = scoring.explain(applicants, scorer)
    run_dir = output_dir or make_run_path(spark, "explanations")
    write_table(
        scoring.compute_feature_importance(explanations), run_dir, "feature_importance"
    )
    return explanations


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "applicants")


def _prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepared(_raw(spark, data_dir))
