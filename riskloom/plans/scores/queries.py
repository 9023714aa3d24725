"""Score report queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import classification, ranking
from riskloom.plans.scores import calibration, monitoring, validation
from riskloom.plans.scores.validation import MODEL_KEY
from riskloom.session import make_run_path
from riskloom.sources.sinks import write_table
from riskloom.sources.tables import read_table


def score_discrimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact AUC, Gini, KS, average precision and capture rate per model, with quality bands."""
    return validation.discrimination(_read_scores(spark, data_dir))


def ks_decile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return default rate, lift, cumulative gains and KS per model and risk decile."""
    return validation.compute_risk_deciles(_read_scores(spark, data_dir))


def roc_pr_cap_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every point on each model's ROC, precision-recall and CAP curves."""
    return ranking.compute_curves(
        validation.compute_cumulative_counts(_read_scores(spark, data_dir)), MODEL_KEY
    )


def cutoff_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each model's optimal cut-off by cost and by Youden's index."""
    return ranking.find_best_cutoffs(
        validation.compute_cumulative_counts(_read_scores(spark, data_dir)), MODEL_KEY
    )


def f1_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's accuracy, precision, recall and F1 at 17 thresholds."""
    return classification.threshold_sweep(
        _read_labelled_scores(spark, data_dir), MODEL_KEY, "pd", "defaulted"
    )


def confusion_matrix(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Return each model's confusion matrix, as counts and as shares of the actual class."""
    labelled_scores = _read_labelled_scores(spark, data_dir)
    return classification.compute_confusion_matrix(
        labelled_scores, MODEL_KEY, "pd", "defaulted", threshold
    )


def classification_report(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Return precision, recall and F1 per model and class, with macro and weighted averages."""
    labelled_scores = _read_labelled_scores(spark, data_dir)
    return classification.class_report(
        labelled_scores, MODEL_KEY, "pd", "defaulted", threshold
    )


def calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed default rates in ten bands, with the Brier score."""
    return classification.calibration(
        _read_labelled_scores(spark, data_dir), MODEL_KEY, "pd", "defaulted"
    )


def platt_calibration(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save each model's Platt scaling parameters, and evaluate them on out-of-time scores."""
    scores = _read_scores(spark, data_dir)
    sigmoids = calibration.fit_sigmoids(scores)
    write_table(sigmoids, output_dir or make_run_path(spark, "calibration"), "sigmoids")
    return calibration.evaluate_calibration(scores, sigmoids)


def risk_segment_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return decision counts and observed default rates per model and risk segment."""
    return validation.risk_segments(_read_scores(spark, data_dir))


def score_decile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default rate and mean score per decile of the unbounded points scale."""
    return validation.compute_points_deciles(_read_scores(spark, data_dir))


def score_psi_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's monthly PSI against its development sample, by bin."""
    return monitoring.compute_monthly_psi(_read_scores(spark, data_dir))


def model_performance_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare quarterly Gini and KS with their development values and flag degradation."""
    return monitoring.compute_quarterly_performance(_read_scores(spark, data_dir))


def monthly_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate monthly AUC from quantile sketches and flag degradation."""
    return monitoring.compute_approx_monthly_auc(_read_scores(spark, data_dir))


def challenger_assignment(
    spark: SparkSession, data_dir: str, share: float = 0.10
) -> DataFrame:
    """Deterministically assign a share of loans to the challenger and the rest to the champion."""
    return monitoring.assign_arms(read_table(spark, data_dir, "loans"), share)


def champion_challenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the challenger with the champion and report whether to promote it."""
    return monitoring.compare_arms(_read_scores(spark, data_dir))


def _read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_log")


def _read_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.filter_labelled_scores(_read_scores(spark, data_dir))
