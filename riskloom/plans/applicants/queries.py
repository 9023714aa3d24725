"""Entry points that run the application reports and jobs on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions import credit
from riskloom.plans.applicants import binning, features, jobs, oversampling, profile
from riskloom.session import make_run_path
from riskloom.sources.tables import read_table, table_path


def applicant_preparation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute, cap and derive the 13 model features; save them with the fitted medians and caps."""
    output_path = output_dir or make_run_path(spark, "preparation")
    return jobs.prepare_applications(
        spark, table_path(data_dir, "applicants"), output_path
    )


def applicant_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each application and write valid and invalid records to separate tables."""
    output_path = output_dir or make_run_path(spark, "validation")
    return jobs.validate_and_route_requests(
        _read_applicants(spark, data_dir), output_path
    )


def woe_encoding(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode the ten features as weight of evidence; save the bins and the encoded table."""
    return jobs.encode_applications(
        _read_applicants(spark, data_dir), output_dir or make_run_path(spark, "woe")
    )


def stratified_split_folds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write train and test tables from a reproducible 70/30 stratified split with five folds."""
    return jobs.split_applications(
        _read_applicants(spark, data_dir), output_dir or make_run_path(spark, "split")
    )


def applicant_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values, distinct counts, summary statistics and duplicates in the raw data."""
    return profile.audit_data_quality(_read_applicants(spark, data_dir))


def applicant_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class counts and balanced class weights for the labelled applicants."""
    return profile.compute_class_balance(_read_applicants(spark, data_dir))


def applicant_summary_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute descriptive statistics for each model feature by label."""
    return profile.summarize_by_label(_read_prepared_applicants(spark, data_dir))


def applicant_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of each preprocessed feature by label, with 30 equal-width bins."""
    return profile.compute_histograms(_read_prepared_applicants(spark, data_dir))


def applicant_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations between the 13 model features."""
    return profile.compute_feature_correlations(
        _read_prepared_applicants(spark, data_dir)
    )


def variance_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's variance inflation factor to detect multicollinearity."""
    return profile.compute_vif(_read_prepared_applicants(spark, data_dir))


def percentile_caps_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate medians and 99th-percentile caps for the raw features."""
    return profile.compute_approx_caps(_read_applicants(spark, data_dir))


def feature_stability_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's monthly stability index against the development period."""
    return profile.compute_monthly_psi(_read_applicants(spark, data_dir))


def woe_bins(
    spark: SparkSession,
    data_dir: str,
    goods_over_bads: bool = False,
    guard: float = 1e-6,
) -> DataFrame:
    """Compute weight of evidence, information value and default rate per feature and decile bin."""
    prepared = _read_prepared_applicants(spark, data_dir)
    return binning.woe_bins(prepared, guard=guard, goods_over_bads=goods_over_bads)


def iv_ranking(
    spark: SparkSession, data_dir: str, five_levels: bool = False
) -> DataFrame:
    """Rank features by information value, label their strength and shortlist up to four."""
    strengths = credit.IV_STRENGTHS_FIVE_LEVELS if five_levels else credit.IV_STRENGTHS
    return binning.rank_by_information_value(
        woe_bins(spark, data_dir), strengths=strengths
    )


def supervised_binning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit up to ten bins per feature, using the splits that best separate goods from bads."""
    return binning.fit_supervised_bins(_read_prepared_applicants(spark, data_dir))


def minority_oversampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate enough synthetic defaulters with SMOTE to balance the classes."""
    return oversampling.oversample_defaults(_read_prepared_applicants(spark, data_dir))


def _read_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "applicants")


def _read_prepared_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.prepared(_read_applicants(spark, data_dir))
