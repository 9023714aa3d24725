"""Fit and validate a logistic model on bureau data, and summarise it for committee review."""

import math
from functools import partial
from statistics import fmean, pstdev

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit, log1p

from riskloom.functions.credit import is_labelled, scorecard_points
from riskloom.functions.numbers import clip, finite_or_null, safe_divide
from riskloom.operators import ranking
from riskloom.operators.logistic import LogisticModel, SingleClassError
from riskloom.operators.reshape import union_by_name
from riskloom.operators.sampling import stratified_split
from riskloom.operators.stability import BaselineDistribution
from riskloom.plans.applicants.features import LABEL
from riskloom.plans.policy import SEED
from riskloom.session import run_concurrently, materialize, create_local_df
from riskloom.sources.sinks import export_csv, write_table

STUDY_FEATURES = [
    "bureau_score",
    "worst_dpd",
    "inquiries",
    "age",
    "products",
    "log_income",
    "log_months",
    "dti",
    "dti_clip",
]
FOLDS = range(1, 6)
Z_95 = 1.96


def build_study_dataset(applicants: DataFrame) -> DataFrame:
    """Return labelled applicants with a positive income and no missing study features."""
    income = finite_or_null("monthly_income")
    dti = clip(safe_divide(finite_or_null("total_debt"), 12 * income), 0.0, 5.0)
    derived_cols = {
        "log_income": log1p(income),
        "log_months": log1p("months_on_book"),
        "dti": dti,
        "dti_clip": clip(dti, high=3.0),
    }
    eligible = applicants.filter(is_labelled() & (income > 0)).withColumns(derived_cols)
    return eligible.select("applicant_id", LABEL, *STUDY_FEATURES).dropna()


def fit_study_model(rows: DataFrame, precise: bool = True) -> LogisticModel:
    """Fit a ridge-penalised logistic model with balanced class weights."""
    solver_options = (
        {"tolerance": 1e-6, "polish": True} if precise else {"tolerance": 1e-3}
    )
    return LogisticModel.fit(
        rows, STUDY_FEATURES, LABEL, balanced=True, ridge=1.0, **solver_options
    )


def compute_odds_ratios(
    applicants: DataFrame, standard_error: float = 0.05
) -> DataFrame:
    """Compute each feature's odds ratio of default for an increase of one standard deviation.

    The 95% confidence interval assumes ``standard_error``. Returns no rows if a class is missing.
    """
    try:
        coefficients = fit_study_model(build_study_dataset(applicants)).coefficients
    except SingleClassError:
        coefficients = []
    margin = Z_95 * standard_error
    rows = [
        (name, coef, math.exp(coef), math.exp(coef - margin), math.exp(coef + margin))
        for name, coef in zip(STUDY_FEATURES, coefficients)
    ]
    schema = "feature string, coefficient double, odds_ratio double, odds_low double, odds_high double"
    return create_local_df(applicants.sparkSession, rows, schema)


def run_study(applicants: DataFrame, output_dir: str, seed: int = SEED) -> DataFrame:
    """Split the data, fit on the training set, and score all rows.

    Writes ``score_stability``, a per-bin comparison of the test and train score distributions, and
    ``model_summary``, with discrimination metrics, the minimum-cost cut-off and stability metrics.
    """
    spark = applicants.sparkSession
    split_df = materialize(
        stratified_split(build_study_dataset(applicants), LABEL, "applicant_id", seed)
    )
    train = split_df.filter(col("split") == "train")
    model, fold_aucs = run_concurrently(
        spark, [partial(fit_study_model, train), partial(cross_validate, train)]
    )
    scored = materialize(
        split_df.select("applicant_id", LABEL, "split", model.probability().alias("pd"))
    )
    test_metrics, psi = run_concurrently(
        spark,
        [
            partial(_compute_test_metrics, scored),
            partial(_write_stability, scored, output_dir),
        ],
    )
    summary = [
        *test_metrics,
        ("stability", "psi_train_test", psi),
        ("stability", "cv_auc_mean", fmean(fold_aucs) if fold_aucs else None),
        ("stability", "cv_auc_std", pstdev(fold_aucs) if fold_aucs else None),
    ]
    summary_df = create_local_df(
        spark, summary, "section string, metric string, value double"
    )
    export_csv(summary_df.coalesce(1), output_dir, "model_summary")
    return scored.withColumn("score", scorecard_points("pd"))


def cross_validate(train: DataFrame) -> list[float]:
    """Return the validation AUC of each fold, skipping folds where it is undefined."""

    def score_fold(fold: int) -> DataFrame:
        try:
            pd = fit_study_model(
                train.filter(col("fold") != fold), precise=False
            ).probability()
        except SingleClassError:
            pd = lit(None)
        return train.filter(col("fold") == fold).select("fold", LABEL, pd.alias("pd"))

    scored = union_by_name(
        *run_concurrently(
            train.sparkSession, [partial(score_fold, fold) for fold in FOLDS]
        )
    )
    fold_metrics = ranking.discrimination(scored, ["fold"], "pd", LABEL).collect()
    return [row.auc for row in sorted(fold_metrics) if row.auc is not None]


def _compute_test_metrics(scored: DataFrame) -> list[tuple[str, str, float | None]]:
    group_cols = ["split"]
    cumulative_counts = ranking.add_cumulative_counts(
        ranking.count_by_score(scored, group_cols, "pd", LABEL), group_cols
    )
    cutoffs = ranking.find_best_cutoffs(cumulative_counts, group_cols).filter(
        col("criterion") == "cost"
    )
    metric_rows = (
        ranking.compute_ranking_metrics(cumulative_counts, group_cols)
        .join(cutoffs, group_cols, "left")
        .collect()
    )
    metrics_by_split = {row.split: row.asDict() for row in metric_rows}
    train_metrics = metrics_by_split["train"]
    test_metrics = metrics_by_split.get("test", {})
    auc_gap = (
        None
        if test_metrics.get("auc") is None
        else train_metrics["auc"] - test_metrics["auc"]
    )
    cutoff_metric_names = (
        "threshold",
        "sensitivity",
        "specificity",
        "precision",
        "approval_rate",
    )
    return [
        *(
            ("discrimination", f"test_{name}", test_metrics.get(name))
            for name in ("auc", "gini", "ks")
        ),
        *(
            ("classification", name, test_metrics.get(name))
            for name in cutoff_metric_names
        ),
        ("stability", "train_test_auc_gap", auc_gap),
    ]


def _write_stability(scored: DataFrame, output_dir: str) -> float | None:
    scores = scored.withColumn("measure", lit("pd"))
    train, test = (scores.filter(col("split") == name) for name in ("train", "test"))
    stability_df = BaselineDistribution.fit(
        train, ["measure"], "pd", bounded=True
    ).compare(test, [], "pd")
    bins = write_table(
        stability_df.select(inline("bins"), "psi"), output_dir, "score_stability"
    )
    return bins.agg(F.max("psi")).first()[0]
