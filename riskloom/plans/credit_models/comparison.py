"""Compare the scorecard, two boosted models and their ensemble on the same holdout set."""

from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from riskloom.functions.credit import is_labelled
from riskloom.functions.numbers import sum_columns
from riskloom.operators import ranking
from riskloom.operators.reshape import union_by_name
from riskloom.operators.sampling import stratified_split
from riskloom.operators.trees import log_odds_by_group
from riskloom.plans.applicants.features import (
    FEATURES,
    LABEL,
    Preprocessor,
    read_applications,
)
from riskloom.plans.credit_models import boosting
from riskloom.plans.credit_models.boosting import FOLDS, Calibration, TreeSettings
from riskloom.plans.credit_models.scorecard import Scorecard
from riskloom.plans.policy import SEED
from riskloom.session import run_concurrently, materialize, create_local_df
from riskloom.sources.run_log import log_run
from riskloom.sources.sinks import write_table

LOGISTIC, ENSEMBLE = "logistic_woe", "ensemble"
CLASS_WEIGHTS_BY_MODEL = {
    "boosted_weighted": boosting.BAD_WEIGHT,
    "boosted_balanced": boosting.BALANCED,
}
METRIC_NAMES = "auc", "gini", "ks", "brier"


def compare_models(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    settings: TreeSettings = TreeSettings(),
    seed: int = SEED,
) -> DataFrame:
    """Compare the credit models by AUC, Gini, KS and Brier score on a 30% holdout set.

    Returns each labelled applicant's ``pd`` per model (out-of-fold for training rows), with the
    metrics for that model and split. Writes the test metrics to ``model_comparison`` and logs them.
    To avoid leakage, medians, bins, calibration and ensemble weights are fitted without test rows.
    """
    labelled = read_applications(spark, input_path).filter(is_labelled())
    labelled = labelled.select("applicant_id", LABEL, *FEATURES)
    split_df = materialize(
        stratified_split(labelled, LABEL, "applicant_id", seed, folds=len(FOLDS))
    )
    is_test = col("split") == "test"
    train = split_df.filter(~is_test)
    test = split_df.filter(is_test)
    preprocessor = Preprocessor.fit(train)
    scorecard_preds, boosted_preds = run_concurrently(
        spark,
        [
            partial(_fit_predict_scorecard, train, test, preprocessor),
            partial(
                _fit_predict_boosted,
                *map(preprocessor.apply, (train, test)),
                settings,
                seed,
            ),
        ],
    )
    base_models = [LOGISTIC, *CLASS_WEIGHTS_BY_MODEL]
    scored = materialize(scorecard_preds.join(boosted_preds, "applicant_id"))
    ensemble_pd = boosting.auc_weighted_mean(scored.filter(~is_test), base_models)
    scored = scored.withColumn(ENSEMBLE, ensemble_pd)
    scored = scored.unpivot(
        ["applicant_id", LABEL, "split"], [*base_models, ENSEMBLE], "model", "pd"
    )

    metrics_df = _compute_metrics(scored, ["model", "split"])
    test_metrics_df = write_table(
        metrics_df.filter(is_test).drop("split"), output_dir, "model_comparison"
    )
    metrics = {
        f"{row.model}_{name}": row[name]
        for row in test_metrics_df.collect()
        for name in METRIC_NAMES
    }
    run_params = asdict(settings) | {"seed": seed}
    log_run(spark, output_dir, "credit_model_comparison", run_params, metrics)
    return scored.join(broadcast(metrics_df), ["model", "split"]).select(
        "model", "applicant_id", LABEL, "split", "pd", *METRIC_NAMES
    )


def _fit_predict_scorecard(
    train: DataFrame, test: DataFrame, preparation: Preprocessor
) -> DataFrame:
    def fit_predict(fit_df: DataFrame, holdout_df: DataFrame) -> DataFrame:
        probability = Scorecard.fit(fit_df, preparation).probability().alias(LOGISTIC)
        return preparation.apply(holdout_df).select(
            "applicant_id", LABEL, "split", "fold", probability
        )

    fold = col("fold")
    cv_splits = [
        (train.filter(fold != fold_id), train.filter(fold == fold_id))
        for fold_id in FOLDS
    ]
    tasks = [partial(fit_predict, *split) for split in (*cv_splits, (train, test))]
    return union_by_name(*run_concurrently(train.sparkSession, tasks))


def _fit_predict_boosted(
    train: DataFrame, test: DataFrame, settings: TreeSettings, seed: int
) -> DataFrame:
    """Return calibrated probabilities: out-of-fold for train rows, fold-averaged for test rows."""
    training_df = boosting.training_rows(train, seed)
    candidates = {
        name: (settings, weighting)
        for name, weighting in CLASS_WEIGHTS_BY_MODEL.items()
    }
    models = boosting.fold_models(training_df, candidates, seed)
    oof_preds = boosting.out_of_fold(training_df, models)
    tasks = [
        partial(Calibration.fit, oof_preds, name) for name in CLASS_WEIGHTS_BY_MODEL
    ]

    log_odds = log_odds_by_group(
        {0: list(models.values())}, lit(0), boosting.tree_inputs()
    )
    test_preds = test.select("applicant_id", log_odds.alias("log_odds"))
    log_odds_by_model = {key: col("log_odds")[i] for i, key in enumerate(models)}
    for name, calibration in zip(
        CLASS_WEIGHTS_BY_MODEL, run_concurrently(train.sparkSession, tasks)
    ):
        fold_probs = (
            calibration.probability(log_odds_by_model[name, fold]) for fold in FOLDS
        )
        test_preds = test_preds.withColumn(name, sum_columns(fold_probs) / len(FOLDS))
        oof_preds = oof_preds.withColumn(name, calibration.probability(name))
    return union_by_name(
        *(
            df.select("applicant_id", *CLASS_WEIGHTS_BY_MODEL)
            for df in (oof_preds, test_preds)
        )
    )


def _compute_metrics(scored: DataFrame, group_cols: list[str]) -> DataFrame:
    """Compute metrics per model and split, collected into a local eight-row DataFrame."""
    value = col("value")
    squared_error = F.sum(col("bads") * (1 - value) ** 2 + col("goods") * value**2)
    cumulative_counts = ranking.add_cumulative_counts(
        ranking.count_by_score(scored, group_cols, "pd", LABEL), group_cols
    )
    metrics_df = ranking.compute_ranking_metrics(
        cumulative_counts, group_cols, brier=squared_error / F.sum("n")
    )
    metrics_df = metrics_df.select(*group_cols, *METRIC_NAMES)
    return create_local_df(scored.sparkSession, metrics_df.collect(), metrics_df.schema)
