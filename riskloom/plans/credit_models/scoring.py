"""Score applications with saved models and explain each score with feature contributions."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    col,
    count,
    element_at,
    expr,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from riskloom.functions import credit
from riskloom.functions.numbers import array_sum, clip, sigmoid
from riskloom.operators.logistic import LogisticModel
from riskloom.operators.trees import BoostedTrees
from riskloom.plans.applicants.features import (
    LABEL,
    MODEL_FEATURES,
    Preprocessor,
    read_applications,
    validate,
)
from riskloom.plans.credit_models import boosting
from riskloom.plans.credit_models.segmentation import SegmentationModel
from riskloom.plans.credit_models.tree_impacts import BoostedModel
from riskloom.session import run_concurrently
from riskloom.sources.sinks import join_path, write_table, write_tables
from riskloom.sources.state import load_state, save_state

LOGISTIC, BOOSTED = "logistic", "boosted"

# Clip probabilities by this margin so that they are never exactly 0 or 1.
PROBABILITY_EPSILON = 1e-15


@dataclass(frozen=True)
class Scorer:
    """A probability-of-default model and the preprocessor it was trained with."""

    preparation: Preprocessor
    model: LogisticModel | BoostedModel

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str, kind: str = LOGISTIC) -> Self:
        """Load the logistic or boosted model and its preprocessor from ``model_dir``."""
        if kind == LOGISTIC:
            model = load_state(spark, LogisticModel, model_dir, "logistic_model")
        elif kind == BOOSTED:
            model = BoostedModel.load(spark, model_dir)
        else:
            raise ValueError(f"a model is {LOGISTIC!r} or {BOOSTED!r}, not {kind!r}")
        return cls(
            load_state(spark, Preprocessor, model_dir, f"{kind}_preparation"), model
        )

    def score(self, applicants: DataFrame) -> DataFrame:
        """Add ``pd``, ``score``, ``risk_segment``, ``decision``, ``base_value`` and ``impacts``."""
        explanations = self.model.explain(self.preparation.apply(applicants))
        return with_credit_decision(
            explanations, sigmoid(col("base_value") + array_sum("impacts"))
        )


def with_credit_decision(df: DataFrame, probability: Column) -> DataFrame:
    """Add the clipped probability as ``pd``, plus ``score``, ``risk_segment`` and ``decision``."""
    return (
        df.withColumn("pd", probability)
        .withColumn("pd", clip("pd", PROBABILITY_EPSILON, 1 - PROBABILITY_EPSILON))
        .withColumn("score", credit.credit_score("pd"))
        .withColumn("risk_segment", credit.risk_segment("score"))
        .withColumn("decision", credit.decision("score"))
    )


def fit_logistic_model(prepared: DataFrame) -> LogisticModel:
    """Fit an unweighted logistic model so that probabilities match the observed default rate."""
    return LogisticModel.fit(
        prepared.filter(credit.is_labelled()), MODEL_FEATURES, LABEL, ridge=1.0
    )


def train_logistic_model(
    applicants: DataFrame, model_dir: str, with_segments: bool = False
) -> None:
    """Fit and save the preprocessor, the logistic model and, optionally, the segmentation model."""
    spark = applicants.sparkSession
    preprocessor = Preprocessor.fit(applicants)
    prepared = preprocessor.apply(applicants)
    tasks = [
        lambda: save_state(spark, preprocessor, model_dir, "logistic_preparation"),
        lambda: save_state(
            spark, fit_logistic_model(prepared), model_dir, "logistic_model"
        ),
    ]
    if with_segments:
        tasks.append(
            lambda: save_state(
                spark, SegmentationModel.fit(prepared), model_dir, "segmentation"
            )
        )
    run_concurrently(spark, tasks)


def top_features(top_n: int) -> Column:
    """Return a row's ``top_n`` features by absolute impact, breaking ties by feature order."""
    entries = ", ".join(
        f"struct(-abs(impacts[{i}]) AS size, {i} AS place, impacts[{i}] AS impact)"
        for i in range(len(MODEL_FEATURES))
    )
    names = lit(MODEL_FEATURES)
    return transform(
        F.slice(sort_array(expr(f"array({entries})")), 1, top_n),
        lambda entry: struct(
            names[entry.place].alias("feature"), entry.impact.alias("impact")
        ),
    )


def score_applications(
    spark: SparkSession,
    input_path: str,
    model_dir: str,
    output_dir: str,
    kind: str = LOGISTIC,
    reasons: int = 5,
) -> DataFrame:
    """Score valid applications with the saved models; quarantine invalid ones with their errors."""
    scorer = Scorer.load(spark, model_dir, kind)
    segmentation = load_state(spark, SegmentationModel, model_dir, "segmentation")
    applications = validate(read_applications(spark, input_path, keep_unreadable=True))
    scored = segmentation.assign(scorer.score(applications.filter("valid"))).select(
        *("applicant_id", "pd", "score", "risk_segment", "decision", "cluster"),
        top_features(reasons).alias("top_features"),
    )
    invalid_df = applications.filter(~col("valid")).drop("valid")
    return write_tables(output_dir, scored=scored, quarantine=invalid_df)["scored"]


def score_portfolio(
    spark: SparkSession, input_path: str, model_dir: str, output_dir: str
) -> DataFrame:
    """Score every applicant with the saved boosted model and its calibration.

    Writes ``portfolio_scores`` and ``risk_segments`` (counts and default rates per segment).
    """
    preprocessor = load_state(
        spark, Preprocessor, model_dir, boosting.BOOSTED_PREPARATION
    )
    calibration = load_state(
        spark, boosting.Calibration, model_dir, boosting.BOOSTED_CALIBRATION
    )
    trees = BoostedTrees.load(spark, join_path(model_dir, boosting.BOOSTED_TREES))
    df = boosting.with_features(
        preprocessor.apply(read_applications(spark, input_path))
    )
    df = with_credit_decision(
        boosting.with_log_odds(df, trees, "raw"), calibration.probability("raw")
    )
    score_cols = (
        sigmoid("raw").alias("raw_pd"),
        "pd",
        "score",
        "risk_segment",
        "decision",
    )
    df = df.select("applicant_id", *score_cols, LABEL)
    scored = write_table(df, output_dir, "portfolio_scores")
    outcome = when(credit.is_labelled(), col(LABEL))
    segments = scored.groupBy("risk_segment").agg(
        count("*").alias("applicants"),
        count(outcome).alias("labelled"),
        avg(outcome).alias("default_rate"),
        avg("pd").alias("mean_pd"),
    )
    write_table(segments, output_dir, "risk_segments")
    return scored.drop(LABEL)


def train_and_score_portfolio(
    spark: SparkSession,
    input_path: str,
    model_dir: str,
    output_dir: str,
    settings: boosting.TreeSettings = boosting.TreeSettings(),
) -> DataFrame:
    """Train and save the calibrated boosted model, then score every applicant with it."""
    boosting.train_calibrated_model(
        read_applications(spark, input_path), model_dir, settings
    )
    return score_portfolio(spark, input_path, model_dir, output_dir)


def explain(applicants: DataFrame, scorer: Scorer) -> DataFrame:
    """Return each feature's contribution to each applicant's log-odds of default."""
    abs_impacts = array(*(F.abs(col("impacts")[i]) for i in range(len(MODEL_FEATURES))))
    top_position = array_position(abs_impacts, array_max(abs_impacts)).cast("int")
    return scorer.score(applicants).select(
        *("applicant_id", "pd", "base_value", "impacts"),
        element_at(lit(MODEL_FEATURES), top_position).alias("top_feature"),
    )


def compute_feature_importance(explanations: DataFrame) -> DataFrame:
    """Rank features by their mean absolute contribution."""
    entries = [
        struct(
            avg(F.abs(col("impacts")[i])).alias("mean_abs_impact"),
            lit(name).alias("feature"),
        )
        for i, name in enumerate(MODEL_FEATURES)
    ]
    ranked = explanations.agg(
        sort_array(array(*entries), asc=False).alias("largest_first")
    )
    return ranked.select(posexplode("largest_first").alias("place", "entry")).select(
        (col("place") + 1).alias("feature_rank"),
        "entry.feature",
        "entry.mean_abs_impact",
    )
