"""Collection scoring: predict the probability that an overdue loan is current again next month."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, last, lit, log, log1p

from riskloom.functions.dates import period_to_month_index, to_period
from riskloom.functions.numbers import clip, logit
from riskloom.operators import ranking
from riskloom.operators.logistic import LogisticModel
from riskloom.operators.reshape import union_by_name
from riskloom.operators.running import add_running_totals
from riskloom.plans.policy import HOLDOUT_START_PERIOD
from riskloom.plans.recovery.worklists import get_latest_monthly_scores
from riskloom.session import materialize
from riskloom.sources.extracts import read_extract
from riskloom.sources.run_log import log_run
from riskloom.sources.schemas import LOAN_PAYMENTS, MONTHLY_BALANCES, SCORE_LOG
from riskloom.sources.sinks import write_sorted_partitions
from riskloom.sources.state import load_state, save_state

HISTORY_MONTHS = 6

# Model inputs are log-transformed because their effects saturate. The prior score can be null.
FEATURE_COLUMNS = "log_dpd", "log_worst_dpd", "log_payments", "prior_log_odds"


def build_cure_features(
    balances: DataFrame, payments: DataFrame, scores: DataFrame
) -> DataFrame:
    """Build features as of month end and the ``cured`` label for each overdue loan-month.

    Payments and scores are pre-aggregated by month, so each loan has one row per month
    regardless of its event volume.
    """
    positive_payments = payments.filter(col("amount") > 0)
    payments_by_month = positive_payments.groupBy(
        "loan_id", to_period("paid_on").alias("period")
    )
    loan_months = (
        union_by_name(
            balances.select("loan_id", "period", "dpd"),
            payments_by_month.count(),
            get_latest_monthly_scores(scores),
        )
        .repartition("loan_id")
        .groupBy("loan_id", "period", period_to_month_index("period").alias("month"))
        .agg(
            F.max("dpd").alias("dpd"),
            F.sum("count").alias("count"),
            F.max("pd").alias("pd"),
        )
    )
    loan_window = Window.partitionBy("loan_id").orderBy("month")
    lookback_window = loan_window.rangeBetween(1 - HISTORY_MONTHS, 0)
    return loan_months.select(
        *("loan_id", "period", "dpd"),
        F.max("dpd").over(lookback_window).alias("worst_dpd"),
        coalesce(F.sum("count").over(lookback_window), lit(0)).alias("payments"),
        last("pd", ignorenulls=True).over(loan_window).alias("prior_pd"),
        (F.max("dpd").over(loan_window.rangeBetween(1, 1)) <= 0)
        .cast("int")
        .alias("cured"),
    ).filter(col("dpd") > 0)


def train_cure_model(features: DataFrame, model_dir: str, first_held_out: int) -> None:
    """Fit the model on labelled rows from periods before ``first_held_out`` and save it."""
    training_set = features.filter(
        (col("period") < first_held_out) & col("cured").isNotNull()
    )
    model = LogisticModel.fit(
        _with_model_features(training_set), FEATURE_COLUMNS, "cured", ridge=1.0
    )
    save_state(features.sparkSession, model, model_dir, "cure_model")


def rank_for_collection(features: DataFrame, model_dir: str) -> DataFrame:
    """Add the saved model's ``cure_probability`` and its ascending rank per period, ``priority``."""
    model = load_state(features.sparkSession, LogisticModel, model_dir, "cure_model")
    scored = _with_model_features(features).withColumn(
        "cure_probability", model.probability()
    )
    order_by = "cure_probability", "loan_id"
    return add_running_totals(
        scored.drop(*FEATURE_COLUMNS), ["period"], order_by, {"priority": lit(1)}
    )


def score_collections(
    spark: SparkSession,
    balances_path: str,
    payments_path: str,
    scores_path: str,
    model_dir: str,
    first_held_out: int = HOLDOUT_START_PERIOD,
) -> DataFrame:
    """Train the cure model and write each period's overdue loans in priority order.

    The output table is ``ranked_loans``. Holdout AUC, Gini and KS are written to the run log.
    """
    inputs = {
        balances_path: MONTHLY_BALANCES,
        payments_path: LOAN_PAYMENTS,
        scores_path: SCORE_LOG,
    }
    features = materialize(
        build_cure_features(
            *(read_extract(spark, *source) for source in inputs.items())
        )
    )
    train_cure_model(features, model_dir, first_held_out)
    ranked = rank_for_collection(features, model_dir)
    ranked = write_sorted_partitions(
        ranked, model_dir, "ranked_loans", "period", "priority"
    )
    holdout = ranked.filter(
        (col("period") >= first_held_out) & col("cured").isNotNull()
    )
    holdout = holdout.withColumn("held_out", lit(True))
    metrics_row = ranking.discrimination(
        holdout, ["held_out"], "cure_probability", "cured"
    ).first()
    metrics = {
        name: metrics_row and metrics_row[name] for name in ("auc", "gini", "ks")
    }
    log_run(
        spark,
        model_dir,
        "collection_score",
        {"first_held_out": first_held_out},
        metrics,
    )
    return ranked


def _with_model_features(features: DataFrame) -> DataFrame:
    prior_log_odds = logit(clip("prior_pd", 0.001, 0.999))
    feature_exprs = log("dpd"), log("worst_dpd"), log1p("payments"), prior_log_odds
    return features.withColumns(dict(zip(FEATURE_COLUMNS, feature_exprs)))
