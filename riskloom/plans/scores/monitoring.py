"""Drift monitoring, performance monitoring and champion/challenger testing for live models."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    inline,
    isnull,
    lit,
    percentile_approx,
    sqrt,
    trunc,
    when,
)

from riskloom.functions.credit import STABILITY_LEVELS
from riskloom.functions.dates import utc_start_of_day, format_year_month, utc_date
from riskloom.functions.numbers import band, draw, null_to_false, safe_divide
from riskloom.operators import ranking
from riskloom.operators.dedup import first_per_key
from riskloom.operators.stability import BaselineDistribution
from riskloom.plans.policy import SCORE_DEVELOPMENT_END, SEED
from riskloom.plans.scores.validation import MODEL_KEY, usable, filter_labelled_scores
from riskloom.session import materialize

CHAMPION, CHALLENGER = "champion", "challenger"
CHALLENGER_SHARES = (0.05, 0.20)
Z_CRITICAL = 1.96

# Each label's scores are summarised by this many quantiles, with rank error up to 1 / SKETCH_ACCURACY.
SKETCH_POINTS, SKETCH_ACCURACY = 500, 10_000


def build_development_baseline(
    scores: DataFrame, development_end: date
) -> BaselineDistribution:
    """Fit each model's baseline PD distribution on its development sample."""
    development_scores = usable(scores).filter(
        col("scored_at") < utc_start_of_day(development_end)
    )
    return BaselineDistribution.fit(development_scores, MODEL_KEY, "pd")


def filter_live_scores(scores: DataFrame, development_end: date) -> DataFrame:
    """Return valid scores from ``development_end`` onwards, with their UTC date as ``scored_on``."""
    live_scores = usable(scores).filter(
        col("scored_at") >= utc_start_of_day(development_end)
    )
    return live_scores.withColumn("scored_on", utc_date("scored_at"))


def compute_monthly_psi(
    scores: DataFrame,
    development_end: date = SCORE_DEVELOPMENT_END,
    alert_threshold: float = 0.15,
) -> DataFrame:
    """Compute the monthly population stability index (PSI) against the development sample, by bin."""
    live_scores = filter_live_scores(scores, development_end).withColumn(
        "month", trunc("scored_on", "month")
    )
    monthly_psi = build_development_baseline(scores, development_end).compare(
        live_scores, ["month"], "pd"
    )
    return monthly_psi.select(
        "model",
        format_year_month("month").alias("scored_month"),
        inline("bins"),
        "psi",
        band("psi", STABILITY_LEVELS).alias("level"),
        (col("psi") > alert_threshold).alias("alert"),
    )


def compute_quarterly_performance(
    scores: DataFrame,
    development_end: date = SCORE_DEVELOPMENT_END,
    max_drop: float = 0.05,
) -> DataFrame:
    """Compute exact quarterly Gini and KS and compare them with their development values."""
    labelled_scores = filter_labelled_scores(scores).withColumn(
        "quarter_start", _truncate_score_date("quarter", development_end)
    )
    metrics = ranking.discrimination(
        labelled_scores, ["model", "quarter_start"], "pd", "defaulted"
    )
    alert_conditions = [
        col(f"dev_{name}") - col(name) > max_drop for name in ("gini", "ks")
    ]
    return _with_development_metrics(metrics, "quarter_start", "gini", "ks").withColumn(
        "alert", null_to_false(alert_conditions[0] | alert_conditions[1])
    )


def compute_approx_monthly_auc(
    scores: DataFrame,
    development_end: date = SCORE_DEVELOPMENT_END,
    max_drop: float = 0.03,
) -> DataFrame:
    """Approximate monthly and development AUC in one pass that shuffles only quantile sketches.

    Each label's scores are replaced by evenly spaced quantiles. The rank error of each distribution
    is at most ``0.5 / SKETCH_POINTS + 1 / SKETCH_ACCURACY``, which bounds the AUC error at 0.0022
    regardless of how tightly the scores are clustered.
    """
    group_cols = ["model", "month"]
    midpoints_sql = ", ".join(
        f"{(i + 0.5) / SKETCH_POINTS}D" for i in range(SKETCH_POINTS)
    )
    sketch = percentile_approx("pd", expr(f"array({midpoints_sql})"), SKETCH_ACCURACY)
    sketches = (
        filter_labelled_scores(scores)
        .groupBy(
            "model",
            _truncate_score_date("month", development_end).alias("month"),
            "defaulted",
        )
        .agg(count("*").alias("size"), sketch.alias("points"))
    )
    # Each quantile is weighted by its label's row count, so totals are SKETCH_POINTS times the true counts.
    counts = (
        sketches.withColumn("value", explode("points"))
        .groupBy(*group_cols, "value")
        .agg(
            F.sum("size").alias("n"),
            F.sum(col("size") * col("defaulted")).alias("bads"),
        )
    )
    metrics = ranking.compute_ranking_metrics(
        ranking.add_cumulative_counts(materialize(counts), group_cols), group_cols
    ).withColumns({name: expr(f"{name} div {SKETCH_POINTS}") for name in ("n", "bads")})
    return (
        _with_development_metrics(metrics, "month", "auc")
        .filter(col("auc").isNotNull())
        .withColumn("month", format_year_month("month"))
        .withColumnRenamed("month", "scored_month")
        .withColumn("alert", null_to_false(col("dev_auc") - col("auc") > max_drop))
    )


def assign_arms(
    loans: DataFrame, challenger_share: float = 0.10, seed: int = SEED
) -> DataFrame:
    """Deterministically assign each loan to the champion or challenger arm.

    Increasing ``challenger_share`` only adds loans to the challenger.
    """
    min_share, max_share = CHALLENGER_SHARES
    if not min_share <= challenger_share <= max_share:
        raise ValueError(
            f"the challenger's share must lie from {min_share} to {max_share}"
        )
    is_challenger = draw("arm", seed, "loan_id") < challenger_share
    return loans.select(
        "loan_id", when(is_challenger, CHALLENGER).otherwise(CHAMPION).alias("arm")
    )


def compare_arms(
    scores: DataFrame,
    development_end: date = SCORE_DEVELOPMENT_END,
    approval_cutoff: float = 0.05,
) -> DataFrame:
    """Compare the champion and challenger in one row, using each loan's first live score per model.

    The challenger is promoted if it has a higher AUC and its approved loans have a significantly
    lower default rate under a two-proportion z-test.
    """
    experiment_scores = filter_live_scores(
        filter_labelled_scores(scores), development_end
    ).filter(col("loan_id").isNotNull() & col("model").isin(CHAMPION, CHALLENGER))
    first_scores = first_per_key(
        experiment_scores, ["loan_id", "model"], ["scored_at", "score_id"]
    )
    pd = col("value")
    is_approved = col("value") < approval_cutoff
    model_metrics = ranking.compute_ranking_metrics(
        ranking.add_cumulative_counts(
            ranking.count_by_score(first_scores, MODEL_KEY, "pd", "defaulted"),
            MODEL_KEY,
        ),
        MODEL_KEY,
        brier=F.sum(col("bads") * (1 - pd) ** 2 + col("goods") * pd**2) / F.sum("n"),
        approved=F.sum(when(is_approved, col("n"))),
        approved_bads=F.sum(when(is_approved, col("bads"))),
    )

    def build_arm_columns(model: str) -> list[Column]:
        def get_metric(name: str) -> Column:
            return F.max(when(col("model") == model, col(name)))

        return [
            coalesce(get_metric("n"), lit(0)).alias(f"{model}_n"),
            get_metric("auc").alias(f"{model}_auc"),
            get_metric("brier").alias(f"{model}_brier"),
            coalesce(get_metric("approved"), lit(0)).alias(f"{model}_approved"),
            safe_divide(get_metric("approved_bads"), get_metric("approved")).alias(
                f"{model}_bad_rate"
            ),
        ]

    pooled_bad_rate = safe_divide(F.sum("approved_bads"), F.sum("approved"))
    comparison = model_metrics.agg(
        *build_arm_columns(CHAMPION),
        *build_arm_columns(CHALLENGER),
        (pooled_bad_rate * (1 - pooled_bad_rate)).alias("variance"),
    )
    inverse_count_sum = safe_divide(lit(1), "champion_approved") + safe_divide(
        lit(1), "challenger_approved"
    )
    bad_rate_diff = col("champion_bad_rate") - col("challenger_bad_rate")
    has_higher_auc = col("challenger_auc") > col("champion_auc")
    return (
        comparison.withColumn(
            "z", safe_divide(bad_rate_diff, sqrt(col("variance") * inverse_count_sum))
        )
        .withColumn("promote", null_to_false((col("z") > Z_CRITICAL) & has_higher_auc))
        .drop("variance")
    )


def _truncate_score_date(unit: str, development_end: date) -> Column:
    """Truncate the score date to its month or quarter; return null for the development sample."""
    is_live = col("scored_at") >= utc_start_of_day(development_end)
    return when(is_live, trunc(utc_date("scored_at"), unit))


def _with_development_metrics(
    metrics: DataFrame, period_col: str, *metric_cols: str
) -> DataFrame:
    model_window = Window.partitionBy("model")
    development_cols = [
        F.max(when(isnull(period_col), col(name)))
        .over(model_window)
        .alias(f"dev_{name}")
        for name in metric_cols
    ]
    comparison = metrics.select(
        "model", period_col, "n", "bads", *metric_cols, *development_cols
    )
    return comparison.filter(col(period_col).isNotNull())
