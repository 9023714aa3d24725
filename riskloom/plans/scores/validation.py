"""Discrimination metrics, decile tables and risk segment summaries for each model."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    format_string,
    greatest,
    lit,
    row_number,
    when,
)

from riskloom.functions import credit
from riskloom.functions.numbers import exact_product, safe_divide, fraction_to_count
from riskloom.operators import ranking
from riskloom.operators.quantiles import Distribution, distinct_edges, count_edges_below
from riskloom.operators.running import add_running_totals
from riskloom.operators.skew import broadcast_if_small

MODEL_KEY = ["model"]


def usable(scores: DataFrame) -> DataFrame:
    """Return the scores whose ``pd`` is a valid probability."""
    return scores.filter(credit.is_probability("pd"))


def filter_labelled_scores(scores: DataFrame) -> DataFrame:
    """Return the scores with a valid probability and a known outcome."""
    return usable(scores).filter(credit.is_labelled())


def compute_cumulative_counts(scores: DataFrame) -> DataFrame:
    """Count each model's bads and goods at or above every distinct probability."""
    counts = ranking.count_by_score(
        filter_labelled_scores(scores), MODEL_KEY, "pd", "defaulted"
    )
    return ranking.add_cumulative_counts(counts, MODEL_KEY)


def discrimination(scores: DataFrame, capture_share: float = 0.3) -> DataFrame:
    """Compute AUC, Gini, KS, average precision and capture rate per model.

    The capture rate is the fraction of all bads found in the riskiest ``capture_share`` of rows.
    The cutoff usually falls within a group of tied probabilities. Only that group is ranked row by
    row, with ``score_id`` as the tiebreaker.
    """
    top_n = fraction_to_count(col("all_bads") + col("all_goods"), capture_share)
    cumulative_count = col("tp") + col("fp")
    within_cutoff = cumulative_count <= top_n
    summary = ranking.compute_ranking_metrics(
        compute_cumulative_counts(scores),
        MODEL_KEY,
        captured=F.max(when(within_cutoff, col("tp")).otherwise(0)),
        room=F.max(top_n) - F.max(when(within_cutoff, cumulative_count).otherwise(0)),
        pd=F.max(when(~within_cutoff, col("value"))),
    )
    summary = broadcast_if_small(summary.filter(col("auc").isNotNull()))
    cutoff_ties = filter_labelled_scores(scores).join(
        summary.select("model", "pd", "room"), ["model", "pd"]
    )
    captured_in_ties = (
        add_running_totals(cutoff_ties, MODEL_KEY, ["score_id"], {"place": lit(1)})
        .filter(col("place") <= col("room"))
        .groupBy("model")
        .agg(F.sum("defaulted").alias("admitted"))
    )
    captured = col("captured") + coalesce("admitted", lit(0))
    return summary.join(captured_in_ties, "model", "left").select(
        *("model", "n", "bads", "auc", "gini", "ks", "average_precision"),
        safe_divide(captured, "bads").alias(f"capture_{round(100 * capture_share)}"),
        credit.ks_band("ks").alias("ks_band"),
        credit.gini_band("gini").alias("gini_band"),
    )


def compute_risk_deciles(scores: DataFrame) -> DataFrame:
    """Compute default rate, lift, cumulative gains and KS per PD decile, riskiest first.

    Tied probabilities fall in the same decile, so heavy ties produce fewer than ten deciles.
    """
    distribution = Distribution.of(
        filter_labelled_scores(scores), MODEL_KEY, "pd", 10, bads=F.sum("defaulted")
    )
    edges = broadcast_if_small(distribution.cuts().select("model", distinct_edges()))
    bins = (
        distribution.runs.join(edges, "model")
        .groupBy(
            "model",
            greatest(count_edges_below("value", "edges", 10), lit(1)).alias("bin"),
        )
        .agg(F.sum("n").alias("n"), F.sum("bads").alias("bads"))
    )
    model_window = Window.partitionBy("model")
    riskiest_first = model_window.orderBy(desc("bin"))
    goods = col("n") - col("bads")
    deciles = bins.select(
        "*",
        row_number().over(riskiest_first).alias("decile"),
        F.sum("bads").over(riskiest_first).alias("tp"),
        F.sum(goods).over(riskiest_first).alias("fp"),
        F.sum("bads").over(model_window).alias("all_bads"),
        F.sum(goods).over(model_window).alias("all_goods"),
    ).filter((col("all_bads") > 0) & (col("all_goods") > 0))
    ks_numerator = F.abs(
        exact_product("tp", "all_goods") - exact_product("fp", "all_bads")
    )
    overall_rate = safe_divide("all_bads", col("all_bads") + col("all_goods"))
    return deciles.select(
        *("model", "decile", "n", "bads"),
        safe_divide("bads", "n").alias("default_rate"),
        (safe_divide("bads", "n") / overall_rate).alias("lift"),
        safe_divide("tp", "all_bads").alias("cum_bads"),
        safe_divide("fp", "all_goods").alias("cum_goods"),
        safe_divide(ks_numerator, exact_product("all_bads", "all_goods")).alias("ks"),
        (
            row_number().over(model_window.orderBy(ks_numerator.desc(), "decile")) == 1
        ).alias("is_max"),
    )


def compute_points_deciles(scores: DataFrame) -> DataFrame:
    """Compute default rate and mean score per decile of unclipped points; D1 is the riskiest."""
    finite_scores = filter_labelled_scores(scores).filter(col("pd") < 1)
    aggregates = {"bads": F.sum("defaulted"), "points": F.sum("value")}
    distribution = Distribution.of(
        finite_scores, MODEL_KEY, credit.scorecard_points("pd"), 10, **aggregates
    )
    n = F.sum("n")
    return (
        distribution.runs.join(broadcast_if_small(distribution.cuts()), "model")
        .groupBy("model", (count_edges_below("value", "edges", 9) + 1).alias("decile"))
        .agg(
            n.alias("n"),
            (F.sum("bads") / n).alias("default_rate"),
            (F.sum("points") / n).alias("mean_score"),
        )
        .withColumn("decile", format_string("D%d", "decile"))
    )


def risk_segments(scores: DataFrame) -> DataFrame:
    """Compute decision counts, mean score and observed default rate per model and risk segment."""
    outcome = when(credit.is_labelled(), col("defaulted"))
    per_score = usable(scores).groupBy(
        "model", credit.credit_score("pd").alias("score")
    )
    counts = per_score.agg(
        count("*").alias("n"),
        count(outcome).alias("known"),
        F.sum(outcome).alias("bads"),
    )
    segments = explode(lit([name for _, name in credit.RISK_SEGMENTS]))
    in_segment = credit.risk_segment("score") == col("risk_segment")

    def sum_if(value: Column, condition: Column = in_segment) -> Column:
        return coalesce(F.sum(when(condition, value)), lit(0))

    n, n_labelled = col("n"), col("known")
    decisions = {
        "approved": credit.APPROVE,
        "reviewed": credit.REVIEW,
        "refused": credit.REFUSE,
    }
    return (
        counts.withColumn("risk_segment", segments)
        .groupBy("model", "risk_segment")
        .agg(
            sum_if(n).alias("n"),
            *(
                sum_if(n, in_segment & (credit.decision("score") == decision)).alias(
                    name
                )
                for name, decision in decisions.items()
            ),
            safe_divide(sum_if(n * col("score")), sum_if(n)).alias("mean_score"),
            sum_if(n_labelled).alias("known"),
            safe_divide(sum_if(col("bads")), sum_if(n_labelled)).alias("default_rate"),
        )
    )
