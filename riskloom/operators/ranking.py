"""Exact curves, metrics and cut-offs for how well scores rank bads above goods.

Everything is computed from counts per distinct score, which handles ties exactly and avoids a
global sort of the rows.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from riskloom.functions.numbers import (
    ColumnOrName,
    column,
    exact_product,
    nan_to_null,
    safe_divide,
)
from riskloom.operators.running import add_running_totals
from riskloom.session import materialize


def count_by_score(
    df: DataFrame, by: Sequence[str], score: ColumnOrName, label: ColumnOrName
) -> DataFrame:
    """Materialize the counts of rows (``n``) and ``bads`` (label 1) per score ``value``."""
    grouped = df.withColumn("value", nan_to_null(score)).groupBy(*by, "value")
    counts_df = grouped.agg(
        count("value").alias("n"), count_if(column(label) == 1).alias("bads")
    )
    return materialize(counts_df.filter(col("n") > 0))


def add_cumulative_counts(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add the bads (``tp``) and goods (``fp``) at or above each score, and the group totals."""
    return add_running_totals(
        counts_df.withColumn("goods", col("n") - col("bads")),
        by,
        order=[desc("value")],
        running={"tp": "bads", "fp": "goods"},
        overall={"all_bads": "bads", "all_goods": "goods"},
    )


def compute_curves(cumulative_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the full ROC, precision-recall and capture curves for groups with both labels."""
    predicted_positives = col("tp") + col("fp")
    return cumulative_df.filter(_has_both_labels()).select(
        *by,
        col("value").alias("threshold"),
        "tp",
        "fp",
        safe_divide("tp", "all_bads").alias("tpr"),
        safe_divide("fp", "all_goods").alias("fpr"),
        safe_divide("tp", predicted_positives).alias("precision"),
        safe_divide(predicted_positives, col("all_bads") + col("all_goods")).alias(
            "population_share"
        ),
    )


def compute_ranking_metrics(
    cumulative_df: DataFrame, by: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Compute AUC, Gini, KS and average precision per group; the first three need both labels."""
    tp = col("tp").cast("double")
    fp = col("fp").cast("double")
    total_pairs = F.max(tp) * F.max(fp)
    concordant_pairs = F.sum(col("goods") * (tp - col("bads") / 2))
    max_separation = F.max(F.abs(tp * col("all_goods") - fp * col("all_bads")))
    return cumulative_df.groupBy(*by).agg(
        F.sum("n").alias("n"),
        F.sum("bads").alias("bads"),
        safe_divide(concordant_pairs, total_pairs).alias("auc"),
        safe_divide(2 * concordant_pairs - total_pairs, total_pairs).alias("gini"),
        safe_divide(max_separation, total_pairs).alias("ks"),
        safe_divide(F.sum(col("bads") * tp / (tp + fp)), F.max(tp)).alias(
            "average_precision"
        ),
        *(agg.alias(name) for name, agg in extra_aggs.items()),
    )


def discrimination(
    df: DataFrame, by: Sequence[str], score: ColumnOrName, label: ColumnOrName
) -> DataFrame:
    """Return the metrics of ``compute_ranking_metrics`` directly from scored rows."""
    return compute_ranking_metrics(
        add_cumulative_counts(count_by_score(df, by, score, label), by), by
    )


def find_best_cutoffs(
    cumulative_df: DataFrame,
    by: Sequence[str],
    false_negative_cost: Decimal = Decimal(1),
    false_positive_cost: Decimal = Decimal("0.15"),
) -> DataFrame:
    """Find the minimum-cost and maximum Youden index cut-offs for each group with both labels.

    Rows at or above the threshold are rejected; a null threshold rejects none. Candidates are
    compared in exact arithmetic, and ties go to the cut-off with the fewest rejections.
    """
    tp, fp, fn, tn = map(col, ("tp", "fp", "fn", "tn"))
    gains = {
        "cost": tp * false_negative_cost - fp * false_positive_cost,
        "youden": exact_product(tp, "all_goods") - exact_product(fp, "all_bads"),
    }

    def select_cutoff(criterion: str) -> Column:
        gain = gains[criterion]
        best = max_by(struct("value", tp, fp), when(gain > 0, struct(gain, "value")))
        return struct(
            lit(criterion).alias("criterion"),
            best["value"].alias("threshold"),
            *(coalesce(best[name], lit(0)).alias(name) for name in ("tp", "fp")),
        )

    total = tp + fp + fn + tn
    return (
        cumulative_df.filter(_has_both_labels())
        .groupBy(*by, "all_bads", "all_goods")
        .agg(array(*map(select_cutoff, gains)).alias("choices"))
        .select("*", inline("choices"))
        .withColumns({"fn": col("all_bads") - tp, "tn": col("all_goods") - fp})
        .select(
            *by,
            *("criterion", "threshold", tp, fp, fn, tn),
            safe_divide(tp, tp + fn).alias("sensitivity"),
            safe_divide(tn, tn + fp).alias("specificity"),
            safe_divide(tp, tp + fp).alias("precision"),
            safe_divide(tn + fn, total).alias("approval_rate"),
            safe_divide(
                fn * false_negative_cost + fp * false_positive_cost, total
            ).alias("cost"),
        )
    )


def _has_both_labels() -> Column:
    return (col("all_bads") > 0) & (col("all_goods") > 0)
