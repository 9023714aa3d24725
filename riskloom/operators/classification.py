"""Evaluate probabilities against binary labels at fixed thresholds, in one pass per report."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    desc,
    inline,
    lit,
    posexplode,
    row_number,
    struct,
    when,
)

from riskloom.functions.numbers import sum_columns, safe_divide, divide_or_zero

SWEEP_PERCENTS = range(10, 95, 5)
FALLBACK_PERCENT = 50


def threshold_sweep(
    df: DataFrame, group_cols: Sequence[str], score_col: str, label_col: str
) -> DataFrame:
    """Compute accuracy, precision, recall and F1 at thresholds of 10%, 15%, ... 90%.

    ``is_best`` flags the highest F1. Ties go to the lowest threshold, or to 50% if every F1 is 0.
    """
    thresholds_met = sum_columns(
        (col(score_col) >= percent / 100).cast("int") for percent in SWEEP_PERCENTS
    )
    counts_df = df.groupBy(
        *group_cols, thresholds_met.alias("reached"), col(label_col).alias("label")
    ).count()
    candidates_df = counts_df.select(
        "*", posexplode(lit(list(SWEEP_PERCENTS))).alias("step", "threshold_pct")
    )
    tp, fp, fn, tn = _build_confusion_aggregates(
        col("reached") > col("step"), col("label") == 1, col("count")
    )
    metrics_df = candidates_df.groupBy(*group_cols, "threshold_pct").agg(
        safe_divide(tp + tn, F.sum("count")).alias("accuracy"),
        *(
            value.alias(name)
            for name, value in _compute_class_metrics(tp, fp, fn).items()
        ),
    )
    is_eligible = (col("f1") > 0) | (col("threshold_pct") == FALLBACK_PERCENT)
    rank_window = Window.partitionBy(*group_cols).orderBy(
        desc("f1"), is_eligible.desc(), "threshold_pct"
    )
    return metrics_df.withColumn("is_best", row_number().over(rank_window) == 1)


def compute_confusion_matrix(
    df: DataFrame,
    group_cols: Sequence[str],
    score_col: str,
    label_col: str,
    threshold: float = 0.5,
) -> DataFrame:
    """Return each group's confusion matrix, as counts and normalised by actual class."""
    tp, fp, fn, tn = map(col, ("tp", "fp", "fn", "tn"))
    cells = [
        struct(
            lit(actual).alias("actual"),
            lit(predicted).alias("predicted"),
            count.alias("n"),
            safe_divide(count, sum_columns(matrix_row)).alias("share_of_actual"),
        )
        for actual, matrix_row in enumerate([(tn, fp), (fn, tp)])
        for predicted, count in enumerate(matrix_row)
    ]
    return _aggregate_confusion_counts(
        df, group_cols, score_col, label_col, threshold
    ).select(*group_cols, inline(array(*cells)))


def class_report(
    df: DataFrame,
    group_cols: Sequence[str],
    score_col: str,
    label_col: str,
    threshold: float = 0.5,
    class_names: tuple[str, str] = ("good", "bad"),
) -> DataFrame:
    """Return per-class precision, recall and F1, with their macro and weighted averages."""
    tp, fp, fn, tn = map(col, ("tp", "fp", "fn", "tn"))
    neg_metrics = _compute_class_metrics(tn, fn, fp)
    pos_metrics = _compute_class_metrics(tp, fp, fn)

    def build_row(
        name: str,
        predicted_neg: Column,
        predicted_pos: Column,
        pos_weight: Column | float,
    ) -> Column:
        return struct(
            lit(name).alias("class_name"),
            (predicted_neg + predicted_pos).alias("support"),
            predicted_neg.alias(f"predicted_{class_names[0]}"),
            predicted_pos.alias(f"predicted_{class_names[1]}"),
            *(
                (neg_metrics[m] * (1 - pos_weight) + pos_metrics[m] * pos_weight).alias(
                    m
                )
                for m in pos_metrics
            ),
        )

    report_rows = array(
        build_row(class_names[0], tn, fp, pos_weight=0.0),
        build_row(class_names[1], fn, tp, pos_weight=1.0),
        build_row("macro", tn + fn, fp + tp, pos_weight=0.5),
        build_row(
            "weighted",
            tn + fn,
            fp + tp,
            pos_weight=safe_divide(fn + tp, tn + fp + fn + tp),
        ),
    )
    return _aggregate_confusion_counts(
        df, group_cols, score_col, label_col, threshold
    ).select(*group_cols, inline(report_rows))


def calibration(
    df: DataFrame,
    group_cols: Sequence[str],
    score_col: str,
    label_col: str,
    num_bands: int = 10,
) -> DataFrame:
    """Compute predicted and observed rates per equal-width probability band, with Brier scores."""
    band = 1 + sum_columns(
        (col(score_col) > edge / num_bands).cast("int") for edge in range(1, num_bands)
    )
    bands_df = df.groupBy(*group_cols, band.alias("band")).agg(
        F.count("*").alias("n"),
        avg(score_col).alias(f"mean_{score_col}"),
        avg(label_col).alias("observed_rate"),
        brier(col(score_col), col(label_col)).alias("band_brier"),
    )
    group_window = Window.partitionBy(*group_cols)
    total_squared_error = F.sum(col("n") * col("band_brier")).over(group_window)
    return bands_df.withColumn(
        "model_brier", total_squared_error / F.sum("n").over(group_window)
    )


def brier(score: Column, label: Column) -> Column:
    """Return an aggregate for the Brier score, the mean squared error of the probabilities."""
    return avg((score - label) * (score - label))


def _aggregate_confusion_counts(
    df: DataFrame,
    group_cols: Sequence[str],
    score_col: str,
    label_col: str,
    threshold: float,
) -> DataFrame:
    aggregates = _build_confusion_aggregates(
        col(score_col) >= threshold, col(label_col) == 1, lit(1)
    )
    return (
        df.groupBy(*group_cols)
        .agg(*aggregates)
        .toDF(*group_cols, "tp", "fp", "fn", "tn")
    )


def _build_confusion_aggregates(
    predicted: Column, actual: Column, weight: Column
) -> list[Column]:
    conditions = (
        predicted & actual,
        predicted & ~actual,
        ~predicted & actual,
        ~predicted & ~actual,
    )
    return [F.sum(when(condition, weight).otherwise(0)) for condition in conditions]


def _compute_class_metrics(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    return {
        "precision": divide_or_zero(tp, tp + fp),
        "recall": divide_or_zero(tp, tp + fn),
        "f1": divide_or_zero(2 * tp, 2 * tp + fp + fn),
    }
