"""Naive and moving-average baseline forecasts, error metrics and prediction intervals."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    explode,
    inline,
    lit,
    percentile,
    posexplode,
    sequence,
    sqrt,
    struct,
    var_pop,
    when,
)

from riskloom.functions.numbers import sum_columns, clip, case_when, safe_divide
from riskloom.plans.meters.lines import POWER
from riskloom.plans.meters.series import (
    DAY,
    FLAT,
    TEST,
    VALIDATION,
    WEEK,
    windows,
    with_split,
)

NAIVE, MOVING_AVERAGE = "naive", "ma_24h"
Z_CRITICAL = 1.96


def compute_baseline_forecasts(
    split_series: DataFrame, split_name: str, length: int = WEEK, horizon: int = DAY
) -> DataFrame:
    """Return ``targets`` and the last-value and 24-hour mean forecasts per window of a split."""
    last_day_indices = range(max(length - DAY, 0), length)
    return windows(
        split_series.filter(col("split") == split_name), length, horizon
    ).select(
        *("meter_id", "origin", "targets"),
        col("inputs")[length - 1].alias(NAIVE),
        (
            sum_columns(col("inputs")[index] for index in last_day_indices)
            / len(last_day_indices)
        ).alias(MOVING_AVERAGE),
    )


def explode_steps(forecast_windows: DataFrame) -> DataFrame:
    """Explode ``targets`` into one row per 1-based forecast ``step`` with its ``actual`` value."""
    steps = forecast_windows.select("*", posexplode("targets").alias("step", "actual"))
    return steps.withColumn("step", col("step") + 1)


def compute_errors_by_step(
    forecast_windows: DataFrame,
    group_cols: Sequence[str],
    forecasts: Mapping[str, Column],
) -> DataFrame:
    """Compute MAE, RMSE, MAPE and R-squared per ``model`` and ``step``; step 0 pools all steps.

    ``forecasts`` maps each model to its forecast expression over the rows of ``explode_steps``.
    MAPE excludes zero targets, and R-squared is null for constant targets.
    """
    actual = col("actual")
    points = col("points")
    error_sums = {}
    is_nonzero = F.abs(actual) > FLAT
    for model, forecast in forecasts.items():
        error = F.abs(actual - forecast)
        error_sums[model] = struct(
            lit(model).alias("model"),
            F.sum(error).alias("absolute"),
            F.sum(error * error).alias("squared"),
            F.sum(when(is_nonzero, safe_divide(error, F.abs(actual)))).alias(
                "relative"
            ),
        )
    step_stats = (
        explode_steps(forecast_windows)
        .groupBy(*group_cols, "step")
        .agg(
            F.count("*").alias("points"),
            count_if(is_nonzero).alias("counted"),
            F.min(actual).alias("least"),
            F.max(actual).alias("most"),
            avg(actual).alias("mean"),
            var_pop(actual).alias("variance"),
            array(*error_sums.values()).alias("sums"),
        )
    )
    # Every step has the same number of points, so variances can be pooled without weights.
    variance = avg("variance") + var_pop("mean")
    has_variance = F.max("most") - F.min("least") > FLAT
    mse = F.sum("squared") / F.sum(points)
    return (
        step_stats.select("*", inline("sums"))
        .withColumn("step", explode(array("step", lit(0))))
        .groupBy(*group_cols, "model", "step")
        .agg(
            F.sum(points).alias("points"),
            (F.sum("absolute") / F.sum(points)).alias("mae"),
            sqrt(mse).alias("rmse"),
            (100 * safe_divide(F.sum("relative"), F.sum("counted"))).alias("mape"),
            when(has_variance, 1 - safe_divide(mse, variance)).alias("r2"),
        )
    )


def evaluate_baselines(series: DataFrame) -> DataFrame:
    """Compute error metrics for both baselines on each meter's test windows."""
    forecasts = {name: col(name) for name in (NAIVE, MOVING_AVERAGE)}
    return compute_errors_by_step(
        compute_baseline_forecasts(with_split(series), TEST), ["meter_id"], forecasts
    )


def diebold_mariano(series: DataFrame, horizon: int = DAY) -> DataFrame:
    """Test per meter whether the two baselines differ in squared error ``horizon`` hours ahead.

    Overlapping windows have correlated errors, so the variance includes the autocovariances of
    the loss differential up to lag ``horizon - 1``.
    """
    target = col("targets")[horizon - 1]
    naive_error = target - col(NAIVE)
    moving_avg_error = target - col(MOVING_AVERAGE)
    time_window = Window.partitionBy("meter_id").orderBy("origin")
    meter_window = time_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rolling_sum = F.sum("centred").over(time_window.rowsBetween(1 - horizon, 0))
    count, centred = F.count("*"), col("centred")
    variance = F.sum(centred * (2 * col("recent") - centred)) / count / count
    better_model = case_when(
        (col("dm_stat") > Z_CRITICAL, MOVING_AVERAGE),
        (col("dm_stat") < -Z_CRITICAL, NAIVE),
        otherwise="neither",
    )
    return (
        compute_baseline_forecasts(with_split(series), TEST, horizon=horizon)
        .withColumn(
            "diff", naive_error * naive_error - moving_avg_error * moving_avg_error
        )
        .withColumn("centred", col("diff") - avg("diff").over(meter_window))
        .withColumn("recent", rolling_sum)
        .groupBy("meter_id")
        .agg(
            count.alias("windows"),
            avg("diff").alias("mean_diff"),
            when(variance > FLAT**4, avg("diff") / sqrt(variance)).alias("dm_stat"),
        )
        .filter(col("windows") >= 2 * horizon)
        .withColumn("better", better_model)
    )


def forecast_with_intervals(
    series: DataFrame, band_ratio: float = 0.1, tail_prob: float = 0.05
) -> DataFrame:
    """Return the next day's moving-average forecast for meters with at least a week of data.

    Includes a fixed band of +/- ``band_ratio`` and an empirical prediction interval from the
    ``tail_prob`` and ``1 - tail_prob`` quantiles of the validation errors per meter and step.
    """
    split_series = with_split(series)
    last_day = split_series.filter(
        (col("length") >= WEEK) & (col("place") > col("length") - DAY)
    )
    forecasts = (
        last_day.groupBy("meter_id")
        .agg(clip(avg(POWER), low=0.0).alias("forecast"))
        .withColumn("step", explode(sequence(lit(1), lit(DAY))))
    )
    error_quantiles = (
        explode_steps(compute_baseline_forecasts(split_series, VALIDATION))
        .withColumn("error", col("actual") - col(MOVING_AVERAGE))
        .groupBy("meter_id", "step")
        .agg(percentile("error", [tail_prob, 1 - tail_prob]).alias("errors"))
    )
    forecast = col("forecast")
    return forecasts.join(error_quantiles, ["meter_id", "step"], "left").select(
        *("meter_id", "step", forecast),
        (forecast * (1 - band_ratio)).alias("band_low"),
        (forecast * (1 + band_ratio)).alias("band_high"),
        clip(forecast + col("errors")[0], low=0.0).alias("interval_low"),
        clip(forecast + col("errors")[1], low=0.0).alias("interval_high"),
    )
