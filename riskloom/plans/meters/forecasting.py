"""Training and serving jobs for the load forecaster."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    collect_list,
    concat_ws,
    count,
    posexplode,
    sort_array,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from riskloom.functions.dates import SECONDS_PER_HOUR
from riskloom.functions.numbers import case_when
from riskloom.operators.reshape import union_by_name
from riskloom.operators.sampling import systematic_sample
from riskloom.plans.meters.baselines import (
    MOVING_AVERAGE,
    NAIVE,
    compute_errors_by_step,
)
from riskloom.plans.meters.cleaning import hourly_load
from riskloom.plans.meters.forecaster import Forecaster, backtest, build_training_chunks
from riskloom.plans.meters.lines import MEASURES, POWER, read_lines
from riskloom.plans.meters.series import (
    DAY,
    TEST,
    WEEK,
    calendar_features,
    with_row_numbers,
)
from riskloom.session import run_concurrently, materialize
from riskloom.sources.run_log import log_run
from riskloom.sources.sinks import write_table, write_tables
from riskloom.sources.state import load_state, save_state

# Forecast request limits: horizon and history length in hours, and valid power range in kW.
HORIZONS = range(1, 97)
SHORTEST_REQUEST, LONGEST_REQUEST = 168, 8760
VALID_POWER_RANGE = (0.0, 20.0)

# Names of the univariate (power only) and multivariate models, and of their saved artifacts.
RIDGE, MULTIVARIATE = "ridge", "multivariate"
MODEL_ARTIFACT_NAMES = {RIDGE: "forecaster", MULTIVARIATE: "multivariate_forecaster"}


def train_forecaster(
    spark: SparkSession,
    input_path: str,
    model_dir: str,
    window: int = WEEK,
    horizon: int = DAY,
    cleaned: bool = False,
) -> DataFrame:
    """Clean the raw readings, then fit, save and log the forecaster; return its test forecasts.

    If ``cleaned``, the input is the hourly table written by the cleaning job. Writes
    ``test_errors``: error metrics per step for the model and both baselines. Step 0 aggregates all
    steps, and ``best_on`` lists the metrics on which each model scores best.
    """
    hourly_df = _read_hourly_load(spark, input_path, cleaned)
    backtest_df = _train_and_test(
        hourly_df, {RIDGE: []}, model_dir, "forecast_training", window, horizon
    )
    return backtest_df.select(
        "*", posexplode("targets").alias("place", "actual")
    ).select(
        *("meter_id", "origin", (col("place") + 1).alias("step"), "actual"),
        col(RIDGE)[col("place")].alias("forecast"),
    )


def train_multivariate(
    spark: SparkSession,
    input_path: str,
    model_dir: str,
    measures: Sequence[str] = MEASURES,
    window: int = WEEK,
    horizon: int = DAY,
    cleaned: bool = False,
    examples: int = 3,
) -> DataFrame:
    """Fit multivariate and power-only forecasters; return both forecasts per test window.

    Writes ``test_errors`` as ``train_forecaster`` does, and ``example_windows``: an evenly spaced
    sample of each meter's test windows, for plotting.
    """
    if unknown := sorted(set(measures) - set(MEASURES)):
        raise ValueError(f"there are no measures {unknown}")
    measures_by_model = {
        MULTIVARIATE: [name for name in measures if name != POWER],
        RIDGE: [],
    }
    hourly_df = _read_hourly_load(spark, input_path, cleaned)
    backtest_df = _train_and_test(
        hourly_df,
        measures_by_model,
        model_dir,
        "multivariate_forecast",
        window,
        horizon,
    )
    backtest_df = backtest_df.select(
        "meter_id", "origin", "targets", MULTIVARIATE, RIDGE
    ).toDF("meter_id", "origin", "actual", "forecast", "forecast_power_only")
    sample_df = systematic_sample(backtest_df, ["meter_id"], ["origin"], examples)
    write_table(sample_df, model_dir, "example_windows")
    return backtest_df


def train_on_series(series_df: DataFrame, model_dir: str) -> None:
    """Fit and save a day-ahead forecaster on an hourly series that is already clean."""
    model = Forecaster.fit(
        materialize(build_training_chunks(series_df, WEEK, DAY)), WEEK, DAY
    )
    save_state(series_df.sparkSession, model, model_dir, MODEL_ARTIFACT_NAMES[RIDGE])


def build_forecast_requests(
    series_df: DataFrame, history_length: int = SHORTEST_REQUEST
) -> DataFrame:
    """Build one forecast request per meter from up to a year's worth of its latest values.

    Each has a validation ``status``, the forecast origin and the last ``history_length`` values.
    """
    rows_from_end = col("length") - col("place")
    history_entry = when(rows_from_end < history_length, struct("hour_start", POWER))
    status = case_when(
        (count("*") < history_length, "too_short"),
        (bool_and(col(POWER).between(*VALID_POWER_RANGE)), "ok"),
        otherwise="out_of_range",
    )
    return (
        with_row_numbers(series_df)
        .filter(rows_from_end < LONGEST_REQUEST)
        .groupBy("meter_id")
        .agg(
            count("*").cast("int").alias("n_values"),
            status.alias("status"),
            F.max("hour_start").alias("origin"),
            sort_array(collect_list(history_entry))[POWER].alias("history"),
        )
    )


def serve_forecasts(
    series_df: DataFrame, model_dir: str, output_dir: str, hours: int = DAY
) -> DataFrame:
    """Forecast every valid request with the saved model, and quarantine invalid requests."""
    if hours not in HORIZONS:
        raise ValueError(
            f"the horizon must be {HORIZONS[0]} to {HORIZONS[-1]} hours, not {hours}"
        )
    model = load_state(
        series_df.sparkSession, Forecaster, model_dir, MODEL_ARTIFACT_NAMES[RIDGE]
    )
    requests_df = materialize(
        build_forecast_requests(series_df, max(SHORTEST_REQUEST, model.window))
    )
    origins = (
        timestamp_seconds(unix_seconds("origin") + offset_hours * SECONDS_PER_HOUR)
        for offset_hours in range(0, hours, model.horizon)
    )
    calendars = array(
        *(value for origin in origins for value in calendar_features(origin).values())
    )
    is_valid = col("status") == "ok"
    forecasts_df = requests_df.filter(is_valid).withColumn(
        "forecast", model.forecast("history", calendars, hours)
    )
    written_tables = write_tables(
        output_dir,
        forecasts=forecasts_df.drop("history"),
        quarantine=requests_df.filter(~is_valid).drop("history"),
    )
    return union_by_name(*written_tables.values()).drop("origin")


def _read_hourly_load(spark: SparkSession, path: str, cleaned: bool) -> DataFrame:
    return (
        spark.read.parquet(str(path))
        if cleaned
        else hourly_load(read_lines(spark, path))
    )


def _train_and_test(
    hourly_df: DataFrame,
    measures_by_model: Mapping[str, Sequence[str]],
    model_dir: str,
    job_name: str,
    window: int,
    horizon: int,
) -> DataFrame:
    """Fit, save, backtest and log one forecaster per entry in ``measures_by_model``."""
    spark = hourly_df.sparkSession
    measures = sorted(set().union(*measures_by_model.values()))
    chunks_df = materialize(build_training_chunks(hourly_df, window, horizon, measures))
    fit_tasks = [
        partial(Forecaster.fit, chunks_df, window, horizon, cols)
        for cols in measures_by_model.values()
    ]
    models = dict(zip(measures_by_model, run_concurrently(spark, fit_tasks)))
    backtest_task = partial(
        materialize, backtest(chunks_df.filter(col("split") == TEST), **models)
    )
    save_tasks = [
        partial(save_state, spark, models[name], model_dir, MODEL_ARTIFACT_NAMES[name])
        for name in models
    ]
    backtest_df, *_ = run_concurrently(spark, [backtest_task, *save_tasks])

    errors_df = write_table(
        _compute_errors_by_model(backtest_df, list(models)), model_dir, "test_errors"
    )
    params = {
        "window": window,
        "horizon": horizon,
        "measures": ",".join([POWER, *measures]),
    }
    metrics = {
        f"{row.model}_{name}": row[name]
        for row in errors_df.filter(col("step") == 0).collect()
        for name in ("mae", "rmse", "mape", "r2")
    }
    for name, model in models.items():
        params[f"{name}_penalty"] = model.penalty
        metrics[f"{name}_validation_mae"] = model.validation_mae
    log_run(spark, model_dir, job_name, params, metrics)
    return backtest_df


def _compute_errors_by_model(
    backtest_df: DataFrame, model_names: Sequence[str]
) -> DataFrame:
    forecasts = {name: col(name)[col("step") - 1] for name in model_names}
    forecasts |= {NAIVE: col(POWER), MOVING_AVERAGE: col("rolling_mean_24h")}
    step_window = Window.partitionBy("step")
    best_metrics = [
        when(col(name) == F.min(name).over(step_window), name)
        for name in ("mae", "rmse", "mape")
    ]
    return compute_errors_by_step(backtest_df, [], forecasts).withColumn(
        "best_on", concat_ws(",", *best_metrics)
    )
