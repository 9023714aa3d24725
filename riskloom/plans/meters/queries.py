"""Entry points that run the meter reports and jobs on the readings in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.dates import in_utc_range
from riskloom.operators.distributions import histogram
from riskloom.plans.meters import baselines, forecasting, patterns, series
from riskloom.plans.meters.lines import (
    MEASURES,
    POWER,
    compute_hourly_means,
    build_power_series,
)
from riskloom.session import materialize, make_run_path
from riskloom.sources.sinks import join_path, write_table
from riskloom.sources.tables import read_table, table_path


def meter_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build calendar, lag and rolling-mean features for each meter and hour."""
    return series.build_feature_table(_read_power_series(spark, data_dir))


def meter_split_scaling(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split each meter's series chronologically, save its training ranges and min-max scale it."""
    split_df = materialize(
        series.with_split(
            compute_hourly_means(_read_meter_readings(spark, data_dir)).dropna()
        )
    )
    run_dir = output_dir or make_run_path(spark, "scaling")
    ranges_df = write_table(series.train_ranges(split_df), run_dir, "train_ranges")
    return series.scale(
        split_df.select("meter_id", "hour_start", "split", *MEASURES), ranges_df
    )


def meter_training_windows(
    spark: SparkSession,
    data_dir: str,
    length: int = series.WEEK,
    horizon: int = series.DAY,
) -> DataFrame:
    """Build all sliding windows of input and target hours within each meter's splits."""
    return series.windows(
        series.with_split(_read_power_series(spark, data_dir)), length, horizon
    )


def meter_distribution_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics, outliers and correlation with active power, per meter and hourly measure."""
    return patterns.summarize_distributions(
        compute_hourly_means(_read_meter_readings(spark, data_dir))
    )


def meter_measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between each meter's hourly measures."""
    return patterns.compute_measure_correlations(
        compute_hourly_means(_read_meter_readings(spark, data_dir))
    )


def meter_power_histogram(
    spark: SparkSession, data_dir: str, bins: int = 50
) -> DataFrame:
    """Build a histogram of each meter's hourly power, with equal-width bins over its own range."""
    return histogram(
        materialize(_read_power_series(spark, data_dir)), ["meter_id"], POWER, bins
    )


def meter_load_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each meter's mean consumption by hour of day and by day of week."""
    return patterns.compute_load_profiles(_read_power_series(spark, data_dir))


def meter_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each meter's mean and peak hourly power per day."""
    return patterns.aggregate_daily_load(_read_power_series(spark, data_dir))


def meter_seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each meter's daily consumption into trend, weekly seasonality and residual."""
    return patterns.decompose_weekly_seasonality(_read_power_series(spark, data_dir))


def meter_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute autocorrelation and partial autocorrelation of hourly power per meter, for 72 lags."""
    return patterns.compute_autocorrelation(_read_power_series(spark, data_dir))


def baseline_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overall and per-step test errors of the naive and 24-hour moving average baselines."""
    return baselines.evaluate_baselines(_read_power_series(spark, data_dir))


def forecast_comparison_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two baselines' day-ahead accuracy per meter with a Diebold-Mariano test."""
    return baselines.diebold_mariano(_read_power_series(spark, data_dir))


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's day-ahead baseline forecast with a 10% band and 90% prediction interval."""
    return baselines.forecast_with_intervals(_read_power_series(spark, data_dir))


def forecast_training(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the day-ahead forecaster; return its forecasts for the test set."""
    run_dir = output_dir or make_run_path(spark, "forecaster")
    return forecasting.train_forecaster(
        spark, table_path(data_dir, "meter_readings"), run_dir
    )


def multivariate_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on all seven measures and on active power alone; return both day-ahead test forecasts."""
    run_dir = output_dir or make_run_path(spark, "forecaster")
    return forecasting.train_multivariate(
        spark, table_path(data_dir, "meter_readings"), run_dir
    )


def forecast_model_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the forecaster's and baselines' test errors per step, flagging the best per metric."""
    run_dir = output_dir or make_run_path(spark, "forecaster")
    forecast_training(spark, data_dir, run_dir)
    return spark.read.parquet(join_path(run_dir, "test_errors"))


def forecast_serving(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    hours: int = series.DAY,
) -> DataFrame:
    """Train a forecaster, then validate each meter's history and forecast the next ``hours``."""
    run_dir = output_dir or make_run_path(spark, "forecasts")
    hourly_df = materialize(_read_power_series(spark, data_dir))
    forecasting.train_on_series(hourly_df, run_dir)
    return forecasting.serve_forecasts(hourly_df, run_dir, run_dir, hours)


def _read_meter_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "meter_readings")


def _read_power_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_power_series(_read_meter_readings(spark, data_dir))
