"""Test meter preprocessing, autocorrelation against brute force, and holdout forecast accuracy."""

import math
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col
from riskloom.plans.meters import forecasting, queries, series, sql
from riskloom.plans.meters.forecaster import Forecaster, build_training_chunks
from riskloom.plans.meters.lines import (
    MEASURES,
    hour_slot,
    compute_hourly_means,
    validate_and_aggregate,
)
from riskloom.session import create_local_df
from riskloom.sources.schemas import METER_READINGS
from riskloom.sources.tables import read_table
from tests.support import (
    START,
    assert_same_rows,
    read_logged_values,
    collect_sorted_rows,
    run_sql,
    make_hourly_power_df,
    stored,
)
from tests.test_plans import get_final_plan


def make_readings_df(spark, values_by_minute: dict[int, str]):
    """Build one meter's readings at the given minute offsets, using one string for all measures."""
    values_by_time = {
        START + timedelta(minutes=minute): value
        for minute, value in values_by_minute.items()
    }
    rows = [
        (1, f"{ts:%d/%m/%Y}", f"{ts:%H:%M:%S}", *[value] * 7)
        for ts, value in values_by_time.items()
    ]
    return create_local_df(spark, rows, METER_READINGS)


def make_daily_sine_wave(hours: range) -> list[float]:
    return [1.5 + math.sin(hour * math.pi / 12) for hour in hours]


def test_unscale_restores_values_from_saved_ranges(spark, odd_dir, tmp_path):
    scaled = (
        queries.meter_split_scaling(spark, odd_dir, str(tmp_path))
        .drop("split")
        .dropna()
    )
    restored = series.unscale(
        scaled, spark.read.parquet(str(tmp_path / "train_ranges"))
    )
    with_train_hours = read_table(spark, odd_dir, "meter_readings").where(
        "meter_id < 4"
    )
    original = compute_hourly_means(with_train_hours).dropna()
    assert_same_rows(restored, original.select("meter_id", "hour_start", *MEASURES))


def test_windows_support_custom_sizes_and_extra_inputs(spark, monkeypatch):
    monkeypatch.setattr(series, "PIECE_ROWS", 4)
    split_df = series.with_split(
        make_hourly_power_df(spark, rising=range(40)).withColumn(
            "twice", 2 * col("active_power")
        )
    )
    windows = series.windows(split_df, length=3, horizon=2, further_inputs=["twice"])
    assert collect_sorted_rows(windows.select("inputs", "targets", "twice_inputs")) == [
        ([i, i + 1, i + 2], [i + 3, i + 4], [2 * i, 2 * i + 2, 2 * i + 4])
        for i in [*range(26), 34, 35]
    ]


@pytest.mark.parametrize("folder", ["odd_dir", "sample_dir"])
def test_autocorrelation_matches_yule_walker_solution(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    hourly = (
        run_sql(data_dir, sql.HOURLY_MEANS).to_pandas().dropna(subset="active_power")
    )
    expected = []
    for meter_id, values in (
        hourly.sort_values("hour_start").groupby("meter_id").active_power
    ):
        x = values.to_numpy() - values.mean()
        if len(x) >= 146 and np.ptp(x) > 1e-9:
            acf = np.array([x[lag:] @ x[: len(x) - lag] for lag in range(73)]) / (x @ x)
            for lag in range(1, 73):
                toeplitz_matrix = acf[np.abs(np.subtract.outer(range(lag), range(lag)))]
                expected.append(
                    (
                        meter_id,
                        lag,
                        acf[lag],
                        np.linalg.solve(toeplitz_matrix, acf[1 : lag + 1])[-1],
                    )
                )
    np.testing.assert_allclose(
        collect_sorted_rows(queries.meter_autocorrelation(spark, data_dir)),
        expected,
        atol=1e-10,
    )


@pytest.mark.parametrize("folder", ["odd_dir", "sample_dir"])
def test_forecaster_beats_both_baselines_on_test_split(
    spark, request, folder, tmp_path
):
    data_dir = request.getfixturevalue(folder)
    expected, naive_errors = [], []
    hourly = (
        run_sql(data_dir, sql.METER_HOURLY_LOAD).to_pandas().sort_values("hour_start")
    )
    for meter_id, meter_rows in hourly.groupby("meter_id"):
        test = meter_rows.iloc[85 * len(meter_rows) // 100 :]
        power, timestamps = test.active_power.tolist(), test.hour_start.tolist()
        for origin in range(167, len(test) - 24):
            expected += [
                (meter_id, timestamps[origin], step, power[origin + step])
                for step in range(1, 25)
            ]
            naive_errors += [abs(row[3] - power[origin]) for row in expected[-24:]]
    result = collect_sorted_rows(
        queries.forecast_training(spark, data_dir, str(tmp_path))
    )
    assert [row[:3] for row in result] == [row[:3] for row in expected]
    actual, forecast = np.array([row[3:] for row in result]).T
    np.testing.assert_allclose(actual, [row[3] for row in expected], atol=1e-9)
    assert forecast.min() >= 0
    metrics = read_logged_values(tmp_path)
    assert metrics["naive_mae"] == pytest.approx(np.mean(naive_errors))
    assert metrics["ridge_mae"] == pytest.approx(np.abs(actual - forecast).mean())
    assert metrics["ridge_mae"] < min(metrics["naive_mae"], metrics["ma_24h_mae"])


def test_multivariate_and_univariate_forecasts_differ_and_beat_naive_baseline(
    spark, sample_dir, tmp_path
):
    result = queries.multivariate_forecast(spark, sample_dir, str(tmp_path)).toPandas()
    actual, multivariate, univariate = (
        np.stack(result[name]) for name in result.columns[2:]
    )
    assert (
        multivariate.shape == univariate.shape == (len(result), 24)
        and min(multivariate.min(), univariate.min()) >= 0
    )
    assert (multivariate != univariate).any(axis=1).mean() >= 0.9
    metrics = read_logged_values(tmp_path)
    assert metrics["multivariate_mae"] == pytest.approx(
        np.abs(multivariate - actual).mean()
    )
    assert metrics["ridge_r2"] == pytest.approx(
        1 - ((univariate - actual) ** 2).mean() / actual.var()
    )
    assert max(metrics["multivariate_mae"], metrics["ridge_mae"]) < metrics["naive_mae"]
    for meter_id, examples in stored(tmp_path / "example_windows").groupby("meter_id"):
        meter_actuals = (
            result[result.meter_id == meter_id].sort_values("origin").actual.tolist()
        )
        indices = sorted({0, (len(meter_actuals) - 1) // 2, len(meter_actuals) - 1})
        np.testing.assert_array_equal(
            examples.sort_values("origin").actual.tolist(),
            [meter_actuals[i] for i in indices],
        )


def test_forecaster_fit_is_robust_to_outliers(spark, tmp_path):
    # Deliberately inject two extreme outliers.
    readings = make_daily_sine_wave(range(3000))
    readings[700], readings[1500] = 9999, -9999
    forecasting.train_on_series(make_hourly_power_df(spark, meter=readings), tmp_path)
    request = make_hourly_power_df(spark, meter=make_daily_sine_wave(range(168)))
    [result] = forecasting.serve_forecasts(request, tmp_path, tmp_path).collect()
    assert result.forecast == pytest.approx(
        make_daily_sine_wave(range(168, 192)), abs=0.1
    )


def test_model_comparison_flags_lowest_rmse_per_step(spark, tiny_dir):
    errors = queries.forecast_model_comparison(spark, tiny_dir).toPandas()
    assert errors.groupby("model").size().to_dict() == {
        "ridge": 25,
        "naive": 25,
        "ma_24h": 25,
    }
    is_lowest_rmse = errors.rmse == errors.groupby("step").rmse.transform("min")
    assert errors.best_on.str.contains("rmse").tolist() == is_lowest_rmse.tolist()


def test_holdout_data_does_not_leak_into_training(spark):
    history = make_daily_sine_wave(range(400))
    models = [
        Forecaster.fit(
            build_training_chunks(make_hourly_power_df(spark, meter=values), 24, 6),
            24,
            6,
        )
        for values in (history, history[:340] + [19] * 60)
    ]
    assert models[0] == models[1]


def test_serving_validates_requests_and_forecasts_beyond_trained_horizon(
    spark, tmp_path
):
    forecasting.train_on_series(
        make_hourly_power_df(spark, meter=make_daily_sine_wave(range(600))), tmp_path
    )
    requests = make_hourly_power_df(
        spark,
        fine=make_daily_sine_wave(range(168)),
        short=make_daily_sine_wave(range(167)),
        absurd=[21, *make_daily_sine_wave(range(200))],
        absurd_long_ago=[-1, *make_daily_sine_wave(range(8760))],
    )
    forecasts = collect_sorted_rows(
        forecasting.serve_forecasts(requests, tmp_path, tmp_path, hours=60)
    )
    assert [row[1:3] for row in forecasts] == [
        (168, "ok"),
        (167, "too_short"),
        (201, "out_of_range"),
        (8760, "ok"),
    ]
    assert forecasts[0][3] == pytest.approx(
        make_daily_sine_wave(range(168, 228)), abs=0.01
    )
    assert forecasts[1][3] is forecasts[2][3] is None
    for hours in 0, 97:
        with pytest.raises(ValueError, match="1 to 96"):
            forecasting.serve_forecasts(requests, tmp_path, tmp_path, hours)


def test_mean_forecast_stays_within_last_week_range_per_meter(
    spark, sample_dir, tmp_path
):
    hourly = (
        run_sql(sample_dir, sql.HOURLY_MEANS).to_pandas().dropna(subset="active_power")
    )
    power = hourly.sort_values("hour_start").groupby("meter_id").active_power
    forecasts = queries.forecast_serving(spark, sample_dir, str(tmp_path)).collect()
    assert {row.meter_id: row.n_values for row in forecasts} == power.size().to_dict()
    for row in (row for row in forecasts if row.status == "ok"):
        week = power.get_group(row.meter_id).tail(168)
        assert (
            len(set(row.forecast)) == 24
            and week.min() < np.mean(row.forecast) < week.max()
        )

    # Apply the same model to synthetic households with loads far above the training range.
    weeks = [
        [base_load + value / 5 for value in make_daily_sine_wave(range(168))]
        for base_load in (6, 10, 15)
    ]
    high_load_df = make_hourly_power_df(
        spark, **{f"meter_{i}": week for i, week in enumerate(weeks)}
    )
    for row, week in zip(
        collect_sorted_rows(
            forecasting.serve_forecasts(high_load_df, tmp_path, tmp_path)
        ),
        weeks,
    ):
        assert row[2] == "ok" and min(week) < np.mean(row[3]) < max(week)


def test_readings_with_skewed_timestamp_are_repartitioned_by_fingerprint(
    spark, every_group_is_heavy
):
    skewed_rows = [(1, "1/3/2024", "10:00:00", *[power] * 7) for power in "1233345"]
    means, _, _ = validate_and_aggregate(
        create_local_df(spark, skewed_rows, METER_READINGS), hour_slot(), 5
    )
    shuffles = [
        line for line in get_final_plan(means).splitlines() if "Exchange" in line
    ]
    fingerprint_shuffles = [line for line in shuffles if "fingerprint" in line]
    assert fingerprint_shuffles and all(
        "REPARTITION_BY_NUM" in line for line in fingerprint_shuffles
    )
    assert collect_sorted_rows(means.select("readings", "voltage")) == [(5, 3.0)]
