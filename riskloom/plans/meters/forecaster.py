"""A global load forecaster for all meters, with one ridge regression per forecast step.

The features are a window of past values, plus the calendar features and rolling means of its last
hour. Each window is centred on its own median and scaled by its own spread, so meters of any size
are treated alike without clipping. The model is fitted on the inverse hyperbolic sine of the scaled
values, which is linear near the median and logarithmic far from it, so extreme outliers cannot
dominate the fit.

All steps share the same features, so one pass accumulates the normal equations for every step and
penalty; MLlib would need a pass for each. A second pass selects the penalty on the validation set.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, inline, pandas_udf

from riskloom.operators.arrays import as_lists, sum_over_batches
from riskloom.operators.distributions import Standardiser
from riskloom.plans.meters.lines import POWER
from riskloom.plans.meters.series import (
    CALENDAR_FEATURES,
    DAY,
    ROLLING_FEATURES,
    TRAIN,
    VALIDATION,
    WEEK,
    chunk_by_split,
    with_calendar,
    with_rolling_means,
    with_split,
)

# Ridge penalties in descending order, so the strongest is selected if there is no validation data.
RIDGE_PENALTIES = (10_000.0, 1000.0, 100.0, 10.0, 1.0)

# Lower bound on a window's range in kW, to avoid dividing by zero when scaling a constant window.
MIN_SCALE = 0.01

# Features per extra measure: its last value, its mean over the last day, and its window mean.
NUM_SUMMARY_FEATURES = 3


def build_training_chunks(
    hourly_df: DataFrame, window: int, horizon: int, measures: Sequence[str] = ()
) -> DataFrame:
    """Add features to hourly power and extra ``measures``, then split chronologically and chunk."""
    features_df = hourly_df.select("meter_id", "hour_start", POWER, *measures)
    features_df = with_calendar(with_split(with_rolling_means(features_df)))
    columns = [POWER, *measures, *ROLLING_FEATURES, *CALENDAR_FEATURES]
    return chunk_by_split(features_df, window + horizon, columns)


class WindowBatch(NamedTuple):
    """The design matrix for a batch of windows, with the level and spread used to scale each."""

    design: np.ndarray
    level: np.ndarray
    spread: np.ndarray

    @classmethod
    def of(
        cls, power: np.ndarray, rolling_means: np.ndarray, extra_features: np.ndarray
    ) -> Self:
        """Build a batch from arrays with one row per window. ``extra_features`` are not scaled."""
        sorted_power = np.sort(power, axis=1)
        tail_size = power.shape[1] // 10
        spread = (
            np.maximum(
                sorted_power[:, [-1 - tail_size]] - sorted_power[:, [tail_size]],
                MIN_SCALE,
            )
            / 2
        )
        scaler = cls(extra_features, sorted_power[:, [power.shape[1] // 2]], spread)
        columns = (
            scaler.scaled(power),
            scaler.scaled(rolling_means),
            extra_features,
            np.ones((len(power), 1)),
        )
        return scaler._replace(design=np.hstack(columns))

    def scaled(self, power_kw: np.ndarray) -> np.ndarray:
        """Normalise power by each window's level and spread, then apply arcsinh."""
        return np.arcsinh((power_kw - self.level) / self.spread)

    def forecast(self, weights: np.ndarray) -> np.ndarray:
        """Return non-negative forecasts in kW for the given weights."""
        return np.maximum(self.level + self.spread * np.sinh(self.design @ weights), 0)


@dataclass(frozen=True)
class Forecaster:
    """A multi-step ridge regression model with one weight per feature and forecast step.

    ``scaling`` holds the training statistics of each measure, power first. In addition to the
    per-window scaling, each window's mean power is standardised with these statistics and used as a
    feature, so the model can distinguish large households from small ones.
    """

    window: int
    horizon: int
    scaling: Standardiser
    weights: list[list[float]]
    penalty: float | None = None
    validation_mae: float | None = None

    @classmethod
    def fit(
        cls,
        chunks_df: DataFrame,
        window: int,
        horizon: int,
        measures: Sequence[str] = (),
    ) -> Self:
        """Fit the model on the output of ``build_training_chunks``. Test chunks are never read."""
        train_df, validation_df = (
            chunks_df.where(col("split") == split) for split in (TRAIN, VALIDATION)
        )
        prior = _daily_profile_weights(window, horizon, len(measures))
        hourly_df = train_df.select(
            inline(F.slice(arrays_zip(POWER, *measures), 1, "starts"))
        )
        untrained = cls(
            window, horizon, Standardiser.fit(hourly_df, [POWER, *measures]), []
        )
        n_features = len(prior)

        def compute_cross_products(batch: pa.RecordBatch) -> np.ndarray:
            return sum(
                x.design.T @ np.hstack([x.design, x.scaled(y)])
                for x, y in untrained.windows(batch)
            )

        gram, moments = np.hsplit(
            sum_over_batches(
                train_df, compute_cross_products, (n_features, n_features + horizon)
            ),
            [n_features],
        )
        # Shrink toward the mean daily profile, which is also the fallback without training windows.
        candidates = [
            prior
            + np.linalg.solve(
                gram + penalty * np.eye(n_features), moments - gram @ prior
            )
            for penalty in RIDGE_PENALTIES
        ]

        def sum_absolute_errors(batch: pa.RecordBatch) -> np.ndarray:
            return sum(
                np.array(
                    [
                        y.size,
                        *(
                            np.abs(x.forecast(weights) - y).sum()
                            for weights in candidates
                        ),
                    ]
                )
                for x, y in untrained.windows(batch)
            )

        n_points, *error_sums = sum_over_batches(
            validation_df, sum_absolute_errors, (1 + len(RIDGE_PENALTIES),)
        ).tolist()
        best_idx = error_sums.index(min(error_sums))
        return replace(
            untrained,
            weights=candidates[best_idx].tolist(),
            penalty=RIDGE_PENALTIES[best_idx],
            validation_mae=error_sums[best_idx] / n_points if n_points else None,
        )

    def forecast(self, history_col: str, calendars: Column, hours: int) -> Column:
        """Forecast the next ``hours`` values in kW from an array column of past power.

        Beyond its horizon the model forecasts recursively. ``calendars`` holds the calendar
        features of the last observed hour and of each subsequent forecast origin.
        """
        if self.scaling.columns != [POWER]:
            raise ValueError(
                "requests bring only active power, but this model needs more measures"
            )

        @pandas_udf("array<double>")
        def predict_udf(histories: pd.Series, calendar_rows: pd.Series) -> pd.Series:
            observed = np.stack(histories)
            calendar = np.stack(calendar_rows).reshape(
                len(observed), -1, len(CALENDAR_FEATURES)
            )
            values, weights = observed, np.array(self.weights)
            for origin_calendar in calendar.transpose(1, 0, 2):
                rolling_means = np.column_stack(
                    [values[:, -span:].mean(axis=1) for span in (DAY, WEEK)]
                )
                inputs = self._inputs(
                    [values[:, -self.window :]], rolling_means, origin_calendar
                )
                values = np.hstack([values, inputs.forecast(weights)])
            return pd.Series(list(values[:, observed.shape[1] :][:, :hours]))

        return predict_udf(history_col, calendars)

    def windows(
        self, batch: pa.RecordBatch
    ) -> Iterator[tuple[WindowBatch, np.ndarray]]:
        """Yield the sliding-window features and their targets in kW for each chunk in a batch."""
        for row_idx in range(len(batch)):
            measure_windows = [
                sliding_window_view(
                    batch[name][row_idx].values.to_numpy(), self.window + self.horizon
                )
                for name in self.scaling.columns
            ]
            rolling_means, calendar = (
                np.column_stack(
                    [self.at_origins(batch[name][row_idx]) for name in names]
                )
                for names in (ROLLING_FEATURES, CALENDAR_FEATURES)
            )
            inputs = self._inputs(
                [view[:, : self.window] for view in measure_windows],
                rolling_means,
                calendar,
            )
            yield inputs, measure_windows[0][:, self.window :]

    def at_origins(self, chunk: pa.ListScalar) -> pa.Array:
        """Return a chunk's values at each forecast origin (the last input hour of a window)."""
        return chunk.values[self.window - 1 : -self.horizon]

    def _inputs(
        self,
        histories: list[np.ndarray],
        rolling_means: np.ndarray,
        calendar: np.ndarray,
    ) -> WindowBatch:
        summaries = [
            np.column_stack(
                [values[:, -span:].mean(axis=1) for span in (self.window, DAY, 1)]
            )
            for values in histories
        ]
        power_summary, *extra_summaries = (
            np.arcsinh((summary - mean) / (std or np.inf))
            for summary, mean, std in zip(
                summaries, self.scaling.means, self.scaling.deviations
            )
        )
        return WindowBatch.of(
            histories[0],
            rolling_means,
            np.hstack([calendar, power_summary[:, :1], *extra_summaries]),
        )


def backtest(chunks_df: DataFrame, **models: Forecaster) -> DataFrame:
    """Return one row per window with its origin values, ``targets`` and each model's forecasts.

    All models must have the same window and horizon.
    """
    [first_model, *_] = models.values()

    def forecast_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = {name: np.array(model.weights) for name, model in models.items()}
        for batch in batches:
            for row_idx, model_windows in enumerate(
                zip(*(model.windows(batch) for model in models.values()))
            ):
                _, targets = model_windows[0]
                columns = {
                    "meter_id": pa.repeat(batch["meter_id"][row_idx], len(targets))
                }
                for name in "hour_start", POWER, "rolling_mean_24h":
                    columns[name] = first_model.at_origins(batch[name][row_idx])
                columns["targets"] = as_lists(targets)
                for name, (inputs, _) in zip(models, model_windows):
                    columns[name] = as_lists(inputs.forecast(weights[name]))
                yield pa.record_batch(columns)

    schema = f"meter_id bigint, hour_start timestamp, {POWER} double, rolling_mean_24h double"
    schema += "".join(f", {name} array<double>" for name in ("targets", *models))
    return chunks_df.mapInArrow(forecast_windows, schema).withColumnRenamed(
        "hour_start", "origin"
    )


def _daily_profile_weights(window: int, horizon: int, n_measures: int) -> np.ndarray:
    """Return weights that predict each hour as the window's mean for the same hour of day."""
    same_hour = (window + np.arange(horizon) - np.arange(window)[:, None]) % min(
        DAY, window
    ) == 0
    n_other_features = (
        len(ROLLING_FEATURES)
        + len(CALENDAR_FEATURES)
        + NUM_SUMMARY_FEATURES * n_measures
        + 2
    )
    return np.vstack(
        [same_hour / same_hour.sum(axis=0), np.zeros((n_other_features, horizon))]
    )
