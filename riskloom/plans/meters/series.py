"""Prepare hourly series for forecasting: features, splits, scaling and sliding windows.

Lags, rolling means and windows are row-based rather than time-based, so they span missing hours.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    cos,
    count,
    element_at,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    month,
    sequence,
    sin,
    size,
    sort_array,
    struct,
    weekday,
    when,
)

from riskloom.functions.dates import utc_date, utc_hour
from riskloom.functions.numbers import (
    ColumnOrName,
    sum_columns,
    case_when,
    fraction_to_count,
)
from riskloom.plans.meters.lines import MEASURES, POWER

TRAIN, VALIDATION, TEST = "train", "val", "test"
DAY, WEEK = 24, 168

CALENDAR_FEATURES = [
    "hour_sin",
    "hour_cos",
    "dow_sin",
    "dow_cos",
    "month_sin",
    "month_cos",
    "is_weekend",
]
ROLLING_FEATURES = ["rolling_mean_24h", "rolling_mean_168h"]

# Equality tolerance: smaller differences are floating-point error from averaging the readings.
FLAT = 1e-9

PIECE_ROWS = 1024


def meter_time_window() -> WindowSpec:
    """Return a window spec partitioned by meter and ordered by hour, oldest first."""
    return Window.partitionBy("meter_id").orderBy("hour_start")


def unbounded_meter_window() -> WindowSpec:
    """Return a window spec over all of a meter's rows, reusing the sort of ``meter_time_window``."""
    return meter_time_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def calendar_features(timestamp: ColumnOrName) -> dict[str, Column]:
    """Build ``CALENDAR_FEATURES``: cyclical hour, weekday and month encodings, and a weekend flag."""
    day = utc_date(timestamp)
    phases = utc_hour(timestamp) / 24, weekday(day) / 7, month(day) / 12
    encodings = [
        trig_fn(2 * math.pi * phase) for phase in phases for trig_fn in (sin, cos)
    ]
    return dict(zip(CALENDAR_FEATURES, [*encodings, (weekday(day) >= 5).cast("int")]))


def with_calendar(hourly_df: DataFrame) -> DataFrame:
    """Add the calendar features of each row's hour."""
    return hourly_df.withColumns(calendar_features("hour_start"))


def with_lags(hourly_df: DataFrame, lags: Sequence[int] = (1, DAY, WEEK)) -> DataFrame:
    """Add ``lag_<n>h`` columns holding active power lagged by ``n`` rows."""
    return hourly_df.withColumns(
        {f"lag_{n}h": lag(POWER, n).over(meter_time_window()) for n in lags}
    )


def with_rolling_means(hourly_df: DataFrame) -> DataFrame:
    """Add ``ROLLING_FEATURES``: the mean of the last 24 and 168 values, or as many as exist.

    Spark recomputes a sliding frame for every row, so the weekly sum is built from seven daily sums.
    """
    row_number = F.row_number().over(meter_time_window())
    daily_sum_df = hourly_df.withColumn(
        "_day", F.sum(POWER).over(meter_time_window().rowsBetween(1 - DAY, 0))
    )
    weekly_sum = sum_columns(
        lag("_day", offset, 0.0).over(meter_time_window())
        for offset in range(0, WEEK, DAY)
    )
    means = col("_day") / least(row_number, lit(DAY)), weekly_sum / least(
        row_number, lit(WEEK)
    )
    return daily_sum_df.withColumns(dict(zip(ROLLING_FEATURES, means))).drop("_day")


def build_feature_table(hourly_df: DataFrame) -> DataFrame:
    """Add calendar, lag and rolling-mean features, with no leakage from later hours."""
    features_df = with_rolling_means(with_lags(hourly_df))
    history_cols = features_df.drop(*hourly_df.columns).columns
    return with_calendar(features_df).select(
        *hourly_df.columns, *CALENDAR_FEATURES, *history_cols
    )


def with_row_numbers(hourly_df: DataFrame) -> DataFrame:
    """Add the 1-based row number (``place``) and total row count (``length``) per meter."""
    return hourly_df.withColumns(
        {
            "place": F.row_number().over(meter_time_window()),
            "length": count("*").over(unbounded_meter_window()),
        }
    )


def with_split(
    hourly_df: DataFrame, test_fraction: float = 0.15, val_fraction: float = 0.10
) -> DataFrame:
    """Add row numbers and a chronological train/validation/test ``split`` label per meter."""
    split = case_when(
        (
            col("place")
            <= fraction_to_count("length", 1 - test_fraction - val_fraction),
            TRAIN,
        ),
        (col("place") <= fraction_to_count("length", 1 - test_fraction), VALIDATION),
        otherwise=TEST,
    )
    return with_row_numbers(hourly_df).withColumn("split", split)


def train_ranges(split: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Compute each meter's ``<measure>_min`` and ``<measure>_max`` over its training split."""
    min_aggs = [F.min(name).alias(f"{name}_min") for name in measures]
    max_aggs = [F.max(name).alias(f"{name}_max") for name in measures]
    return (
        split.filter(col("split") == TRAIN)
        .groupBy("meter_id")
        .agg(*min_aggs, *max_aggs)
    )


def scale(
    rows: DataFrame, ranges_df: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Min-max scale by each meter's training range, unclipped. Meters without a range get nulls."""
    scaled_cols = {
        name: (col(name) - col(f"{name}_min")) / _width(name) for name in measures
    }
    return (
        rows.join(ranges_df, "meter_id", "left")
        .withColumns(scaled_cols)
        .select(rows.columns)
    )


def unscale(
    rows: DataFrame, ranges_df: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Convert scaled values back to their original units."""
    unscaled_cols = {
        name: col(name) * _width(name) + col(f"{name}_min") for name in measures
    }
    return (
        rows.join(ranges_df, "meter_id", "left")
        .withColumns(unscaled_cols)
        .select(rows.columns)
    )


def build_overlapping_chunks(
    rows: DataFrame, by: Sequence[str], span: int, columns: Sequence[str]
) -> DataFrame:
    """Group numbered rows into overlapping chunks, with ``hour_start`` and ``columns`` as arrays.

    Each chunk holds at most ``starts`` rows, plus an overlap of up to ``span - 1`` rows from the
    next chunk. Every sliding window of ``span`` rows therefore lies in exactly one chunk and can be
    built where it is used, which avoids shuffling ``span`` times the data.
    """
    stride = max(PIECE_ROWS, span)
    fields = ["hour_start", *columns]
    first_chunk, last_chunk = (
        floor((col("place") - offset) / stride) for offset in (span, 1)
    )
    return (
        rows.withColumn(
            "piece", explode(sequence(greatest(first_chunk, lit(0)), last_chunk))
        )
        .groupBy(*by, "piece")
        .agg(sort_array(collect_list(struct(*fields))).alias("rows"))
        .select(*by, lit(stride).alias("starts"), *(f"rows.{name}" for name in fields))
    )


def chunk_by_split(
    split: DataFrame, span: int, columns: Sequence[str] = (POWER,)
) -> DataFrame:
    """Build overlapping chunks per meter and split, keeping those with at least ``span`` rows."""
    return build_overlapping_chunks(split, ["meter_id", "split"], span, columns).filter(
        size("hour_start") >= span
    )


def windows(
    split: DataFrame,
    length: int = WEEK,
    horizon: int = DAY,
    further_inputs: Sequence[str] = (),
) -> DataFrame:
    """Build all sliding windows of ``length`` inputs and ``horizon`` targets per meter and split.

    ``origin`` is the last input hour. Each column in ``further_inputs`` adds ``<column>_inputs``.
    """
    if min(length, horizon) < 1:
        raise ValueError("a window needs at least one input and one target")
    start = col("start")
    n_windows = size(POWER) - (length + horizon - 1)
    return (
        chunk_by_split(split, length + horizon, [POWER, *further_inputs])
        .withColumn("start", explode(sequence(lit(1), n_windows)))
        .select(
            "meter_id",
            element_at("hour_start", start + (length - 1)).alias("origin"),
            "split",
            F.slice(POWER, start, length).alias("inputs"),
            F.slice(POWER, start + length, horizon).alias("targets"),
            *(
                F.slice(name, start, length).alias(f"{name}_inputs")
                for name in further_inputs
            ),
        )
    )


def _width(measure: str) -> Column:
    value_range = col(f"{measure}_max") - col(f"{measure}_min")
    return when(value_range < FLAT, 1.0).otherwise(value_range)
