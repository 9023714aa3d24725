"""Per-meter consumption analysis: distributions, seasonality and autocorrelation."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    get,
    least,
    lit,
    map_from_entries,
    pandas_udf,
    percentile,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    stddev_samp,
    struct,
    transform,
    try_element_at,
    weekday,
    when,
)

from riskloom.functions.dates import utc_date, utc_hour
from riskloom.operators.distributions import correlations, pearson
from riskloom.operators.reshape import melt
from riskloom.plans.meters.lines import MEASURES, POWER
from riskloom.plans.meters.series import (
    FLAT,
    with_row_numbers,
    build_overlapping_chunks,
    unbounded_meter_window,
)


def summarize_distributions(
    hourly_df: DataFrame, iqr_multiplier: float = 1.5
) -> DataFrame:
    """Compute statistics, outlier counts and correlation with active power, per meter and measure.

    An outlier lies more than ``iqr_multiplier`` interquartile ranges below Q1 or above Q3.
    """
    group_cols = ["meter_id", "measure"]
    value = col("value")
    quartiles = percentile(value, [0.25, 0.5, 0.75]).over(
        Window.partitionBy(*group_cols)
    )
    q1, median, q3 = (col("quartiles")[i] for i in range(3))
    margin = iqr_multiplier * (q3 - q1) + FLAT
    paired_value = when(col("power").isNotNull(), value)
    return (
        melt(
            hourly_df.withColumn("power", col(POWER)),
            MEASURES,
            "measure",
            ["meter_id", "power"],
        )
        .where(value.isNotNull())
        .withColumn("quartiles", quartiles)
        .groupBy(*group_cols)
        .agg(
            count("*").alias("hours"),
            avg(value).alias("mean"),
            stddev_samp(value).alias("std"),
            F.min(value).alias("min_value"),
            F.min(q1).alias("q1"),
            F.min(median).alias("median"),
            F.min(q3).alias("q3"),
            F.max(value).alias("max_value"),
            count_if((q1 - value > margin) | (value - q3 > margin)).alias("outliers"),
            pearson(paired_value, col("power"), FLAT).alias("corr_active"),
        )
    )


def compute_measure_correlations(hourly_df: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations between each meter's hourly measures."""
    pairs_df = correlations(
        hourly_df.repartition("meter_id"), MEASURES, ["meter_id"], FLAT
    )
    return pairs_df.withColumnsRenamed(
        {"a": "measure_a", "b": "measure_b", "n": "hours"}
    )


def compute_load_profiles(series_df: DataFrame) -> DataFrame:
    """Compute each meter's mean power by hour of day and by day of week, including empty slots."""
    # Encode hours as slots 0-23 and weekdays as 24-30, so one aggregation computes both profiles.
    slots = array(utc_hour("hour_start"), 24 + weekday(utc_date("hour_start")))
    slot = col("slot")
    slot_stats = try_element_at("by_slot", col("slot"))
    return (
        series_df.withColumn("slot", explode(slots))
        .groupBy("meter_id", "slot")
        .agg(
            struct(count("*").alias("hours"), avg(POWER).alias("mean")).alias("summary")
        )
        .groupBy("meter_id")
        .agg(map_from_entries(collect_list(struct("slot", "summary"))).alias("by_slot"))
        .withColumn("slot", explode(sequence(lit(0), lit(30))))
        .select(
            "meter_id",
            when(slot < 24, "hour").otherwise("weekday").alias("profile"),
            (slot % 24).alias("slot"),
            coalesce(slot_stats["hours"], lit(0)).alias("hours"),
            slot_stats["mean"].alias("mean_power"),
        )
    )


def aggregate_daily_load(series_df: DataFrame) -> DataFrame:
    """Compute the count, mean and peak of hourly power per meter and day."""
    return series_df.groupBy(
        "meter_id", utc_date("hour_start").alias("reading_day")
    ).agg(
        count("*").alias("hours"),
        avg(POWER).alias("mean_power"),
        F.max(POWER).alias("peak_power"),
    )


def decompose_weekly_seasonality(series_df: DataFrame) -> DataFrame:
    """Decompose daily means into additive trend, weekly seasonal and residual components.

    Meters with fewer than 14 days of data are excluded.
    """
    meter_window = Window.partitionBy("meter_id")
    date_window = meter_window.orderBy("reading_day")
    day_idx = col("place")
    n_days = col("length")
    observed = col("mean_power")
    trend = when(
        day_idx.between(3, n_days - 4),
        avg(observed).over(date_window.rowsBetween(-3, 3)),
    )
    raw_seasonal = avg(observed - col("trend")).over(
        Window.partitionBy("meter_id", day_idx % 7)
    )
    seasonal_mean = avg(when(day_idx < 7, col("excess"))).over(meter_window)
    return (
        aggregate_daily_load(series_df)
        .withColumns(
            {
                "place": row_number().over(date_window) - 1,
                "length": count("*").over(meter_window),
            }
        )
        .where(n_days >= 14)
        .withColumn("trend", trend)
        .withColumn("excess", raw_seasonal)
        .withColumn("seasonal", col("excess") - seasonal_mean)
        .select(
            "meter_id", "reading_day", observed.alias("observed"), "trend", "seasonal"
        )
        .withColumn("residual", col("observed") - col("trend") - col("seasonal"))
    )


def compute_autocorrelation(series_df: DataFrame, lags: int = 72) -> DataFrame:
    """Compute autocorrelation and partial autocorrelation, skipping short or constant series."""
    meter_window = unbounded_meter_window()
    is_usable = (count("*").over(meter_window) >= 2 * (lags + 1)) & (
        F.max(POWER).over(meter_window) - F.min(POWER).over(meter_window) > FLAT
    )
    centred_df = series_df.withColumns(
        {"x": col(POWER) - avg(POWER).over(meter_window), "usable": is_usable}
    )
    x = col("x")
    idx = col("at")
    lag = col("lag")
    product_sums = sort_array(collect_list(struct("lag", "products")))["products"]
    autocorr_df = (
        build_overlapping_chunks(
            with_row_numbers(centred_df).where("usable"), ["meter_id"], lags + 1, ["x"]
        )
        .withColumn("lag", explode(sequence(lit(0), lit(lags))))
        .withColumn("at", explode(sequence(lit(0), least("starts", size(x)) - 1)))
        .groupBy("meter_id", "lag")
        .agg(F.sum(x[idx] * get(x, idx + lag)).alias("products"))
        .groupBy("meter_id")
        .agg(product_sums.alias("sums"))
        .withColumn(
            "acf",
            transform(
                F.slice("sums", 2, lags), lambda lag_sum: lag_sum / col("sums")[0]
            ),
        )
        .withColumn("pacf", _partial_autocorrelation("acf"))
    )
    return autocorr_df.select("meter_id", posexplode(arrays_zip("acf", "pacf"))).select(
        "meter_id", (col("pos") + 1).alias("lag_no"), "col.acf", "col.pacf"
    )


def _partial_autocorrelation(acf_col: str) -> Column:
    """Compute the PACF from the ACF with the Durbin-Levinson recursion, vectorised across meters."""

    @pandas_udf("array<double>")
    def pacf_udf(batch: pd.Series) -> pd.Series:
        acf = np.stack(batch)
        ar_coeffs = np.zeros_like(acf)
        pacf = np.zeros_like(acf)
        for order in range(acf.shape[1]):
            prev_coeffs = ar_coeffs[:, :order]
            prev_acf = acf[:, :order]
            numerator = acf[:, order] - (prev_coeffs * prev_acf[:, ::-1]).sum(axis=1)
            reflection_coeff = numerator / (1 - (prev_coeffs * prev_acf).sum(axis=1))
            ar_coeffs[:, :order] = (
                prev_coeffs - reflection_coeff[:, None] * prev_coeffs[:, ::-1]
            )
            ar_coeffs[:, order] = pacf[:, order] = reflection_coeff
        return pd.Series(list(pacf))

    return pacf_udf(acf_col)
