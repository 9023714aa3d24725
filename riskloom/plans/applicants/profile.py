"""Application data profiling: missing values, distributions, feature correlations and drift."""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    percentile_approx,
    posexplode,
    struct,
    trunc,
)

from riskloom.functions.credit import is_labelled
from riskloom.functions.dates import utc_start_of_day, format_year_month, utc_date
from riskloom.functions.numbers import clip, percent, nan_to_null, safe_divide
from riskloom.operators.distributions import (
    Standardiser,
    correlation_matrix,
    correlations,
    histogram,
)
from riskloom.operators.quantiles import Distribution, describe
from riskloom.operators.reshape import melt
from riskloom.operators.stability import BaselineDistribution
from riskloom.plans.applicants.features import FEATURES, LABEL, MODEL_FEATURES
from riskloom.plans.policy import APPLICATION_DEVELOPMENT_END
from riskloom.session import create_local_df

# A feature with 1 - R^2 at or below this tolerance is treated as collinear and has no finite VIF.
COLLINEARITY_TOLERANCE = 1e-9


def audit_data_quality(applicants: DataFrame) -> DataFrame:
    """Report the missing count, distinct count, range, mean and median of each raw column.

    The result also includes the overall number of duplicate rows.
    """
    columns = [*FEATURES, LABEL]
    aggregations = {"distinct": count_distinct("value"), "sum": F.sum("value")}
    melted = melt(applicants, columns, "column_name")
    distribution = Distribution.of(melted, ["column_name"], "value", 2, **aggregations)
    summaries = distribution.runs.groupBy("column_name").agg(
        F.sum("n").alias("known"),
        F.sum("distinct").alias("n_unique"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        (F.sum("sum") / F.sum("n")).alias("mean"),
        distribution.quantile(1).alias("median"),
    )
    distinct_rows = applicants.groupBy(*map(nan_to_null, columns)).count()
    row_counts = distinct_rows.agg(
        F.sum("count").alias("rows"), count("*").alias("distinct")
    )
    num_missing = col("rows") - col("known")
    return (
        row_counts.withColumn("column_name", explode(lit(columns)))
        .join(summaries, "column_name", "left")
        .fillna(0, ["rows", "known", "n_unique"])
        .select(
            "column_name",
            num_missing.alias("n_missing"),
            percent(num_missing, "rows").alias("pct_missing"),
            *("n_unique", "min_value", "max_value", "mean", "median"),
            (col("rows") - col("distinct")).alias("duplicate_rows"),
        )
    )


def compute_class_balance(applicants: DataFrame) -> DataFrame:
    """Compute the count, percentage and balanced class weight of each label."""
    label_counts = applicants.filter(is_labelled()).agg(
        array(*(count_if(col(LABEL) == label) for label in (0, 1))).alias("counts"),
        count("*").alias("labelled"),
    )
    return label_counts.select(
        posexplode("counts").alias(LABEL, "n"), "labelled"
    ).select(
        LABEL,
        "n",
        percent("n", "labelled").alias("share_pct"),
        safe_divide("labelled", 2 * col("n")).alias("balanced_weight"),
    )


def summarize_by_label(prepared: DataFrame) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and quartiles per feature and label."""
    melted = melt(
        prepared.filter(is_labelled()), MODEL_FEATURES, "feature", keep=[LABEL]
    )
    return describe(melted, ["feature", LABEL], "value")


def compute_histograms(prepared: DataFrame, bins: int = 30) -> DataFrame:
    """Compute a histogram for each feature and label."""
    melted = melt(prepared.filter(is_labelled()), FEATURES, "feature", keep=[LABEL])
    return histogram(melted, ["feature", LABEL], "value", bins)


def compute_feature_correlations(prepared: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations between the model features."""
    pairs = correlations(prepared, MODEL_FEATURES)
    return pairs.withColumnsRenamed({"a": "feature_a", "b": "feature_b"})


def compute_vif(prepared: DataFrame) -> DataFrame:
    """Compute each feature's variance inflation factor (VIF), 1 / (1 - R^2), over complete rows.

    All ten regressions are solved from one correlation matrix, so they need no additional scans.
    """
    complete_rows = prepared.select(FEATURES).dropna()
    scaler = Standardiser.fit(complete_rows, FEATURES)
    matrix = correlation_matrix(complete_rows, FEATURES)
    vif_rows = []
    for i, (name, stddev) in enumerate(zip(FEATURES, scaler.deviations)):
        others = np.delete(np.arange(len(FEATURES)), i)
        corrs = matrix[others, i]
        residual_var = (
            1 - corrs @ np.linalg.lstsq(matrix[np.ix_(others, others)], corrs, 1e-12)[0]
        )
        is_defined = stddev > 0 and residual_var > COLLINEARITY_TOLERANCE
        vif_rows.append(
            (name, scaler.rows, max(1.0, 1 / residual_var) if is_defined else None)
        )
    return create_local_df(
        prepared.sparkSession, vif_rows, "feature string, n bigint, vif double"
    )


def compute_approx_caps(
    applicants: DataFrame, cap_quantile: float = 0.99, accuracy: int = 10_000
) -> DataFrame:
    """Compute approximate medians and caps, and the exact effect of applying each cap.

    Quantile sketches avoid a sort. Their relative rank error is at most ``1 / accuracy``.
    """
    sketches = (
        percentile_approx(nan_to_null(name), [0.5, cap_quantile], accuracy)
        for name in FEATURES
    )

    def build_feature_stats(name: str, quantiles: list[float] | None) -> Column:
        median, cap = quantiles or (None, None)
        value = nan_to_null(name)
        return struct(
            lit(name).alias("feature"),
            count(value).alias("n"),
            lit(median).cast("double").alias("median"),
            lit(cap).cast("double").alias("cap"),
            count_if(value > cap).alias("n_capped"),
            avg(clip(value, high=cap)).alias("capped_mean"),
        )

    feature_stats = map(
        build_feature_stats, FEATURES, applicants.agg(*sketches).first()
    )
    return applicants.agg(array(*feature_stats).alias("lines")).select(inline("lines"))


def compute_monthly_psi(
    applicants: DataFrame,
    development_end: date = APPLICATION_DEVELOPMENT_END,
    alert_threshold: float = 0.15,
) -> DataFrame:
    """Compute each raw feature's monthly stability index (PSI) against the development period."""
    melted = melt(applicants, FEATURES, "feature", keep=["received_at"])
    in_development = col("received_at") < utc_start_of_day(development_end)
    month = trunc(utc_date("received_at"), "month")
    out_of_time = melted.filter(~in_development).withColumn("month", month)
    baseline = BaselineDistribution.fit(
        melted.filter(in_development), ["feature"], "value"
    )
    return baseline.compare(out_of_time, ["month"], "value").select(
        "feature",
        format_year_month("month").alias("received_month"),
        "n",
        col("psi").alias("csi"),
        (col("psi") > alert_threshold).alias("alert"),
    )
