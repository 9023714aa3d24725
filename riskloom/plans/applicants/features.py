"""Ingestion, validation and feature preprocessing for credit applications."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from riskloom.functions.numbers import (
    sum_columns,
    clip,
    null_to_false,
    nan_to_null,
    safe_divide,
)
from riskloom.operators.quantiles import quantile_by
from riskloom.operators.reshape import melt
from riskloom.sources.extracts import CORRUPT_RECORD_COLUMN, read_extract
from riskloom.sources.schemas import APPLICANTS

LABEL = "defaulted"

FEATURES = [
    "utilization",
    "age",
    "late_30_59",
    "debt_ratio",
    "monthly_income",
    "open_lines",
    "late_90",
    "real_estate_loans",
    "late_60_89",
    "dependents",
]
MODEL_FEATURES = [
    *FEATURES,
    "total_late_payments",
    "high_utilization",
    "debt_per_dependent",
]
LATE_COUNTS = ["late_30_59", "late_60_89", "late_90"]

# Features that may be missing from a valid application.
OPTIONAL_FEATURES = ["monthly_income", "dependents"]

# Outlier caps, and the threshold above which a borrower is flagged for high utilization.
FEATURE_CAPS = {
    "utilization": 1.0,
    "debt_ratio": 10.0,
    "monthly_income": 30000.0,
    "late_30_59": 10,
    "late_60_89": 10,
    "late_90": 10,
}
HIGH_UTILIZATION_THRESHOLD = 0.7

# Inclusive ranges used to validate scoring requests.
VALID_RANGES = {
    "utilization": (0, 50),
    "age": (18, 110),
    "late_30_59": (0, 100),
    "debt_ratio": (0, 500),
    "monthly_income": (0, 1_000_000),
    "open_lines": (0, 100),
    "late_90": (0, 100),
    "real_estate_loans": (0, 50),
    "late_60_89": (0, 100),
    "dependents": (0, 20),
}

# Headers of the common consumer-credit CSV layout, whose unnamed first column is the ID.
BUREAU_COLUMN_MAPPING = {
    "_c0": "applicant_id",
    "SeriousDlqin2yrs": "defaulted",
    "RevolvingUtilizationOfUnsecuredLines": "utilization",
    "NumberOfTime30-59DaysPastDueNotWorse": "late_30_59",
    "DebtRatio": "debt_ratio",
    "MonthlyIncome": "monthly_income",
    "NumberOfOpenCreditLinesAndLoans": "open_lines",
    "NumberOfTimes90DaysLate": "late_90",
    "NumberRealEstateLoansOrLines": "real_estate_loans",
    "NumberOfTime60-89DaysPastDueNotWorse": "late_60_89",
    "NumberOfDependents": "dependents",
}

# Marker for missing values in application CSV files.
CSV_NULL_VALUE = "NA"


def read_applications(
    spark: SparkSession,
    path: str,
    keep_unreadable: bool = False,
    file_format: str | None = None,
) -> DataFrame:
    """Read applications from CSV, JSON Lines or Parquet. Only the ID and features are required."""
    optional_cols = [
        name for name in APPLICANTS.names if name not in ("applicant_id", *FEATURES)
    ]
    return read_extract(
        spark,
        path,
        APPLICANTS,
        headers=BUREAU_COLUMN_MAPPING,
        absent=dict.fromkeys(optional_cols, lit(None)),
        keep_unreadable=keep_unreadable,
        file_format=file_format,
        nullValue=CSV_NULL_VALUE,
    )


def validate(
    requests: DataFrame, ranges: Mapping[str, tuple[float, float]] = VALID_RANGES
) -> DataFrame:
    """Add a ``valid`` flag and ``errors``, a comma-separated list of the invalid features.

    Corrupt records also fail validation, so a malformed income is not mistaken for a missing
    optional value.
    """
    failures = []
    for name in sorted(ranges):
        in_range = nan_to_null(name).between(*ranges[name])
        failures.append(when(~coalesce(in_range, lit(name in OPTIONAL_FEATURES)), name))
    if CORRUPT_RECORD_COLUMN in requests.columns:
        failures.append(
            when(col(CORRUPT_RECORD_COLUMN).isNotNull(), CORRUPT_RECORD_COLUMN)
        )
    validated = requests.withColumn("errors", concat_ws(",", *failures))
    return validated.select(
        *requests.columns, (col("errors") == "").alias("valid"), "errors"
    )


@dataclass(frozen=True)
class Preprocessor:
    """Median imputation and outlier capping for applicant features.

    Medians and caps are fitted once and saved, so an applicant's features never depend on the rest
    of a batch.
    """

    medians: dict[str, float | None]
    caps: dict[str, float]

    @classmethod
    def fit(cls, applicants: DataFrame, cap_quantile: Fraction | None = None) -> Self:
        """Fit exact medians, with either the fixed caps or each column's ``cap_quantile``."""
        quantiles = _compute_column_quantiles(
            applicants, OPTIONAL_FEATURES, Fraction(1, 2)
        )
        medians = {name: quantiles.get(name) for name in OPTIONAL_FEATURES}
        if cap_quantile is None:
            return cls(medians, FEATURE_CAPS)
        return cls(
            medians,
            _compute_column_quantiles(applicants, list(FEATURE_CAPS), cap_quantile),
        )

    def apply(self, applicants: DataFrame) -> DataFrame:
        """Impute, cap and derive the ``MODEL_FEATURES`` columns. Supports streaming DataFrames."""
        dtypes = dict(applicants.dtypes)
        imputed = {
            name: nan_to_null(name) if dtypes[name] == "double" else col(name)
            for name in FEATURES
        }
        for name, median in self.medians.items():
            imputed[name] = coalesce(nan_to_null(name), lit(median))
        capped = {name: clip(name, high=cap) for name, cap in self.caps.items()}
        derived = {
            "total_late_payments": sum_columns(LATE_COUNTS),
            "high_utilization": null_to_false(
                col("utilization") > HIGH_UTILIZATION_THRESHOLD
            ).cast("int"),
            "debt_per_dependent": safe_divide("debt_ratio", col("dependents") + 1),
        }
        return applicants.withColumns(imputed).withColumns(capped).withColumns(derived)

    def report(self, applicants: DataFrame) -> DataFrame:
        """Report each feature's median and cap, with counts of imputed and capped values."""
        feature_stats = []
        for name in FEATURES:
            median = lit(self.medians.get(name)).cast("double")
            cap = lit(self.caps.get(name)).cast("double")
            value = nan_to_null(name)
            feature_stats.append(
                struct(
                    lit(name).alias("feature"),
                    median.alias("median"),
                    count_if(value.isNull() & median.isNotNull()).alias("filled"),
                    cap.alias("cap"),
                    count_if(coalesce(value, median) > cap).alias("capped"),
                )
            )
        return applicants.agg(array(*feature_stats).alias("lines")).select(
            inline("lines")
        )


def prepared(applicants: DataFrame) -> DataFrame:
    """Fit a ``Preprocessor`` on the applicants and apply it to the same data."""
    return Preprocessor.fit(applicants).apply(applicants)


def _compute_column_quantiles(
    df: DataFrame, columns: Sequence[str], quantile: Fraction
) -> dict[str, float]:
    return dict(
        quantile_by(
            melt(df, columns, "feature"), ["feature"], "value", quantile
        ).collect()
    )
