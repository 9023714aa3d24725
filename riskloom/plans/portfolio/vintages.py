"""Vintage analysis: performance of origination cohorts by months on book."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    desc,
    first,
    row_number,
    trunc,
)

from riskloom.functions.credit import is_probability
from riskloom.functions.dates import (
    first_of_month,
    format_year_month,
    months_since,
    get_period_for_date,
    to_period,
)
from riskloom.functions.numbers import (
    null_to_false,
    sum_money,
    percent,
    safe_divide,
    rounded_percent,
)
from riskloom.plans.ledger.accounts import with_borrowers
from riskloom.plans.policy import DEFAULT_DPD
from riskloom.plans.portfolio.quality import sum_overdue_where

TRIANGLE_DPD_THRESHOLDS = (30, 60, 90)


def build_vintage_triangle(
    balances: DataFrame, loans: DataFrame, alert_threshold: float = 2
) -> DataFrame:
    """Compute delinquency by vintage and age, compared with earlier vintages at the same age."""
    triangle = _aggregate_by_vintage_and_age(balances, loans, by=[])
    age_window = Window.partitionBy("age").orderBy("vintage")
    prior_window = age_window.rowsBetween(Window.unboundedPreceding, -1)
    return triangle.withColumn(
        "earlier_pct_30", avg("pct_30").over(prior_window)
    ).withColumn(
        "alert", null_to_false(col("pct_30") - col("earlier_pct_30") > alert_threshold)
    )


def wide_triangle(triangle: DataFrame, metric_col: str = "pct_30") -> DataFrame:
    """Pivot the vintage triangle to one row per vintage and one column per age."""
    pivoted = triangle.groupBy("vintage").pivot("age").agg(first(metric_col))
    return pivoted.toDF(
        "vintage", *(f"age_{age}" for age in pivoted.columns[1:])
    ).orderBy("vintage")


def compute_maturation_curve(balances: DataFrame, loans: DataFrame) -> DataFrame:
    """Average the delinquency rate across vintages by product and age, and flag the peak age."""
    curve = (
        _aggregate_by_vintage_and_age(balances, loans, by=["product"])
        .filter(col("total_balance") > 0)
        .groupBy("product", "age")
        .agg(count("*").alias("vintages"), avg("pct_30").alias("mean_overdue_pct"))
    )
    peak_window = Window.partitionBy("product").orderBy(desc("mean_overdue_pct"), "age")
    return curve.withColumn("is_peak", row_number().over(peak_window) == 1)


def backtest_default_rates(
    loans: DataFrame,
    borrowers: DataFrame,
    balances: DataFrame,
    as_of: date,
    months: int = 12,
) -> DataFrame:
    """Compare observed and predicted default rates for loans whose first ``months`` have closed."""
    seasoned_loans = loans.filter(
        is_probability("origination_pd")
        & (col("disbursed_on") < first_of_month(as_of, -months))
    )
    originations = with_borrowers(seasoned_loans, borrowers, "left").select(
        "loan_id", "disbursed_on", "origination_pd", "segment"
    )
    defaulted_balances = balances.filter(col("dpd") >= DEFAULT_DPD)
    outcomes = _with_delinquency_flag(
        originations, defaulted_balances, "disbursed_on", months
    )
    default_count = count_if("troubled")
    cohorts = outcomes.groupBy(
        trunc("disbursed_on", "quarter").alias("vintage_start"), "segment"
    )
    return cohorts.agg(
        count("*").alias("loans"),
        default_count.alias("defaults"),
        safe_divide(default_count, count("*")).alias("observed_pd"),
        avg("origination_pd").alias("predicted_pd"),
    ).withColumn("gap", col("observed_pd") - col("predicted_pd"))


def compute_reaging_rate(
    loans: DataFrame, balances: DataFrame, as_of: date, months: int = 12
) -> DataFrame:
    """Compute the share of loans overdue again within ``months``, by refinancing month."""
    refinanced = loans.select("loan_id", "refinanced_on").dropna()
    outcomes = _with_delinquency_flag(
        refinanced, balances.filter(col("dpd") > 0), "refinanced_on", months
    )
    cohorts = outcomes.groupBy(to_period("refinanced_on").alias("period")).agg(
        count("*").alias("refinanced"), count_if("troubled").alias("relapsed")
    )
    return cohorts.withColumns(
        {
            "reaging_pct": rounded_percent("relapsed", "refinanced"),
            "mature": col("period") < get_period_for_date(as_of, -months),
        }
    )


def _aggregate_by_vintage_and_age(
    balances: DataFrame, loans: DataFrame, by: Sequence[str]
) -> DataFrame:
    with_age = balances.join(loans, "loan_id").withColumn(
        "age", months_since("disbursed_on", "period")
    )
    total_balance = sum_money("principal_balance")

    def overdue_pct(min_dpd: int) -> Column:
        return percent(sum_overdue_where(col("dpd") >= min_dpd), total_balance).alias(
            f"pct_{min_dpd}"
        )

    aggregated = (
        with_age.filter(col("age") >= 1)
        .groupBy(*by, trunc("disbursed_on", "month").alias("vintage"), "age")
        .agg(
            count("*").alias("loans"),
            total_balance.alias("total_balance"),
            *map(overdue_pct, TRIANGLE_DPD_THRESHOLDS),
        )
    )
    return aggregated.withColumn("vintage", format_year_month("vintage"))


def _with_delinquency_flag(
    loans: DataFrame, delinquencies: DataFrame, start_col: str, months: int
) -> DataFrame:
    """Flag loans as ``troubled`` if they are delinquent 1 to ``months`` months after ``start_col``."""
    within_horizon = months_since(start_col, "period").between(1, months)
    joined = loans.join(delinquencies.select("loan_id", "period"), "loan_id", "left")
    return joined.groupBy(*loans.columns).agg(
        null_to_false(bool_or(within_horizon)).alias("troubled")
    )
