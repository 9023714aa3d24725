"""Monthly portfolio at risk (PAR) and credit quality metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_if,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    when,
)

from riskloom.functions.dates import to_period
from riskloom.functions.numbers import (
    MONEY,
    case_when,
    to_money,
    sum_money,
    rounded_percent,
)
from riskloom.plans.ledger.accounts import with_borrowers
from riskloom.plans.policy import DEFAULT_DPD

WORSENING = "↑ DETERIORO"
IMPROVING = "↓ MEJORA"
STABLE = "→ ESTABLE"

# A HyperLogLog sketch with 2^14 registers estimates distinct counts with a 0.8% standard error.
SKETCH_BITS = 14


def sum_overdue_where(condition: Column) -> Column:
    """Sum the overdue balance of rows matching ``condition``."""
    return sum_money("overdue_balance", condition)


def compute_monthly_write_offs(loans: DataFrame) -> DataFrame:
    """Compute the total amount written off in each period."""
    written_off_loans = loans.filter(col("written_off_on").isNotNull())
    return written_off_loans.groupBy(to_period("written_off_on").alias("period")).agg(
        sum_money("written_off_amount").alias("written_off")
    )


def compute_par_by_vintage(
    balances: DataFrame,
    loans: DataFrame,
    borrowers: DataFrame,
    dpd_threshold: int = 30,
    trend_threshold: int = 2,
) -> DataFrame:
    """Compute PAR per period, segment and vintage, and its change from the cohort's prior period.

    A change of more than ``trend_threshold`` percentage points is labelled worsening or improving.
    """
    is_at_risk = col("dpd") > dpd_threshold
    cohorts = (
        balances.join(with_borrowers(loans, borrowers), "loan_id")
        .groupBy("period", "segment", "vintage")
        .agg(
            F.sum("principal_balance").cast(MONEY).alias("total_balance"),
            sum_overdue_where(is_at_risk).alias("par_balance"),
            count_if(is_at_risk).alias("loans_in_arrears"),
        )
    )
    cohort_window = Window.partitionBy("segment", "vintage").orderBy("period")
    trend = case_when(
        (col("change") > trend_threshold, WORSENING),
        (col("change") < -trend_threshold, IMPROVING),
        otherwise=STABLE,
    )
    return (
        cohorts.withColumn("par_pct", rounded_percent("par_balance", "total_balance"))
        .withColumn("par_pct_prev", lag("par_pct").over(cohort_window))
        .withColumn(
            "change", (col("par_pct") - col("par_pct_prev")).cast("decimal(18,2)")
        )
        .withColumn("trend", trend)
    )


def compute_monthly_quality(balances: DataFrame, loans: DataFrame) -> DataFrame:
    """Compute PAR30, PAR90, the non-performing loan ratio and the charge-off rate per period."""
    dpd = col("dpd")
    monthly_totals = balances.groupBy("period").agg(
        count("*").alias("loans"),
        sum_money("principal_balance").alias("total_balance"),
        sum_overdue_where(dpd > 30).alias("par30"),
        sum_overdue_where(dpd > 90).alias("par90"),
        sum_overdue_where(dpd >= DEFAULT_DPD).alias("npl"),
    )
    written_off = to_money("written_off")
    return monthly_totals.join(
        compute_monthly_write_offs(loans), "period", "left"
    ).select(
        "period",
        "loans",
        "total_balance",
        written_off.alias("written_off"),
        rounded_percent("par30", "total_balance").alias("par30_pct"),
        rounded_percent("par90", "total_balance").alias("par90_pct"),
        rounded_percent("npl", "total_balance").alias("npl_pct"),
        rounded_percent(written_off, "total_balance").alias("charge_off_pct"),
    )


def rollup(balances: DataFrame, loans: DataFrame, borrowers: DataFrame) -> DataFrame:
    """Roll up balances and approximate distinct borrower counts by period, segment and vintage.

    HyperLogLog sketches are built once at the finest grain and merged for the subtotals, which
    avoids duplicating the balance rows for every rollup level.
    """
    grain = ["period", "segment", "vintage"]
    delinquent_client_id = when(col("dpd") > 30, col("client_id"))
    base_aggregates = (
        balances.join(with_borrowers(loans, borrowers), "loan_id")
        .groupBy(*grain)
        .agg(
            count("*").alias("rows"),
            F.sum("principal_balance").alias("balance"),
            hll_sketch_agg("client_id", SKETCH_BITS).alias("clients"),
            hll_sketch_agg(delinquent_client_id, SKETCH_BITS).alias("late_clients"),
        )
    )
    rollup_totals = base_aggregates.rollup(*grain).agg(
        (len(grain) - bit_count(grouping_id())).alias("depth"),
        F.sum("rows").alias("balance_rows"),
        sum_money("balance").alias("total_balance"),
        hll_sketch_estimate(hll_union_agg("clients")).alias("borrowers"),
        hll_sketch_estimate(hll_union_agg("late_clients")).alias(
            "borrowers_in_arrears"
        ),
    )
    return rollup_totals.select(
        "depth",
        *grain,
        "balance_rows",
        "total_balance",
        "borrowers",
        "borrowers_in_arrears"
    )
